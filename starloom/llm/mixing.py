"""Mix a corpus's sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import runtime
from starloom.llm.positions import ROWS_PER_BUCKET, bucket_of, running_total, shuffle_key

#: Fractional part of the golden ratio: its multiples, modulo 1, spread evenly at every length.
GOLDEN = (math.sqrt(5) - 1) / 2
#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; what a source gets beyond ``most`` times its size is shared among the
    others by weight, until none is above."""
    caps = [most * s for s in sizes]
    full: set[int] = set()
    while True:
        open_ = [i for i in range(len(sizes)) if i not in full]
        left = max(0.0, total - sum(caps[i] for i in full))
        weight = sum(weights[i] for i in open_)
        share = {i: left * weights[i] / weight for i in open_}
        above = {i for i in open_ if share[i] > caps[i]}
        if not above:
            return [caps[i] if i in full else share[i] for i in range(len(sizes))]
        full |= above


def schedule(spark: SparkSession, targets: Sequence[float], block: int) -> DataFrame:
    """The order in which the mix draws blocks: ``slot``, ``source_no`` and ``draw`` (how many blocks of
    this source came before).

    Every source gets exactly the blocks that hold its target. Slot ``i`` falls on the fractional part of ``i``
    times the golden ratio, and the sources take the slots in the order of these points. So any stretch of the
    schedule, not just the whole, keeps the weights."""
    ends = list(accumulate(math.ceil(math.floor(t + 0.5) / block) for t in targets))
    slots = ends[-1] if ends else 0
    step = F.col("slot") * F.lit(GOLDEN)
    points = spark.range(slots).select(F.col("id").alias("slot")).withColumn("point", step - F.floor(step))
    bucket = F.floor(F.col("point") * math.ceil(slots / ROWS_PER_BUCKET))
    ranked = running_total(points, [], bucket, ["point", "slot"], F.lit(1), "rank")
    source = F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= F.col("rank"))) if ends else F.lit(0)
    drawn = ranked.select("slot", source.alias("source_no"))
    return running_total(drawn, ["source_no"], F.shiftright("slot", 14), ["slot"], F.lit(1), "draw")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block: int = 64) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``docs`` (``doc_id``, ``source``, ``text``) to target weights.

    Sources, in code-point order with NULL last, take ``weights`` in turn. The mix holds ``share`` times the
    corpus's words; no source gives more than ``most`` times its own. Each source's documents are
    shuffled by a hash and laid end to end, as often as needed, and cut into blocks of ``block`` words.
    The schedule draws the blocks in order.

    Returns two tables. The first has a row per document: ``doc_id``, ``size``, ``source_size``,
    ``target`` (its source's) and ``taken`` (words the mix takes, repeats counted). The second is the mix:
    ``slot``, ``source``, ``doc_id``, ``start`` and ``length`` in words, one row per piece of a document.
    Documents without words are never drawn. Repeated rows count each. Reruns agree."""
    spark = docs.sparkSession
    rows = runtime.materialize(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        shuffle_key("doc_id", "text").alias("__key"),
    ), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    sources.sort(key=lambda s: (s["source"] is None, s["source"] or ""))
    sizes = [s["n"] for s in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                             share * sum(sizes), most) if sources else []
    facts = spark.createDataFrame(
        [(i, s["source"], s["n"], float(t)) for i, (s, t) in enumerate(zip(sources, targets))],
        "source_no int, __source string, source_size bigint, target double")
    # One row per source: the driver has just held them, so every executor can.
    known = rows.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    laid = running_total(known, ["source_no"], bucket_of(F.col("__key"), sum(s["rows"] for s in sources)),
                         ["__key", "doc_id", "size"], F.col("size"), "begin")
    laid = runtime.materialize(laid.withColumn("row", F.monotonically_increasing_id()), "laid")

    # A source's words, repeated pass after pass up to its target, are cut into blocks.
    passes = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)))
    spans = (
        laid.where("size > 0").withColumn("pass", passes)
        .withColumn("from", F.col("begin") + F.col("pass") * F.col("source_size"))
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.round("target").cast("bigint")))
        .where("to > from")
        .withColumn("draw", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
        .withColumn("at", F.greatest("from", F.col("draw") * block))
        .withColumn("length", F.least("to", (F.col("draw") + 1) * block) - F.col("at"))
    )
    mix = spans.join(schedule(spark, targets, block), ["source_no", "draw"]).select(
        "slot", "source", "doc_id", "row", (F.col("at") - F.col("from")).alias("start"), "length")
    taken = mix.groupBy("row").agg(F.sum("length").alias("taken"))
    per_doc = laid.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    return per_doc, mix.drop("row")


def mix_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))[0]

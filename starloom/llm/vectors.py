"""Find near-duplicate embeddings: sort them by random projections, several times, and compare neighbours."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import runtime
from starloom.llm.components import connected_components
from starloom.operators.keys import surrogate_key

#: Orders in which the vectors are sorted, each by hashes of its own.
PASSES = 12
#: Vectors in a block. Each block is compared with itself and the next one.
WINDOW = 1024
#: One-bit hashes that make up a sort key.
BITS = 24


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _directions(length: int, passes: int) -> np.ndarray:
    return np.random.default_rng(length).standard_normal((length, passes * BITS))


def _hash(passes: int):
    """A row for each vector and pass, with the sort key: on which sides of random planes through the label's
    centre the vector lies, one bit for each plane."""
    def keys(batches):
        for rows in batches:
            for length, same in rows.groupby("length"):
                sides = (unit(same["embedding"]) - np.stack(same["centre"].to_list())) @ _directions(length, passes) > 0
                key = sides.reshape(len(same), passes, BITS) @ (1 << np.arange(BITS)[::-1])
                every = same.loc[same.index.repeat(passes), ["id", "label", "length", "n"]]
                yield every.assign(turn=np.tile(np.arange(passes), len(same)), key=key.ravel())

    return keys


def _joined(count: int, pairs: list[np.ndarray]) -> np.ndarray:
    """For each of ``count`` rows the first one that it reaches through ``pairs`` of rows."""
    a, b = np.concatenate([np.zeros((2, 0), dtype=np.int64), *pairs], axis=1)
    first = np.arange(count)
    while True:
        nearer = first.copy()
        np.minimum.at(nearer, a, first[b])
        np.minimum.at(nearer, b, first[a])
        nearer = nearer[nearer]
        if (nearer == first).all():
            return first
        first = nearer


def _compare(least: float):
    """Compare the vectors of block ``i`` with those of block ``j``, and with each other if ``j`` is the next block.
    Returns a row for each vector with links not seen in an earlier pass: their number, copies included, and the
    first vector that they lead to."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, ids, copies = unit(rows["embedding"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
        blocks, keys = np.stack(rows["blocks"].to_list()), np.stack(rows["keys"].to_list())
        turn, i, j = (rows[name].iloc[0] for name in ("turn", "i", "j"))
        x, y = np.flatnonzero(blocks[:, turn] == i), np.flatnonzero(blocks[:, turn] == j)
        counts, pairs = np.zeros(len(ids), dtype=np.int64), []
        for other in (x, y) if j == i + 1 else (y,):
            linked = vectors[x] @ vectors[other].T >= least
            a, b = np.nonzero(np.triu(linked, 1) if other is x else linked)
            a, b = x[a], other[b]
            for earlier in range(turn):
                new = (np.abs(blocks[a, earlier] - blocks[b, earlier]) > 1) & (keys[a, earlier] != keys[b, earlier])
                a, b = a[new], b[new]
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            pairs.append(np.stack([a, b]))
        found = np.flatnonzero(counts)
        return pd.DataFrame({"a": ids[found], "b": ids[_joined(len(ids), pairs)[found]], "links": counts[found]})

    return compare


def _neighbours(classes: DataFrame, passes: int, window: int) -> DataFrame:
    """Deal the vectors out to the pairs of blocks (``turn``, ``i``, ``j``) in which they are compared."""
    group = ["label", "length"]
    units = Normalizer(inputCol="vector", outputCol="unit").transform(
        classes.select(*group, array_to_vector("embedding").alias("vector")))
    centres = units.groupBy(*group).agg(vector_to_array(Summarizer.mean(F.col("unit"))).alias("centre"),
                                        F.count(F.lit(1)).alias("n"))
    kind = classes.schema["label"].dataType.simpleString()
    hashed = (classes.join(centres.where("n > 1"), group).select("id", "embedding", *group, "centre", "n")
              .mapInPandas(_hash(passes), f"id bigint, label {kind}, length int, n bigint, turn int, key bigint")
              .where((F.col("turn") == 0) | (F.col("n") > window)))  # one pass compares all of a small label
    order = ["turn", *group, "key"]
    ranked = surrogate_key(hashed.drop("n"), "rank", [F.col(c) for c in [*order, "id"]]).withColumn(
        "block", F.floor(F.col("rank") / window))
    # Where more vectors share a key than neighbouring blocks hold, all blocks with that key are compared.
    crowded = ranked.groupBy(*order).agg(F.min("block").alias("first"), F.max("block").alias("last")).where("last > first + 1")
    places = (ranked.join(crowded, order, "left").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("turn", "block", "key", "first", "last"))).alias("places")))
    here = F.col("here.block")
    others = F.sequence(F.least("here.first", here - 1), F.greatest("here.last", here + 1))
    return (classes.join(places, "id")
            .select("*", F.col("places.block").alias("blocks"), F.col("places.key").alias("keys"), F.explode("places").alias("here"))
            .withColumn("other", F.explode(others)).where(F.col("other") != here)
            .select("id", "embedding", "copies", *group, "blocks", "keys", "here.turn",
                    F.least(here, "other").alias("i"), F.greatest(here, "other").alias("j")))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, passes: int = PASSES, window: int = WINDOW) -> DataFrame:
    """Group ``vectors`` (``vec_id``, ``embedding``, ``label``) of equal label and a cosine of at least ``least``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable)
    and ``kept`` (true for the vector of that id). Vectors that are NULL, zero or have NULL or non-finite
    components, and those without a label, have no links. Of rows that repeat an id one is compared, and all
    get its result.

    Equal vectors are compared as one. Each of ``passes`` sorts a label's vectors by the bits of random projections
    and compares every vector with its neighbours: those in its own block of ``window`` vectors and the blocks
    beside it, and all that share its whole key. Cosines are computed in full, so no link is false. In labels of up
    to ``window`` vectors none is missed. In larger ones a link is missed if its vectors lie apart in every pass;
    more passes or wider blocks find more. A link counts in the first pass that finds it. The work grows with the
    number of vectors times passes and window, except where many vectors share a key."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    same = ["label", "length", "embedding"]
    usable = runtime.materialize(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound
                      & F.exists("embedding", lambda x: x != 0))
        .select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").cast("array<float>"), "label",
                F.size("embedding").alias("length"))
        .dropDuplicates(["vec_id"]), "vectors")
    classes = runtime.materialize(
        usable.groupBy(*same).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "classes")
    found = runtime.materialize(
        _neighbours(classes, passes, window).groupBy("turn", "label", "length", "i", "j")
        .applyInPandas(_compare(least), "a bigint, b bigint, links bigint"), "found")
    groups = connected_components(found, "a", "b")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    told = (classes.join(groups, F.col("id") == F.col("node"), "left").join(counts, "id", "left")
            .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
    return (
        vectors.select("vec_id").join(usable.join(told, same).select("vec_id", "n_links", "component_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"),
                F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept")))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal embeddings of one label."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))

"""Split a corpus into shards of near-equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import runtime
from starloom.llm.positions import bucket_of, running_total, shuffle_key

#: Leading bits of a text's hash that name its slice. The driver sees one sum per slice: 65,536 at most.
SLICE_BITS = 16


def shards_needed(ends: list[int], capacity: int) -> int:
    """Shards that a greedy fill takes, for groups whose running totals are ``ends``."""
    shards, filled = 0, 0
    while filled < ends[-1]:
        filled = ends[bisect_right(ends, filled + capacity) - 1]
        shards += 1
    return shards


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``sizes``, kept in order and whole, fit into ``shards`` shards."""
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """For each shard but the last, the index of the first group after it.

    No shard exceeds the smallest feasible capacity. Within that bound each cut lies as near as it can
    to an equal share of what is left, so that no shard stays empty for want of need."""
    if not sizes:
        return [0] * (shards - 1)
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    earliest = [len(sizes)]  # where a shard may begin at the earliest, for the rest to fit behind it
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, start = [], 0
    for shard in range(shards - 1):
        goal = ends[start] + (ends[-1] - ends[start]) / (shards - shard)
        cut = bisect_left(ends, goal)
        if cut > start + 1 and goal - ends[cut - 1] < ends[cut] - goal:
            cut -= 1
        latest = bisect_right(ends, ends[start] + capacity) - 1
        start = min(max(cut, earliest[shards - 2 - shard]), latest)
        cuts.append(start)
    return cuts


def shard_by_size(docs: DataFrame, shards: int, overhead: int = 8) -> DataFrame:
    """Assign every row of ``docs`` (``doc_id``, ``text``) to one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus ``overhead``), ``text_crc32``, ``shard`` and ``slot``
    (the row's place in its shard, from 0 without gaps). Equal texts share a shard.

    Texts are ordered by their hash, whose leading bits cut the corpus into at most 65,536 slices. These
    are the groups that stay whole. The smallest shard capacity that holds them in order is found by
    binary search over their sums, and the slices are cut there. A group of equal texts larger than an
    equal share makes its shard that much larger. NULL texts have no bytes, count as equal to empty ones
    and have checksum 0. Repeated rows and ids each get a slot. An empty table gives no rows."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = runtime.materialize(docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(overhead)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - SLICE_BITS).cast("int").alias("slice"),
    ), "sizes")
    sums = sorted(rows.groupBy("slice").agg(F.sum("size"), F.count(F.lit(1))).collect())
    cuts = contiguous_cuts([s[1] for s in sums], shards)
    starts = [sums[c][0] if c < len(sums) else 1 << SLICE_BITS for c in cuts]
    shard = F.size(F.filter(F.array(*[F.lit(s) for s in starts]), lambda s: s <= F.col("slice"))) if starts else F.lit(0)
    placed = rows.withColumn("shard", shard).withColumn("__key", shuffle_key("doc_id", "text_crc32"))
    return running_total(
        placed, ["shard"], bucket_of(F.col("__key"), sum(s[2] for s in sums)),
        ["__key", "doc_id", "text_crc32"], F.lit(1), "slot",
    ).select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_documents_job(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """All documents in ``shards`` shards by size; ``law`` names the rule that the shards keep."""
    placed = shard_by_size(spark.read.parquet(f"{root}/documents.parquet"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

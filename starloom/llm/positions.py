"""Running totals over groups of any size, computed in parallel."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time, on average.
ROWS_PER_BUCKET = 20_000


def shuffle_key(*columns: str) -> Column:
    """A non-negative pseudo-random 63-bit number that depends on the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def bucket_of(key: Column, rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """The leading bits of a ``shuffle_key``: as many buckets as ``rows`` rows need."""
    bits = max(0, math.ceil(math.log2(max(rows, 1) / rows_per_bucket)))
    return F.shiftright(key, 63 - bits)


def running_total(df: DataFrame, groups: Sequence[str], bucket: Column, order: Sequence[str],
                  value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group (0 for the first).

    ``bucket`` must not decrease along ``order``. Only the rows of one bucket are ordered in one task;
    the buckets' sums, few against the rows, give each bucket its start. So a group may hold any share
    of the table. Groups may be NULL. ``df`` is read twice and must be deterministic."""
    cut = df.withColumn("__bucket", bucket).withColumn("__value", value)
    before = (Window.partitionBy(*[f"__g{i}" for i in range(len(groups))]).orderBy("__b")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        cut.groupBy(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)], F.col("__bucket").alias("__b"))
        .agg(F.sum("__value").alias("__sum"))
        .withColumn("__start", F.coalesce(F.sum("__sum").over(before), F.lit(0)))
        .drop("__sum")
    )
    within = (Window.partitionBy(*groups, "__bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    inner = cut.withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0)))
    same = F.col("__bucket") == F.col("__b")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"__g{i}"))
    total = (F.col("__start") + F.col("__within")).cast("bigint")
    return inner.join(starts, same).select(*df.columns, total.alias(name))

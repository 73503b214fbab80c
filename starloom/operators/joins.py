"""Lookups: equi-joins that leave the choice of join to Spark, with salting on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    condition=None,
    salt: int = 1,
) -> DataFrame:
    """Join ``right`` onto ``left`` on ``left_on = right_on`` (plus an optional extra condition built
    by ``condition(left, right)``). Column names of the two sides must not overlap.

    Spark picks the join by the sides' sizes in bytes and splits skewed partitions as it runs. ``salt`` above
    1 also spreads every key of ``left`` over that many tasks, at the price of as many copies of
    ``right``: for keys so hot that splitting does not suffice. ``null_safe`` makes NULL keys match each
    other. Returns all columns of both sides."""
    columns = [*left.columns, *right.columns]
    if salt > 1:
        left = left.withColumn("__salt_l", F.pmod(F.xxhash64(*left.columns), F.lit(salt)))
        right = right.withColumn("__salt_r", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        left_on, right_on = [*left_on, "__salt_l"], [*right_on, "__salt_r"]
    on = F.lit(True) if condition is None else condition(left, right)
    for a, b in zip(left_on, right_on):
        on = on & (left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b])
    return left.join(right, on, how).select(*columns)

"""Dense surrogate keys 1..N over a total order, computed without a single-partition window.

The rows are range-partitioned and sorted by the order, and each row gets
``monotonically_increasing_id()`` (partition index in the upper bits, position in the lower 33). The
result is written to the shared work folder, because range boundaries are sampled and must not
change between the two passes. Rows per partition are counted (one small row per partition), turned into running offsets
and broadcast; a row's key is its partition's offset plus its position plus one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom import runtime

_POSITION_BITS = 33


def surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column]) -> DataFrame:
    """Prepend a ``bigint`` column ``name`` numbering rows 1..N in ``order_by`` order, with no gaps.
    Identical rows under the order take consecutive keys."""
    cols = df.columns
    numbered = runtime.materialize(
        df.orderBy(*order_by).withColumn("__rid", F.monotonically_increasing_id()), "keys"
    )
    part = F.shiftright(F.col("__rid"), _POSITION_BITS)
    pos = F.col("__rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    offsets = (
        numbered.groupBy(part.alias("__part"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum("__n").over(
                    Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("__part", "__offset")
    )
    return (
        numbered.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .select((F.col("__offset") + pos + F.lit(1)).cast("bigint").alias(name), *cols)
    )

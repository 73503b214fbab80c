"""Column profiles, distinct values and repeated rows, computed in one aggregation per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.text import is_blank, is_padded


def distinct_values(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Each distinct value (NULL included) of each of ``columns``, with its number of rows. All
    columns are counted in one pass: rows are unpivoted to (column, value) and aggregated once."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))
    return (
        df.select(pairs.alias("p"))
        .groupBy("p.column_name", "p.value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
    )


def _count_if(cond):
    return F.count(F.when(cond, 1)).cast("bigint")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, empty, blank and padded strings (NULL for non-strings) and distinct
    non-NULL values. One pass computes every count; distinct counts share the same aggregate."""
    aggs, names = [], []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_str = isinstance(f.dataType, StringType)
        aggs += [
            _count_if(c.isNull()).alias(f"{f.name}__nulls"),
            (_count_if(c == F.lit("")) if is_str else F.lit(None).cast("bigint")).alias(f"{f.name}__empty"),
            (_count_if(is_blank(c)) if is_str else F.lit(None).cast("bigint")).alias(f"{f.name}__blank"),
            (_count_if(is_padded(c)) if is_str else F.lit(None).cast("bigint")).alias(f"{f.name}__padded"),
            F.count_distinct(c).cast("bigint").alias(f"{f.name}__distinct"),
        ]
        names.append(f.name)
    wide = df.agg(F.count(F.lit(1)).cast("bigint").alias("__rows"), *aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col(f"{n}__nulls").alias("nulls"),
                    F.col(f"{n}__empty").alias("empty"),
                    F.col(f"{n}__blank").alias("blank"),
                    F.col(f"{n}__padded").alias("padded"),
                    F.col(f"{n}__distinct").alias("distinct_values"),
                )
                for n in names
            ]
        )
    )
    return wide.select(F.col("__rows"), stacked.alias("p")).select(
        F.lit(table).alias("table_name"),
        F.col("p.column_name"),
        F.col("__rows").alias("rows"),
        "p.nulls", "p.empty", "p.blank", "p.padded", "p.distinct_values",
    )


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows and groups of two or more identical rows (NULL equal to NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.when(F.col("__n") > 1, 1).otherwise(0)).cast("bigint").alias("repeated_groups"),
    ).select(F.lit(table).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
             "distinct_rows", F.coalesce("repeated_groups", F.lit(0)).alias("repeated_groups"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

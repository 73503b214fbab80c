"""Type conformance and key checks, run as Spark jobs before a table is published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import ISO_DATE
from starloom.schemas import TableSpec


class CheckFailed(Exception):
    """A table failed a type or key check and must not be published."""


def _conversions(spec: TableSpec) -> tuple[list[Column], list[Column]]:
    """Each column of text converted to its declared type, and its name where a value does not fit, else NULL."""
    converted, misfits = [], []
    for col in spec.columns:
        src = F.col(col.name)
        target = src.try_cast(col.dtype) if col.dtype.simpleString() != "string" else src
        bad = src.isNotNull() & target.isNull()
        if col.dtype.simpleString() == "date":
            bad = bad | ~src.rlike(ISO_DATE)
        if col.max_length:
            bad = bad | (F.length(src) > F.lit(col.max_length))
        converted.append(target.alias(col.name))
        misfits.append(F.when(bad, F.lit(col.name)))
    return converted, misfits


def count_misfits(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: for each column, how many values do not fit its declared type or length.

    Each count is compiled by itself. A single condition over all columns would be too long for Java to compile, and
    then runs many times slower."""
    return df.agg(*[F.count(misfit) for misfit in _conversions(spec)[1]])


def conform(df: DataFrame, spec: TableSpec, table: str | None = None) -> DataFrame:
    """Convert text columns to the spec's declared types, by name, in declared order.

    A value that does not convert, or text longer than its declared length, raises ``CheckFailed``
    naming the column and a few offending values."""
    table = table or spec.name
    converted, misfits = _conversions(spec)
    if any(count_misfits(df, spec).first()):
        flagged = df.select(F.concat_ws(",", *misfits).alias("__bad"), F.to_json(F.struct(*[F.col(c.name) for c in spec.columns])).alias("__raw"))
        offenders = flagged.where(F.col("__bad") != F.lit("")).limit(5).collect()
        details = "; ".join(f"{r['__bad']}: {r['__raw']}" for r in offenders)
        raise CheckFailed(f"{table}: values that do not fit the declared types ({details})")
    return df.select(*converted)


def primary_key_violations(df: DataFrame, key: str, table: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their number of rows."""
    return (
        df.groupBy(F.col(key).alias("__k"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("__k").isNull() | (F.col("occurrences") > 1))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.col("__k").cast("string").alias("key_value"),
            F.col("occurrences").cast("bigint"),
        )
    )


def foreign_key_violations(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, fact_table: str, copies: str | None = None
) -> DataFrame:
    """Non-NULL fact keys absent from the dimension, with the fact rows holding each. ``copies`` names a column that
    says how many fact rows a row stands for.

    The fact is first reduced to distinct keys with counts, so the anti-join moves one row per key."""
    keys = fact.where(F.col(fact_key).isNotNull()).groupBy(F.col(fact_key).alias("__k")).agg(
        F.sum(F.col(copies) if copies else F.lit(1)).alias("rows")
    )
    dim_keys = dim.select(F.col(dim_key).alias("__d")).where(F.col("__d").isNotNull()).distinct()
    return keys.join(dim_keys, keys["__k"] == dim_keys["__d"], "left_anti").select(
        F.lit(fact_table).alias("fact_table"),
        F.lit(fact_key).alias("key_column"),
        F.col("__k").cast("bigint").alias("key_value"),
        F.col("rows").cast("bigint"),
    )


def require_primary_key(df: DataFrame, key: str, table: str) -> None:
    bad = primary_key_violations(df, key, table).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['key_value']} x{r['occurrences']}" for r in bad)
        raise CheckFailed(f"{table}.{key} is not a unique non-NULL key: {shown}")


def require_foreign_key(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, table: str) -> None:
    bad = foreign_key_violations(fact, dim, fact_key, dim_key, table).limit(5).collect()
    if bad:
        shown = ", ".join(str(r["key_value"]) for r in bad)
        raise CheckFailed(f"{table}.{fact_key} has values missing from the dimension: {shown}")


def require_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Fail when one non-NULL key has more than one row."""
    bad = (
        df.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    )
    if bad:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise CheckFailed(f"{table}: {', '.join(keys)} repeated with different values: {shown}")

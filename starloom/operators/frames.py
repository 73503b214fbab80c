"""Row- and frame-level rules shared by all cleaning jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.functions.text import empty_to_null, strip


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def nulls_from_empty(df: DataFrame) -> DataFrame:
    """Treat empty strings as NULL in every string column (what an empty CSV field means)."""
    strings = set(string_columns(df))
    return df.select(*[empty_to_null(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def load_pass(df: DataFrame) -> DataFrame:
    """The loader's final pass over a cleaned table: strip every string column, then turn empty
    strings into NULL."""
    strings = set(string_columns(df))
    return df.select(
        *[empty_to_null(strip(c)).alias(c) if c in strings else F.col(c) for c in df.columns]
    )


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, rename and reorder: ``{new_name: old_name}`` in output order."""
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a row when any of its columns is NULL."""
    return df.dropna(how="any")


def drop_orphans(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows lacking any of ``keys``. Written as ``isNotNull`` filters so that Catalyst can turn
    the outer joins that produced the keys into inner joins."""
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def with_types(df: DataFrame, schema) -> DataFrame:
    """Cast to a target schema by column name, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def patch_values(df: DataFrame, key: str, column: str, patches: DataFrame, patch_key: str,
                 patch_value: str, flag: str | None = None) -> DataFrame:
    """Overwrite ``column`` on every row whose ``key`` equals (exactly) a key listed in ``patches``,
    even when the old value was valid. ``patches`` must hold each key at most once. ``flag`` names
    an optional boolean column telling whether the row was patched."""
    from starloom.operators.joins import lookup

    p = patches.select(F.col(patch_key).alias("__pk"), F.col(patch_value).alias("__pv"))
    joined = lookup(df, p, [key], ["__pk"], how="left")
    cols = [F.when(F.col("__pk").isNotNull(), F.col("__pv")).otherwise(F.col(c)).alias(c) if c == column
            else F.col(c) for c in df.columns]
    if flag:
        cols.append(F.col("__pk").isNotNull().alias(flag))
    return joined.select(*cols)

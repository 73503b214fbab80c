"""Reading the raw extract tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """Scan one raw table, projected to its declared columns and types (in declared order)."""
    df = spark.read.parquet(table_path(root, spec.name))
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])

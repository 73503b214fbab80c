"""Catalog access: one namespace per warehouse layer, with a typed table per published table.

Published tables live in versioned folders (``starloom.sources.publish``). A catalog table points at the folder of
its current version, so a reader using SQL (``SELECT ... FROM curated.fact_sales``) always sees a whole version,
and moving a table to its next version is a metadata change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.schemas import TableSpec
from starloom.sources.publish import current_versions


def _bare(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema]


def point_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Make ``layer.table`` a table of these columns that reads ``path``. An existing one with the same columns moves."""
    layer, _, table = name.rpartition(".")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    if spark.catalog.tableExists(name):
        if _bare(spark.table(name).schema) == _bare(schema):
            spark.sql(f"ALTER TABLE `{layer}`.`{table}` SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE `{layer}`.`{table}`")  # its files stay
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def define_layer(spark: SparkSession, layer: str, specs: tuple[TableSpec, ...], root: str) -> None:
    """Create the layer's namespace and an empty typed table for each of ``specs`` that has none yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    for spec in specs:
        if not spark.catalog.tableExists(f"{layer}.{spec.name}"):
            point_table(spark, f"{layer}.{spec.name}", spec.schema, f"{root.rstrip('/')}/{layer}/{spec.name}/none")


def register_published(spark: SparkSession, root: str) -> dict[str, str]:
    """Point a table ``layer.table`` at the current version of every table published under ``root``."""
    versions = current_versions(spark, root)
    for name, path in versions.items():
        point_table(spark, name if "." in name else f"default.{name}", spark.read.parquet(path).schema, path)
    return versions


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table (``layer.table``)."""
    return spark.table(name)


def describe_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """A row per column of the named tables (``layer.table``), as the catalog shows them: ``layer``, ``table_name``,
    ``column_name``, ``position`` (from 1), ``data_type``, ``rows`` of the table and ``filled``, the rows with a value."""
    def described(name: str) -> DataFrame:
        layer, _, table = name.rpartition(".")
        df = read_table(spark, name)
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(at).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.count(F.lit(1)).alias("rows"), F.count(f.name).alias("filled")) for at, f in enumerate(df.schema, 1)]
        return df.agg(F.array(*columns).alias("columns")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.inline("columns"))

    return reduce(DataFrame.unionByName, map(described, names))

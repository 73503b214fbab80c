"""Table-level jobs over an extract folder: each takes ``(spark, root)`` (plus optional settings)
and returns the resulting DataFrame."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom import runtime
from starloom.operators.checks import require_foreign_key, require_primary_key
from starloom.plans import cleaning, star
from starloom.plans.star import LITERAL, REPAIRED, Extracts, build_products, build_star
from starloom.schemas import FACT_FOREIGN_KEYS


def _checked(df: DataFrame, key: str, table: str) -> DataFrame:
    """Fail if ``key`` is NULL or repeated in a curated table, whose rows its numbering has already written."""
    require_primary_key(df, key, table)
    return df


def clean_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_customers(Extracts.read(spark, root).customers)


def clean_products_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_products(Extracts.read(spark, root).products)


def clean_sales_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.read(spark, root)
    return cleaning.clean_sales(x.sales, x.fixes)


def clean_sales_repaired_job(spark: SparkSession, root: str) -> DataFrame:
    x = Extracts.read(spark, root)
    return cleaning.clean_sales_repaired(x.sales, x.fixes)


def clean_demographics_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return cleaning.clean_demographics(Extracts.read(spark, root).demographics, as_of)


def clean_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_locations(Extracts.read(spark, root).locations)


def clean_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_categories(Extracts.read(spark, root).categories)


def dim_customers_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    x = Extracts.read(spark, root)
    return _checked(star.build_customers(x, REPAIRED, as_of), "customer_key", "dim_customers")


def dim_customers_literal_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    x = Extracts.read(spark, root)
    return star.build_customers(x, LITERAL, as_of)


def dim_products_job(spark: SparkSession, root: str) -> DataFrame:
    return _checked(build_products(Extracts.read(spark, root)), "product_key", "dim_products")


def preview_products_job(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows of the product dimension in key order: a quick look after a load."""
    return dim_products_job(spark, root).orderBy("product_key").limit(rows)


def fact_sales_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    built = build_star(Extracts.read(spark, root), REPAIRED, as_of)
    fact = built.fact_sales()
    runtime.together(partial(require_primary_key, fact, "sales_key", "fact_sales"), *[
        partial(require_foreign_key, fact, getattr(built, dimension), fact_key, key, "fact_sales")
        for fact_key, dimension, key in FACT_FOREIGN_KEYS])
    return fact


def fact_sales_literal_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return build_star(Extracts.read(spark, root), LITERAL, as_of).fact_sales()


def export_clean_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export every cleaned table as headed CSV under a fresh folder of the work area."""
    from starloom.plans.warehouse import export_clean_csv

    return export_clean_csv(spark, Extracts.read(spark, root), runtime.new_run_dir(spark, "export"))


def build_warehouse_job(spark: SparkSession, root: str, profile: str = REPAIRED,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Full refresh into a fresh warehouse folder of the work area; returns published row counts."""
    from starloom.plans.warehouse import build_warehouse

    return build_warehouse(spark, root, runtime.new_run_dir(spark, "warehouse"), profile, as_of)


def register_layers_job(spark: SparkSession, root: str, warehouse: str | None = None,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """All three layers as typed catalog tables, with every column's type and fill. Without ``warehouse`` the tables
    live beside the session's own tables, so that they outlast this run's work folders."""
    from starloom.plans.warehouse import register_layers

    home = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return register_layers(spark, root, warehouse or f"{home}/starloom", as_of)


def write_fact_by_month_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Write the repaired fact partitioned by order month; returns rows per stored partition."""
    from starloom.plans.warehouse import write_fact_by_month

    return write_fact_by_month(fact_sales_job(spark, root, as_of), runtime.new_run_dir(spark, "fact_by_month"))


def jdbc_round_trip_job(spark: SparkSession, root: str, url: str | None = None,
                        as_of: dt.date | str | None = None) -> DataFrame:
    """Write the repaired star schema to a database over JDBC and read the fact back in parallel.
    Without ``url``, an in-memory Derby database inside this process is used (no server)."""
    import uuid

    from starloom.sources.jdbc import overwrite_jdbc, read_jdbc

    url = url or f"jdbc:derby:memory:starloom_{uuid.uuid4().hex[:8]};create=true"
    s = build_star(Extracts.read(spark, root), REPAIRED, as_of)
    fact = star.materialize(s.fact_sales())
    for name, df in (("dim_customers", s.dim_customers), ("dim_products", s.dim_products), ("fact_sales", fact)):
        overwrite_jdbc(df, url, name)
    back = read_jdbc(spark, url, "fact_sales", partition_column="sales_key")
    from starloom.schemas import FACT_SALES

    return back.select(*[back[c.name].cast(c.dtype).alias(c.name) for c in FACT_SALES.columns])

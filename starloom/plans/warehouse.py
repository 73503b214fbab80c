"""The warehouse: ingestion, transformation and curated layers, loaded as full refreshes.

``build_warehouse`` runs the whole refresh from raw extracts to a validated, published star schema.
Every layer is written as new table versions and made current through ``starloom.sources.publish``,
so a failed check or a stopped run leaves the previously published tables whole, and running again
needs no cleanup. Keys are assigned from total orders, so a rerun on the same input gives identical
tables, keys included.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import CheckFailed, require_foreign_key, require_primary_key
from starloom.operators.frames import nulls_from_empty
from starloom.plans import cleaning
from starloom.plans.star import (
    LITERAL,
    REPAIRED,
    Extracts,
    dim_customers,
    dim_customers_literal,
    dim_products,
    fact_lines,
    literal_matches,
    materialize,
    number_facts,
    repeated,
)
from starloom.runtime import together
from starloom.schemas import CLEAN_TABLES, CURATED_TABLES, FACT_FOREIGN_KEYS, RAW_TABLES, TableSpec
from starloom.sources.catalog import define_layer, describe_tables, register_published
from starloom.sources.csv import read_csv_lenient, read_csv_strict, write_csv
from starloom.sources.publish import commit_versions, current_versions, publish, read_published, write_version

log = logging.getLogger(__name__)

# The extract files the warehouse load receives, one per ingestion table.
EXTRACT_FILES = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "CUST_AZ12.csv",
    "erp_loc_a101": "LOC_A101.csv",
    "erp_px_cat_g1v2": "PX_CAT_G1V2.csv",
}

INGESTION = "ingestion"
TRANSFORMATION = "transformation"
CURATED = "curated"


def _summary(spark: SparkSession, counts: Mapping[str, int], column: str) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"table_name string, {column} bigint")


def _present_rows(spark: SparkSession, warehouse: str, name: str) -> int:
    """Rows of the table's current version, 0 before its first one."""
    path = current_versions(spark, warehouse).get(name)
    return spark.read.parquet(path).count() if path else 0


# ------------------------------------------------------------------ CSV loads

def ingest_extracts(spark: SparkSession, csv_root: str, warehouse: str,
                    specs: tuple[TableSpec, ...] = RAW_TABLES, multi_line: bool = True) -> DataFrame:
    """Strict full refresh of the ingestion layer from the extract files in ``csv_root``.

    Each table is read by position, converted to its declared types and published on its own; a
    table whose file has a bad record keeps its previous rows while the other tables load. The layer's
    tables can be queried by name afterwards. Returns the rows that each table now holds, and logs why tables
    did not load; if none did, the load fails. ``multi_line`` as in ``read_csv_strict``."""
    define_layer(spark, INGESTION, specs, warehouse)
    loaded, failures = {}, []
    for spec in specs:
        path = f"{csv_root.rstrip('/')}/{EXTRACT_FILES[spec.name]}"
        try:
            df = read_csv_strict(spark, path, spec, multi_line)
            publish(spark, warehouse, {f"{INGESTION}.{spec.name}": df})
        except (CheckFailed, PySparkException) as err:
            failures.append(f"{spec.name}: {err}")
            log.error("%s keeps its previous rows: %s", spec.name, err)
        loaded[spec.name] = _present_rows(spark, warehouse, f"{INGESTION}.{spec.name}")
    if len(failures) == len(specs):
        raise CheckFailed("ingestion failed for " + "; ".join(failures))
    register_published(spark, warehouse)
    return _summary(spark, loaded, "rows_loaded")


def reload_extracts(spark: SparkSession, csv_root: str, warehouse: str,
                    specs: tuple[TableSpec, ...] = CLEAN_TABLES, multi_line: bool = True) -> DataFrame:
    """Lenient reload of the transformation layer from headed CSV folders named after each table.

    Fields bind by header name; malformed records and blank lines are skipped and counted; each
    table is replaced all-or-nothing. Returns rows loaded and skipped per table."""
    rows = []
    for spec in specs:
        read = read_csv_lenient(spark, f"{csv_root.rstrip('/')}/{spec.name}", spec, multi_line)
        publish(spark, warehouse, {f"{TRANSFORMATION}.{spec.name}": read.rows})
        loaded = read_published(spark, warehouse, f"{TRANSFORMATION}.{spec.name}").count()
        rows.append((spec.name, loaded, read.rejected_records() + read.blank_lines))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_skipped bigint")


@dataclass
class Delivery:
    """What a delivery did: a row per table (``table_name``, ``outcome``, ``row_count``) and why it stopped, if it did."""

    report: DataFrame
    stopped_by: str | None


def load_delivery(spark: SparkSession, csv_root: str, warehouse: str, specs: tuple[TableSpec, ...] = CLEAN_TABLES,
                  multi_line: bool = True) -> Delivery:
    """Reload the transformation layer table by table from a delivery that may be damaged.

    Files are read as in ``reload_extracts``. One without rows (no byte, or only a header) empties its table. The first
    value that does not fit its column ends the loading: that table and all after it keep their rows. Each table's
    ``outcome`` is 'loaded', 'emptied' or 'kept'; ``row_count`` is what it holds afterwards."""
    rows, stopped_by = [], None
    for spec in specs:
        name = f"{TRANSFORMATION}.{spec.name}"
        if stopped_by is None:
            try:
                publish(spark, warehouse, {name: read_csv_lenient(spark, f"{csv_root.rstrip('/')}/{spec.name}", spec, multi_line).rows})
            except CheckFailed as err:
                stopped_by = str(err)
                log.error("the delivery ends at %s, which keeps its rows: %s", spec.name, err)
        present = _present_rows(spark, warehouse, name)
        rows.append((spec.name, "kept" if stopped_by else "loaded" if present else "emptied", present))
    return Delivery(spark.createDataFrame(rows, "table_name string, outcome string, row_count bigint"), stopped_by)


def export_clean_csv(spark: SparkSession, extracts: Extracts, out_root: str,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Write each cleaned table as a headed CSV folder named after it; returns rows written."""
    counts = {name: write_csv(df, f"{out_root.rstrip('/')}/{name}") for name, df in
              cleaned_tables(extracts, as_of).items()}
    return _summary(spark, counts, "rows_written")


# ------------------------------------------------------------------ full refresh

def cleaned_tables(x: Extracts, as_of: dt.date | str | None = None, repair_dates: bool = False) -> dict[str, DataFrame]:
    """The six cleaned tables. Sales get the listed order-date corrections; with ``repair_dates`` the remaining broken
    order dates are imputed too."""
    clean_sales = partial(cleaning.clean_sales_repaired, write_first=False) if repair_dates else cleaning.clean_sales
    return {
        "crm_cust_info": cleaning.clean_customers(x.customers),
        "crm_prd_info": cleaning.clean_products(x.products),
        "crm_sales_details": clean_sales(x.sales, x.fixes),
        "erp_cust_az12": cleaning.clean_demographics(x.demographics, as_of),
        "erp_loc_a101": cleaning.clean_locations(x.locations),
        "erp_px_cat_g1v2": cleaning.clean_categories(x.categories),
    }


def check_star(tables: Mapping[str, DataFrame]) -> None:
    """Primary keys unique and non-NULL, and every fact key present in its dimension."""
    dims = {"dim_customers": "customer_key", "dim_products": "product_key"}
    t = {name.rpartition(".")[2]: df for name, df in tables.items()}
    together(
        *[partial(require_primary_key, t[name], key, name) for name, key in dims.items()],
        partial(require_primary_key, t["fact_sales"], "sales_key", "fact_sales"),
        *[partial(require_foreign_key, t["fact_sales"], t[dim_name], fact_col, dim_col, "fact_sales")
          for fact_col, dim_name, dim_col in FACT_FOREIGN_KEYS])


def build_warehouse(spark: SparkSession, source_root: str, warehouse: str, profile: str = REPAIRED,
                    as_of: dt.date | str | None = None, register: bool = False) -> DataFrame:
    """Full refresh from the raw extracts in ``source_root`` to a published star schema under
    ``warehouse``. The curated tables are built from the written transformation layer, checked
    (keys unique and non-NULL, fact keys present in their dimensions) and published together only if
    every check passes. With ``register`` the catalog's tables of all three layers then read these versions.
    Returns the published tables' row counts."""
    if profile not in (REPAIRED, LITERAL):
        raise ValueError(f"unknown profile {profile!r}")
    x = Extracts.read(spark, source_root)
    raw = dict(zip([s.name for s in RAW_TABLES],
                   [x.customers, x.products, x.sales, x.demographics, x.locations, x.categories]))
    raw["order_date_fixes"] = x.fixes
    publish(spark, warehouse, {f"{INGESTION}.{k}": nulls_from_empty(v) for k, v in raw.items()})

    ing = {k: read_published(spark, warehouse, f"{INGESTION}.{k}") for k in raw}
    xi = Extracts(ing["crm_cust_info"], ing["crm_prd_info"], ing["crm_sales_details"], ing["erp_cust_az12"],
                  ing["erp_loc_a101"], ing["erp_px_cat_g1v2"], ing["order_date_fixes"])
    cleaned = cleaned_tables(xi, as_of, repair_dates=profile == REPAIRED)
    publish(spark, warehouse, {f"{TRANSFORMATION}.{k}": v for k, v in cleaned.items()})

    tr = {k: read_published(spark, warehouse, f"{TRANSFORMATION}.{k}") for k in cleaned}
    customers = dim_customers if profile == REPAIRED else dim_customers_literal
    run = uuid.uuid4().hex[:12]
    names = [f"{CURATED}.dim_customers", f"{CURATED}.dim_products"]
    written = dict(zip(names, together(
        lambda: write_version(customers(tr["crm_cust_info"], xi.demographics, xi.locations, as_of), warehouse, names[0], run),
        lambda: write_version(dim_products(tr["crm_prd_info"], tr["erp_px_cat_g1v2"]), warehouse, names[1], run))))
    dim_c, dim_p = (spark.read.parquet(written[name]) for name in names)
    if profile == REPAIRED:
        lines = fact_lines(tr["crm_sales_details"], dim_c, dim_p)
    else:
        lines = repeated(materialize(literal_matches(tr["crm_sales_details"], dim_c, dim_p)))
    written[f"{CURATED}.fact_sales"] = write_version(number_facts(lines), warehouse, f"{CURATED}.fact_sales", run)
    commit_versions(spark, warehouse, written, checks=check_star)
    if register:
        register_published(spark, warehouse)
    counts = {name.rpartition(".")[2]: spark.read.parquet(path).count() for name, path in written.items()}
    return _summary(spark, counts, "row_count")


def register_layers(spark: SparkSession, source_root: str, warehouse: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Refresh the warehouse and make its 15 tables readable by SQL, each layer as a namespace of typed tables.

    Existing tables move to the new versions once all keys are checked. Returns a row per column, as in
    ``describe_tables``."""
    build_warehouse(spark, source_root, warehouse, REPAIRED, as_of, register=True)
    layers = {INGESTION: RAW_TABLES, TRANSFORMATION: CLEAN_TABLES, CURATED: CURATED_TABLES}
    return describe_tables(spark, [f"{layer}.{spec.name}" for layer, specs in layers.items() for spec in specs])


def write_fact_by_month(fact: DataFrame, path: str, files_per_month: int = 8) -> DataFrame:
    """Write the fact partitioned by order year and month (undated rows in a partition of their
    own), replacing only the partitions being written. Returns rows stored per partition.

    Rows are spread over ``files_per_month`` writer tasks per month (by a hash of the sales key),
    so a month holding a large share of the sales is written by several tasks, not one."""
    spread = F.pmod(F.xxhash64("sales_key"), F.lit(files_per_month))
    (fact.repartition(F.year("order_date"), F.month("order_date"), spread)
     .withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))
     .write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_year", "order_month").parquet(path))
    stored = fact.sparkSession.read.parquet(path)
    return stored.groupBy(F.col("order_year").cast("int").alias("order_year"),
                          F.col("order_month").cast("int").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))

"""Keep the sales fact up to date load by load, without building it anew.

Every received sales line gets its ``sales_key`` once and keeps it. A load adds a part with its own fact rows and with
those earlier ones that it changed: a late line can give its order a date, and with it another product version. The
record of applied loads names all parts. Its new version is committed in one step, so readers see a load whole or not
at all, and a load that was stopped or comes again leaves no trace. A faulty load can be withdrawn later: its lines no
longer count, and a further part holds the rows of other loads that its lines had changed.

Only lines without a valid order date of their own can change. They are few and are stored a second time by themselves, so
a load finds those of its orders without reading all lines received. Of the others it reads no more than order and date.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom import runtime
from starloom.functions.dates import int_to_date
from starloom.operators.checks import require_foreign_key, require_primary_key
from starloom.operators.history import impute_order_date
from starloom.plans import cleaning, star
from starloom.schemas import CRM_SALES_DETAILS, FACT_FOREIGN_KEYS, FACT_SALES
from starloom.sources.publish import commit_versions, current_versions, write_version
from starloom.sources.raw import table_path

#: The record of applied loads: what each did, and where its lines and fact rows lie. One row per load.
APPLIED = "curated.fact_sales_loads"
_APPLIED_COLUMNS = ("part int, load_seq bigint, lines bigint, rows_added bigint, rows_changed bigint, fact_rows bigint, "
                    "revenue decimal(20,2), lines_path string, undated_path string, fact_path string, withdrawn boolean")
#: A key is the number of its part above this many bits, then the line's number within the part. Parts keep their numbers.
_LINE_BITS = 51
#: Changed keys, or orders with undated lines, that are sent to every task; more are joined by shuffling.
SENT_KEYS = 1_000_000


def applied_loads(spark: SparkSession, warehouse: str) -> list[Row]:
    """The record of parts in their order. The first is the full extract; it and withdrawals have no ``load_seq``."""
    path = current_versions(spark, warehouse).get(APPLIED)
    return sorted(spark.read.parquet(path).collect()) if path else []


def read_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The sales fact after all applied loads but for withdrawn ones: of a row that loads have changed, the latest form."""
    loads = applied_loads(spark, warehouse)
    if not loads:
        raise KeyError(f"no sales have been loaded under {warehouse}")
    rows = spark.read.parquet(*[load["fact_path"] for load in loads])
    withdrawn = [load["part"] for load in loads if load["withdrawn"]]
    if withdrawn:
        rows = rows.where(~F.shiftright("sales_key", _LINE_BITS).isin(withdrawn))
    changed = sum(load["rows_changed"] for load in loads)
    if changed:
        newest = rows.where("changed").groupBy("sales_key").agg(F.max("part").alias("newest"))
        rows = rows.join(F.broadcast(newest) if changed <= SENT_KEYS else newest, "sales_key", "left").where("newest is null or part = newest")
    return rows.select(*FACT_SALES.names)


def _redated(lines: DataFrame, before: DataFrame | None) -> DataFrame:
    """``lines`` with their orders' repaired dates, but for those that have the same date among the lines ``before``.
    Everything else about a line stays, and every date has its product version, so no fact row vanishes."""
    dated = lambda df: impute_order_date(df, "sls_ord_num", "sls_order_dt", "sls_ship_dt")
    if before is None:
        return dated(lines)
    was = dated(before).select(F.col("sales_key").alias("__key"), F.col("sls_order_dt").alias("__was"))
    return (dated(lines).join(was, F.col("sales_key") == F.col("__key"), "left")
            .where(F.col("__key").isNull() | ~F.col("sls_order_dt").eqNullSafe(F.col("__was"))))


def _undated(lines: DataFrame) -> DataFrame:
    """The lines without a valid order date of their own."""
    return lines.where(int_to_date("sls_order_dt").isNull())


def _lines_of_same_orders(spark: SparkSession, loads: list[Row], lines: DataFrame) -> DataFrame:
    """The received lines that share an order with ``lines`` and matter for its dates: the undated ones, and where the
    order has any, old or new, the dated ones too. Of those only order, date and key are filled: they never change."""
    loads = [load for load in loads if load["lines_path"] and not load["withdrawn"]]
    undated = runtime.materialize(spark.read.parquet(*[load["undated_path"] for load in loads]).join(
        lines.select("sls_ord_num").distinct(), "sls_ord_num", "left_semi"), "undated_lines")
    orders = runtime.materialize(undated.select("sls_ord_num").union(_undated(lines).select("sls_ord_num")).distinct(), "undated_orders")
    received = spark.read.parquet(*[load["lines_path"] for load in loads]).select("sls_ord_num", "sls_order_dt", "sales_key")
    # Dates are looked at after the join: before it, that would take longer than the join itself.
    found = runtime.materialize(received.join(F.broadcast(orders) if orders.count() <= SENT_KEYS else orders, "sls_ord_num", "left_semi"), "earlier_lines")
    return undated.unionByName(found.where(int_to_date("sls_order_dt").isNotNull()), allowMissingColumns=True)


def _write_part(spark: SparkSession, warehouse: str, part: int, lines: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[str, Row]:
    """Write the fact rows of ``lines`` as a new part and check their keys. Returns its folder and the number of new
    rows, of changed rows, and the new rows' revenue."""
    rows = star.fact_lines(lines, customers, products, keep=["sales_key", "part"])
    path = write_version(rows.select(*FACT_SALES.names, (F.col("part") < part).alias("changed"), F.lit(part).alias("part")),
                         warehouse, "curated.fact_sales_parts")
    written, dimensions = spark.read.parquet(path), {"dim_customers": customers, "dim_products": products}
    new = F.when(~F.col("changed"), F.col("sales_amount"))
    totals = written.agg(F.count_if(~F.col("changed")), F.count_if("changed"), F.coalesce(F.sum(new), F.lit(0)))
    done = runtime.together(totals.first, partial(require_primary_key, written, "sales_key", "fact_sales"), *[
        partial(require_foreign_key, written, dimensions[dimension], fact_key, key, "fact_sales")
        for fact_key, dimension, key in FACT_FOREIGN_KEYS])
    return path, done[0]


def _commit(spark: SparkSession, warehouse: str, record: list[Row]) -> None:
    rows = spark.createDataFrame([tuple(part) for part in record], _APPLIED_COLUMNS)
    commit_versions(spark, warehouse, {APPLIED: write_version(rows.coalesce(1), warehouse, APPLIED)})


def apply_load(spark: SparkSession, warehouse: str, load_seq: int | None, raw: DataFrame, fixes: DataFrame,
               customers: DataFrame, products: DataFrame) -> bool:
    """Bring the fact up to date with the raw sales lines of one load. False if it was applied before.

    The first call takes the full extract, with None as ``load_seq``. ``customers`` and ``products`` are the published
    dimensions. Work grows with the load and its orders; of all earlier lines only order numbers and dates are read."""
    loads = applied_loads(spark, warehouse)
    if any(load["load_seq"] == load_seq and not load["withdrawn"] for load in loads):
        return False
    part = len(loads)
    number = F.lit(part << _LINE_BITS).bitwiseOR(F.monotonically_increasing_id())
    cleaned = cleaning.clean_sales(raw.select(*CRM_SALES_DETAILS.names), fixes).withColumns({"sales_key": number, "part": F.lit(part)})
    lines_path = write_version(cleaned, warehouse, "transformation.sales_lines")
    lines, earlier = spark.read.parquet(lines_path), None
    undated_path = write_version(_undated(lines), warehouse, "transformation.undated_sales_lines")
    if loads:
        earlier = _lines_of_same_orders(spark, loads, lines)
    touched = _redated(lines.unionByName(earlier) if loads else lines, earlier)
    fact_path, (added, changed, revenue) = _write_part(spark, warehouse, part, touched, customers, products)
    last = loads[-1] if loads else Row(fact_rows=0, revenue=0)
    _commit(spark, warehouse, [*loads, Row(part, load_seq, lines.count(), added, changed, last["fact_rows"] + added,
                                           last["revenue"] + revenue, lines_path, undated_path, fact_path, False)])
    return True


def withdraw_load(spark: SparkSession, warehouse: str, load_seq: int, customers: DataFrame, products: DataFrame) -> bool:
    """Take the lines of one load back out of the fact, as if it had never come. False if it has not, or no longer, been applied.

    Rows of other lines keep their keys. Where a withdrawn line gave its order a date, the other lines get the date and
    product version that they would have without it. A corrected load may come under the same number afterwards."""
    loads = applied_loads(spark, warehouse)
    gone = next((load for load in loads if load_seq is not None and load["load_seq"] == load_seq and not load["withdrawn"]), None)
    if gone is None:
        return False
    record = [Row(*load[:-1], load["withdrawn"] or load is gone) for load in loads]
    left = [load for load in loads if load is not gone]
    lines = spark.read.parquet(gone["lines_path"])
    others = _lines_of_same_orders(spark, left, lines)
    fact_path, (_, changed, _) = _write_part(
        spark, warehouse, len(loads), _redated(others, others.unionByName(lines)), customers, products)
    revenue = spark.read.parquet(gone["fact_path"]).where("not changed").agg(F.coalesce(F.sum("sales_amount"), F.lit(0))).first()[0]
    last = loads[-1]
    _commit(spark, warehouse, [*record, Row(len(loads), None, 0, 0, changed, last["fact_rows"] - gone["rows_added"],
                                            last["revenue"] - revenue, None, None, fact_path, False)])
    return True


def load_all(spark: SparkSession, root: str, warehouse: str, as_of: dt.date | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the full extract of ``root``, then every later load in its order, as far as ``warehouse`` has not seen them.
    Returns the customer and the product dimension."""
    x = star.Extracts.read(spark, root)
    customers, products = runtime.together(lambda: runtime.materialize(star.build_customers(x, as_of=as_of), "dim_customers"),
                                           lambda: star.build_products(x))
    apply_load(spark, warehouse, None, x.sales, x.fixes, customers, products)
    loads = spark.read.parquet(table_path(root, "crm_sales_loads"))
    for (load_seq,) in sorted(loads.select("load_seq").distinct().collect()):  # one row per load
        apply_load(spark, warehouse, load_seq, loads.where(F.col("load_seq") == load_seq), x.fixes, customers, products)
    return customers, products


def incremental_refresh_job(spark: SparkSession, root: str, warehouse: str | None = None,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Load the full extract, then every later load in its order. Returns what each load did to the fact.

    With the ``warehouse`` of an earlier run, only loads that it has not seen are applied."""
    warehouse = warehouse or runtime.new_run_dir(spark, "warehouse")
    load_all(spark, root, warehouse, as_of)
    return spark.read.parquet(current_versions(spark, warehouse)[APPLIED]).where("load_seq is not null and not withdrawn").select(
        "load_seq", "lines", "rows_added", "rows_changed", "fact_rows", "revenue")


def withdraw_load_job(spark: SparkSession, root: str, load_seq: int = 10, as_of: dt.date | str | None = None) -> DataFrame:
    """The sales fact after all loads, with load ``load_seq`` taken back out."""
    warehouse = runtime.new_run_dir(spark, "warehouse")
    customers, products = load_all(spark, root, warehouse, as_of)
    withdraw_load(spark, warehouse, load_seq, customers, products)
    return read_fact(spark, warehouse)

"""Curated star schema: customer and product dimensions and the sales fact, in two profiles.

``repaired`` (the default): ERP ids are matched on the customer number's last five characters, each
sale is matched to the one product version valid on its order date, and undated orders are imputed.
``literal`` keeps a full-key ERP match and joins product versions twice, so each sale repeats once per
version squared; its totals are compared with the repaired ones in ``starloom.plans.quality``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import runtime
from starloom.functions.dates import int_to_date
from starloom.functions.text import key_suffix
from starloom.operators.frames import drop_orphans
from starloom.operators.joins import lookup
from starloom.operators.keys import surrogate_key
from starloom.plans import cleaning
from starloom.schemas import (
    CRM_CUST_INFO,
    CRM_PRD_INFO,
    CRM_SALES_DETAILS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    ERP_CUST_AZ12,
    ERP_LOC_A101,
    ERP_PX_CAT_G1V2,
    FACT_SALES,
    ORDER_DATE_FIXES,
    UNDATED_ORDER_DAY,
)
from starloom.sources.raw import read_raw

REPAIRED = "repaired"
LITERAL = "literal"
PROFILES = (REPAIRED, LITERAL)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage by writing to the shared work folder, so later stages reuse the result and a
    lost executor does not recompute the whole plan."""
    return runtime.materialize(df)


def _asc(cols):
    return [F.asc_nulls_last(c) for c in cols]


# ---------------------------------------------------------------- dimensions

def _agreed(erp: DataFrame, value: str) -> DataFrame:
    """One row per ERP id: its non-NULL ``value`` where all its rows that have one agree, else NULL."""
    return (erp.groupBy("cid").agg(F.min(value).alias("least"), F.max(value).alias("greatest"))
            .select("cid", F.when(F.col("least") == F.col("greatest"), F.col("least")).alias(value)))


def dim_customers(customers: DataFrame, demographics_raw: DataFrame, locations_raw: DataFrame,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """Cleaned CRM customers enriched with ERP birth date and country, matched on the last five
    characters of the customer number. However many ERP rows match, a customer stays one row; a value
    on which they disagree is NULL."""
    z = _agreed(cleaning.clean_demographics(demographics_raw, as_of, strip_id=True), "bdate")
    loc = _agreed(cleaning.clean_locations(locations_raw), "cntry")
    c = customers.withColumn("__key5", key_suffix("cst_key"))
    zz = z.select(F.col("cid").alias("__z_cid"), F.col("bdate"))
    ll = loc.select(F.col("cid").alias("__l_cid"), F.col("cntry"))
    joined = lookup(lookup(c, zz, ["__key5"], ["__z_cid"]), ll, ["__key5"], ["__l_cid"])
    return _number_customers(joined, [F.desc_nulls_last("create_date"), F.asc_nulls_last("customer_id")])


def dim_customers_literal(customers: DataFrame, demographics_raw: DataFrame, locations_raw: DataFrame,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """The customer dimension of the literal profile: ERP rows match the whole
    customer number, and repeated ERP ids multiply the customer."""
    z = cleaning.clean_demographics(demographics_raw, as_of)
    loc = cleaning.clean_locations(locations_raw)
    zz = z.select(F.col("cid").alias("__z_cid"), F.col("bdate"))
    ll = loc.select(F.col("cid").alias("__l_cid"), F.col("cntry"))
    joined = lookup(lookup(customers, zz, ["cst_key"], ["__z_cid"]), ll, ["cst_key"], ["__l_cid"])
    order = [F.desc_nulls_last("create_date")] + _asc(
        ["customer_id", "country", "birthdate", "customer_number", "first_name", "last_name",
         "marital_status", "gender"])
    return _number_customers(joined, order)


def _number_customers(joined: DataFrame, order) -> DataFrame:
    shaped = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return surrogate_key(shaped, "customer_key", order).select(*DIM_CUSTOMERS.names)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every cleaned product version with its ERP category, numbered by product number, start date
    and version id."""
    k = categories.select(
        F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance"
    )
    joined = lookup(products, k, ["prd_subcategory"], ["__cat_id"])
    shaped = joined.select(
        "prd_id",
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_subcategory").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
    )
    order = _asc(["product_number", "start_date", "prd_id"])
    return surrogate_key(shaped, "product_key", order).select(*DIM_PRODUCTS.names)


# ---------------------------------------------------------------- fact

def _dated(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return sales.select(
        *keep,
        F.col("sls_ord_num").alias("order_number"),
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt").alias("order_date"),
        int_to_date("sls_ship_dt").alias("shipping_date"),
        int_to_date("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


FACT_LINE_COLUMNS = [c for c in FACT_SALES.names if c != "sales_key"]


def fact_lines(sales_repaired: DataFrame, customers: DataFrame, products: DataFrame,
               keep: Sequence[str] = ()) -> DataFrame:
    """Sales lines with their customer key and the key of the product version valid on the order
    date (undated orders count as ordered before any version, so they take the first). Lines
    lacking either key are dropped; every other line gives exactly one row. Columns named in ``keep`` stay."""
    s = _dated(sales_repaired, keep)
    cust = customers.select(F.col("customer_id").alias("__cid"), "customer_key")
    versions = products.select(
        F.col("product_number").alias("__pn"),
        "product_key",
        F.col("start_date").alias("__start"),
        F.col("end_date").alias("__end"),
        (F.col("product_key") == F.min("product_key").over(Window.partitionBy("product_number")))
        .alias("__first"),
    )
    day = F.coalesce(F.col("order_date"), F.lit(UNDATED_ORDER_DAY.isoformat()).cast("date"))

    def valid_on_order_date(left, right):
        return (right["__first"] | (right["__start"] <= day)) & (right["__end"].isNull() | (day <= right["__end"]))

    # Products come first: a number takes the place of their long key before the lines move to their customers.
    with_prod = lookup(s, versions, ["sls_prd_key"], ["__pn"], how="inner", condition=valid_on_order_date)
    with_both = lookup(with_prod, cust, ["sls_cust_id"], ["__cid"], how="inner")
    return drop_orphans(with_both.select(*keep, *FACT_LINE_COLUMNS), ["product_key", "customer_key"])


def literal_matches(sales: DataFrame, customers_literal: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines of the literal profile: every customer row with the sale's customer
    id, times every product version with the sale's product number; NULL keys match each other. Versions are
    joined twice, so each row stands for ``copies`` equal fact rows, one per version."""
    s = _dated(sales)
    cust = customers_literal.select(F.col("customer_id").alias("__cid"), "customer_key")
    versions = products.select(
        F.col("product_number").alias("__pn"),
        "product_key",
        F.count(F.lit(1)).over(Window.partitionBy("product_number")).alias("__versions"),
    )
    with_cust = lookup(s, cust, ["sls_cust_id"], ["__cid"], how="inner", null_safe=True)
    with_prod = lookup(with_cust, versions, ["sls_prd_key"], ["__pn"], how="inner", null_safe=True)
    return drop_orphans(with_prod.select(*FACT_LINE_COLUMNS, F.col("__versions").alias("copies")), ["product_key", "customer_key"])


def repeated(matches: DataFrame) -> DataFrame:
    """Every row of ``matches`` as often as its ``copies`` say."""
    return matches.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*FACT_LINE_COLUMNS)


def number_facts(lines: DataFrame) -> DataFrame:
    """Add ``sales_key`` 1..N ordered by every other column, ascending, NULLs last."""
    return surrogate_key(lines, "sales_key", _asc(FACT_LINE_COLUMNS)).select(*FACT_SALES.names)


# ---------------------------------------------------------------- whole build

@dataclass
class Star:
    """The dimensions of one profile, written, and its fact lines. In the literal profile ``matches`` holds these
    lines before they are repeated."""

    profile: str
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_lines: DataFrame
    matches: DataFrame | None = None

    def fact_sales(self) -> DataFrame:
        return number_facts(self.fact_lines if self.matches is None else repeated(materialize(self.matches)))


@dataclass
class Extracts:
    """The seven raw tables of one extract folder."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame
    fixes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Extracts":
        return cls(
            read_raw(spark, root, CRM_CUST_INFO),
            read_raw(spark, root, CRM_PRD_INFO),
            read_raw(spark, root, CRM_SALES_DETAILS),
            read_raw(spark, root, ERP_CUST_AZ12),
            read_raw(spark, root, ERP_LOC_A101),
            read_raw(spark, root, ERP_PX_CAT_G1V2),
            read_raw(spark, root, ORDER_DATE_FIXES),
        )


def build_products(x: Extracts) -> DataFrame:
    """The product dimension (already written once by its key assignment)."""
    return dim_products(cleaning.clean_products(x.products), cleaning.clean_categories(x.categories))


def build_customers(x: Extracts, profile: str = REPAIRED, as_of: dt.date | str | None = None) -> DataFrame:
    """The customer dimension of one profile."""
    build = dim_customers if profile == REPAIRED else dim_customers_literal
    return build(cleaning.clean_customers(x.customers), x.demographics, x.locations, as_of)


def build_star(x: Extracts, profile: str = REPAIRED, as_of: dt.date | str | None = None,
               products: DataFrame | None = None) -> Star:
    """Clean the extracts and build one profile's dimensions and (unnumbered) fact lines."""
    if profile not in PROFILES:
        raise ValueError(f"profile must be one of {PROFILES}, not {profile!r}")
    clean_sales = cleaning.clean_sales_repaired if profile == REPAIRED else cleaning.clean_sales
    dim_c, dim_p, sales = runtime.together(
        lambda: build_customers(x, profile, as_of),
        lambda: build_products(x) if products is None else products,
        lambda: clean_sales(x.sales, x.fixes))
    if profile == REPAIRED:
        return Star(profile, dim_c, dim_p, fact_lines(sales, dim_c, dim_p))
    matches = literal_matches(sales, dim_c, dim_p)
    return Star(profile, dim_c, dim_p, repeated(matches), matches)

"""Data-quality audits: what the cleaning dropped, changed or could not match, and how the literal
and repaired builds differ. Each ``*_job`` takes ``(spark, root)`` and returns a DataFrame.

Audits are written to move as little data as possible: rows are reduced to keys with counts before
any join, membership tests join against distinct keys, and one aggregation computes all counters of
a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import int_to_date
from starloom.functions.text import empty_to_null, key_suffix, strip
from starloom.operators.checks import foreign_key_violations, primary_key_violations
from starloom.operators.frames import nulls_from_empty
from starloom.operators.history import keep_latest
from starloom.operators.joins import lookup
from starloom.operators.profile import column_profile, distinct_values, repeated_rows, union_all
from starloom.plans import cleaning
from starloom.plans.star import LITERAL, REPAIRED, Extracts, build_customers, build_products, build_star, materialize
from starloom.schemas import RAW_WITH_FIXES
from starloom.sources.raw import read_raw

AS_OF_DEFAULT = None


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# ------------------------------------------------------------------ raw-table profiles

def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, empty, blank and padded strings and distinct values of every raw column."""
    return union_all([column_profile(read_raw(spark, root, s), s.name) for s in RAW_WITH_FIXES])


def repeated_raw_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and groups of identical rows in each raw table."""
    return union_all([repeated_rows(read_raw(spark, root, s), s.name) for s in RAW_WITH_FIXES])


def invalid_int_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid, zero, NULL and otherwise invalid ``yyyymmdd`` integers per raw sales date column."""
    sales = Extracts.read(spark, root).sales
    cols = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    aggs = []
    for c in cols:
        v = F.col(c)
        ok = int_to_date(v).isNotNull()
        aggs += [
            _count_if(ok).alias(f"{c}__valid"),
            _count_if(v == F.lit(0)).alias(f"{c}__zero"),
            _count_if(v.isNull()).alias(f"{c}__null"),
            _count_if(v.isNotNull() & (v != F.lit(0)) & ~ok).alias(f"{c}__invalid"),
        ]
    wide = sales.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"{c}__valid"), F.lit(0)).alias("valid"),
                 F.coalesce(F.col(f"{c}__zero"), F.lit(0)).alias("zero"),
                 F.coalesce(F.col(f"{c}__null"), F.lit(0)).alias("null_values"),
                 F.coalesce(F.col(f"{c}__invalid"), F.lit(0)).alias("invalid"))
        for c in cols]))
    return wide.select(rows.alias("r")).select("r.*")


# ------------------------------------------------------------------ cleaning audits

def distinct_cleaned_values_job(spark: SparkSession, root: str,
                                as_of: dt.date | str | None = AS_OF_DEFAULT) -> DataFrame:
    """Distinct values, with counts, of the cleaned code columns."""
    x = Extracts.read(spark, root)
    return union_all([
        distinct_values(cleaning.clean_customers(x.customers), ["cst_marital_status", "cst_gndr"],
                        "clean_customers"),
        distinct_values(cleaning.clean_products(x.products), ["prd_line"], "clean_products"),
        distinct_values(cleaning.clean_demographics(x.demographics, as_of), ["gen"], "clean_demographics"),
        distinct_values(cleaning.clean_locations(x.locations), ["cntry"], "clean_locations"),
    ])


def incomplete_customer_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """CRM customer rows dropped for a missing value, and whether their customer vanished."""
    raw = nulls_from_empty(Extracts.read(spark, root).customers)
    cols = raw.columns
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    incomplete = raw.where(any_null).select("cst_id", "cst_key", "cst_create_date", missing.alias("null_columns"))
    complete_ids = raw.dropna(how="any").select(F.col("cst_id").alias("__cid")).distinct()
    joined = lookup(incomplete, complete_ids, ["cst_id"], ["__cid"])
    return joined.select(
        "cst_id", "cst_key", "cst_create_date", "null_columns",
        F.when(F.col("cst_id").isNotNull(), F.col("__cid").isNull()).alias("customer_lost"),
    )


def superseded_customer_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete customer versions that lost to the version the cleaning keeps, with the kept date."""
    complete = cleaning.complete_customers(Extracts.read(spark, root).customers)
    kept = keep_latest(complete, ["cst_id"], "cst_create_date", cleaning.CUSTOMER_TIE_BREAKERS)
    losers = complete.exceptAll(kept)
    kept_dates = kept.select(F.col("cst_id").alias("__kid"), F.col("cst_create_date").alias("kept_create_date"))
    return lookup(losers, kept_dates, ["cst_id"], ["__kid"]).drop("__kid")


def source_end_date_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Product versions whose source end date differs from the rebuilt one, or ends before it starts."""
    raw = Extracts.read(spark, root).products
    clean = cleaning.clean_products(raw).select(
        F.col("prd_id").alias("__pid"), F.col("prd_key").alias("prd_key"),
        F.col("prd_end_dt").alias("rebuilt_end_dt"))
    src = raw.select("prd_id", "prd_start_dt", F.col("prd_end_dt").alias("source_end_dt"))
    joined = lookup(src, clean, ["prd_id"], ["__pid"])
    return joined.where(~F.col("source_end_dt").eqNullSafe(F.col("rebuilt_end_dt"))).select(
        "prd_id", "prd_key", "prd_start_dt", "source_end_dt", "rebuilt_end_dt",
        F.when(F.col("source_end_dt") < F.col("prd_start_dt"), F.lit("end_before_start"))
        .otherwise(F.lit("differs")).alias("issue"),
    )


def price_recompute_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose source unit price differs from the recomputed one."""
    x = Extracts.read(spark, root)
    carried = x.sales.select(
        "*", F.col("sls_sales").alias("source_sales"), F.col("sls_quantity").alias("source_quantity"),
        F.col("sls_price").alias("source_price"))
    clean = cleaning.clean_sales(carried, x.fixes)
    return clean.where(~F.col("source_price").eqNullSafe(F.col("sls_price"))).select(
        "sls_ord_num", "sls_prd_key", "source_sales", "source_quantity", "source_price",
        F.col("sls_price").alias("new_price"))


def order_date_repairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every sales line whose order date the repaired cleaning changed, with where it came from."""
    x = Extracts.read(spark, root)
    carried = x.sales.withColumn("raw_order_dt", F.col("sls_order_dt"))
    repaired = cleaning.clean_sales_repaired(carried, x.fixes, source="__source", fixed_flag="__fixed")
    return repaired.where(~F.col("raw_order_dt").eqNullSafe(F.col("sls_order_dt"))).select(
        "sls_ord_num", "sls_prd_key", "raw_order_dt", F.col("sls_order_dt").alias("new_order_dt"),
        F.when(F.col("__fixed"), F.lit("fix_list"))
        .when(F.col("sls_order_dt").isNull(), F.lit("none"))
        .when(F.col("__source") == F.lit("shipping"), F.lit("shipping"))
        .otherwise(F.lit("order")).alias("source"),
    )


def date_sequence_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Repaired sales lines whose order, shipping and due dates are out of sequence."""
    x = Extracts.read(spark, root)
    s = cleaning.clean_sales_repaired(x.sales, x.fixes).select(
        "sls_ord_num", "sls_prd_key", int_to_date("sls_order_dt").alias("order_date"),
        int_to_date("sls_ship_dt").alias("shipping_date"), int_to_date("sls_due_dt").alias("due_date"))
    a = F.coalesce(F.col("order_date") > F.col("shipping_date"), F.lit(False))
    b = F.coalesce(F.col("shipping_date") > F.col("due_date"), F.lit(False))
    return s.where(a | b).withColumn(
        "violation", F.when(a & b, F.lit("both")).when(a, F.lit("order_after_ship")).otherwise(F.lit("ship_after_due")))


#: Lines that one task groups by order.
LINES_PER_TASK = 500_000


def tasks_for(lines: int) -> int:
    """Into how many tasks to spread ``lines`` so that each gets about ``LINES_PER_TASK`` at most."""
    return lines // LINES_PER_TASK + 1


def inconsistent_order_headers_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose lines disagree on customer, order date or ship date."""
    x = Extracts.read(spark, root)
    lines = cleaning.clean_sales(x.sales, x.fixes).select(
        "sls_ord_num", "sls_cust_id", int_to_date("sls_order_dt").alias("od"), int_to_date("sls_ship_dt").alias("sd"))
    # The lines of an order meet once, in tasks of a bounded number of lines: their memory does not grow with the table.
    # Counting distinct values with count_distinct would copy and shuffle every line three times more.
    distinct = lambda c: F.size(F.collect_set(c)).cast("bigint")
    per = lines.repartition(tasks_for(x.sales.count()), "sls_ord_num").groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), distinct("sls_cust_id").alias("customers"),
        distinct("od").alias("order_dates"), distinct("sd").alias("ship_dates"),
        F.count_if(F.col("od").isNull()).cast("bigint").alias("invalid_order_dates"))
    return per.where((F.col("customers") > 1) | (F.col("order_dates") > 1) | (F.col("ship_dates") > 1))


# ------------------------------------------------------------------ ERP matching audits

def erp_id_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    """Shortened ERP ids that come from two or more distinct raw ids."""
    x = Extracts.read(spark, root)

    def collisions(raw: DataFrame, cleaned_id, table: str) -> DataFrame:
        return (
            raw.select(F.col("cid").alias("raw"), empty_to_null(strip(cleaned_id)).alias("cid"))
            .groupBy("cid").agg(F.count_distinct("raw").cast("bigint").alias("raw_ids"),
                                F.count(F.lit(1)).cast("bigint").alias("rows"))
            .where(F.col("raw_ids") >= 2)
            .select(F.lit(table).alias("table_name"), "cid", "raw_ids", "rows")
        )

    z_raw = nulls_from_empty(x.demographics)
    l_raw = nulls_from_empty(x.locations)
    return collisions(z_raw, cleaning.demographics_id("cid"), "erp_cust_az12").unionByName(
        collisions(l_raw, cleaning.location_id("cid"), "erp_loc_a101"))


def value_conflicts(erp: DataFrame, value: str, table: str) -> DataFrame:
    """The ids of a cleaned ERP table (``cid``) with several different values, of which the customer dimension takes none."""
    return (erp.where(F.col("cid").isNotNull()).groupBy("cid")
            .agg(F.min(value).cast("string").alias("least"), F.max(value).cast("string").alias("greatest"), F.count(value).alias("rows"))
            .where("least <> greatest").select(F.lit(table).alias("table_name"), F.lit(value).alias("column_name"), "cid", "least", "greatest", "rows"))


def erp_value_conflicts_job(spark: SparkSession, root: str, as_of: dt.date | str | None = AS_OF_DEFAULT) -> DataFrame:
    """Customers whose ERP rows disagree on the birth date or the country, with the least and greatest value."""
    x = Extracts.read(spark, root)
    return value_conflicts(cleaning.clean_demographics(x.demographics, as_of, strip_id=True), "bdate", "erp_cust_az12").unionByName(
        value_conflicts(cleaning.clean_locations(x.locations), "cntry", "erp_loc_a101"))


def unmatched_erp_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """ERP ids (stripped, then shortened) that match no cleaned CRM customer number."""
    x = Extracts.read(spark, root)
    keys = cleaning.clean_customers(x.customers).select(key_suffix("cst_key").alias("__k")).distinct()

    def unmatched(raw: DataFrame, cleaned_id, table: str) -> DataFrame:
        ids = (nulls_from_empty(raw).select(empty_to_null(strip(cleaned_id)).alias("cid"))
               .where(F.col("cid").isNotNull())
               .groupBy("cid").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
        return ids.join(keys, ids["cid"] == keys["__k"], "left_anti").select(
            F.lit(table).alias("table_name"), "cid", "rows")

    return unmatched(x.demographics, cleaning.demographics_id("cid", strip_id=True), "erp_cust_az12").unionByName(
        unmatched(x.locations, cleaning.location_id("cid"), "erp_loc_a101"))


def customer_enrichment_coverage_job(spark: SparkSession, root: str,
                                     as_of: dt.date | str | None = AS_OF_DEFAULT) -> DataFrame:
    """How many customers get an ERP country and birth date in each profile."""
    from starloom.plans import star

    x = Extracts.read(spark, root)
    customers = materialize(cleaning.clean_customers(x.customers))

    def coverage(dim: DataFrame, profile: str) -> DataFrame:
        c = dim.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                    F.count("country").cast("bigint").alias("country"),
                    F.count("birthdate").cast("bigint").alias("birthdate"))
        return c.select(F.explode(F.array(
            F.struct(F.lit(profile).alias("profile"), F.lit("country").alias("attribute"),
                     F.col("n").alias("dim_rows"), F.col("country").alias("with_value")),
            F.struct(F.lit(profile).alias("profile"), F.lit("birthdate").alias("attribute"),
                     F.col("n").alias("dim_rows"), F.col("birthdate").alias("with_value")))).alias("r")
        ).select("r.*")

    return coverage(star.dim_customers(customers, x.demographics, x.locations, as_of), REPAIRED).unionByName(
        coverage(star.dim_customers_literal(customers, x.demographics, x.locations, as_of), LITERAL))


def uncategorized_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Category ids used by products that have no row in the category table."""
    x = Extracts.read(spark, root)
    products = build_products(x)
    ids = cleaning.clean_categories(x.categories).select(F.col("id").alias("__id")).where(
        F.col("__id").isNotNull()).distinct()
    missing = products.join(ids, products["category_id"] == ids["__id"], "left_anti")
    return missing.groupBy("category_id").agg(
        F.count_distinct("product_number").cast("bigint").alias("product_numbers"),
        F.count(F.lit(1)).cast("bigint").alias("versions"))


# ------------------------------------------------------------------ star-schema audits

def primary_key_violations_job(spark: SparkSession, root: str,
                               as_of: dt.date | str | None = AS_OF_DEFAULT) -> DataFrame:
    """NULL or repeated key values in the curated tables and the cleaned tables' natural keys."""
    x = Extracts.read(spark, root)
    rep = build_star(x, REPAIRED, as_of)
    lit_dim = build_customers(x, LITERAL, as_of)
    return union_all([
        primary_key_violations(rep.dim_customers, "customer_key", "dim_customers"),
        primary_key_violations(rep.dim_products, "product_key", "dim_products"),
        primary_key_violations(rep.fact_sales(), "sales_key", "fact_sales"),
        primary_key_violations(lit_dim, "customer_id", "dim_customers_literal"),
        primary_key_violations(cleaning.clean_customers(x.customers), "cst_id", "clean_customers"),
        primary_key_violations(cleaning.clean_products(x.products), "prd_id", "clean_products"),
        primary_key_violations(cleaning.clean_categories(x.categories), "id", "clean_categories"),
    ])


def foreign_key_violations_job(spark: SparkSession, root: str,
                               as_of: dt.date | str | None = AS_OF_DEFAULT) -> DataFrame:
    """Fact keys with no dimension row, for both profiles."""
    x = Extracts.read(spark, root)
    rep = build_star(x, REPAIRED, as_of)
    lit = build_star(x, LITERAL, as_of, products=rep.dim_products)
    out = []
    for star_, lines, table in ((rep, rep.fact_lines.withColumn("copies", F.lit(1)), "fact_sales"), (lit, lit.matches, "fact_sales_literal")):
        fact = materialize(lines.select("product_key", "customer_key", "copies"))
        out.append(foreign_key_violations(fact, star_.dim_products, "product_key", "product_key", table, "copies"))
        out.append(foreign_key_violations(fact, star_.dim_customers, "customer_key", "customer_key", table, "copies"))
    return union_all(out)


def sales_orphans_job(spark: SparkSession, root: str,
                      as_of: dt.date | str | None = AS_OF_DEFAULT) -> DataFrame:
    """Repaired sales lines that get no fact row, and whether the customer, product or both are missing."""
    x = Extracts.read(spark, root)
    # The dimensions hold every cleaned customer and product version, and no date decides whether a line has a fact row.
    sales = cleaning.clean_sales(x.sales, x.fixes)
    cust = cleaning.clean_customers(x.customers).select(F.col("cst_id").alias("__cid")).distinct()
    prod = cleaning.clean_products(x.products).select(F.col("prd_key").alias("__pn")).where(
        F.col("__pn").isNotNull()).distinct()
    flagged = lookup(lookup(sales, cust, ["sls_cust_id"], ["__cid"]), prod, ["sls_prd_key"], ["__pn"])
    no_c = F.col("__cid").isNull()
    no_p = F.col("__pn").isNull()
    return flagged.where(no_c | no_p).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_sales",
        F.when(no_c & no_p, F.lit("both")).when(no_c, F.lit("customer")).otherwise(F.lit("product")).alias("reason"))


def fact_multiplication_job(spark: SparkSession, root: str,
                            as_of: dt.date | str | None = AS_OF_DEFAULT) -> DataFrame:
    """Fact rows per product number in each profile, beside its number of versions."""
    x = Extracts.read(spark, root)
    rep = build_star(x, REPAIRED, as_of)
    lit = build_star(x, LITERAL, as_of, products=rep.dim_products)
    per_key_rep = rep.fact_lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("__rep"))
    per_key_lit = lit.matches.groupBy("product_key").agg(F.sum("copies").alias("__lit"))
    dim = rep.dim_products.where(F.col("product_number").isNotNull()).select("product_key", "product_number")
    joined = dim.join(per_key_rep, "product_key", "left").join(per_key_lit, "product_key", "left")
    return joined.groupBy("product_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.coalesce(F.sum("__rep"), F.lit(0)).cast("bigint").alias("repaired_rows"),
        F.coalesce(F.sum("__lit"), F.lit(0)).cast("bigint").alias("literal_rows"),
    )


def literal_vs_repaired_totals_job(spark: SparkSession, root: str,
                                   as_of: dt.date | str | None = AS_OF_DEFAULT) -> DataFrame:
    """Headline totals of both star schemas, side by side."""
    x = Extracts.read(spark, root)
    rep = build_star(x, REPAIRED, as_of)
    lit = build_star(x, LITERAL, as_of, products=rep.dim_products)

    def totals(s, profile):
        customers = s.dim_customers.agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
        lines = s.fact_lines.withColumn("copies", F.lit(1)) if s.matches is None else s.matches
        facts = lines.agg(
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.sum(F.col("sales_amount") * F.col("copies")).cast("decimal(20,2)").alias("total_sales"),
            F.sum(F.col("quantity") * F.col("copies")).cast("bigint").alias("total_quantity"),
            F.sum(F.when(F.col("order_date").isNull(), F.col("copies")).otherwise(0)).cast("bigint").alias("undated_rows"))
        one = F.lit(1).alias("__one")
        return customers.select("*", one).join(facts.select("*", one), "__one").select(
            F.lit(profile).alias("profile"), "customers", "fact_rows", "total_sales", "total_quantity",
            "undated_rows")

    return totals(lit, LITERAL).unionByName(totals(rep, REPAIRED))

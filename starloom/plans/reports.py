"""Reports over the repaired star schema. Each ``*_job`` takes ``(spark, root)``.

The fact is the large table, so reports reduce it first: lines are aggregated per dimension key
(map-side combined) and only those small per-key rows are joined to the dimensions. Distinct counts
that cannot be pre-summed (orders, customers) are reduced to distinct pairs first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import int_to_date
from starloom.operators.joins import lookup
from starloom.plans.star import REPAIRED, Extracts, Star, build_products, build_star, materialize

REVENUE = "decimal(20,2)"


def repaired_star(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> Star:
    """The repaired star schema for a report that reads the fact lines once: they are joined as it runs, with only the
    columns that it needs, and never written."""
    return build_star(Extracts.read(spark, root), REPAIRED, as_of)


def _year(c="order_date"):
    return F.year(c).cast("int")


def _month(c="order_date"):
    return F.month(c).cast("int")


def _revenue(c="sales_amount"):
    return F.sum(c).cast(REVENUE)


def _rows():
    return F.count(F.lit(1)).cast("bigint")


def revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders, buying customers and units per order month (undated rows in one group).

    Lines are first reduced to one row per (month, order, customer), so the two distinct counts
    run over about one row per order instead of one per line."""
    f = repaired_star(spark, root).fact_lines
    pairs = f.groupBy(_year().alias("order_year"), _month().alias("order_month"), "order_number",
                      "customer_key").agg(_revenue().alias("__rev"), F.sum("quantity").alias("__qty"))
    return pairs.groupBy("order_year", "order_month").agg(
        _revenue("__rev").alias("revenue"),
        F.count_distinct("order_number").cast("bigint").alias("orders"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
        F.sum("__qty").cast("bigint").alias("quantity"),
    )


def revenue_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and buying customers per customer country."""
    s = repaired_star(spark, root)
    pairs = s.fact_lines.groupBy("customer_key", "order_number").agg(_revenue().alias("__rev"))
    c = s.dim_customers.select(F.col("customer_key").alias("__ck"), "country")
    joined = lookup(pairs, c, ["customer_key"], ["__ck"])
    return joined.groupBy("country").agg(
        _revenue("__rev").alias("revenue"),
        F.count_distinct("order_number").cast("bigint").alias("orders"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
    )


def _per_product(s: Star, by_year: bool) -> DataFrame:
    keys = ["product_key"] + ([_year().alias("order_year")] if by_year else [])
    agg = s.fact_lines.groupBy(*keys).agg(
        _revenue().alias("__rev"), F.sum("quantity").cast("bigint").alias("__qty"), _rows().alias("__lines"))
    p = s.dim_products.select(F.col("product_key").alias("__pk"), "product_number", "category", "product_line")
    return lookup(agg, p, ["product_key"], ["__pk"])


def revenue_by_category_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and lines per product category and order year."""
    j = _per_product(repaired_star(spark, root), by_year=True)
    return j.groupBy("category", "order_year").agg(
        _revenue("__rev").alias("revenue"), F.sum("__qty").cast("bigint").alias("quantity"),
        F.sum("__lines").cast("bigint").alias("lines"))


def revenue_by_product_line_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and distinct products per product line and order year."""
    j = _per_product(repaired_star(spark, root), by_year=True)
    return j.groupBy("product_line", "order_year").agg(
        _revenue("__rev").alias("revenue"), F.sum("__qty").cast("bigint").alias("quantity"),
        F.count_distinct("product_number").cast("bigint").alias("products"))


def top_products_by_revenue_job(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` product numbers by revenue within each category (ties by product number)."""
    j = _per_product(repaired_star(spark, root), by_year=False)
    per = j.groupBy("category", "product_number").agg(_revenue("__rev").alias("revenue"))
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc_nulls_last("product_number"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "category", "rank", "product_number", "revenue")


def category_growth_yoy_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category and year beside the same category's previous calendar year."""
    s = repaired_star(spark, root)
    dated = Star(s.profile, s.dim_customers, s.dim_products, s.fact_lines.where(F.col("order_date").isNotNull()))
    j = _per_product(dated, by_year=True)
    cur = materialize(j.groupBy("category", "order_year").agg(_revenue("__rev").alias("revenue")))
    prev = cur.select(F.col("category").alias("__cat"), (F.col("order_year") + 1).alias("__year"),
                      F.col("revenue").alias("prior_revenue"))
    joined = cur.join(prev, cur["category"].eqNullSafe(prev["__cat"]) & (cur["order_year"] == prev["__year"]), "left")
    growth = F.when(F.col("prior_revenue") != 0,
                    (F.col("revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"))
    return joined.select("category", "order_year", "revenue", "prior_revenue", growth.alias("growth"))


def product_version_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines, revenue and first and last order dates per product version (versions without sales too)."""
    s = repaired_star(spark, root)
    agg = s.fact_lines.groupBy(F.col("product_key").alias("__pk")).agg(
        _rows().alias("lines"), _revenue().alias("revenue"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    p = s.dim_products.select("product_key", "product_number", "start_date", "end_date")
    return p.join(agg, p["product_key"] == agg["__pk"], "left").select(
        "product_key", "product_number", "start_date", "end_date",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "revenue", "first_order_date",
        "last_order_date")


def product_cost_history_job(spark: SparkSession, root: str) -> DataFrame:
    """First and latest cost of products with several versions (versions in key order)."""
    p = build_products(Extracts.read(spark, root)).where(F.col("product_number").isNotNull())
    v = F.struct("product_key", "cost", "start_date")
    agg = p.groupBy("product_number").agg(
        _rows().alias("versions"), F.min(v).alias("__first"), F.max(v).alias("__last"))
    return agg.where(F.col("versions") >= 2).select(
        "product_number", "versions",
        F.col("__first.cost").alias("first_cost"), F.col("__last.cost").alias("last_cost"),
        (F.col("__last.cost") - F.col("__first.cost")).cast("decimal(11,2)").alias("cost_change"),
        F.col("__first.start_date").alias("first_start"), F.col("__last.start_date").alias("last_start"))


def current_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The open version (highest key) of each product number, with its category."""
    p = build_products(Extracts.read(spark, root)).where(F.col("product_number").isNotNull())
    cols = ["product_key", "product_number", "product_name", "category", "subcategory", "cost",
            "product_line", "start_date"]
    best = p.groupBy("product_number").agg(F.max(F.struct(*cols)).alias("__v"))
    return best.select(*[F.col(f"__v.{c}").alias(c) for c in cols])


def customer_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, revenue and first and last order dates per buying customer."""
    s = repaired_star(spark, root)
    agg = s.fact_lines.groupBy("customer_key").agg(
        F.count_distinct("order_number").cast("bigint").alias("orders"), _rows().alias("lines"),
        _revenue().alias("revenue"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    c = s.dim_customers.select(F.col("customer_key").alias("__ck"), "customer_number")
    return lookup(agg, c, ["customer_key"], ["__ck"]).select(
        "customer_key", "customer_number", "orders", "lines", "revenue", "first_order_date", "last_order_date")


def _buyers(s: Star) -> DataFrame:
    return s.fact_lines.select(F.col("customer_key").alias("__buyer")).distinct()


def customers_without_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the dimension with no fact line."""
    s = repaired_star(spark, root)
    b = _buyers(s)
    return s.dim_customers.join(b, s.dim_customers["customer_key"] == b["__buyer"], "left_anti").select(
        "customer_key", "customer_id", "customer_number", "create_date")


def new_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers created per month and how many of them bought anything."""
    s = repaired_star(spark, root)
    b = _buyers(s)
    c = s.dim_customers
    j = c.join(b, c["customer_key"] == b["__buyer"], "left")
    return j.groupBy(_year("create_date").alias("create_year"), _month("create_date").alias("create_month")).agg(
        _rows().alias("new_customers"), F.count("__buyer").cast("bigint").alias("buyers"))


def _age_band(birthdate, at):
    """Age band from full years of age at ``at``: the year difference, less one before the birthday."""
    before_birthday = (F.month(at) < F.month(birthdate)) | (
        (F.month(at) == F.month(birthdate)) & (F.dayofmonth(at) < F.dayofmonth(birthdate)))
    age = F.year(at) - F.year(birthdate) - F.when(before_birthday, 1).otherwise(0)
    return (F.when(birthdate.isNull(), F.lit(None).cast("string"))
            .when(age < 25, "<25").when(age < 35, "25-34").when(age < 45, "35-44")
            .when(age < 55, "45-54").when(age < 65, "55-64").otherwise("65+"))


def sales_by_demographics_job(spark: SparkSession, root: str, age_at: dt.date | str = "2025-01-01") -> DataFrame:
    """Revenue and buying customers by gender, marital status and age band at ``age_at``."""
    s = repaired_star(spark, root, age_at)
    at = F.lit(age_at if isinstance(age_at, str) else age_at.isoformat()).cast("date")
    per_c = s.fact_lines.groupBy("customer_key").agg(_revenue().alias("__rev"))
    c = s.dim_customers.select(F.col("customer_key").alias("__ck"), "gender", "marital_status",
                               _age_band(F.col("birthdate"), at).alias("age_band"))
    j = lookup(per_c, c, ["customer_key"], ["__ck"])
    return j.groupBy("gender", "marital_status", "age_band").agg(
        _revenue("__rev").alias("revenue"), F.count_distinct("customer_key").cast("bigint").alias("customers"))


def shipping_lead_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to shipping, and late lines, per order month."""
    f = repaired_star(spark, root).fact_lines.where(
        F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    return f.groupBy(_year().alias("order_year"), _month().alias("order_month")).agg(
        _rows().alias("lines"), F.avg(days).cast("double").alias("avg_days_to_ship"),
        F.max(days).cast("int").alias("max_days_to_ship"),
        F.sum(F.when(F.col("due_date") < F.col("shipping_date"), 1).otherwise(0)).cast("bigint").alias("late_lines"))


def order_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their revenue by number of fact lines per order."""
    f = repaired_star(spark, root).fact_lines
    per = f.groupBy("order_number").agg(_rows().alias("lines_per_order"), _revenue().alias("__rev"))
    return per.groupBy("lines_per_order").agg(_rows().alias("orders"), _revenue("__rev").alias("revenue"))


def customer_cohort_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first order, counted in each later month they order again."""
    f = repaired_star(spark, root).fact_lines.where(F.col("order_date").isNotNull())
    active = materialize(f.select("customer_key", F.trunc("order_date", "month").alias("month")).distinct())
    cohort = active.groupBy(F.col("customer_key").alias("__ck")).agg(F.min("month").alias("cohort_month"))
    j = lookup(active, cohort, ["customer_key"], ["__ck"])
    since = F.months_between("month", "cohort_month").cast("int")
    return j.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count_distinct("customer_key").cast("bigint").alias("customers"))


def sales_rollup_country_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines by country and category, with per-country subtotals and a grand total."""
    s = repaired_star(spark, root)
    c = s.dim_customers.select(F.col("customer_key").alias("__ck"), "country")
    p = s.dim_products.select(F.col("product_key").alias("__pk"), "category")
    j = lookup(lookup(s.fact_lines, c, ["customer_key"], ["__ck"]), p, ["product_key"], ["__pk"])
    details = j.groupBy("country", "category").agg(_revenue().alias("__rev"), _rows().alias("__n"))
    r = details.rollup("country", "category").agg(
        _revenue("__rev").alias("revenue"), F.sum("__n").cast("bigint").alias("lines"),
        F.grouping_id().alias("__gid"))
    level = F.when(F.col("__gid") == 0, "detail").when(F.col("__gid") == 1, "country").otherwise("total")
    return r.select(level.alias("level"), "country", "category", "revenue", "lines")


def running_revenue_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and the running total since the start of the same calendar year."""
    f = repaired_star(spark, root).fact_lines.where(F.col("order_date").isNotNull())
    daily = f.groupBy("order_date").agg(_revenue().alias("revenue"))
    w = Window.partitionBy(F.year("order_date")).orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("ytd_revenue", F.sum("revenue").over(w).cast(REVENUE))


def customer_order_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order days per customer and the mean and longest gap between consecutive ones."""
    f = repaired_star(spark, root).fact_lines.where(F.col("order_date").isNotNull())
    days = f.select("customer_key", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    return days.withColumn("__gap", gap).groupBy("customer_key").agg(
        _rows().alias("order_days"), F.avg("__gap").cast("double").alias("avg_gap_days"),
        F.max("__gap").cast("int").alias("max_gap_days"))


def customer_lifetime_value_job(spark: SparkSession, root: str, as_of: dt.date | str = "2025-01-01") -> DataFrame:
    """What each customer has been worth up to ``as_of``: revenue, orders, days since the first order, months with
    orders and revenue per such month. Undated lines count as revenue; customers without sales have a row too."""
    s = repaired_star(spark, root, as_of)
    day = F.lit(str(as_of)).cast("date")
    # A row per order and month carries all that the two distinct counts need.
    months = (s.fact_lines.where(F.col("order_date").isNull() | (F.col("order_date") <= day))
              .groupBy(F.col("customer_key").alias("__ck"), "order_number", F.trunc("order_date", "month").alias("month"))
              .agg(_revenue().alias("__rev"), F.min("order_date").alias("__first")))
    per = months.groupBy("__ck").agg(
        _revenue("__rev").alias("__revenue"), F.count_distinct("order_number").alias("__orders"),
        F.min("__first").alias("__since"), F.count_distinct("month").alias("__months"))
    j = lookup(s.dim_customers.select("customer_key", "customer_number"), per, ["customer_key"], ["__ck"])
    revenue = F.coalesce("__revenue", F.lit(0)).cast(REVENUE)
    return j.select(
        "customer_key", "customer_number", revenue.alias("revenue"),
        F.coalesce("__orders", F.lit(0)).cast("bigint").alias("orders"), F.datediff(day, "__since").alias("tenure_days"),
        F.coalesce("__months", F.lit(0)).cast("int").alias("active_months"),
        F.when(F.col("__months") > 0, revenue.cast("double") / F.col("__months")).alias("revenue_per_active_month"))


def profit_change(lines: DataFrame) -> DataFrame:
    """Explain each category's change in gross profit from one year to the next.

    ``lines`` hold ``category``, ``product_number``, ``order_year``, ``quantity`` (above 0), ``sales_amount`` and ``cost``
    (of a unit; NULL counts as 0). For products sold in both years the change is split: ``volume_effect`` is the change in units at
    last year's unit profit, ``price_effect`` and ``cost_effect`` are this year's units times the changes in unit price
    and unit cost. ``range_effect`` is the profit of products new this year less that of those no longer sold. The four add up to the
    whole change. A category has a row for each year in which, and in the year before which, it sold anything."""
    cost = F.col("quantity") * F.coalesce("cost", F.lit(0))
    yearly = lines.groupBy("category", "product_number", "order_year").agg(
        F.sum("quantity").cast("decimal(12,0)").alias("q"), F.sum("sales_amount").cast("decimal(16,2)").alias("s"),
        F.sum(cost).cast("decimal(16,2)").alias("c"))
    # Each year of a product meets the next in one grouping, without a join.
    now = F.struct(F.col("order_year").alias("year"), *[F.col(c).alias(f"{c}1") for c in "qsc"],
                   *[F.lit(None).cast(yearly.schema[c].dataType).alias(f"{c}0") for c in "qsc"])
    before = F.struct((F.col("order_year") + 1).alias("year"), *[F.lit(None).cast(yearly.schema[c].dataType).alias(f"{c}1") for c in "qsc"],
                      *[F.col(c).alias(f"{c}0") for c in "qsc"])
    both = (yearly.select("category", "product_number", F.explode(F.array(now, before)).alias("v")).select("category", "product_number", "v.*")
            .groupBy("category", "product_number", "year").agg(*[F.max(f"{c}{i}").alias(f"{c}{i}") for i in (0, 1) for c in "qsc"]))
    profit, prior = F.col("s1") - F.col("c1"), F.col("s0") - F.col("c0")
    # This year's units at last year's price and cost; NULL unless the product sold in both years.
    sales, costs = F.col("q1") * F.col("s0") / F.col("q0"), F.col("q1") * F.col("c0") / F.col("q0")
    alone = F.when(F.col("q0").isNull(), profit).when(F.col("q1").isNull(), -prior)
    effects = {"profit": profit, "prior_profit": prior, "volume_effect": sales - costs - prior, "price_effect": F.col("s1") - sales,
               "cost_effect": costs - F.col("c1"), "range_effect": alone}
    total = both.groupBy("category", F.col("year").cast("int").alias("order_year")).agg(
        F.count("q1").alias("__now"), F.count("q0").alias("__before"),
        *[F.round(F.coalesce(F.sum(effect), F.lit(0)), 2).cast(REVENUE).alias(name) for name, effect in effects.items()])
    return total.where("__now > 0 and __before > 0").drop("__now", "__before")


def profit_change_by_cause_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Each category's yearly change in gross profit, by volume, prices, costs and range."""
    s = repaired_star(spark, root, as_of)
    p = s.dim_products.select(F.col("product_key").alias("__pk"), "category", "product_number", "cost")
    sold = s.fact_lines.where("order_date is not null and sales_amount is not null and quantity > 0")
    return profit_change(lookup(sold, p, ["product_key"], ["__pk"]).withColumn("order_year", _year()))


# ------------------------------------------------------------------ approximate reports

def approx_distinct_customers_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per order month, from mergeable HyperLogLog sketches
    (exact for small counts, within about 1% beyond)."""
    f = repaired_star(spark, root).fact_lines
    return f.groupBy(_year().alias("order_year"), _month().alias("order_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", 16)).cast("bigint").alias("approx_customers"))


def approx_sales_quantiles_job(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category (rank error at most
    1/``accuracy`` of the lines)."""
    s = repaired_star(spark, root)
    p = s.dim_products.select(F.col("product_key").alias("__pk"), "category")
    j = lookup(s.fact_lines.select("product_key", "sales_amount"), p, ["product_key"], ["__pk"])
    q = F.percentile_approx(F.col("sales_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return j.groupBy("category").agg(_rows().alias("lines"), q.alias("__q")).select(
        "category", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"))


def approx_top_products_by_lines_job(spark: SparkSession, root: str, share: float = 0.0075) -> DataFrame:
    """Product numbers holding at least ``share`` of all fact lines. Lines are counted per product
    key with map-side combining (one row per key leaves each task), so the hot product never
    concentrates in one task; the counts reported are exact."""
    s = repaired_star(spark, root)
    per_key = materialize(s.fact_lines.groupBy("product_key").agg(_rows().alias("__n")))
    p = s.dim_products.select(F.col("product_key").alias("__pk"), "product_number")
    per_number = lookup(per_key, p, ["product_key"], ["__pk"]).groupBy("product_number").agg(
        F.sum("__n").cast("bigint").alias("approx_lines"))
    total = per_key.agg(F.sum("__n").alias("__total"))
    one = F.lit(1).alias("__one")
    return (per_number.select("*", one).join(F.broadcast(total.select("*", one)), "__one")
            .where(F.col("approx_lines") >= F.col("__total") * F.lit(share))
            .select("product_number", "approx_lines"))


def revenue_by_subcategory_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and lines per product category, subcategory and order month (category and
    subcategory from each line's product version; NULL values and undated lines are groups)."""
    s = repaired_star(spark, root)
    agg = s.fact_lines.groupBy("product_key", _year().alias("order_year"), _month().alias("order_month")).agg(
        _revenue().alias("__rev"), F.sum("quantity").cast("bigint").alias("__qty"), _rows().alias("__lines"))
    p = s.dim_products.select(F.col("product_key").alias("__pk"), "category", "subcategory")
    return lookup(agg, p, ["product_key"], ["__pk"]).groupBy(
        "category", "subcategory", "order_year", "order_month").agg(
        _revenue("__rev").alias("revenue"), F.sum("__qty").cast("bigint").alias("quantity"),
        F.sum("__lines").cast("bigint").alias("lines"))


def late_line_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose order date lies before the newest order date of the previous load, once per line.

    The loads' newest dates, one row per load, are put in order; the lines themselves never are."""
    lines = spark.read.parquet(f"{root}/crm_sales_loads.parquet").select(
        "load_seq", "sls_ord_num", "sls_prd_key", int_to_date("sls_order_dt").alias("order_date"))
    previous = (lines.groupBy("load_seq").agg(F.max("order_date").alias("newest"))
                .select("load_seq", F.lag("newest").over(Window.orderBy("load_seq")).alias("previous_newest_date")))
    return (lines.join(previous, "load_seq").where("order_date < previous_newest_date")
            .withColumn("days_late", F.datediff("previous_newest_date", "order_date"))
            .select("load_seq", "sls_ord_num", "sls_prd_key", "order_date", "previous_newest_date", "days_late"))

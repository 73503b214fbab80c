"""Products bought together, and the revenue to expect from each category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import runtime
from starloom.plans.star import REPAIRED, Extracts, Star, build_star

#: Products of an order that one task pairs with as many others.
BLOCK = 500
#: How much of last year's growth the next year is expected to keep, and the years that shape the seasons.
DAMPING, SEASONS = 0.6, 3


def _sold(star: Star, column: str) -> DataFrame:
    """The fact lines with ``column`` of their product."""
    return star.fact_lines.join(star.dim_products.select("product_key", column), "product_key")


def _pairs(held: DataFrame) -> DataFrame:
    """``product`` and the greater ``companion`` for every two products of an order in ``held`` (``order_number``, ``product``).

    An order's products are dealt into blocks of bounded size, so a very large order spreads over many tasks."""
    blocks = F.ceil(F.col("size") / BLOCK)
    sized = held.join(held.groupBy("order_number").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "order_number")
    dealt = sized.withColumn("own", F.pmod(F.xxhash64("product"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    one = dealt.select("order_number", "product", F.col("own").alias("i"), F.col("other").alias("j"))
    two = dealt.select("order_number", F.col("product").alias("companion"), F.col("other").alias("i"), F.col("own").alias("j"))
    return one.join(two, ["order_number", "i", "j"]).where("product < companion").select("product", "companion")


def bought_together(lines: DataFrame, most: int = 5) -> DataFrame:
    """For each product of ``lines`` (``order_number``, ``product_number``) the ``most`` others found in the most orders with it.

    Returns ``product_number``, ``rank``, ``companion_number``, ``orders_together``, ``share`` (of the product's orders) and
    ``lift`` (share over the companion's own share of all orders). Ties go to the smaller number. How often or in which
    version an order holds a product does not matter. Lines without an order number belong to no order."""
    held = runtime.materialize(lines.where("order_number is not null and product_number is not null").select(
        "order_number", F.col("product_number").alias("product")).distinct(), "baskets")
    orders = held.select("order_number").distinct().count()
    holding = held.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    # Each pair is counted once and then seen from both sides.
    counted = _pairs(held).groupBy("product", "companion").agg(F.count(F.lit(1)).alias("orders_together"))
    together = counted.union(counted.select("companion", "product", "orders_together"))
    best = Window.partitionBy("product").orderBy(F.desc("orders_together"), "companion")
    top = together.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    share = F.col("orders_together") / F.col("orders")
    return (top.join(holding, "product")
            .join(holding.select(F.col("product").alias("companion"), F.col("orders").alias("companion_orders")), "companion")
            .select(F.col("product").alias("product_number"), "rank", F.col("companion").alias("companion_number"), "orders_together",
                    share.alias("share"), (share / (F.col("companion_orders") / F.lit(orders))).alias("lift")))


def frequently_bought_together_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    return bought_together(_sold(build_star(Extracts.read(spark, root), REPAIRED, as_of), "product_number"))


# ------------------------------------------------------------------ forecast

def predict_year(monthly: DataFrame, year: int) -> DataFrame:
    """``category``, ``month``, ``model`` and ``repeated`` for each month of ``year``, from what ``monthly`` says about earlier years.

    ``repeated`` is the revenue of the same month a year before. ``model`` is the category's revenue of that whole year, grown
    by a part of all categories' latest growth and spread over the months as all revenue of the latest years was."""
    past, of = monthly.where(F.year("month") < year), F.year("month")
    in_year = lambda y: F.coalesce(F.sum(F.when(of == y, F.col("revenue"))), F.lit(0)).cast("double")
    last, before = past.agg(in_year(year - 1), in_year(year - 2)).first()
    growth = 1 + DAMPING * (last / before - 1) if before > 0 else 1.0
    seasons = dict(past.where(of >= year - SEASONS).groupBy(F.month("month")).agg(F.sum("revenue").cast("double")).collect())  # 12 rows at most
    whole = sum(seasons.values()) or 1.0

    def month_of(at: int) -> Column:
        repeated = F.coalesce(F.sum(F.when(F.col("month") == F.make_date(F.lit(year - 1), F.lit(at), F.lit(1)), F.col("revenue"))), F.lit(0))
        return F.struct(F.make_date(F.lit(year), F.lit(at), F.lit(1)).alias("month"),
                        F.greatest(in_year(year - 1) * (growth * seasons.get(at, 0.0) / whole), F.lit(0.0)).alias("model"),
                        F.greatest(repeated.cast("double"), F.lit(0.0)).alias("repeated"))

    return past.groupBy("category").agg(F.array(*map(month_of, range(1, 13))).alias("months")).select("category", F.inline("months"))


def forecast_revenue(monthly: DataFrame, year: int) -> DataFrame:
    """Forecast each category's monthly revenue for ``year``, the last full one, as a proof, and for the year after it.

    ``monthly`` holds ``category``, ``month`` (its first day) and ``revenue``. Returns ``category``, ``month``, ``actual`` (NULL for the
    coming year) and ``forecast``. No forecast sees its own year. Whether the model or plain repetition is used depends on
    which of them would have predicted the year before better. Categories without earlier revenue are left out."""
    monthly = runtime.materialize(monthly, "monthly")
    known = monthly.select(F.col("category").alias("__category"), F.col("month").alias("__month"), "revenue")

    def compared(at: int) -> DataFrame:
        rows = predict_year(monthly, at)
        return rows.join(known, F.col("category").eqNullSafe(F.col("__category")) & (F.col("month") == F.col("__month")), "left").select(
            "category", "month", "model", "repeated", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("actual"))

    def chosen(before: DataFrame) -> str:
        error = lambda name: F.sum(F.abs(F.col(name) - F.col("actual")))
        model, repeated = before.agg(error("model"), error("repeated")).first()
        return "model" if model is None or model <= repeated else "repeated"

    proof = compared(year)
    shown = proof.select("category", "month", "actual", F.col(chosen(compared(year - 1))).alias("forecast"))
    coming = predict_year(monthly, year + 1).join(proof.select(F.col("category").alias("__known")).distinct(),
                                                   F.col("category").eqNullSafe(F.col("__known")), "left_semi")
    return shown.unionByName(coming.select("category", "month", F.lit(None).cast("decimal(20,2)").alias("actual"), F.col(chosen(proof)).alias("forecast")))


def revenue_forecast_job(spark: SparkSession, root: str, year: int = 2024, as_of: dt.date | str | None = None) -> DataFrame:
    sold = _sold(build_star(Extracts.read(spark, root), REPAIRED, as_of), "category").where("order_date is not null")
    return forecast_revenue(sold.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(20,2)").alias("revenue")), year)

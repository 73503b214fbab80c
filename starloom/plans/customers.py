"""Customer data over time: the history of each customer, possible duplicates, and erasing who has gone."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import runtime
from starloom.functions.text import key_suffix
from starloom.operators.checks import require_primary_key
from starloom.operators.history import keep_latest
from starloom.plans import cleaning, star
from starloom.plans.warehouse import CURATED, INGESTION, TRANSFORMATION, build_warehouse
from starloom.schemas import DIM_CUSTOMERS
from starloom.sources.publish import publish, read_published, remove_old_versions

log = logging.getLogger(__name__)

#: What identifies a person in the customer dimension.
PERSONAL = ("customer_number", "first_name", "last_name", "marital_status", "gender", "birthdate")


# ------------------------------------------------------------------ history

def customer_history(raw: DataFrame) -> DataFrame:
    """One row per state of a customer, with the dates between which it was valid.

    Incomplete rows are dropped and values cleaned as in ``clean_customers``. Of rows created on the same day one counts.
    A row that only repeats the state before it starts no version. The last version is open and current."""
    daily = keep_latest(cleaning.complete_customers(raw), ["cst_id", "cst_create_date"], "cst_create_date", cleaning.CUSTOMER_TIE_BREAKERS)
    states = cleaning.clean_customer_values(daily).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"), F.col("cst_marital_status").alias("marital_status"), F.col("cst_gndr").alias("gender"),
        F.col("cst_create_date").alias("valid_from"))
    by_date = Window.partitionBy("customer_id").orderBy("valid_from")
    state = F.struct("customer_number", "first_name", "last_name", "marital_status", "gender")
    versions = states.withColumn("before", F.lag(state).over(by_date)).where(~F.col("before").eqNullSafe(state)).drop("before")
    following = F.lead("valid_from").over(by_date)
    return versions.select(
        "customer_id", F.row_number().over(by_date).alias("version"), "customer_number", "first_name", "last_name", "marital_status", "gender",
        "valid_from", F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"))


def dim_customers_history_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(star.Extracts.read(spark, root).customers)


# ------------------------------------------------------------------ possible duplicates

def near_names(names: DataFrame) -> DataFrame:
    """Pairs of the distinct values of ``name`` that at most one inserted, deleted or replaced character separates:
    ``name``, ``other`` and ``distance``, in both directions and each name with itself.

    Two such names share a form: the name itself or what is left without one of its characters. So they meet in an
    index of forms, and no name is compared with all others."""
    names = names.select("name").distinct()
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = names.select("name", F.explode(F.array_distinct(F.concat(F.array("name"), without))).alias("form"))
    others = forms.select(F.col("name").alias("other"), "form")
    near = forms.join(others, "form").where("name <> other").select("name", "other").distinct()
    return (near.where(F.levenshtein("name", "other") == 1).withColumn("distance", F.lit(1))
            .unionByName(names.select("name", F.col("name").alias("other"), F.lit(0).alias("distance"))))


def possible_duplicates(customers: DataFrame) -> DataFrame:
    """Pairs of ``customers`` who may be one person: full names at most one character apart, and birth dates that are
    equal or not both known. Case does not matter. Customers without a first or last name are left out.

    Names are matched first, each once. People then meet by name and birth date, so those with a common name and
    different birth dates are never paired."""
    people = runtime.materialize(customers.where("first_name is not null and last_name is not null").select(
        "customer_id", F.lower(F.concat_ws(" ", "first_name", "last_name")).alias("name"), "birthdate"), "people")
    one = people.join(near_names(people), "name").select(
        F.col("customer_id").alias("customer_id_a"), F.col("other").alias("name"), "birthdate", F.col("distance").alias("name_distance"))
    two = people.withColumnRenamed("customer_id", "customer_id_b")
    known, unknown = "birthdate is not null", "birthdate is null"
    pairs = (one.where(known).join(two.where(known), ["name", "birthdate"]).withColumn("same_birthdate", F.lit(True)),
             one.where(unknown).join(two.drop("birthdate"), "name").withColumn("same_birthdate", F.lit(None).cast("boolean")),
             one.where(known).join(two.where(unknown).drop("birthdate"), "name").withColumn("same_birthdate", F.lit(None).cast("boolean")))
    columns = ["customer_id_a", "customer_id_b", "name_distance", "same_birthdate"]
    found = pairs[0].select(*columns).unionByName(pairs[1].select(*columns)).unionByName(pairs[2].select(*columns))
    return found.where("customer_id_a < customer_id_b")


def possible_duplicate_customers_job(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    x = star.Extracts.read(spark, root)
    return possible_duplicates(star.dim_customers(cleaning.clean_customers(x.customers), x.demographics, x.locations, as_of))


# ------------------------------------------------------------------ erasure

def erase_inactive_customers(spark: SparkSession, warehouse: str, inactive_since: dt.date | str,
                             as_of: dt.date | str | None = None) -> list[str]:
    """Erase the personal data of customers created before ``inactive_since`` who have no later or undated sale.

    Their rows leave the customer tables of the ingestion and transformation layers. In the dimension their personal
    columns become NULL; keys, countries and sales stay. All tables change in one commit. Older versions that
    this process wrote are deleted; the folders of others are returned, and must be deleted too. Once everyone inactive
    is erased, another call changes nothing."""
    read = lambda layer, table: read_published(spark, warehouse, f"{layer}.{table}")
    dimension, since = read(CURATED, "dim_customers"), F.lit(str(inactive_since)).cast("date")
    active = read(CURATED, "fact_sales").where(F.col("order_date").isNull() | (F.col("order_date") >= since)).select("customer_key").distinct()
    inactive = dimension.where(F.col("create_date") < since).join(active, "customer_key", "left_anti")
    tables = [f"{INGESTION}.{t}" for t in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")]
    tables += [t.replace(INGESTION, TRANSFORMATION) for t in tables] + [f"{CURATED}.dim_customers"]

    if inactive.where(F.coalesce(*[F.col(c).cast("string") for c in PERSONAL]).isNotNull()).limit(1).count():
        ids = inactive.select(F.col("customer_id").alias("__id")).distinct()
        numbers = inactive.select(key_suffix("customer_number").alias("__number")).where("__number is not null").distinct()
        raw = {"crm_cust_info": read(INGESTION, "crm_cust_info").join(ids, F.col("cst_id") == F.col("__id"), "left_anti"),
               "erp_cust_az12": read(INGESTION, "erp_cust_az12").join(numbers, cleaning.demographics_id("cid", True) == F.col("__number"), "left_anti"),
               "erp_loc_a101": read(INGESTION, "erp_loc_a101").join(numbers, cleaning.location_id("cid") == F.col("__number"), "left_anti")}
        clean = {"crm_cust_info": cleaning.clean_customers(raw["crm_cust_info"]),
                 "erp_cust_az12": cleaning.clean_demographics(raw["erp_cust_az12"], as_of),
                 "erp_loc_a101": cleaning.clean_locations(raw["erp_loc_a101"])}
        marked = dimension.join(inactive.select(F.col("customer_key").alias("__gone")), F.col("customer_key") == F.col("__gone"), "left")
        blanked = marked.select(*[F.when(F.col("__gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in DIM_CUSTOMERS.names])
        changed = {f"{INGESTION}.{t}": df for t, df in raw.items()} | {f"{TRANSFORMATION}.{t}": df for t, df in clean.items()}
        publish(spark, warehouse, changed | {f"{CURATED}.dim_customers": blanked},
                checks=lambda t: require_primary_key(t[f"{CURATED}.dim_customers"], "customer_key", "dim_customers"))
    left = remove_old_versions(spark, warehouse, tables)
    if left:
        log.warning("older versions by other processes still hold erased data: %s", ", ".join(left))
    return left


def erase_inactive_customers_job(spark: SparkSession, root: str, inactive_since: dt.date | str = "2022-01-01",
                                 as_of: dt.date | str | None = None) -> DataFrame:
    """Build a warehouse, erase its inactive customers and return the published customer dimension. No intermediate
    table stays that could hold erased data."""
    warehouse = runtime.new_run_dir(spark, "warehouse")
    with runtime.scratch(spark):
        build_warehouse(spark, root, warehouse, as_of=as_of)
        erase_inactive_customers(spark, warehouse, inactive_since, as_of)
    return read_published(spark, warehouse, f"{CURATED}.dim_customers")

"""Column rules and operators on small hand-written rows, odd values included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import decode, int_to_date, key_rest, key_suffix, strip, unit_price
from starloom.functions.dates import parse_date
from starloom.operators import close_validity, impute_order_date, keep_latest, lookup, surrogate_key
from starloom.plans import cleaning
from starloom.plans.star import dim_customers
from starloom.schemas import CRM_CUST_INFO, CRM_PRD_INFO, GENDER_CODES


def test_strip_removes_unicode_whitespace_but_not_zero_width_space(spark):
    rows = [("　 ab \t",), ("​x ",), (" ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(strip("s")).collect()]
    assert got == ["ab", "​x", "", None]


def test_decode_is_exact_and_passes_unknown_values(spark):
    df = spark.createDataFrame([("M",), (" M",), ("m",), ("X",), (None,)], "g string")
    got = [r[0] for r in df.select(decode("g", GENDER_CODES)).collect()]
    assert got == ["Male", " M", "m", "X", None]


def test_key_slicing(spark):
    df = spark.createDataFrame([("BK-CT-JR-2PAQ3-57",), ("AB",), ("CM0012345",)], "k string")
    got = df.select(key_rest("k"), key_suffix("k")).collect()
    assert [tuple(r) for r in got] == [("JR-2PAQ3-57", "Q3-57"), ("", "AB"), ("345", "12345")]


def test_int_to_date_accepts_only_real_eight_digit_days(spark):
    vals = [20240229, 20230229, 20130231, 5489, 0, None, -20240101, 202401011, 20241301, 20240100]
    df = spark.createDataFrame([(v,) for v in vals], "c int")
    got = [r[0] for r in df.select(int_to_date("c")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 9


def test_unit_price_rounds_half_up_and_guards_zero(spark):
    rows = [(Decimal("2.01"), 2), (Decimal("0.05"), 2), (Decimal("9.00"), 0), (None, 1), (Decimal("1.00"), None)]
    df = spark.createDataFrame(rows, "s decimal(10,2), q int")
    got = [r[0] for r in df.select(unit_price("s", "q")).collect()]
    assert got == [Decimal("1.01"), Decimal("0.03"), None, None, None]


def test_keep_latest_prefers_newest_then_smallest_tuple(spark):
    rows = [(1, "b", dt.date(2024, 1, 1)), (1, "a", dt.date(2024, 1, 1)), (1, "z", dt.date(2023, 1, 1)),
            (2, "q", None), (2, "r", dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "id int, k string, d date")
    got = sorted(tuple(r) for r in keep_latest(df, ["id"], "d", ["k"]).collect())
    assert got == [(1, "a", dt.date(2024, 1, 1)), (2, "r", dt.date(2020, 1, 1))]


def test_close_validity_orders_versions_and_nulls_null_keys(spark):
    rows = [(3, "A", dt.date(2012, 7, 1)), (1, "A", dt.date(2011, 7, 1)), (2, "A", None),
            (4, None, dt.date(2010, 1, 1)), (5, None, dt.date(2011, 1, 1))]
    df = spark.createDataFrame(rows, "id int, k string, s date").withColumn("e", F.lit(None).cast("date"))
    got = {r["id"]: r["e"] for r in close_validity(df, "k", "s", "e", "id").collect()}
    assert got == {1: dt.date(2012, 6, 30), 3: None, 2: None, 4: None, 5: None}


def test_surrogate_key_is_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"))
    for parts in (1, 7, 23):
        keyed = surrogate_key(df.repartition(parts), "k", [F.asc("a"), F.asc("b")])
        rows = keyed.orderBy("k").collect()
        assert [r["k"] for r in rows] == list(range(1, 5001))
        pairs = [(r["a"], r["b"]) for r in rows]
        assert pairs == sorted(pairs)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
@pytest.mark.parametrize("salt", [1, 5])
def test_lookup_with_a_hot_key(spark, broadcast, salt):
    left = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(
        (F.col("id") % 50).cast("string")).alias("k"), F.col("id").alias("v"))
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "rk string, w int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        got = sorted((r["v"], r["w"]) for r in lookup(left, right, ["k"], ["rk"], salt=salt).collect() if r["w"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    hot = [(v, w) for v in range(3000) if v % 10 < 7 for w in (1, 2)]
    assert got == sorted(hot + [(v, 3) for v in range(3000) if v % 10 >= 7 and v % 50 == 3])


@pytest.mark.parametrize("text, day", [("2020-03-01", "2020-03-01"), ("5489", None), ("2020-03", None),
                                       ("2020-01-01 junk", None), ("2020-02-30", None), (None, None)])
def test_only_whole_iso_dates_parse(spark, text, day):
    found = spark.createDataFrame([(text,)], "t string").select(parse_date("t").cast("string")).first()[0]
    assert found == day


def test_customers_keep_only_values_on_which_erp_rows_agree(spark):
    customers = spark.createDataFrame(
        [(1, "CM00AAAAA", "2020-01-02"), (2, "BBBBB", "2020-01-01"), (3, "CM00CCCCC", "2019-01-01")],
        "cst_id bigint, cst_key string, day string").select(
        "cst_id", "cst_key", *[F.lit("x").alias(c) for c in (
            "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")], F.to_date("day").alias("cst_create_date"))
    births = spark.createDataFrame(
        [("CM00AAAAA", "1980-01-01"), ("ERPCM00AAAAA", "1980-01-01"), ("AAAAA", None), ("BBBBB", "1970-01-01"),
         ("CM00BBBBB", "1971-01-01")], "cid string, d string").select("cid", F.to_date("d").alias("bdate"), F.lit("M").alias("gen"))
    homes = spark.createDataFrame([("BBBBB", "DE"), ("BBBBB", "Germany"), ("AAAAA", "US"), ("AAAAA", "France")],
                                  "cid string, cntry string")
    rows = dim_customers(customers, births, homes, "2025-01-01").orderBy("customer_key").collect()
    assert [(r["customer_key"], r["customer_id"], str(r["birthdate"]), r["country"]) for r in rows] == [
        (1, 1, "1980-01-01", None), (2, 2, "None", "Germany"), (3, 3, "None", None)]


def test_impute_order_date_from_order_then_shipping(spark):
    rows = [("SO1", 20240105, 20240110), ("SO1", 0, 20240110), ("SO2", 5489, 20240301),
            ("SO2", 20240231, 20240302), ("SO3", 0, None)]
    df = spark.createDataFrame(rows, "o string, d int, s int")
    got = sorted(tuple(r) for r in impute_order_date(df, "o", "d", "s", source="src").collect())
    assert got == [("SO1", 20240105, 20240110, "order"), ("SO1", 20240105, 20240110, "own"),
                   ("SO2", 20240229, 20240301, "shipping"), ("SO2", 20240229, 20240302, "shipping"),
                   ("SO3", None, None, "none")]


def test_clean_customers_drops_incomplete_before_choosing_latest(spark):
    # Made-up customers for the test: the newest version of 11001 lacks a gender, so an older one wins.
    rows = [(11000, "AW00011000", " Ana ", "Reyes ", "M", "F", dt.date(2024, 1, 5)),
            (11001, "AW00011001", "Bo", "Lind", "S", "M", dt.date(2024, 1, 1)),
            (11001, "AW00011001", "Bo", "Lind", "M", "M", dt.date(2024, 2, 1)),
            (11001, "AW00011001", "Bo", "Lind", "S", "", dt.date(2024, 3, 1)),
            (None, "X1", "Cy", "Moss", "S", "F", dt.date(2024, 1, 2)),
            (11002, "11002", "　 ", "Okafor", " M", "X", dt.date(2024, 1, 3))]
    df = spark.createDataFrame(rows, CRM_CUST_INFO.schema)
    got = {r["cst_id"]: tuple(r)[2:6] for r in cleaning.clean_customers(df).collect()}
    assert got == {11000: ("Ana", "Reyes", "Married", "Female"), 11001: ("Bo", "Lind", "Married", "Male"),
                   11002: (None, "Okafor", "M", "X")}


def test_clean_products_rebuilds_end_dates_and_defaults_lines(spark):
    rows = [(1, "BI-RB-BK-R1", "Racer", 100, "R ", dt.date(2011, 7, 1), dt.date(2007, 12, 28)),
            (2, "BI-RB-BK-R1", "Racer", None, "S", dt.date(2012, 7, 1), None),
            (3, "AC-HE-HL-U5", "Helmet", -4, None, dt.date(2012, 1, 1), dt.date(2012, 5, 5)),
            (4, "ZZ-ZZ-ZX-9", "Widget", 7, " ", dt.date(2012, 1, 1), None)]
    df = spark.createDataFrame(rows, CRM_PRD_INFO.schema)
    got = {r["prd_id"]: (r["prd_key"], r["prd_subcategory"], r["prd_cost"], r["prd_line"], r["prd_end_dt"])
           for r in cleaning.clean_products(df).collect()}
    assert got == {
        1: ("BK-R1", "BI_RB", Decimal("100.00"), "Road", dt.date(2012, 6, 30)),
        2: ("BK-R1", "BI_RB", Decimal("0.00"), "Sport", None),
        3: ("HL-U5", "AC_HE", Decimal("0.00"), "Other", None),
        4: ("ZX-9", "ZZ_ZZ", Decimal("7.00"), None, None),
    }


def test_parse_date_gives_null_for_invalid_text(spark):
    from starloom.functions import parse_date

    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("junk",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_date("s")).collect()] == [dt.date(2024, 2, 29), None, None, None]

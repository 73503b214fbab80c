"""Customer history, possible duplicates and erasure, on made-up people and the small tables."""

import datetime as dt
import itertools
import os
import random

from pyspark.sql import functions as F

from starloom import runtime
from starloom.functions.text import key_suffix
from starloom.plans.customers import PERSONAL, customer_history, erase_inactive_customers, possible_duplicates
from starloom.plans.star import Extracts
from starloom.plans.cleaning import clean_customers, demographics_id
from starloom.plans.warehouse import build_warehouse
from starloom.schemas import CRM_CUST_INFO
from starloom.sources.publish import current_versions, read_published
from tests.helpers import data_dir


def test_history_collapses_equal_states(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, "K1", "Ann", "Lee", "S", "F", day(1)), (1, "K1", " Ann ", "Lee", "S", "F", day(3)), (1, "K1", "Ann", "Lee", "M", "F", day(5)),
            (1, "K0", "Ann", "Lee", "S", "F", day(5)), (1, "K1", "Ann", "Lee", "S", "F", day(9)), (1, "K1", "Ann", "Lee", "", "F", day(10)),
            (2, "K2", "Bo", "Ray", "M", "M", day(2)), (2, "K2", "Bo", "Ray", "M", "M", day(2)), (None, "K3", "No", "Id", "M", "M", day(2))]
    found = sorted(tuple(r) for r in customer_history(spark.createDataFrame(rows, CRM_CUST_INFO.schema)).collect())
    assert found == [
        (1, 1, "K1", "Ann", "Lee", "Single", "Female", day(1), day(4), False), (1, 2, "K0", "Ann", "Lee", "Single", "Female", day(5), day(8), False),
        (1, 3, "K1", "Ann", "Lee", "Single", "Female", day(9), None, True), (2, 1, "K2", "Bo", "Ray", "Married", "Male", day(2), None, True)]


def test_current_versions_equal_the_cleaned_customers(spark):
    for folder in ("sf0.001", "odd"):
        raw = Extracts.read(spark, data_dir(folder)).customers
        current = customer_history(raw).where("is_current").select("customer_id", "customer_number", "first_name", "last_name", "marital_status", "gender")
        assert sorted(map(str, current.collect())) == sorted(map(str, clean_customers(raw).drop("cst_create_date").toDF(*current.columns).collect()))


def _distance_at_most_one(a, b):
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if a[at + (len(a) == len(b)):] == b[at + 1:] else None


def test_possible_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    name = lambda: "".join(draw.choice("aBé漢") for _ in range(draw.randint(1, 3)))
    people = [(i, name(), name(), draw.choice([None, dt.date(1990, 1, 1), dt.date(1991, 1, 1)])) for i in range(150)]
    # One very common name, whose bearers mostly differ in their birth dates.
    people += [(i, "Common", "Name", dt.date(1950, 1, 1) + dt.timedelta(i // 2)) for i in range(1000, 1400)] + [(2000, None, "x", None), (2001, "Common", "Nam", None)]
    expected = []
    for (i, f, l, b), (j, g, m, c) in itertools.combinations(people, 2):
        if None not in (f, l, g, m) and (b == c or None in (b, c)):
            distance = _distance_at_most_one(f"{f} {l}".lower(), f"{g} {m}".lower())
            if distance is not None:
                expected.append((i, j, distance, None if None in (b, c) else True))
    found = possible_duplicates(spark.createDataFrame(people, "customer_id bigint, first_name string, last_name string, birthdate date")).collect()
    assert len(found) > 600 and sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_erased_customers_leave_no_trace_but_their_sales(spark, tmp_path):
    root, since = str(tmp_path / "warehouse"), "2024-06-01"
    with runtime.scratch(spark):
        build_warehouse(spark, data_dir("sf0.001"), root, as_of="2025-01-01")
        read = lambda name: read_published(spark, root, name)
        before, facts = read("curated.dim_customers").collect(), sorted(read("curated.fact_sales").collect(), key=str)
        buyers = {r["customer_key"] for r in facts if r["order_date"] is None or str(r["order_date"]) >= since}
        gone = {r["customer_key"]: r for r in before if str(r["create_date"]) < since and r["customer_key"] not in buyers}
        assert 0 < len(gone) < len(before)
        assert erase_inactive_customers(spark, root, since, "2025-01-01") == []
    after = {r["customer_key"]: r for r in read("curated.dim_customers").collect()}
    for r in before:
        assert after[r["customer_key"]].asDict() == r.asDict() | ({c: None for c in PERSONAL} if r["customer_key"] in gone else {})
    assert sorted(read("curated.fact_sales").collect(), key=str) == facts
    numbers = [r["customer_number"][-5:] for r in gone.values()]
    for layer in ("ingestion", "transformation"):
        assert not read(f"{layer}.crm_cust_info").where(F.col("cst_id").isin([r["customer_id"] for r in gone.values()])).count()
        for table in ("erp_cust_az12", "erp_loc_a101"):
            assert not read(f"{layer}.{table}").where(demographics_id("cid", True).isin(numbers)).count()
    # No stored file of any version still holds one of the numbers.
    for folder, _, files in os.walk(root):
        if any(f.endswith(".parquet") for f in files) and "_published" not in folder:
            rows = spark.read.parquet(folder)
            for column in {"cst_key", "cid", "customer_number"} & set(rows.columns):
                assert not rows.where(key_suffix(F.trim(column)).isin(numbers)).count(), folder
    versions = current_versions(spark, root)
    erase_inactive_customers(spark, root, since, "2025-01-01")
    assert current_versions(spark, root) == versions

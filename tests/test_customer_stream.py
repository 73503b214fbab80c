"""The continuous customer table: late older versions, and batches that run again after a stop."""

import datetime as dt
import tempfile

from starloom.schemas import CRM_CUST_INFO
from starloom.streaming.customers import read_customers, upsert_customers


def test_newest_version_wins_whatever_the_order_and_replays_change_nothing(spark):
    # Customers made up for the test.
    def land(*rows):
        spark.createDataFrame(rows, CRM_CUST_INFO.schema).coalesce(1).write.mode("append").parquet(landing)

    def names():
        return {r["cst_id"]: r["cst_firstname"] for r in read_customers(spark, store).collect()}

    landing, checkpoint, again = (tempfile.mkdtemp(prefix="customers-", dir="/tmp") for _ in range(3))
    store = tempfile.mkdtemp(prefix="customers-", dir="/tmp") + "/store"
    land((1, "AW1", " Ann", "Lee", "S", "F", dt.date(2024, 3, 1)), (2, "AW2", "Bo", "Ray", "M", "M", dt.date(2024, 1, 1)))
    upsert_customers(spark, landing, store, checkpoint)
    assert names() == {1: "Ann", 2: "Bo"}
    land((1, "AW1", "Old", "Lee", "S", "F", dt.date(2023, 3, 1)), (2, "AW2", "Bob", "Ray", "M", "M", dt.date(2024, 2, 1)),
         (3, "AW3", None, "Doe", "M", "M", dt.date(2024, 2, 1)))
    upsert_customers(spark, landing, store, checkpoint)
    assert names() == {1: "Ann", 2: "Bob"}
    upsert_customers(spark, landing, store, again)
    assert names() == {1: "Ann", 2: "Bob"}

"""Continuous upsert of arriving CRM customer versions into the cleaned customer table.

The store only grows: every micro-batch appends the winning complete version of each of its customers
(newest create date, ties by the smallest raw key, names and codes), and readers take the winner of all
batches. So a batch touches no earlier data, a stop loses nothing, an older version arriving late never
replaces a newer one, and a replayed batch changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.history import keep_latest
from starloom.plans import cleaning
from starloom.schemas import CRM_CUST_INFO


def upsert_customers(spark: SparkSession, landing: str, store: str, checkpoint: str,
                     files_per_batch: int | None = None):
    """Add arriving ``crm_cust_info`` rows to ``store``; processes what has arrived and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        winners = keep_latest(cleaning.complete_customers(batch), ["cst_id"], "cst_create_date", cleaning.CUSTOMER_TIE_BREAKERS)
        winners.select(*CRM_CUST_INFO.names).write.mode("append").parquet(store)

    q = (spark.readStream.schema(CRM_CUST_INFO.schema).option("maxFilesPerTrigger", str(files_per_batch or 1000))
         .parquet(landing).writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_customers(spark: SparkSession, store: str) -> DataFrame:
    """The cleaned customer table: the winner of each customer's stored versions, cleaned."""
    raw = spark.read.parquet(store).select(*CRM_CUST_INFO.names)
    return cleaning.clean_customers(raw)

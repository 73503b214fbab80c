"""The audit of order headers groups the lines of an order in tasks of bounded size."""

from starloom.plans import quality
from tests.helpers import data_dir


def test_more_lines_mean_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(quality, "LINES_PER_TASK", 100)
    root = data_dir("sf0.001")
    lines = spark.read.parquet(f"{root}/crm_sales_details.parquet").count()
    found = quality.inconsistent_order_headers_job(spark, root)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") == 1 and f", {lines // 100 + 1})" in plan

"""Plan checks: the fact build uses hash joins, no Python UDF and no Cartesian product."""

import contextlib
import io

from starloom.plans.star import REPAIRED, Extracts, build_star
from tests.helpers import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_plan_has_no_udf_or_cartesian_product(spark):
    star = build_star(Extracts.read(spark, data_dir("sf0.001")), REPAIRED, "2025-01-01")
    plan = _plan(star.fact_lines)
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_raw_scan_prunes_columns_and_pushes_filters(spark):
    from pyspark.sql import functions as F

    sales = Extracts.read(spark, data_dir("sf0.001")).sales
    plan = _plan(sales.where(F.col("sls_cust_id") > 0).select("sls_ord_num"))
    assert "PushedFilters: [IsNotNull(sls_cust_id), GreaterThan(sls_cust_id,0)]" in plan
    assert "ReadSchema: struct<sls_ord_num:string,sls_cust_id:bigint>" in plan

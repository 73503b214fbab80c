"""Audit and report jobs against their reference SQL, on clean and odd data."""

import pytest

from starloom.plans import quality, quality_sql, reports, reports_sql
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

AUDITS = [
    "distinct_cleaned_values", "incomplete_customer_rows", "superseded_customer_versions", "invalid_int_dates",
    "repeated_raw_rows", "column_profile", "source_end_date_conflicts", "date_sequence_violations",
    "price_recompute_diff", "order_date_repairs", "inconsistent_order_headers", "erp_id_collisions",
    "unmatched_erp_customers", "uncategorized_products", "customer_enrichment_coverage", "sales_orphans",
    "primary_key_violations", "foreign_key_violations", "fact_multiplication", "literal_vs_repaired_totals",
]
REPORTS = [
    "revenue_by_month", "revenue_by_country", "revenue_by_category_year", "revenue_by_product_line",
    "top_products_by_revenue", "category_growth_yoy", "product_version_sales", "product_cost_history",
    "current_products", "customer_sales_summary", "customers_without_sales", "new_customers_by_month",
    "sales_by_demographics", "shipping_lead_times", "order_size_distribution", "customer_cohort_retention",
    "sales_rollup_country_category", "running_revenue_by_day", "customer_order_gaps",
    "revenue_by_subcategory_month", "late_line_arrivals", "customer_lifetime_value", "profit_change_by_cause",
]
CASES = [(n, getattr(quality, f"{n}_job"), getattr(quality_sql, n.upper())) for n in AUDITS] + [
    (n, getattr(reports, f"{n}_job"), getattr(reports_sql, n.upper())) for n in REPORTS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root))

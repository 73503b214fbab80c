"""The cleaning, dimension and fact jobs against their reference SQL, on clean and odd data."""

import pytest

from starloom.plans import jobs, reference_sql
from tests.helpers import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = [
    ("clean_customers", jobs.clean_customers_job, reference_sql.CLEAN_CUSTOMERS),
    ("clean_products", jobs.clean_products_job, reference_sql.CLEAN_PRODUCTS),
    ("clean_sales", jobs.clean_sales_job, reference_sql.CLEAN_SALES),
    ("clean_sales_repaired", jobs.clean_sales_repaired_job, reference_sql.CLEAN_SALES_REPAIRED),
    ("clean_demographics", lambda s, r: jobs.clean_demographics_job(s, r, "2025-01-01"),
     reference_sql.CLEAN_DEMOGRAPHICS),
    ("clean_locations", jobs.clean_locations_job, reference_sql.CLEAN_LOCATIONS),
    ("clean_categories", jobs.clean_categories_job, reference_sql.CLEAN_CATEGORIES),
    ("dim_customers", lambda s, r: jobs.dim_customers_job(s, r, "2025-01-01"), reference_sql.DIM_CUSTOMERS),
    ("dim_customers_literal", lambda s, r: jobs.dim_customers_literal_job(s, r, "2025-01-01"),
     reference_sql.DIM_CUSTOMERS_LITERAL),
    ("dim_products", jobs.dim_products_job, reference_sql.DIM_PRODUCTS),
    ("preview_products", jobs.preview_products_job, reference_sql.PREVIEW_PRODUCTS),
    ("fact_sales", lambda s, r: jobs.fact_sales_job(s, r, "2025-01-01"), reference_sql.FACT_SALES),
    ("fact_sales_literal", lambda s, r: jobs.fact_sales_literal_job(s, r, "2025-01-01"),
     reference_sql.FACT_SALES_LITERAL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same_rows(spark_rows(job(spark, root)), duckdb_rows(sql, root))

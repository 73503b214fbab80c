"""Reference SQL (DuckDB dialect) stating what the audit jobs in ``starloom.plans.quality`` return.

Same conventions as ``starloom.plans.reference_sql``: raw tables as views under their own names,
birth dates judged as of 2025-01-01."""

from __future__ import annotations

from starloom.plans.reference_sql import (
    CTE_BOTH_STARS,
    CTE_CLEAN_CATEGORIES,
    CTE_CLEAN_CUSTOMERS,
    CTE_CLEAN_DEMOGRAPHICS,
    CTE_CLEAN_DEMOGRAPHICS_STRIPPED,
    CTE_CLEAN_LOCATIONS,
    CTE_CLEAN_PRODUCTS,
    CTE_CLEAN_SALES,
    CTE_CLEAN_SALES_REPAIRED,
    CTE_DIM_CUSTOMERS,
    CTE_DIM_CUSTOMERS_LITERAL,
    CTE_DIM_PRODUCTS,
    CTE_REPAIRED_STAR,
    _int_date,
    _load,
    _price,
    _strip,
    _with,
)
from starloom.schemas import RAW_WITH_FIXES


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


DISTINCT_CLEANED_VALUES = _with(
    ",".join([CTE_CLEAN_CUSTOMERS, CTE_CLEAN_PRODUCTS, CTE_CLEAN_DEMOGRAPHICS, CTE_CLEAN_LOCATIONS]),
    _union([
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM {t} GROUP BY {c}"
        for t, c in [("clean_customers", "cst_marital_status"), ("clean_customers", "cst_gndr"),
                     ("clean_products", "prd_line"), ("clean_demographics", "gen"), ("clean_locations", "cntry")]
    ]),
)

_CUSTOMER_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                     "cst_create_date"]

INCOMPLETE_CUSTOMER_ROWS = _with(
    CTE_CLEAN_CUSTOMERS,
    f"""SELECT cst_id, cst_key, cst_create_date,
       concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _CUSTOMER_COLUMNS)}) AS null_columns,
       CASE WHEN cst_id IS NOT NULL THEN cst_id NOT IN (SELECT cst_id FROM cust_complete) END AS customer_lost
FROM cust_src WHERE {" OR ".join(f"{c} IS NULL" for c in _CUSTOMER_COLUMNS)}""",
)

SUPERSEDED_CUSTOMER_VERSIONS = _with(
    CTE_CLEAN_CUSTOMERS,
    f"""SELECT {", ".join("r." + c for c in _CUSTOMER_COLUMNS)}, k.cst_create_date AS kept_create_date
FROM cust_ranked r JOIN cust_ranked k ON k.cst_id = r.cst_id AND k.rn = 1 WHERE r.rn > 1""",
)

INVALID_INT_DATES = _union([
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_int_date(c)} IS NOT NULL) AS valid,
       count(*) FILTER (WHERE {c} = 0) AS zero, count(*) FILTER (WHERE {c} IS NULL) AS null_values,
       count(*) FILTER (WHERE {c} <> 0 AND {_int_date(c)} IS NULL) AS invalid
FROM crm_sales_details""" for c in ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
])

REPEATED_RAW_ROWS = _union([
    f"""SELECT '{s.name}' AS table_name, coalesce(sum(n), 0) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM {s.name} GROUP BY ALL)""" for s in RAW_WITH_FIXES
])


def _profile(spec) -> list[str]:
    from pyspark.sql.types import StringType

    out = []
    for col in spec.columns:
        c = col.name
        if isinstance(col.dtype, StringType):
            stripped = _strip(c)
            extra = (f"count(*) FILTER (WHERE {c} = '') AS empty, "
                     f"count(*) FILTER (WHERE length({c}) > 0 AND {stripped} = '') AS blank, "
                     f"count(*) FILTER (WHERE {stripped} <> '' AND length({stripped}) < length({c})) AS padded")
        else:
            extra = "CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS blank, CAST(NULL AS BIGINT) AS padded"
        out.append(f"""SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls, {extra}, count(DISTINCT {c}) AS distinct_values
FROM {spec.name}""")
    return out


COLUMN_PROFILE = _union([q for s in RAW_WITH_FIXES for q in _profile(s)])

SOURCE_END_DATE_CONFLICTS = _with(
    CTE_CLEAN_PRODUCTS,
    """SELECT r.prd_id, c.prd_key, r.prd_start_dt, r.prd_end_dt AS source_end_dt, c.prd_end_dt AS rebuilt_end_dt,
       CASE WHEN r.prd_end_dt < r.prd_start_dt THEN 'end_before_start' ELSE 'differs' END AS issue
FROM crm_prd_info r JOIN clean_products c ON c.prd_id = r.prd_id
WHERE r.prd_end_dt IS DISTINCT FROM c.prd_end_dt""",
)

DATE_SEQUENCE_VIOLATIONS = _with(
    CTE_CLEAN_SALES + "," + CTE_CLEAN_SALES_REPAIRED,
    f"""SELECT sls_ord_num, sls_prd_key, order_date, shipping_date, due_date,
       CASE WHEN a AND b THEN 'both' WHEN a THEN 'order_after_ship' ELSE 'ship_after_due' END AS violation
FROM (SELECT sls_ord_num, sls_prd_key, {_int_date('sls_order_dt')} AS order_date,
             {_int_date('sls_ship_dt')} AS shipping_date, {_int_date('sls_due_dt')} AS due_date
      FROM clean_sales_repaired) d,
     LATERAL (SELECT coalesce(order_date > shipping_date, false) AS a,
                     coalesce(shipping_date > due_date, false) AS b) f
WHERE a OR b""",
)

PRICE_RECOMPUTE_DIFF = f"""SELECT sls_ord_num, sls_prd_key, source_sales, source_quantity, source_price, new_price
FROM (SELECT {_load("nullif(sls_ord_num, '')")} AS sls_ord_num, {_load("nullif(sls_prd_key, '')")} AS sls_prd_key,
             sls_sales AS source_sales, sls_quantity AS source_quantity, sls_price AS source_price,
             {_price('abs(sls_sales)', 'abs(sls_quantity)')} AS new_price
      FROM crm_sales_details)
WHERE source_price IS DISTINCT FROM new_price"""

ORDER_DATE_REPAIRS = _with(
    CTE_CLEAN_SALES + "," + CTE_CLEAN_SALES_REPAIRED,
    """SELECT sls_ord_num, sls_prd_key, raw_order_dt, sls_order_dt AS new_order_dt,
       CASE WHEN fixed THEN 'fix_list' WHEN sls_order_dt IS NULL THEN 'none'
            WHEN date_source = 'shipping' THEN 'shipping' ELSE 'order' END AS source
FROM clean_sales_repaired WHERE raw_order_dt IS DISTINCT FROM sls_order_dt""",
)

INCONSISTENT_ORDER_HEADERS = _with(
    CTE_CLEAN_SALES,
    f"""SELECT sls_ord_num, count(*) AS lines, count(DISTINCT sls_cust_id) AS customers,
       count(DISTINCT od) AS order_dates, count(DISTINCT sd) AS ship_dates,
       count(*) FILTER (WHERE od IS NULL) AS invalid_order_dates
FROM (SELECT sls_ord_num, sls_cust_id, {_int_date('sls_order_dt')} AS od, {_int_date('sls_ship_dt')} AS sd
      FROM clean_sales)
GROUP BY sls_ord_num
HAVING count(DISTINCT sls_cust_id) > 1 OR count(DISTINCT od) > 1 OR count(DISTINCT sd) > 1""",
)

_DEMO_ID = _load("right(nullif(cid, ''), 5)")
_LOC_ID = _load(f"right({_strip("nullif(cid, '')")}, 5)")

ERP_ID_COLLISIONS = f"""SELECT table_name, cid, count(DISTINCT raw) AS raw_ids, count(*) AS rows
FROM (SELECT 'erp_cust_az12' AS table_name, nullif(cid, '') AS raw, {_DEMO_ID} AS cid FROM erp_cust_az12
      UNION ALL
      SELECT 'erp_loc_a101', nullif(cid, ''), {_LOC_ID} FROM erp_loc_a101)
GROUP BY table_name, cid HAVING count(DISTINCT raw) >= 2"""

UNMATCHED_ERP_CUSTOMERS = _with(
    ",".join([CTE_CLEAN_CUSTOMERS, CTE_CLEAN_DEMOGRAPHICS_STRIPPED, CTE_CLEAN_LOCATIONS]),
    """SELECT table_name, cid, count(*) AS rows
FROM (SELECT 'erp_cust_az12' AS table_name, cid FROM clean_demographics_stripped
      UNION ALL SELECT 'erp_loc_a101', cid FROM clean_locations)
WHERE cid IS NOT NULL AND cid NOT IN (SELECT right(cst_key, 5) FROM clean_customers)
GROUP BY table_name, cid""",
)

UNCATEGORIZED_PRODUCTS = _with(
    ",".join([CTE_CLEAN_PRODUCTS, CTE_CLEAN_CATEGORIES, CTE_DIM_PRODUCTS]),
    """SELECT category_id, count(DISTINCT product_number) AS product_numbers, count(*) AS versions
FROM dim_products d WHERE NOT EXISTS (SELECT 1 FROM clean_categories k WHERE k.id = d.category_id)
GROUP BY category_id""",
)

CUSTOMER_ENRICHMENT_COVERAGE = _with(
    ",".join([CTE_CLEAN_CUSTOMERS, CTE_CLEAN_DEMOGRAPHICS_STRIPPED, CTE_CLEAN_DEMOGRAPHICS, CTE_CLEAN_LOCATIONS,
              CTE_DIM_CUSTOMERS, CTE_DIM_CUSTOMERS_LITERAL]),
    _union([
        f"SELECT '{p}' AS profile, '{a}' AS attribute, count(*) AS dim_rows, count({a}) AS with_value FROM {t}"
        for p, t in [("repaired", "dim_customers"), ("literal", "dim_customers_literal")]
        for a in ["country", "birthdate"]
    ]),
)

SALES_ORPHANS = _with(
    CTE_REPAIRED_STAR,
    """SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales,
       CASE WHEN nc AND np THEN 'both' WHEN nc THEN 'customer' ELSE 'product' END AS reason
FROM (SELECT *, (sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT customer_id FROM dim_customers)) AS nc,
             (sls_prd_key IS NULL OR sls_prd_key NOT IN
                (SELECT product_number FROM dim_products WHERE product_number IS NOT NULL)) AS np
      FROM clean_sales_repaired)
WHERE nc OR np""",
)

PRIMARY_KEY_VIOLATIONS = _with(
    CTE_BOTH_STARS,
    _union([
        f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences
FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"""
        for t, k in [("dim_customers", "customer_key"), ("dim_products", "product_key"), ("fact_sales", "sales_key"),
                     ("dim_customers_literal", "customer_id"), ("clean_customers", "cst_id"),
                     ("clean_products", "prd_id"), ("clean_categories", "id")]
    ]),
)

FOREIGN_KEY_VIOLATIONS = _with(
    CTE_BOTH_STARS,
    _union([
        f"""SELECT '{ft}' AS fact_table, '{k}' AS key_column, {k} AS key_value, count(*) AS rows
FROM {f} WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {d}) GROUP BY {k}"""
        for ft, f, k, d in [("fact_sales", "fact_lines", "product_key", "dim_products"),
                            ("fact_sales", "fact_lines", "customer_key", "dim_customers"),
                            ("fact_sales_literal", "fact_lines_literal", "product_key", "dim_products"),
                            ("fact_sales_literal", "fact_lines_literal", "customer_key", "dim_customers_literal")]
    ]),
)

FACT_MULTIPLICATION = _with(
    CTE_BOTH_STARS,
    """SELECT d.product_number, count(*) AS versions, coalesce(sum(r.n), 0) AS repaired_rows,
       coalesce(sum(l.n), 0) AS literal_rows
FROM dim_products d
LEFT JOIN (SELECT product_key, count(*) AS n FROM fact_lines GROUP BY product_key) r USING (product_key)
LEFT JOIN (SELECT product_key, count(*) AS n FROM fact_lines_literal GROUP BY product_key) l USING (product_key)
WHERE d.product_number IS NOT NULL GROUP BY d.product_number""",
)

LITERAL_VS_REPAIRED_TOTALS = _with(
    CTE_BOTH_STARS,
    _union([
        f"""SELECT '{p}' AS profile, (SELECT count(*) FROM {d}) AS customers, count(*) AS fact_rows,
       CAST(sum(sales_amount) AS DECIMAL(20,2)) AS total_sales, sum(quantity) AS total_quantity,
       count(*) FILTER (WHERE order_date IS NULL) AS undated_rows
FROM {f}""" for p, d, f in [("literal", "dim_customers_literal", "fact_lines_literal"),
                             ("repaired", "dim_customers", "fact_lines")]
    ]),
)

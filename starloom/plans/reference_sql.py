"""Reference SQL (DuckDB dialect) stating what the cleaning, dimension and fact jobs return.

Each constant is one query over the raw tables registered as views under their own names
(``crm_cust_info``, ..., ``order_date_fixes``), with birth dates judged as of 2025-01-01. The tests
run them in DuckDB and compare with the Spark jobs row for row. Shared steps are written once as
common table expressions and composed.
"""

from __future__ import annotations

from starloom.schemas import WHITESPACE

AS_OF_SQL = "DATE '2025-01-01'"


def _strip(e: str) -> str:
    return f"trim({e}, '{WHITESPACE}')"


def _load(e: str) -> str:
    """The load pass: strip, then empty -> NULL."""
    return f"nullif({_strip(e)}, '')"


def _decode(e: str, pairs: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs.items())
    return f"(CASE {e} {whens} ELSE {e} END)"


def _int_date(e: str) -> str:
    return (f"(CASE WHEN {e} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST(try_strptime(CAST({e} AS VARCHAR), '%Y%m%d') AS DATE) END)")


def _price(sales: str, qty: str) -> str:
    """Sales over quantity rounded half up to cents, in exact integer cents."""
    return (f"CAST(CASE WHEN {qty} <> 0 AND {sales} IS NOT NULL THEN "
            f"CAST((2 * CAST({sales} * 100 AS BIGINT) + {qty}) // (2 * {qty}) AS DECIMAL(18,0)) * 0.01 "
            f"END AS DECIMAL(10,2))")


_GENDER = {"M": "Male", "F": "Female"}
_MARITAL = {"M": "Married", "S": "Single"}
_LINE = {"R": "Road", "S": "Sport", "M": "Mountain", "T": "Touring"}
_COUNTRY = {"US": "United States", "USA": "United States", "DE": "Germany"}

CTE_CLEAN_CUSTOMERS = f"""
cust_src AS (
  SELECT cst_id, nullif(cst_key, '') AS cst_key, nullif(cst_firstname, '') AS cst_firstname,
         nullif(cst_lastname, '') AS cst_lastname, nullif(cst_marital_status, '') AS cst_marital_status,
         nullif(cst_gndr, '') AS cst_gndr, cst_create_date
  FROM crm_cust_info),
cust_complete AS (
  SELECT * FROM cust_src
  WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL AND cst_firstname IS NOT NULL AND cst_lastname IS NOT NULL
    AND cst_marital_status IS NOT NULL AND cst_gndr IS NOT NULL AND cst_create_date IS NOT NULL),
cust_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC, cst_key, cst_firstname,
                               cst_lastname, cst_marital_status, cst_gndr) AS rn
  FROM cust_complete),
clean_customers AS (
  SELECT cst_id, {_load('cst_key')} AS cst_key, {_load(_strip('cst_firstname'))} AS cst_firstname,
         {_load(_strip('cst_lastname'))} AS cst_lastname,
         {_load(_decode('cst_marital_status', _MARITAL))} AS cst_marital_status,
         {_load(_decode('cst_gndr', _GENDER))} AS cst_gndr, cst_create_date
  FROM cust_ranked WHERE rn = 1)"""

CTE_CLEAN_PRODUCTS = f"""
prd_shaped AS (
  SELECT prd_id, substr(nullif(prd_key, ''), 7) AS prd_key,
         replace(substr(nullif(prd_key, ''), 1, 5), '-', '_') AS prd_subcategory,
         nullif(prd_nm, '') AS prd_nm,
         CAST(CASE WHEN prd_cost IS NULL OR prd_cost < 0 THEN 0 ELSE prd_cost END AS DECIMAL(10,2)) AS prd_cost,
         coalesce({_decode(_strip("nullif(prd_line, '')"), _LINE)}, 'Other') AS prd_line,
         prd_start_dt
  FROM crm_prd_info),
clean_products AS (
  SELECT prd_id, {_load('prd_key')} AS prd_key, {_load('prd_subcategory')} AS prd_subcategory,
         {_load('prd_nm')} AS prd_nm, prd_cost, {_load('prd_line')} AS prd_line, prd_start_dt,
         CASE WHEN prd_key IS NOT NULL THEN CAST(lead(prd_start_dt) OVER (
              PARTITION BY prd_key ORDER BY prd_start_dt NULLS LAST, prd_id) - INTERVAL 1 DAY AS DATE) END AS prd_end_dt
  FROM prd_shaped)"""

CTE_CLEAN_SALES = f"""
sales_fixes AS (SELECT nullif(sls_ord_num, '') AS fix_ord, sls_order_dt AS fix_dt FROM order_date_fixes),
sales_src AS (
  SELECT nullif(s.sls_ord_num, '') AS sls_ord_num, nullif(s.sls_prd_key, '') AS sls_prd_key, s.sls_cust_id,
         CASE WHEN f.fix_ord IS NOT NULL THEN f.fix_dt ELSE s.sls_order_dt END AS sls_order_dt,
         s.sls_ship_dt, s.sls_due_dt, abs(s.sls_sales) AS sls_sales, abs(s.sls_quantity) AS sls_quantity,
         s.sls_order_dt AS raw_order_dt, f.fix_ord IS NOT NULL AS fixed
  FROM crm_sales_details s LEFT JOIN sales_fixes f ON nullif(s.sls_ord_num, '') = f.fix_ord),
clean_sales AS (
  SELECT {_load('sls_ord_num')} AS sls_ord_num, {_load('sls_prd_key')} AS sls_prd_key, sls_cust_id,
         sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
         {_price('sls_sales', 'sls_quantity')} AS sls_price, raw_order_dt, fixed
  FROM sales_src)"""

CTE_CLEAN_SALES_REPAIRED = f"""
sales_dated AS (
  SELECT *, {_int_date('sls_order_dt')} AS od, {_int_date('sls_ship_dt')} AS sd FROM clean_sales),
sales_orders AS (SELECT sls_ord_num AS o, min(od) AS omin, min(sd) AS smin FROM sales_dated GROUP BY sls_ord_num),
clean_sales_repaired AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         CASE WHEN od IS NOT NULL THEN sls_order_dt
              ELSE CAST(strftime(coalesce(omin, CAST(smin - INTERVAL 1 DAY AS DATE)), '%Y%m%d') AS INTEGER) END
           AS sls_order_dt,
         sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price, raw_order_dt, fixed,
         CASE WHEN od IS NOT NULL THEN 'own' WHEN omin IS NOT NULL THEN 'order'
              WHEN smin IS NOT NULL THEN 'shipping' ELSE 'none' END AS date_source
  FROM sales_dated LEFT JOIN sales_orders ON sales_dated.sls_ord_num = sales_orders.o)"""


def _demographics(name: str, strip_id: bool) -> str:
    cid = _strip("nullif(cid, '')") if strip_id else "nullif(cid, '')"
    gen = _strip("nullif(gen, '')")
    return f"""
{name} AS (
  SELECT {_load(f'right({cid}, 5)')} AS cid,
         CASE WHEN bdate <= {AS_OF_SQL} THEN bdate END AS bdate,
         {_load(_decode(gen, _GENDER))} AS gen
  FROM erp_cust_az12)"""


CTE_CLEAN_DEMOGRAPHICS = _demographics("clean_demographics", False)
CTE_CLEAN_DEMOGRAPHICS_STRIPPED = _demographics("clean_demographics_stripped", True)

_LOCATION_ID = f"right({_strip("nullif(cid, '')")}, 5)"

CTE_CLEAN_LOCATIONS = f"""
clean_locations AS (
  SELECT {_load(_LOCATION_ID)} AS cid,
         {_load(_decode(_strip("nullif(cntry, '')"), _COUNTRY))} AS cntry
  FROM erp_loc_a101)"""

CTE_CLEAN_CATEGORIES = f"""
clean_categories AS (
  SELECT {_load("nullif(id, '')")} AS id, {_load("nullif(cat, '')")} AS cat,
         {_load("nullif(subcat, '')")} AS subcat, {_load("nullif(maintenance, '')")} AS maintenance
  FROM erp_px_cat_g1v2)"""

_DIM_CUSTOMER_COLUMNS = """c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         c.cst_gndr AS gender, z.bdate AS birthdate, c.cst_create_date AS create_date"""

CTE_DIM_CUSTOMERS = f"""
erp_z AS (SELECT cid, CASE WHEN count(DISTINCT bdate) = 1 THEN min(bdate) END AS bdate
  FROM clean_demographics_stripped GROUP BY cid),
erp_l AS (SELECT cid, CASE WHEN count(DISTINCT cntry) = 1 THEN min(cntry) END AS cntry
  FROM clean_locations GROUP BY cid),
dim_customers_rows AS (
  SELECT {_DIM_CUSTOMER_COLUMNS}
  FROM clean_customers c LEFT JOIN erp_z z ON z.cid = right(c.cst_key, 5)
       LEFT JOIN erp_l l ON l.cid = right(c.cst_key, 5)),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_id NULLS LAST) AS BIGINT)
           AS customer_key, *
  FROM dim_customers_rows)"""

CTE_DIM_CUSTOMERS_LITERAL = f"""
dim_customers_literal_rows AS (
  SELECT {_DIM_CUSTOMER_COLUMNS}
  FROM clean_customers c LEFT JOIN clean_demographics z ON z.cid = c.cst_key
       LEFT JOIN clean_locations l ON l.cid = c.cst_key),
dim_customers_literal AS (
  SELECT CAST(row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_id NULLS LAST,
              country NULLS LAST, birthdate NULLS LAST) AS BIGINT) AS customer_key, *
  FROM dim_customers_literal_rows)"""

CTE_DIM_PRODUCTS = """
dim_products_rows AS (
  SELECT p.prd_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.prd_subcategory AS category_id,
         k.cat AS category, k.subcat AS subcategory, k.maintenance, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date, p.prd_end_dt AS end_date
  FROM clean_products p LEFT JOIN clean_categories k ON k.id = p.prd_subcategory),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_number NULLS LAST, start_date NULLS LAST, prd_id NULLS LAST)
              AS BIGINT) AS product_key,
         product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line,
         start_date, end_date
  FROM dim_products_rows)"""

_FACT_ORDER = ", ".join(
    f"{c} NULLS LAST" for c in ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                                "due_date", "sales_amount", "quantity", "price"])


def _dated_sales(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT sls_ord_num AS order_number, sls_prd_key, sls_cust_id, {_int_date('sls_order_dt')} AS order_date,
         {_int_date('sls_ship_dt')} AS shipping_date, {_int_date('sls_due_dt')} AS due_date,
         sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
  FROM {source})"""


CTE_FACT_SALES = _dated_sales("fact_src", "clean_sales_repaired") + f""",
fact_versions AS (
  SELECT product_number, product_key, start_date, end_date,
         product_key = min(product_key) OVER (PARTITION BY product_number) AS is_first
  FROM dim_products),
fact_lines AS (
  SELECT s.order_number, v.product_key, c.customer_key, s.order_date, s.shipping_date, s.due_date,
         s.sales_amount, s.quantity, s.price
  FROM fact_src s
  JOIN dim_customers c ON c.customer_id = s.sls_cust_id
  JOIN fact_versions v ON v.product_number = s.sls_prd_key
   AND (v.is_first OR v.start_date <= coalesce(s.order_date, DATE '0001-01-01'))
   AND (v.end_date IS NULL OR coalesce(s.order_date, DATE '0001-01-01') <= v.end_date)),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER}) AS BIGINT) AS sales_key, * FROM fact_lines)"""

CTE_FACT_SALES_LITERAL = _dated_sales("fact_literal_src", "clean_sales") + f""",
fact_lines_literal AS (
  SELECT s.order_number, d.product_key, c.customer_key, s.order_date, s.shipping_date, s.due_date,
         s.sales_amount, s.quantity, s.price
  FROM fact_literal_src s
  JOIN dim_customers_literal c ON c.customer_id IS NOT DISTINCT FROM s.sls_cust_id
  JOIN clean_products p ON p.prd_key IS NOT DISTINCT FROM s.sls_prd_key
  JOIN dim_products d ON d.product_number IS NOT DISTINCT FROM p.prd_key),
fact_sales_literal AS (
  SELECT CAST(row_number() OVER (ORDER BY {_FACT_ORDER}) AS BIGINT) AS sales_key, * FROM fact_lines_literal)"""

# Everything a query over the repaired star schema needs.
CTE_REPAIRED_STAR = ",".join([
    CTE_CLEAN_CUSTOMERS, CTE_CLEAN_PRODUCTS, CTE_CLEAN_SALES, CTE_CLEAN_SALES_REPAIRED,
    CTE_CLEAN_DEMOGRAPHICS_STRIPPED, CTE_CLEAN_LOCATIONS, CTE_CLEAN_CATEGORIES,
    CTE_DIM_CUSTOMERS, CTE_DIM_PRODUCTS, CTE_FACT_SALES,
])
# The literal star schema (its product dimension is the repaired one).
CTE_LITERAL_STAR = ",".join([
    CTE_CLEAN_DEMOGRAPHICS, CTE_DIM_CUSTOMERS_LITERAL, CTE_FACT_SALES_LITERAL,
])
CTE_BOTH_STARS = CTE_REPAIRED_STAR + "," + CTE_LITERAL_STAR


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes}\n{select}"


CLEAN_CUSTOMERS = _with(CTE_CLEAN_CUSTOMERS, "SELECT * FROM clean_customers")
CLEAN_PRODUCTS = _with(CTE_CLEAN_PRODUCTS, "SELECT * FROM clean_products")
CLEAN_SALES = _with(CTE_CLEAN_SALES, "SELECT * EXCLUDE (raw_order_dt, fixed) FROM clean_sales")
CLEAN_SALES_REPAIRED = _with(
    CTE_CLEAN_SALES + "," + CTE_CLEAN_SALES_REPAIRED,
    "SELECT * EXCLUDE (date_source, raw_order_dt, fixed) FROM clean_sales_repaired",
)
CLEAN_DEMOGRAPHICS = _with(CTE_CLEAN_DEMOGRAPHICS, "SELECT * FROM clean_demographics")
CLEAN_LOCATIONS = _with(CTE_CLEAN_LOCATIONS, "SELECT * FROM clean_locations")
CLEAN_CATEGORIES = _with(CTE_CLEAN_CATEGORIES, "SELECT * FROM clean_categories")
DIM_CUSTOMERS = _with(
    ",".join([CTE_CLEAN_CUSTOMERS, CTE_CLEAN_DEMOGRAPHICS_STRIPPED, CTE_CLEAN_LOCATIONS, CTE_DIM_CUSTOMERS]),
    "SELECT * FROM dim_customers",
)
DIM_CUSTOMERS_LITERAL = _with(
    ",".join([CTE_CLEAN_CUSTOMERS, CTE_CLEAN_DEMOGRAPHICS, CTE_CLEAN_LOCATIONS, CTE_DIM_CUSTOMERS_LITERAL]),
    "SELECT * FROM dim_customers_literal",
)
DIM_PRODUCTS = _with(
    ",".join([CTE_CLEAN_PRODUCTS, CTE_CLEAN_CATEGORIES, CTE_DIM_PRODUCTS]), "SELECT * FROM dim_products"
)
PREVIEW_PRODUCTS = _with(
    ",".join([CTE_CLEAN_PRODUCTS, CTE_CLEAN_CATEGORIES, CTE_DIM_PRODUCTS]),
    "SELECT * FROM dim_products ORDER BY product_key LIMIT 10",
)
FACT_SALES = _with(CTE_REPAIRED_STAR, "SELECT * FROM fact_sales")
FACT_SALES_LITERAL = _with(CTE_BOTH_STARS, "SELECT * FROM fact_sales_literal")

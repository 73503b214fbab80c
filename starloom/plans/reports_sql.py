"""Reference SQL (DuckDB dialect) stating what the report jobs in ``starloom.plans.reports`` return.

Each query runs over the repaired star schema built by the common table expressions of
``starloom.plans.reference_sql`` (``fact_lines`` is the fact without its surrogate key)."""

from __future__ import annotations

from starloom.plans.reference_sql import CTE_CLEAN_CATEGORIES, CTE_CLEAN_PRODUCTS, CTE_DIM_PRODUCTS, CTE_REPAIRED_STAR, _with


def _star(select: str) -> str:
    return _with(CTE_REPAIRED_STAR, select)


def _products(select: str) -> str:
    return _with(",".join([CTE_CLEAN_PRODUCTS, CTE_CLEAN_CATEGORIES, CTE_DIM_PRODUCTS]), select)


_FP = "fact_lines f JOIN dim_products p USING (product_key)"
_FC = "fact_lines f JOIN dim_customers c USING (customer_key)"
_YEAR = "CAST(year(f.order_date) AS INTEGER)"
_MONTH = "CAST(month(f.order_date) AS INTEGER)"

REVENUE_BY_MONTH = _star(f"""SELECT {_YEAR} AS order_year, {_MONTH} AS order_month,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT f.order_number) AS orders,
       count(DISTINCT f.customer_key) AS customers, sum(f.quantity) AS quantity
FROM fact_lines f GROUP BY 1, 2""")

REVENUE_BY_COUNTRY = _star(f"""SELECT c.country, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_key) AS customers
FROM {_FC} GROUP BY c.country""")

REVENUE_BY_CATEGORY_YEAR = _star(f"""SELECT p.category, {_YEAR} AS order_year,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue, sum(f.quantity) AS quantity, count(*) AS lines
FROM {_FP} GROUP BY 1, 2""")

REVENUE_BY_PRODUCT_LINE = _star(f"""SELECT p.product_line, {_YEAR} AS order_year,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue, sum(f.quantity) AS quantity,
       count(DISTINCT p.product_number) AS products
FROM {_FP} GROUP BY 1, 2""")

TOP_PRODUCTS_BY_REVENUE = _star(f"""SELECT category, rank, product_number, revenue FROM (
  SELECT category, product_number, revenue,
         CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_number NULLS LAST) AS INTEGER)
           AS rank
  FROM (SELECT p.category, p.product_number, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue
        FROM {_FP} GROUP BY 1, 2))
WHERE rank <= 10""")

CATEGORY_GROWTH_YOY = _with(CTE_REPAIRED_STAR + f""",
cy AS (SELECT p.category, {_YEAR} AS order_year, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue
       FROM {_FP} WHERE f.order_date IS NOT NULL GROUP BY 1, 2)""", """SELECT a.category, a.order_year, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM cy a LEFT JOIN cy b ON b.category IS NOT DISTINCT FROM a.category AND b.order_year = a.order_year - 1""")

PRODUCT_VERSION_SALES = _star("""SELECT p.product_key, p.product_number, p.start_date, p.end_date,
       coalesce(s.lines, 0) AS lines, s.revenue, s.first_order_date, s.last_order_date
FROM dim_products p LEFT JOIN (
  SELECT product_key, count(*) AS lines, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS revenue,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fact_lines GROUP BY product_key) s USING (product_key)""")

PRODUCT_COST_HISTORY = _products("""SELECT product_number, count(*) AS versions,
       arg_min(cost, product_key) AS first_cost, arg_max(cost, product_key) AS last_cost,
       CAST(arg_max(cost, product_key) - arg_min(cost, product_key) AS DECIMAL(11,2)) AS cost_change,
       arg_min({'s': start_date}, product_key).s AS first_start,
       arg_max({'s': start_date}, product_key).s AS last_start
FROM dim_products WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) >= 2""")

CURRENT_PRODUCTS = _products("""SELECT product_key, product_number, product_name, category, subcategory, cost,
       product_line, start_date
FROM (SELECT *, row_number() OVER (PARTITION BY product_number ORDER BY product_key DESC) AS rn
      FROM dim_products WHERE product_number IS NOT NULL)
WHERE rn = 1""")

CUSTOMER_SALES_SUMMARY = _star(f"""SELECT f.customer_key, any_value(c.customer_number) AS customer_number,
       count(DISTINCT f.order_number) AS orders, count(*) AS lines,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM {_FC} GROUP BY f.customer_key""")

CUSTOMERS_WITHOUT_SALES = _star("""SELECT customer_key, customer_id, customer_number, create_date FROM dim_customers
WHERE customer_key NOT IN (SELECT customer_key FROM fact_lines)""")

NEW_CUSTOMERS_BY_MONTH = _star("""SELECT CAST(year(create_date) AS INTEGER) AS create_year,
       CAST(month(create_date) AS INTEGER) AS create_month, count(*) AS new_customers,
       count(*) FILTER (WHERE customer_key IN (SELECT customer_key FROM fact_lines)) AS buyers
FROM dim_customers GROUP BY 1, 2""")

_AGE = """(2025 - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR day(c.birthdate) > 1 THEN 1 ELSE 0 END)"""

SALES_BY_DEMOGRAPHICS = _star(f"""SELECT c.gender, c.marital_status,
       CASE WHEN c.birthdate IS NULL THEN NULL WHEN {_AGE} < 25 THEN '<25' WHEN {_AGE} < 35 THEN '25-34'
            WHEN {_AGE} < 45 THEN '35-44' WHEN {_AGE} < 55 THEN '45-54' WHEN {_AGE} < 65 THEN '55-64'
            ELSE '65+' END AS age_band,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT f.customer_key) AS customers
FROM {_FC} GROUP BY 1, 2, 3""")

SHIPPING_LEAD_TIMES = _star(f"""SELECT {_YEAR} AS order_year, {_MONTH} AS order_month, count(*) AS lines,
       avg(f.shipping_date - f.order_date) AS avg_days_to_ship,
       CAST(max(f.shipping_date - f.order_date) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE f.due_date < f.shipping_date) AS late_lines
FROM fact_lines f WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL GROUP BY 1, 2""")

ORDER_SIZE_DISTRIBUTION = _star("""SELECT lines_per_order, count(*) AS orders, CAST(sum(rev) AS DECIMAL(20,2)) AS revenue
FROM (SELECT order_number, count(*) AS lines_per_order, sum(sales_amount) AS rev FROM fact_lines GROUP BY 1)
GROUP BY lines_per_order""")

CUSTOMER_COHORT_RETENTION = _with(CTE_REPAIRED_STAR + """,
active AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM fact_lines WHERE order_date IS NOT NULL),
cohort AS (SELECT customer_key, min(m) AS cohort_month FROM active GROUP BY customer_key)""",
    """SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
       count(DISTINCT customer_key) AS customers
FROM active JOIN cohort USING (customer_key) GROUP BY 1, 2""")

SALES_ROLLUP_COUNTRY_CATEGORY = _star("""SELECT CASE WHEN grouping(c.country) = 0 AND grouping(p.category) = 0 THEN 'detail'
            WHEN grouping(c.country) = 0 THEN 'country' ELSE 'total' END AS level,
       c.country, p.category, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue, count(*) AS lines
FROM fact_lines f JOIN dim_customers c USING (customer_key) JOIN dim_products p USING (product_key)
GROUP BY ROLLUP (c.country, p.category)""")

RUNNING_REVENUE_BY_DAY = _star("""SELECT order_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_revenue
FROM (SELECT order_date, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS revenue FROM fact_lines
      WHERE order_date IS NOT NULL GROUP BY order_date)""")

CUSTOMER_ORDER_GAPS = _star("""SELECT customer_key, count(*) AS order_days, avg(gap) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_key, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_key, order_date FROM fact_lines WHERE order_date IS NOT NULL))
GROUP BY customer_key""")

REVENUE_BY_SUBCATEGORY_MONTH = _star(f"""SELECT p.category, p.subcategory, {_YEAR} AS order_year, {_MONTH} AS order_month,
       CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS revenue, sum(f.quantity) AS quantity, count(*) AS lines
FROM {_FP} GROUP BY 1, 2, 3, 4""")

LATE_LINE_ARRIVALS = """
WITH lines AS (
  SELECT load_seq, sls_ord_num, sls_prd_key,
         CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
              THEN try_cast(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_date
  FROM crm_sales_loads),
loads AS (
  SELECT load_seq, lag(max(order_date)) OVER (ORDER BY load_seq) AS previous_newest_date FROM lines GROUP BY load_seq)
SELECT load_seq, sls_ord_num, sls_prd_key, order_date, previous_newest_date,
       CAST(previous_newest_date - order_date AS INTEGER) AS days_late
FROM lines JOIN loads USING (load_seq) WHERE order_date < previous_newest_date
"""

CUSTOMER_LIFETIME_VALUE = _star("""SELECT c.customer_key, c.customer_number,
       CAST(coalesce(sum(f.sales_amount), 0) AS DECIMAL(20,2)) AS revenue, count(DISTINCT f.order_number) AS orders,
       CAST(DATE '2025-01-01' - min(f.order_date) AS INTEGER) AS tenure_days,
       CAST(count(DISTINCT date_trunc('month', f.order_date)) AS INTEGER) AS active_months,
       CAST(coalesce(sum(f.sales_amount), 0) AS DOUBLE) / nullif(count(DISTINCT date_trunc('month', f.order_date)), 0)
         AS revenue_per_active_month
FROM dim_customers c LEFT JOIN fact_lines f
  ON f.customer_key = c.customer_key AND (f.order_date IS NULL OR f.order_date <= DATE '2025-01-01')
GROUP BY 1, 2""")

PROFIT_CHANGE_BY_CAUSE = _star(f"""SELECT category, order_year, round(sum(s1 - c1), 2)::DECIMAL(20,2) AS profit,
       round(sum(s0 - c0), 2)::DECIMAL(20,2) AS prior_profit,
       round(coalesce(sum((q1 - q0) * (s0 - c0) / q0), 0), 2)::DECIMAL(20,2) AS volume_effect,
       round(coalesce(sum(q1 * (s1 / q1 - s0 / q0)), 0), 2)::DECIMAL(20,2) AS price_effect,
       round(coalesce(sum(q1 * (c0 / q0 - c1 / q1)), 0), 2)::DECIMAL(20,2) AS cost_effect,
       round(coalesce(sum(CASE WHEN q0 IS NULL THEN s1 - c1 WHEN q1 IS NULL THEN c0 - s0 END), 0), 2)::DECIMAL(20,2) AS range_effect
FROM (SELECT coalesce(a.category, b.category) AS category, coalesce(a.y, b.y + 1) AS order_year,
             a.q AS q1, a.s AS s1, a.c AS c1, b.q AS q0, b.s AS s0, b.c AS c0
      FROM yearly a FULL JOIN yearly b
        ON a.category IS NOT DISTINCT FROM b.category AND a.product_number = b.product_number AND a.y = b.y + 1)
GROUP BY 1, 2 HAVING count(q1) > 0 AND count(q0) > 0""".replace("yearly", f"""(
  SELECT p.category, p.product_number, {_YEAR} AS y, sum(f.quantity)::DOUBLE AS q, sum(f.sales_amount)::DOUBLE AS s,
         sum(f.quantity * coalesce(p.cost, 0))::DOUBLE AS c
  FROM {_FP} WHERE f.order_date IS NOT NULL AND f.sales_amount IS NOT NULL AND f.quantity > 0 GROUP BY 1, 2, 3)"""))

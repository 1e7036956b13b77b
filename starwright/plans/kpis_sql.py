"""Reference SQL for the KPI jobs, written for DuckDB over the raw source tables.

Each constant states independently what the matching job in ``starwright.jobs``
returns for the standard reporting range (2022-01-01 to 2024-03-31, names as of
2024-04-30). The tests run both and compare.
"""

LINES_CTE = """
WITH d AS (SELECT DISTINCT * FROM src_order_details),
o AS (
  SELECT *, rtrim(customer_id) AS cid FROM src_orders
  WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2024-03-31'
),
ow AS (SELECT * FROM o WHERE order_id IN (SELECT order_id FROM src_order_details)),
l AS (
  SELECT o.order_id, o.cid AS customer_id, o.employee_id, o.order_date,
         CAST(date_trunc('month', o.order_date) AS DATE) AS month,
         o.shipped_date, o.ship_via, o.freight, o.ship_country, o.ship_region,
         d.product_id, d.unit_price, d.quantity,
         CAST(round(CAST(d.discount AS DOUBLE), 4) AS DECIMAL(5,4)) AS discount,
         d.unit_price * d.quantity * (1 - CAST(round(CAST(d.discount AS DOUBLE), 4) AS DECIMAL(5,4))) AS lt
  FROM d JOIN o USING (order_id)
),
cust AS (
  SELECT cid, company_name FROM (
    SELECT rtrim(customer_id) AS cid, company_name,
           row_number() OVER (PARTITION BY rtrim(customer_id) ORDER BY extracted_on DESC) AS rn
    FROM src_customers WHERE extracted_on <= DATE '2024-04-30') WHERE rn = 1
),
emp AS (
  SELECT employee_id, ename FROM (
    SELECT employee_id, first_name || ' ' || last_name AS ename,
           row_number() OVER (PARTITION BY employee_id ORDER BY extracted_on DESC) AS rn
    FROM src_employees WHERE extracted_on <= DATE '2024-04-30') WHERE rn = 1
),
prod AS (
  SELECT p.product_id, p.product_name, c.category_name FROM (
    SELECT product_id, product_name, category_id,
           row_number() OVER (PARTITION BY product_id ORDER BY extracted_on DESC) AS rn
    FROM src_products WHERE extracted_on <= DATE '2024-04-30') p
  LEFT JOIN src_categories c ON p.category_id = c.category_id
  WHERE p.rn = 1
),
nl AS (
  SELECT l.*,
    CASE WHEN l.customer_id IS NULL THEN NULL ELSE coalesce(cust.company_name, 'Unknown') END AS customer_name,
    CASE WHEN l.employee_id IS NULL THEN NULL ELSE coalesce(emp.ename, 'Unknown Unknown') END AS employee_name,
    CASE WHEN prod.product_id IS NULL THEN 'Unknown' ELSE prod.product_name END AS product_name,
    prod.category_name AS category_name,
    CASE WHEN l.ship_via IS NULL THEN NULL ELSE coalesce(s.company_name, 'Unknown') END AS shipper_name
  FROM l
  LEFT JOIN cust ON l.customer_id = cust.cid
  LEFT JOIN emp ON l.employee_id = emp.employee_id
  LEFT JOIN prod ON l.product_id = prod.product_id
  LEFT JOIN src_shippers s ON l.ship_via = s.shipper_id
)
"""

_RUN = "OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ALL = "OVER ()"

REVENUE_BY_MONTH_SQL = LINES_CTE + "SELECT month, CAST(sum(lt) AS DOUBLE) AS revenue FROM l GROUP BY month"

TOTAL_REVENUE_SQL = LINES_CTE + f"""
SELECT month, CAST(sum(r) {_RUN} AS DOUBLE) AS total_revenue
FROM (SELECT month, sum(lt) AS r FROM l GROUP BY month)"""

TOTAL_ORDERS_SQL = LINES_CTE + f"""
SELECT month, CAST(sum(n) {_RUN} AS BIGINT) AS total_orders
FROM (SELECT month, count(DISTINCT order_id) AS n FROM l GROUP BY month)"""

TOTAL_QUANTITY_SQL = LINES_CTE + f"""
SELECT month, CAST(sum(q) {_RUN} AS BIGINT) AS total_quantity
FROM (SELECT month, sum(quantity) AS q FROM l GROUP BY month)"""

AVG_ORDER_VALUE_SQL = LINES_CTE + f"""
SELECT month, CAST(sum(r) {_RUN} AS DOUBLE) / (SELECT count(DISTINCT order_id) FROM l) AS avg_order_value
FROM (SELECT month, sum(lt) AS r FROM l GROUP BY month)"""

AOV_BY_MONTH_SQL = LINES_CTE + """
SELECT month, CAST(sum(lt) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value FROM l GROUP BY month"""

TOTAL_FREIGHT_SQL = LINES_CTE + f"""
SELECT month, CAST(sum(f) {_RUN} AS DOUBLE) AS total_freight
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(coalesce(freight, 0)) AS f
      FROM ow GROUP BY 1)"""

YOY_GROWTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM src_order_details),
l AS (
  SELECT o.order_date,
         d.unit_price * d.quantity * (1 - CAST(round(CAST(d.discount AS DOUBLE), 4) AS DECIMAL(5,4))) AS lt
  FROM d JOIN src_orders o USING (order_id)
),
y AS (SELECT sum(CASE WHEN year(order_date) = 2022 THEN lt END) AS b,
             coalesce(sum(CASE WHEN year(order_date) = 2023 THEN lt END), 0) AS c FROM l)
SELECT CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE round(CAST(c - b AS DOUBLE) * 100.0 / CAST(b AS DOUBLE), 2) END AS yoy_growth FROM y"""

REVENUE_BY_YEAR_SQL = LINES_CTE + """
SELECT 'CY ' || CAST(year(order_date) AS VARCHAR) AS year_label, CAST(sum(lt) AS DOUBLE) AS revenue
FROM l GROUP BY 1"""

REVENUE_BY_QUARTER_SQL = LINES_CTE + """
SELECT 'Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter_label, CAST(sum(lt) AS DOUBLE) AS revenue
FROM l GROUP BY 1"""


def _running_distinct(entity: str, out: str, where: str = "TRUE", source: str = "l") -> str:
    return LINES_CTE + f"""
SELECT month, CAST(sum(n) {_RUN} AS BIGINT) AS {out} FROM (
  SELECT month, count(*) AS n FROM (
    SELECT {entity} AS e, min(month) AS month FROM {source} WHERE {where} GROUP BY {entity})
  GROUP BY month)"""


DISTINCT_PRODUCTS_SQL = _running_distinct("product_id", "distinct_products")
DISTINCT_CATEGORIES_SQL = _running_distinct("category_name", "distinct_categories", "category_name IS NOT NULL", "nl")
DISTINCT_CUSTOMERS_SQL = _running_distinct("customer_id", "distinct_customers")
DISTINCT_EMPLOYEES_SQL = _running_distinct("employee_id", "distinct_employees")


def _per_entity(entity: str, out: str) -> str:
    return LINES_CTE + f"""
SELECT month, CAST(sum(r) {_RUN} AS DOUBLE)
       / (SELECT count(DISTINCT {entity}) FROM l WHERE {entity} IS NOT NULL) AS {out}
FROM (SELECT month, sum(lt) AS r FROM l GROUP BY month)"""


REVENUE_PER_CUSTOMER_SQL = _per_entity("customer_id", "revenue_per_customer")
REVENUE_PER_EMPLOYEE_SQL = _per_entity("employee_id", "revenue_per_employee")


def _top_one(name: str, out: str) -> str:
    return LINES_CTE + f"""
SELECT {name} AS {out} FROM (SELECT {name}, sum(lt) AS r FROM nl GROUP BY {name})
ORDER BY r DESC, {name} ASC NULLS LAST LIMIT 1"""


TOP_CATEGORY_SQL = _top_one("category_name", "top_category")
TOP_PRODUCT_SQL = _top_one("product_name", "top_product")
TOP_CUSTOMER_SQL = _top_one("customer_name", "top_customer")
TOP_COUNTRY_SQL = _top_one("ship_country", "top_country")
TOP_PERFORMER_SQL = _top_one("employee_name", "top_performer")

REVENUE_BY_CATEGORY_SQL = LINES_CTE + """
SELECT category_name, CAST(sum(lt) AS DOUBLE) AS revenue FROM nl GROUP BY category_name"""


def _top_k(name: str, k: int = 10, where: str = "TRUE") -> str:
    return LINES_CTE + f"""
SELECT {name}, revenue FROM (
  SELECT {name}, CAST(sum(lt) AS DOUBLE) AS revenue, sum(lt) AS r FROM nl WHERE {where} GROUP BY {name}
  ORDER BY r DESC, {name} ASC NULLS LAST LIMIT {k})"""


TOP_PRODUCTS_SQL = _top_k("product_name")
TOP_CUSTOMERS_SQL = _top_k("customer_name")
REVENUE_BY_REGION_SQL = _top_k("ship_region", where="ship_region IS NOT NULL")

DISCOUNT_BY_CATEGORY_SQL = LINES_CTE + """
SELECT category_name, CAST(avg(discount) AS DOUBLE) AS avg_discount FROM nl GROUP BY category_name"""

PRODUCT_COMPARISON_SQL = LINES_CTE + """
SELECT product_name, CAST(r AS DOUBLE) AS revenue, units_sold, avg_unit_price FROM (
  SELECT product_name, sum(lt) AS r, CAST(sum(quantity) AS BIGINT) AS units_sold,
         CAST(avg(unit_price) AS DOUBLE) AS avg_unit_price
  FROM nl GROUP BY product_name ORDER BY r DESC, product_name ASC LIMIT 10)"""

REVENUE_BY_COUNTRY_SQL = LINES_CTE + """
SELECT CASE ship_country
  WHEN 'Argentina' THEN 'ARG' WHEN 'Austria' THEN 'AUT' WHEN 'Belgium' THEN 'BEL' WHEN 'Brazil' THEN 'BRA'
  WHEN 'Canada' THEN 'CAN' WHEN 'Denmark' THEN 'DNK' WHEN 'Finland' THEN 'FIN' WHEN 'France' THEN 'FRA'
  WHEN 'Germany' THEN 'DEU' WHEN 'Ireland' THEN 'IRL' WHEN 'Italy' THEN 'ITA' WHEN 'Mexico' THEN 'MEX'
  WHEN 'Norway' THEN 'NOR' WHEN 'Poland' THEN 'POL' WHEN 'Portugal' THEN 'PRT' WHEN 'Spain' THEN 'ESP'
  WHEN 'Sweden' THEN 'SWE' WHEN 'Switzerland' THEN 'CHE' WHEN 'UK' THEN 'GBR' WHEN 'USA' THEN 'USA'
  WHEN 'Venezuela' THEN 'VEN' ELSE 'unknown' END AS iso3,
  CAST(sum(lt) AS DOUBLE) AS revenue
FROM l GROUP BY 1"""

CUSTOMERS_BY_COUNTRY_SQL = LINES_CTE + """
SELECT ship_country, customers FROM (
  SELECT ship_country, count(DISTINCT customer_id) AS customers FROM l GROUP BY ship_country
  ORDER BY customers DESC, ship_country ASC NULLS LAST LIMIT 10)"""

REVENUE_BY_EMPLOYEE_SQL = LINES_CTE + """
SELECT employee_name, CAST(sum(lt) AS DOUBLE) AS revenue FROM nl GROUP BY employee_name"""

ORDERS_BY_EMPLOYEE_SQL = LINES_CTE + """
SELECT employee_name, count(DISTINCT order_id) AS orders FROM nl GROUP BY employee_name"""

REVENUE_BY_SHIPPER_SQL = LINES_CTE + """
SELECT shipper_name, CAST(sum(lt) AS DOUBLE) AS revenue FROM nl GROUP BY shipper_name"""

PCT_SHIPPED_SQL = LINES_CTE + f"""
SELECT month, 100.0 * sum(s) {_RUN} / sum(n) {_RUN} AS pct_shipped FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n, count(shipped_date) AS s
  FROM ow GROUP BY 1)"""

DAYS_TO_SHIP_SQL = LINES_CTE + f"""
SELECT month, CAST(sum(dd) {_RUN} AS DOUBLE) / sum(n) {_RUN} AS avg_days_to_ship FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         sum(date_diff('day', order_date, shipped_date)) AS dd, count(*) AS n
  FROM ow WHERE shipped_date IS NOT NULL GROUP BY 1)"""

SHIPPED_VS_PENDING_SQL = LINES_CTE + """
SELECT count(shipped_date) AS shipped, count(*) - count(shipped_date) AS pending FROM ow"""

DAYS_TO_SHIP_BY_SHIPPER_SQL = LINES_CTE + """
SELECT coalesce(s.company_name, 'Unknown') AS shipper_name,
       round(avg(CAST(date_diff('day', ow.order_date, ow.shipped_date) AS DOUBLE)), 1) AS avg_days
FROM ow LEFT JOIN src_shippers s ON ow.ship_via = s.shipper_id
WHERE ow.shipped_date IS NOT NULL AND ow.ship_via IS NOT NULL
GROUP BY 1"""

ON_TIME_SHIPPING_SQL = LINES_CTE + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS shipped,
       count(*) FILTER (WHERE required_date IS NOT NULL AND shipped_date <= required_date) AS on_time,
       100.0 * count(*) FILTER (WHERE required_date IS NOT NULL AND shipped_date <= required_date) / count(*) AS pct_on_time
FROM ow WHERE shipped_date IS NOT NULL GROUP BY 1"""

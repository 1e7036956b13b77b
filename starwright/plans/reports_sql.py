"""Reference SQL for the reports, written for DuckDB over the raw source tables.

The tests run each report and its statement here and compare the results.
"""

from starwright.jobs_sql import MESSAGES_CTE
from starwright.plans import kpis_sql

SALES_CTE = """
WITH RECURSIVE l AS (
  SELECT o.order_id, o.employee_id,
         d.unit_price * d.quantity * (1 - CAST(round(CAST(d.discount AS DOUBLE), 4) AS DECIMAL(5,4))) AS lt
  FROM (SELECT DISTINCT * FROM src_order_details) d JOIN src_orders o USING (order_id)
)"""

REVENUE_BY_SALES_REGION_SQL = SALES_CTE + """,
r AS (
  SELECT DISTINCT p.employee_id,
         CASE t.region_id WHEN 1 THEN 'Eastern' WHEN 2 THEN 'Western' WHEN 3 THEN 'Northern' ELSE 'Southern' END AS sales_region
  FROM src_employee_territories p JOIN src_territories t USING (territory_id)
  WHERE p.extracted_on = DATE '2024-04-30' AND t.region_id BETWEEN 1 AND 4
    AND p.employee_id IN (SELECT employee_id FROM src_employees WHERE extracted_on <= DATE '2024-04-30')
)
SELECT r.sales_region, count(DISTINCT l.employee_id), count(DISTINCT l.order_id), CAST(sum(l.lt) AS DOUBLE)
FROM l LEFT JOIN r ON l.employee_id = r.employee_id GROUP BY 1"""

REVENUE_BY_TEAM_SQL = SALES_CTE + """,
e AS (
  SELECT employee_id, first_name || ' ' || last_name AS employee_name, reports_to FROM src_employees
  WHERE extracted_on <= DATE '2024-04-30'
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extracted_on DESC) = 1
),
own AS (SELECT e.employee_id, coalesce(sum(l.lt), 0) AS revenue FROM e LEFT JOIN l USING (employee_id) GROUP BY 1),
team AS (
  SELECT employee_id AS lead_id, employee_id AS member_id FROM e
  UNION
  SELECT t.lead_id, e.employee_id FROM team t JOIN e ON e.reports_to = t.member_id
)
SELECT e.employee_id, e.employee_name, count(*), CAST(any_value(mine.revenue) AS DOUBLE), CAST(sum(own.revenue) AS DOUBLE)
FROM e JOIN team t ON t.lead_id = e.employee_id JOIN own ON own.employee_id = t.member_id
JOIN own mine ON mine.employee_id = e.employee_id GROUP BY 1, 2"""

TILES = {
    "Total Orders": ("total_orders", kpis_sql.TOTAL_ORDERS_SQL),
    "Total Quantity": ("total_quantity", kpis_sql.TOTAL_QUANTITY_SQL),
    "Distinct Products Sold": ("distinct_products", kpis_sql.DISTINCT_PRODUCTS_SQL),
    "Categories Count": ("distinct_categories", kpis_sql.DISTINCT_CATEGORIES_SQL),
    "Distinct Customers": ("distinct_customers", kpis_sql.DISTINCT_CUSTOMERS_SQL),
    "Distinct Employees": ("distinct_employees", kpis_sql.DISTINCT_EMPLOYEES_SQL),
}

COUNT_TILES_SQL = "SELECT tile, n, format('{:,}', n) FROM (" + " UNION ALL ".join(
    f"SELECT '{tile}' AS tile, CAST(coalesce((SELECT arg_max({value}, month) FROM ({sql})), 0) AS BIGINT) AS n"
    for tile, (value, sql) in TILES.items()
) + ")"

FEED_AUDIT_SQL = MESSAGES_CTE + """,
c AS (
  SELECT CASE capture_instance WHEN 'dbo_Orders' THEN 'Orders' ELSE 'OrderDetails' END AS table_name,
         lower(hex(start_lsn)) AS lsn, CASE operation WHEN 1 THEN 'D' WHEN 2 THEN 'I' ELSE 'U' END AS op, order_id,
         CASE WHEN capture_instance = 'dbo_Order_Details' THEN product_id END AS product_id, 1 AS captured, 0 AS delivered
  FROM cdc_changes WHERE operation <> 3
  UNION ALL
  SELECT table_, lsn_, op_, oid, CASE WHEN table_ = 'OrderDetails' THEN pid END, 0, 1
  FROM v WHERE valid AND table_ IN ('Orders', 'OrderDetails')
),
n AS (
  SELECT table_name, lsn, op, order_id, product_id, CAST(sum(captured) AS BIGINT) AS captured, CAST(sum(delivered) AS BIGINT) AS delivered
  FROM c GROUP BY ALL
)
SELECT *, CASE WHEN delivered < captured THEN 'lost' WHEN captured = 0 THEN 'unknown' ELSE 'repeated' END
FROM n WHERE captured <> delivered"""

CURRENT_CTE = """
WITH h AS (
  SELECT * FROM (
    SELECT order_id, rtrim(customer_id) AS customer_id, employee_id, ship_via, order_date, shipped_date, ship_country, ship_region, ship_city,
           freight, 2 AS operation, ''::BLOB AS lsn, ''::BLOB AS seq
    FROM src_orders
    UNION ALL
    SELECT order_id, rtrim(customer_id), employee_id, ship_via, order_date, shipped_date, ship_country, ship_region, ship_city,
           freight, operation, start_lsn, seqval
    FROM cdc_changes WHERE capture_instance = 'dbo_Orders' AND operation <> 3)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC, seq DESC) = 1
),
d AS (
  SELECT * FROM (
    SELECT order_id, product_id, unit_price, quantity, discount, 2 AS operation, ''::BLOB AS lsn, ''::BLOB AS seq FROM src_order_details
    UNION ALL
    SELECT order_id, product_id, unit_price, quantity, discount, operation, start_lsn, seqval
    FROM cdc_changes WHERE capture_instance = 'dbo_Order_Details' AND operation <> 3 AND product_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY lsn DESC, seq DESC) = 1
),
l AS (
  SELECT h.*, d.product_id, d.unit_price, d.quantity, CAST(round(CAST(d.discount AS DOUBLE), 4) AS DECIMAL(5,4)) AS discount,
         octet_length(h.lsn) + octet_length(d.lsn) > 0 AS touched,
         coalesce(d.unit_price * d.quantity * (1 - CAST(round(CAST(d.discount AS DOUBLE), 4) AS DECIMAL(5,4))), 0) AS lt
  FROM d JOIN h USING (order_id) WHERE d.operation <> 1 AND h.operation <> 1
)"""

MISSING_MEMBERS_SQL = CURRENT_CTE + """,
u AS (
  SELECT 'product' AS dimension, CAST(product_id AS VARCHAR) AS business_id, order_id, lt, order_date FROM l
  WHERE product_id NOT IN (SELECT product_id FROM src_products)
  UNION ALL
  SELECT 'customer', customer_id, order_id, lt, order_date FROM l
  WHERE customer_id NOT IN (SELECT rtrim(customer_id) FROM src_customers)
  UNION ALL
  SELECT 'employee', CAST(employee_id AS VARCHAR), order_id, lt, order_date FROM l
  WHERE employee_id NOT IN (SELECT employee_id FROM src_employees)
  UNION ALL
  SELECT 'shipper', CAST(ship_via AS VARCHAR), order_id, lt, order_date FROM l
  WHERE ship_via NOT IN (SELECT shipper_id FROM src_shippers)
)
SELECT dimension, business_id, count(*), count(DISTINCT order_id), CAST(sum(lt) AS DOUBLE), min(order_date) FROM u GROUP BY 1, 2"""


FLAT_LINES_SQL = CURRENT_CTE + """,
days(touched, day) AS (VALUES (true, DATE '2024-05-08'), (false, DATE '2024-04-30')),
p AS (
  SELECT touched, product_id, product_name, category_name
  FROM src_products JOIN days ON extracted_on <= day LEFT JOIN src_categories USING (category_id)
  QUALIFY row_number() OVER (PARTITION BY touched, product_id ORDER BY extracted_on DESC) = 1
),
c AS (
  SELECT touched, rtrim(customer_id) AS customer_id, company_name FROM src_customers JOIN days ON extracted_on <= day
  QUALIFY row_number() OVER (PARTITION BY touched, rtrim(customer_id) ORDER BY extracted_on DESC) = 1
),
e AS (
  SELECT touched, employee_id, first_name || ' ' || last_name AS employee_name FROM src_employees JOIN days ON extracted_on <= day
  QUALIFY row_number() OVER (PARTITION BY touched, employee_id ORDER BY extracted_on DESC) = 1
)
SELECT l.order_id, l.product_id, coalesce(p.product_name, 'Unknown'), p.category_name,
       l.customer_id, CASE WHEN l.customer_id IS NOT NULL THEN coalesce(c.company_name, 'Unknown') END,
       l.employee_id, CASE WHEN l.employee_id IS NOT NULL THEN coalesce(e.employee_name, 'Unknown Unknown') END,
       l.ship_via, CASE WHEN l.ship_via IS NOT NULL THEN coalesce(s.company_name, 'Unknown') END,
       l.order_date, l.shipped_date, l.ship_country, l.ship_region, l.ship_city, l.unit_price, l.quantity, l.discount, l.freight,
       CAST(l.lt AS DOUBLE)
FROM l LEFT JOIN p USING (touched, product_id) LEFT JOIN c USING (touched, customer_id) LEFT JOIN e USING (touched, employee_id)
LEFT JOIN src_shippers s ON l.ship_via = s.shipper_id"""

# Months without a live line have no row. Freight counts once per order.
LIVE_SALES_BY_MONTH_SQL = CURRENT_CTE + """,
o AS (
  SELECT order_id, date_trunc('month', any_value(order_date)) AS month, sum(quantity) AS quantity, sum(lt) AS revenue, max(freight) AS freight
  FROM l GROUP BY order_id
)
SELECT CAST(month AS DATE), count(*), coalesce(sum(quantity), 0), CAST(coalesce(sum(revenue), 0) AS DOUBLE), CAST(coalesce(sum(freight), 0) AS DOUBLE)
FROM o GROUP BY 1"""

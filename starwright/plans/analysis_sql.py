"""Reference SQL for order analysis, rejects and extract comparison, written for DuckDB over the raw source tables.

The tests run each job and its statement here and compare the results.
"""

FULFILMENT_CALENDAR_SQL = """
WITH o AS (SELECT * FROM src_orders WHERE order_id IN (SELECT order_id FROM src_order_details)),
d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2024-05-01', INTERVAL 1 DAY))
SELECT day, dayname(day), CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END,
       (SELECT count(*) FROM o WHERE order_date = day), (SELECT count(*) FROM o WHERE required_date = day),
       (SELECT count(*) FROM o WHERE shipped_date = day),
       (SELECT count(*) FROM o WHERE order_date <= day AND (shipped_date IS NULL OR shipped_date > day)),
       (SELECT count(*) FROM o WHERE order_date <= day AND (shipped_date IS NULL OR shipped_date > day) AND required_date < day)
FROM d"""

ORDERS_BY_WEEKDAYS_SQL = """
SELECT isodow(order_date), dayname(order_date), isodow(shipped_date), dayname(shipped_date), count(*)
FROM src_orders WHERE order_id IN (SELECT order_id FROM src_order_details) GROUP BY ALL"""

CUSTOMER_RETENTION_SQL = """
WITH l AS (
  SELECT rtrim(o.customer_id, ' ') AS c, date_trunc('month', o.order_date) AS m,
         d.unit_price * d.quantity * (1 - CAST(round(CAST(d.discount AS DOUBLE), 4) AS DECIMAL(5,4))) AS amount
  FROM (SELECT DISTINCT * FROM src_order_details) d JOIN src_orders o USING (order_id)
  WHERE o.order_date IS NOT NULL AND o.customer_id IS NOT NULL
),
f AS (SELECT c, min(m) AS cohort FROM l GROUP BY c),
size AS (SELECT cohort, count(*) AS customers FROM f GROUP BY cohort),
grid AS (
  SELECT cohort, customers, CAST(unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM l)) + 1)) AS INTEGER) AS k FROM size
),
a AS (SELECT cohort, date_diff('month', cohort, m) AS k, count(DISTINCT c) AS active, sum(amount) AS revenue FROM l JOIN f USING (c) GROUP BY 1, 2)
SELECT CAST(cohort AS DATE), k, customers, coalesce(active, 0), 100.0 * coalesce(active, 0) / customers, CAST(coalesce(revenue, 0) AS DOUBLE)
FROM grid LEFT JOIN a USING (cohort, k)"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM src_order_details JOIN src_orders USING (order_id) WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS both_ FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2
)
SELECT p.a, p.b, both_, na.orders, nb.orders, CAST(both_ AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.orders AS DOUBLE) * nb.orders)
FROM p JOIN n na ON na.product_id = p.a JOIN n nb ON nb.product_id = p.b"""

LOAD_REJECTS_SQL = """
WITH known AS (
  SELECT order_id FROM src_orders
  UNION SELECT order_id FROM cdc_changes WHERE capture_instance = 'dbo_Orders' AND operation IN (1, 2, 4, 5)
),
r AS (
  SELECT 'snapshot' AS source, order_id, product_id, NULL AS lsn, NULL AS seq, NULL AS operation,
         CASE WHEN order_id NOT IN (SELECT order_id FROM known) THEN 'no order' END AS reason
  FROM (SELECT DISTINCT * FROM src_order_details)
  UNION ALL
  SELECT capture_instance, order_id, product_id, lower(hex(start_lsn)), lower(hex(seqval)), operation,
         CASE WHEN capture_instance NOT IN ('dbo_Orders', 'dbo_Order_Details') THEN 'unknown table'
              WHEN operation NOT IN (1, 2, 4, 5) THEN 'unknown operation'
              WHEN capture_instance = 'dbo_Order_Details' AND product_id IS NULL THEN 'no product'
              WHEN capture_instance = 'dbo_Order_Details' AND order_id NOT IN (SELECT order_id FROM known) THEN 'no order' END
  FROM cdc_changes WHERE operation <> 3
)
SELECT * FROM r WHERE reason IS NOT NULL"""


def _extract_changes_sql(dimension: str, key: str, attributes: tuple[str, ...]) -> str:
    """One dimension's differences between the extract of 2024-05-08 and the latest earlier one of each id."""
    compared = " UNION ALL ".join(
        f"SELECT id, 'changed', '{c}', CAST(o.{c} AS VARCHAR), CAST(n.{c} AS VARCHAR) FROM o JOIN n USING (id) WHERE o.{c} IS DISTINCT FROM n.{c}"
        for c in attributes)
    return f"""
SELECT '{dimension}', * FROM (
  WITH s AS (SELECT DISTINCT rtrim(CAST({key} AS VARCHAR), ' ') AS id, extracted_on, {', '.join(attributes)} FROM src_{dimension}s),
  n AS (SELECT * FROM s WHERE extracted_on = DATE '2024-05-08'),
  o AS (SELECT * FROM s WHERE extracted_on < DATE '2024-05-08' QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_on DESC) = 1)
  SELECT id, 'new', NULL, NULL, NULL FROM n WHERE id NOT IN (SELECT id FROM o)
  UNION ALL SELECT id, 'missing', NULL, NULL, NULL FROM o WHERE id NOT IN (SELECT id FROM n)
  UNION ALL {compared}
)"""


DIMENSION_CHANGES_SQL = " UNION ALL ".join([
    _extract_changes_sql("supplier", "supplier_id", ("company_name", "contact_name", "contact_title", "phone", "address", "country", "region", "city", "postal_code")),
    _extract_changes_sql("customer", "customer_id", ("company_name", "contact_name", "contact_title", "phone", "country", "region", "city", "postal_code")),
    _extract_changes_sql("product", "product_id", ("product_name", "supplier_id", "category_id", "quantity_per_unit", "unit_price", "discontinued")),
    _extract_changes_sql("employee", "employee_id", (
        "last_name", "first_name", "title", "title_of_courtesy", "birth_date", "hire_date", "country", "region", "city", "postal_code")),
])

DEFAULTS_SQL = """
SELECT start_lsn, seqval, operation, supplier_id, company_name, contact_name,
       CASE operation WHEN 2 THEN 1 ELSE 0 END, DATE '1970-01-01', CASE operation WHEN 2 THEN DATE '2099-12-31' END
FROM cdc_supplier_changes WHERE operation IN (1, 2)"""

"""Reference SQL for jobs in ``starwright.jobs`` whose result SQL can state directly.

Written for DuckDB over the raw source tables (views named like the tables);
the tests run each job and its statement and compare the rows.
"""

_DAYS = "DATE '2024-04-29', DATE '2024-04-30', DATE '2024-05-08'"

DIM_GEOGRAPHY_SQL = f"""
WITH t AS (
  SELECT extracted_on AS d, country, region, city, postal_code FROM src_customers WHERE extracted_on IN ({_DAYS})
  UNION ALL SELECT extracted_on, country, region, city, postal_code FROM src_suppliers WHERE extracted_on IN ({_DAYS})
  UNION ALL SELECT extracted_on, country, region, city, postal_code FROM src_employees WHERE extracted_on IN ({_DAYS})
  UNION ALL SELECT DATE '2024-04-30', ship_country, ship_region, ship_city, ship_postal_code FROM src_orders
),
f AS (SELECT country, region, city, postal_code, min(d) AS d FROM t WHERE city IS NOT NULL
      GROUP BY country, region, city, postal_code)
SELECT row_number() OVER (ORDER BY d, country NULLS FIRST, region NULLS FIRST, city NULLS FIRST,
                                   postal_code NULLS FIRST) AS geography_key,
       city, region, country, postal_code, 1 AS is_current, d AS start_date,
       DATE '2099-12-31' AS end_date, 0 AS is_inferred
FROM f"""

DIM_TERRITORIES_SQL = """
SELECT row_number() OVER (ORDER BY territory_id) AS territory_key, territory_id,
       CASE region_id WHEN 1 THEN 'Eastern' WHEN 2 THEN 'Western' WHEN 3 THEN 'Northern' WHEN 4 THEN 'Southern' END
         AS region_description,
       rtrim(territory_description) AS territory_description, 1 AS is_current,
       DATE '2024-04-29' AS start_date, DATE '2099-12-31' AS end_date
FROM src_territories WHERE region_id BETWEEN 1 AND 4"""

DIM_SHIPPERS_SQL = """
SELECT row_number() OVER (ORDER BY shipper_id) AS shipper_key, shipper_id, company_name, phone, 0 AS is_inferred
FROM src_shippers"""

LATEST_VERSION_SCAN_SQL = """
SELECT customer_id, extracted_on, company_name, contact_name, contact_title, address, city, region,
       postal_code, country, phone, fax FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_on DESC) AS rn FROM (
    SELECT DISTINCT extracted_on, rtrim(customer_id) AS customer_id, company_name, contact_name, contact_title,
           address, city, region, postal_code, country, phone, fax FROM src_customers))
WHERE rn = 1"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
FROM (SELECT DISTINCT rtrim(customer_id) AS customer_id FROM src_customers)"""

_TRACKED = ["company_name", "contact_name", "contact_title", "phone", "country", "region", "city", "postal_code"]

CHANGE_DETECT_SQL = f"""
WITH o AS (SELECT DISTINCT rtrim(customer_id) AS id, {", ".join(_TRACKED)} FROM src_customers
           WHERE extracted_on = DATE '2024-04-29'),
n AS (SELECT DISTINCT rtrim(customer_id) AS id, {", ".join(_TRACKED)} FROM src_customers
      WHERE extracted_on = DATE '2024-04-30')
SELECT coalesce(n.id, o.id) AS customer_id,
  CASE WHEN o.id IS NULL THEN 'new' WHEN n.id IS NULL THEN 'missing'
       WHEN {" AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _TRACKED)} THEN 'unchanged'
       ELSE 'changed' END AS status
FROM o FULL OUTER JOIN n ON o.id = n.id"""

INFER_MEMBERS_SQL = """
SELECT DISTINCT rtrim(customer_id) AS customer_id, 'Unknown' AS company_name, NULL AS contact_name,
       NULL AS contact_title, NULL AS phone, 0 AS geography_key, 1 AS is_current, DATE '2024-04-30' AS start_date,
       DATE '2099-12-31' AS end_date, 1 AS is_inferred
FROM src_orders
WHERE customer_id IS NOT NULL AND rtrim(customer_id) NOT IN (
  SELECT rtrim(customer_id) FROM src_customers WHERE extracted_on <= DATE '2024-04-30')"""

CDC_RANGE_SCAN_SQL = """
SELECT * FROM cdc_changes
WHERE lower(hex(start_lsn)) BETWEEN '00042180000000000000' AND '0006c480000000000000'"""

CDC_DECODE_OP_SQL = """
SELECT capture_instance, start_lsn, seqval, order_id, product_id,
       CASE operation WHEN 1 THEN 'D' WHEN 2 THEN 'I' ELSE 'U' END AS op
FROM cdc_changes WHERE operation IN (1, 2, 4, 5)"""

CDC_NET_CHANGES_SQL = """
SELECT capture_instance, order_id, product_id, op, start_lsn, seqval,
       CASE WHEN op = 'D' THEN 'delete' ELSE 'upsert' END AS kind FROM (
  SELECT capture_instance, order_id,
         CASE WHEN capture_instance = 'dbo_Order_Details' THEN product_id END AS product_id,
         CASE operation WHEN 1 THEN 'D' WHEN 2 THEN 'I' ELSE 'U' END AS op, start_lsn, seqval,
         row_number() OVER (PARTITION BY capture_instance, order_id,
                                         CASE WHEN capture_instance = 'dbo_Order_Details' THEN product_id END
                            ORDER BY start_lsn DESC, seqval DESC) AS rn
  FROM cdc_changes WHERE operation IN (1, 2, 4, 5))
WHERE rn = 1"""

STAGING_EXTRACT_SQL = """
WITH c AS (SELECT DISTINCT * EXCLUDE (extracted_on, customer_id), rtrim(customer_id) AS customer_id
           FROM src_customers WHERE extracted_on = DATE '2024-04-30'),
s AS (SELECT DISTINCT * EXCLUDE (extracted_on) FROM src_suppliers WHERE extracted_on = DATE '2024-04-30'),
e AS (SELECT DISTINCT * EXCLUDE (extracted_on) FROM src_employees WHERE extracted_on = DATE '2024-04-30'),
g AS (SELECT DISTINCT * FROM (
  SELECT city, region, country, postal_code FROM c UNION ALL SELECT city, region, country, postal_code FROM s
  UNION ALL SELECT city, region, country, postal_code FROM e
  UNION ALL SELECT ship_city, ship_region, ship_country, ship_postal_code FROM src_orders) WHERE city IS NOT NULL)
SELECT table_name, 'full' AS load_type, rows_loaded, 'success' AS status FROM (
  SELECT 'stg_categories' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM src_categories)) AS rows_loaded
  UNION ALL SELECT 'stg_shippers', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_shippers))
  UNION ALL SELECT 'stg_territories', (SELECT count(*) FROM (SELECT DISTINCT territory_id,
         rtrim(territory_description), region_id FROM src_territories WHERE region_id BETWEEN 1 AND 4))
  UNION ALL SELECT 'stg_customers', (SELECT count(*) FROM c)
  UNION ALL SELECT 'stg_suppliers', (SELECT count(*) FROM s)
  UNION ALL SELECT 'stg_products', (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (extracted_on)
         FROM src_products WHERE extracted_on = DATE '2024-04-30'))
  UNION ALL SELECT 'stg_employees', (SELECT count(*) FROM e)
  UNION ALL SELECT 'stg_employee_territories', (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (extracted_on)
         FROM src_employee_territories WHERE extracted_on = DATE '2024-04-30'))
  UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_orders))
  UNION ALL SELECT 'stg_order_details', (SELECT count(*) FROM (SELECT DISTINCT * FROM src_order_details))
  UNION ALL SELECT 'stg_geography', (SELECT count(*) FROM g))"""

RECONCILE_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM src_order_details),
l AS (SELECT o.order_id, d.product_id, rtrim(o.customer_id) AS customer_id, o.employee_id, o.freight,
             d.unit_price * d.quantity * (1 - CAST(round(CAST(d.discount AS DOUBLE), 4) AS DECIMAL(5,4))) AS lt
      FROM d JOIN src_orders o USING (order_id)),
m AS (
  SELECT 'revenue' AS measure, CAST(sum(lt) AS DOUBLE) AS v FROM l
  UNION ALL SELECT 'freight', CAST(sum(coalesce(f, 0)) AS DOUBLE) FROM (SELECT order_id, max(freight) AS f FROM l GROUP BY order_id)
  UNION ALL SELECT 'orders', count(DISTINCT order_id) FROM l
  UNION ALL SELECT 'lines', count(*) FROM l
  UNION ALL SELECT 'products', count(DISTINCT product_id) FROM l
  UNION ALL SELECT 'customers', count(DISTINCT customer_id) FROM l
  UNION ALL SELECT 'employees', count(DISTINCT employee_id) FROM l)
SELECT measure, v AS source_value, v AS warehouse_value, true AS matches FROM m"""

# Change messages: validity and the mirrored event rows, stated with DuckDB's JSON functions.
MESSAGES_CTE = """
WITH r AS (
  SELECT *, CASE WHEN coalesce(json_valid(msg_value), false) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS is_obj
  FROM change_messages
),
p AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(msg_value, '$.op') END AS op_,
    CASE WHEN is_obj THEN json_extract_string(msg_value, '$.table') END AS table_,
    CASE WHEN is_obj THEN json_extract_string(msg_value, '$.lsn') END AS lsn_,
    CASE WHEN is_obj AND regexp_full_match(json_extract_string(msg_value, '$.ts'), '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
         THEN CAST(try_strptime(json_extract_string(msg_value, '$.ts'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) END AS ets,
    CASE WHEN is_obj THEN json_type(msg_value, '$.after') = 'OBJECT' ELSE false END AS after_obj,
    CASE WHEN is_obj THEN TRY_CAST(json_extract(msg_value, '$.after.OrderID') AS BIGINT) END AS oid,
    CASE WHEN is_obj THEN TRY_CAST(json_extract(msg_value, '$.after.ProductID') AS BIGINT) END AS pid,
    CASE WHEN is_obj THEN TRY_CAST(json_extract(msg_value, '$.after.SupplierID') AS BIGINT) END AS sid
  FROM r
),
v AS (
  SELECT *, coalesce(is_obj AND op_ IN ('I', 'U', 'D') AND table_ IS NOT NULL AND lsn_ IS NOT NULL
                     AND ets IS NOT NULL AND after_obj, false) AS valid,
         (epoch_us(kafka_ts) - epoch_us(CAST(ets AS TIMESTAMPTZ))) / 1000.0 AS lat,
         epoch_us(kafka_ts) - epoch_us(CAST(ets AS TIMESTAMPTZ)) AS lat_us
  FROM p
),
ev AS (
  SELECT topic, kafka_partition, kafka_offset, ets AS event_ts, op_ AS op, table_ AS table_name, lsn_ AS lsn,
         oid AS order_id, pid AS product_id,
         sign(lat_us) * ((abs(lat_us) + 5) // 10) / 100.0 AS latency_ms, CAST(ets AS DATE) AS event_date
  FROM v WHERE topic IN ('cdc.orders', 'cdc.order_details') AND is_obj AND ets IS NOT NULL
),
rec AS (SELECT * FROM ev WHERE event_ts >= TIMESTAMP '2024-05-07 23:00:00' AND event_ts < TIMESTAMP '2024-05-08 00:00:00')
"""

STREAM_EVENT_MIRROR_SQL = MESSAGES_CTE + "SELECT * FROM ev"

STREAM_PARSE_ROUTE_SQL = MESSAGES_CTE + """
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN valid THEN table_ END AS table_name, CASE WHEN valid THEN op_ END AS op,
       CASE WHEN valid THEN lsn_ END AS lsn, CASE WHEN valid THEN oid END AS order_id,
       CASE WHEN valid THEN pid END AS product_id, CASE WHEN valid THEN sid END AS supplier_id,
       CASE WHEN NOT valid THEN 'error' WHEN table_ IN ('Orders', 'OrderDetails', 'Suppliers') THEN 'ok'
            ELSE 'ignored' END AS status
FROM v"""

MON_EVENTS_BY_TABLE_SQL = MESSAGES_CTE + """
SELECT table_name, count(*) AS events FROM rec GROUP BY table_name
ORDER BY events DESC, table_name ASC NULLS LAST LIMIT 5"""

MON_EVENTS_PER_MINUTE_SQL = MESSAGES_CTE + """,
top_ops AS (SELECT op FROM rec GROUP BY op ORDER BY count(*) DESC, op ASC NULLS LAST LIMIT 5)
SELECT date_trunc('minute', event_ts) AS minute, op, count(*) AS events
FROM rec WHERE op IN (SELECT op FROM top_ops) GROUP BY 1, 2"""

MON_LATENCY_OVER_TIME_SQL = MESSAGES_CTE + """
SELECT date_trunc('minute', event_ts) AS minute, avg(latency_ms) AS avg_latency_ms FROM rec GROUP BY 1"""

MON_ERROR_COUNT_SQL = MESSAGES_CTE + """
SELECT count(*) FILTER (WHERE NOT valid) AS errors FROM v
WHERE kafka_ts >= TIMESTAMPTZ '2024-05-07 23:00:00+00' AND kafka_ts < TIMESTAMPTZ '2024-05-08 00:00:00+00'"""

MON_RECENT_EVENTS_SQL = MESSAGES_CTE + """
SELECT topic, kafka_partition, kafka_offset, table_name, op, order_id, product_id, lsn, latency_ms, event_ts
FROM rec ORDER BY event_ts DESC, topic, kafka_partition, kafka_offset LIMIT 100"""

OPS_AVG_LATENCY_SQL = MESSAGES_CTE + """,
b AS (SELECT date_trunc('minute', event_ts) AS bucket, avg(latency_ms) AS avg_latency_ms FROM rec GROUP BY 1)
SELECT bucket, avg_latency_ms, avg(avg_latency_ms) OVER () AS tile_latency_ms FROM b"""

OPS_EVENTS_BY_OP_SQL = MESSAGES_CTE + """,
day AS (SELECT * FROM ev WHERE event_ts >= TIMESTAMP '2024-05-07 00:00:00' AND event_ts < TIMESTAMP '2024-05-08 00:00:00'),
c AS (SELECT date_trunc('hour', event_ts) AS bucket, op, count(*) AS events FROM day GROUP BY 1, 2),
grid AS (SELECT TIMESTAMP '2024-05-07 00:00:00' + INTERVAL (h) HOUR AS bucket, o.op
         FROM range(24) t(h), (VALUES ('I'), ('U'), ('D')) o(op))
SELECT g.bucket, g.op, coalesce(c.events, 0) AS events FROM grid g LEFT JOIN c USING (bucket, op)
UNION ALL SELECT bucket, op, events FROM c WHERE op IS NULL OR op NOT IN ('I', 'U', 'D')"""

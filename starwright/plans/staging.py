"""Staging: one day's source extracts conformed into the eleven staging tables.

Every table is replaced as a whole; binary columns pass through untouched. Each
table load appends one audit row (table, load type, rows written, start and
end time, status, message). Row counts come from an ``Observation`` on the
write itself, so counting costs no second pass. A failed load is logged with
the first 2,000 characters of the error, then the error is raised again.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwright.plans.model import schema
from starwright.plans.warehouse import GEO_FROM_SHIP_TO
from starwright.sources.tables import Sources, extract_of_day

LOAD_LOG_SCHEMA = schema(
    "log_id long, table_name string, load_type string, rows_loaded long, started_at timestamp, "
    "finished_at timestamp, status string, message string"
)
MESSAGE_LIMIT = 2000
_log_ids = itertools.count()


def staging_tables(sources: Sources, day: dt.date) -> dict[str, DataFrame]:
    """The conformed staging content for ``day`` (lazy)."""
    customers = extract_of_day(sources.customers, day)
    suppliers = extract_of_day(sources.suppliers, day)
    employees = extract_of_day(sources.employees, day)
    orders = sources.orders
    cols = ["city", "region", "country", "postal_code"]
    ship_to = orders.select(*[F.col(s).alias(t) for s, t in GEO_FROM_SHIP_TO.items()])
    geography = (
        customers.select(*cols)
        .unionByName(suppliers.select(*cols))
        .unionByName(employees.select(*cols))
        .unionByName(ship_to.select(*cols))
        .filter(F.col("city").isNotNull())
        .distinct()
    )
    return {
        "stg_categories": sources.categories.distinct(),
        "stg_shippers": sources.shippers.distinct(),
        "stg_territories": sources.territories.filter(F.col("region_id").between(1, 4))
        .withColumn("territory_description", F.rtrim("territory_description"))
        .distinct(),
        "stg_customers": customers,
        "stg_suppliers": suppliers,
        "stg_products": extract_of_day(sources.products, day),
        "stg_employees": employees,
        "stg_employee_territories": extract_of_day(sources.employee_territories, day),
        "stg_orders": orders.distinct(),
        "stg_order_details": sources.order_details,
        "stg_geography": geography,
    }


def _audit_row(spark: SparkSession, table: str, rows, started: dt.datetime, status: str, message: str | None) -> DataFrame:
    record = (
        int(time.time() * 1000) * 1000 + next(_log_ids) % 1000,
        table,
        "full",
        rows,
        started,
        dt.datetime.now(dt.timezone.utc),
        status,
        message[:MESSAGE_LIMIT] if message else None,
    )
    return spark.createDataFrame([record], LOAD_LOG_SCHEMA)


def load_table(df: DataFrame, path: str, table: str, log_path: str) -> DataFrame:
    """Replace one staging table and append its audit row; returns that row."""
    spark = df.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    observed = Observation(f"rows_{table}")
    try:
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        row = _audit_row(spark, table, int(observed.get["rows"]), started, "success", None)
    except Exception as error:
        _audit_row(spark, table, None, started, "error", str(error)).write.mode("append").parquet(log_path)
        raise
    row.write.mode("append").parquet(log_path)
    return row


def extract_to_staging(sources: Sources, day: dt.date, root: str) -> DataFrame:
    """Replace all staging tables for ``day`` under ``root``; returns this run's audit rows."""
    rows = None
    log_path = f"{root.rstrip('/')}/load_log"
    for table, df in staging_tables(sources, day).items():
        row = load_table(df, f"{root.rstrip('/')}/{table}", table, log_path)
        rows = row if rows is None else rows.unionByName(row)
    return rows

"""The nightly refresh: a day's extracts, the changes since the last run, then the flat table that readers use."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.functions.columns import line_total
from starwright.plans import model
from starwright.plans.changes import run_cdc_batch
from starwright.plans.warehouse import SalesWarehouse

LOAD_LOG = "load_log"
DIMENSIONS = {
    spec.name: spec.schema
    for spec in (
        model.GEOGRAPHY, model.SUPPLIERS, model.CUSTOMERS, model.PRODUCTS, model.EMPLOYEES, model.TERRITORIES, model.SHIPPERS
    )
}


def flat_lines(wh: SalesWarehouse) -> DataFrame:
    """Live order lines with the names of the members they were loaded with."""
    shipped = F.to_date(F.col("shipped_date_key").cast("string"), "yyyyMMdd").alias("shipped_date")
    return wh.lines_with_members().select(
        "order_id", "product_id", "product_name", "category_name", "customer_id", "customer_name", "employee_id", "employee_name",
        "shipper_id", "shipper_name", "order_date", shipped, "ship_country", "ship_region", "ship_city",
        "unit_price", "quantity", "discount", "freight",
        line_total("unit_price", "quantity", "discount").cast("double").alias("line_total"),
    )


@contextmanager
def logged_load(wh: SalesWarehouse, load_type: str, tables: dict[str, StructType]) -> Iterator[None]:
    """Log how many rows the load inside wrote to each of ``tables``, also when it fails.

    The log is kept apart from the loads' own tables, since readers do not see what a
    failed load wrote. If no load began, there is nothing to log.
    """
    before, status = wh.last_load, "failed"
    try:
        yield
        status = "success"
    finally:
        if (v := wh.last_load) != before:
            counts = [
                wh.store.history(name, schema, v + 1).filter(F.col("version") == v).agg(
                    F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_loaded"))
                for name, schema in tables.items()
            ]
            stamped = {"load_type": load_type, "load_number": v, "status": status}
            rows = reduce(DataFrame.unionAll, counts).withColumns({c: F.lit(x) for c, x in stamped.items()})
            rows.coalesce(1).write.mode("append").parquet(f"{wh.store.root}/{LOAD_LOG}")


def refresh(wh: SalesWarehouse, day: dt.date, load_time: dt.datetime) -> DataFrame:
    """Bring the warehouse up to ``day`` and return the flat table it wrote.

    Dimensions and the bridge come first. The change load writes placeholder members, then
    the fact, then its cursor. Without new extracts or changes, a second run gives the same table.
    """
    with logged_load(wh, "extracts", DIMENSIONS | {model.BRIDGE: model.BRIDGE_SCHEMA}):
        wh.load_day(day)
    with logged_load(wh, "changes", DIMENSIONS | {model.FACT: model.FACT_SCHEMA}):
        run_cdc_batch(wh, wh.sources.cdc_changes, load_time)
    flat = flat_lines(wh)
    with logged_load(wh, "flat table", {model.FLAT_LINES: model.FLAT_SCHEMA}):
        v = wh.begin_load()
        wh.store.write(model.FLAT_LINES, flat, v)
        wh.finish_load(v)
    return wh.store.history(model.FLAT_LINES, model.FLAT_SCHEMA).filter(F.col("version") == v).drop("version")

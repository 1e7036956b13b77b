"""The suppliers' Type 2 history continued from captured changes, finer than one state a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.columns import as_hex
from starwright.operators.cdc import decoded_changes, latest_per_key
from starwright.plans.model import CURSOR, CURSOR_SCHEMA, schema
from starwright.sources.store import StoredTable, TableStore

TRACKED = ["company_name", "contact_name", "contact_title", "address", "city", "region", "postal_code", "country", "phone"]
VERSIONS = "supplier_versions"
VERSION_SCHEMA = schema("supplier_id long, valid_from string, valid_to string, " + ", ".join(f"{c} string" for c in TRACKED))
KEY = ["supplier_id", "valid_from"]
TABLES = {VERSIONS: StoredTable(VERSION_SCHEMA, tuple(KEY)), CURSOR: StoredTable(CURSOR_SCHEMA, ("reader",))}
READER = "supplier history"


def versions_after(open_versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions that ``changes`` open or close: new ones, and the open ones they end.

    In each supplier's changes in log order, a version opens where values follow a delete, nothing or other
    values, and ends where the next one opens or a delete comes.
    """
    values = F.struct(*TRACKED)
    position = F.concat(as_hex("start_lsn"), as_hex("seqval"))
    steps = latest_per_key(decoded_changes(changes).select("supplier_id", position.alias("at"), "operation", "op", *TRACKED), ["supplier_id", "at"], ["operation"])
    steps = steps.select("supplier_id", "at", F.lit(False).alias("stored"), F.when(F.col("op") != "D", values).alias("state"))
    before = open_versions.join(steps.select("supplier_id"), "supplier_id", "left_semi").select(
        "supplier_id", F.col("valid_from").alias("at"), F.lit(True).alias("stored"), values.alias("state"))
    in_order = Window.partitionBy("supplier_id").orderBy(F.col("stored").desc(), "at")
    turns = before.unionByName(steps).withColumn("last", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("last")) | F.col("stored"))
    ended = turns.withColumn("valid_to", F.lead("at").over(in_order))
    made = ended.where(F.col("state").isNotNull() & (~F.col("stored") | F.col("valid_to").isNotNull()))
    return made.select("supplier_id", F.col("at").alias("valid_from"), "valid_to", "state.*")


def history(store: TableStore) -> DataFrame:
    return store.latest(VERSIONS, VERSION_SCHEMA, KEY)


def start_history(store: TableStore, suppliers: DataFrame) -> None:
    """Open a version for each supplier's latest extract."""
    v = store.begin()
    store.write(VERSIONS, suppliers.select("supplier_id", *TRACKED), v)
    store.commit(v)


def load_changes(store: TableStore, changes: DataFrame, until: Column | None = None) -> bool:
    """Continue the history with the changes after the stored cursor, up to position ``until``; False if there are none.

    The cursor is part of the load and counts only once the load has finished.
    """
    reached = store.latest(CURSOR, CURSOR_SCHEMA, ["reader"]).where(F.col("reader") == READER).select("last_lsn").first()
    window = changes if reached is None else changes.where(F.col("start_lsn") > F.unhex(F.lit(reached[0])))
    window = window if until is None else window.where(F.col("start_lsn") <= until)
    last = window.agg(as_hex(F.max("start_lsn"))).first()[0]
    if last is None:
        return False
    v = store.begin()
    store.write(VERSIONS, versions_after(history(store).where("valid_to IS NULL"), window), v)
    store.write(CURSOR, store.spark.range(1).select(F.lit(READER).alias("reader"), F.lit(last).alias("last_lsn"), F.current_timestamp().alias("advanced_at")), v)
    store.commit(v)
    return True

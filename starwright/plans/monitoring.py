"""Pipeline monitoring over the mirrored change events and the outcome log.

The batch functions answer a range ``[as_of - span, as_of)``. The streaming
variants of the per-minute panels aggregate tumbling minute windows with an
event-time watermark (monitoring only; the fact path never drops late data):
windows are emitted as they change and leave the state once the watermark
passes them; the final rows equal the batch answer over the same events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.plans.operations import in_window

HOUR = dt.timedelta(hours=1)


def _top_names(df: DataFrame, name: str, k: int) -> DataFrame:
    counts = df.groupBy(name).agg(F.count(F.lit(1)).alias("events"))
    return counts.orderBy(F.desc("events"), F.asc_nulls_last(name)).limit(k)


def events_per_minute(events: DataFrame, as_of: dt.datetime, k: int = 5, span: dt.timedelta = HOUR) -> DataFrame:
    """Events per minute and op for the ``k`` ops with most events; empty minutes have no row."""
    recent = in_window(events, as_of, span)
    top_ops = _top_names(recent, "op", k).select("op")
    per_minute = recent.groupBy(F.date_trunc("minute", "event_ts").alias("minute"), "op").agg(
        F.count(F.lit(1)).alias("events")
    )
    return per_minute.join(F.broadcast(top_ops), per_minute["op"].eqNullSafe(top_ops["op"]), "left_semi").orderBy(
        "minute", "op"
    )


def events_by_table(events: DataFrame, as_of: dt.datetime, k: int = 5, span: dt.timedelta = HOUR) -> DataFrame:
    return _top_names(in_window(events, as_of, span), "table_name", k).select("table_name", F.col("events").cast("long"))


def latency_over_time(events: DataFrame, as_of: dt.datetime, span: dt.timedelta = HOUR) -> DataFrame:
    recent = in_window(events, as_of, span)
    return (
        recent.groupBy(F.date_trunc("minute", "event_ts").alias("minute"))
        .agg(F.avg("latency_ms").alias("avg_latency_ms"))
        .orderBy("minute")
    )


def error_count(outcome_log: DataFrame, as_of: dt.datetime, span: dt.timedelta = HOUR) -> DataFrame:
    recent = in_window(outcome_log, as_of, span, ts="processed_ts")
    return recent.agg(F.count_if(F.col("status") == "error").cast("long").alias("errors"))


def recent_events(events: DataFrame, as_of: dt.datetime, k: int = 100, span: dt.timedelta = HOUR) -> DataFrame:
    recent = in_window(events, as_of, span)
    return recent.orderBy(F.desc("event_ts"), "topic", "kafka_partition", "kafka_offset").limit(k).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "table_name",
        "op",
        "order_id",
        "product_id",
        "lsn",
        "latency_ms",
        "event_ts",
    )


def minute_windows(events: DataFrame, lateness: str = "2 minutes") -> DataFrame:
    """Streaming: events and mean latency per closed minute window and op."""
    return (
        events.withWatermark("event_ts", lateness)
        .groupBy(F.window("event_ts", "1 minute").alias("w"), "op")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("latency_ms").alias("latency_sum"), F.count("latency_ms").alias("latency_n"))
        .select(F.col("w.start").alias("minute"), "op", "events", "latency_sum", "latency_n")
    )


def start_minute_windows(events: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Maintain per-minute windows from an event stream.

    Output mode ``update`` emits each window whenever it changes; every
    micro-batch is stored as a load of its own (once, also if it is repeated), and
    ``read_minute_windows`` keeps the newest version of each window. Windows
    older than the watermark are final and leave the state.
    """
    from starwright.sources.store import TableStore, batch_owner

    store = TableStore(events.sparkSession, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        owner = batch_owner(events.sparkSession, checkpoint, batch_id)
        store.once(owner, lambda version: store.write("minute_windows", batch, version))

    writer = minute_windows(events).writeStream.outputMode("update").foreachBatch(handle).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_minute_windows(spark, root: str) -> DataFrame:
    """The newest state of every minute window written by ``start_minute_windows``."""
    from starwright.plans.model import schema
    from starwright.sources.store import TableStore

    sch = schema("minute timestamp, op string, events long, latency_sum double, latency_n long")
    return TableStore(spark, root).latest("minute_windows", sch, ["minute", "op"])


def events_per_minute_from_windows(windows: DataFrame, as_of: dt.datetime, k: int = 5, span: dt.timedelta = HOUR) -> DataFrame:
    """The per-minute op panel computed from closed minute windows (a stream's output)."""
    recent = windows.filter((F.col("minute") >= F.lit(as_of - span)) & (F.col("minute") < F.lit(as_of)))
    totals = recent.groupBy("op").agg(F.sum("events").alias("n")).orderBy(F.desc("n"), F.asc_nulls_last("op")).limit(k)
    kept = recent.join(F.broadcast(totals.select("op")), recent["op"].eqNullSafe(totals["op"]), "left_semi")
    return kept.select("minute", "op", F.col("events").cast("long")).orderBy("minute", "op")


def latency_from_windows(windows: DataFrame, as_of: dt.datetime, span: dt.timedelta = HOUR) -> DataFrame:
    recent = windows.filter((F.col("minute") >= F.lit(as_of - span)) & (F.col("minute") < F.lit(as_of)))
    return (
        recent.groupBy("minute")
        .agg(F.try_divide(F.sum("latency_sum"), F.sum("latency_n").cast("double")).alias("avg_latency_ms"))
        .orderBy("minute")
    )

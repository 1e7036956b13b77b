"""Parsing, validating and routing change messages.

A message value is a JSON envelope ``{"op", "table", "lsn", "ts", "after"}``, with ``seq``
where the publisher knows the order of changes at one position.
The same column expressions serve the streaming jobs and batch reads of the
same records, so a stream and a batch over one set of records agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.columns import millis_between, millis_between_rounded, round_discount

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
ROW_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Topics of the change feed and the table each carries.
TOPICS = {"cdc.orders": "Orders", "cdc.order_details": "OrderDetails", "cdc.suppliers": "Suppliers"}
KNOWN_TABLES = ("Orders", "OrderDetails", "Suppliers")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)

AFTER_SCHEMA = T.StructType(
    [
        T.StructField("OrderID", T.LongType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("EmployeeID", T.LongType()),
        T.StructField("OrderDate", T.StringType()),
        T.StructField("RequiredDate", T.StringType()),
        T.StructField("ShippedDate", T.StringType()),
        T.StructField("ShipVia", T.LongType()),
        T.StructField("Freight", T.StringType()),
        T.StructField("ShipName", T.StringType()),
        T.StructField("ShipAddress", T.StringType()),
        T.StructField("ShipCity", T.StringType()),
        T.StructField("ShipRegion", T.StringType()),
        T.StructField("ShipPostalCode", T.StringType()),
        T.StructField("ShipCountry", T.StringType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("UnitPrice", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("Discount", T.DoubleType()),
        T.StructField("SupplierID", T.LongType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("lsn", T.StringType()),
        T.StructField("seq", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("after", AFTER_SCHEMA),
    ]
)


# A log position: 10 bytes in hex. Others have no place in the order of changes.
POSITION_PATTERN = r"^[0-9A-Fa-f]{20}$"


def _json_type(path: str) -> Column:
    """Type of the value at ``path`` of the parsed message, such as STRING or OBJECT<...>; NULL where there is none."""
    return F.schema_of_variant(F.variant_get("_json", path, "variant"))


def parse_messages(records: DataFrame) -> DataFrame:
    """Add the parsed envelope, validity and the reason a record is invalid.

    Valid: the value is a JSON object with text op I, U or D, text table and lsn, a text ts
    like ``yyyy-MM-ddTHH:mm:ssZ`` and an object ``after``.
    """
    env = F.from_json("msg_value", ENVELOPE_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = records.withColumn("_env", env).withColumn("_json", F.try_parse_json("msg_value"))
    is_text = lambda field: F.coalesce(_json_type(f"$.{field}") == "STRING", F.lit(False))
    is_object = lambda path: F.coalesce(_json_type(path).startswith("OBJECT"), F.lit(False))
    parsed = parsed.withColumn("_ts_ok", is_text("ts") & F.coalesce(F.regexp_like(F.col("_env.ts"), F.lit(TS_PATTERN)), F.lit(False)))
    event_ts = F.when(F.col("_ts_ok"), F.try_to_timestamp(F.col("_env.ts"), F.lit(TS_FORMAT)))
    reason = (
        F.when(~is_object("$"), "value is not a JSON object")
        .when(~F.coalesce(F.col("_env.op").isin("I", "U", "D"), F.lit(False)), "op missing or not I, U or D")
        .when(~is_text("table"), "table missing or not text")
        .when(~is_text("lsn"), "lsn missing or not text")
        .when(F.col("_event_ts").isNull(), "ts missing or malformed")
        .when(~is_object("$.after"), "after missing or not an object")
    )
    return (
        parsed.withColumn("_event_ts", event_ts)
        .withColumn("_is_object", is_object("$"))
        .withColumn("_reason", reason)
        .withColumn("valid", F.col("_reason").isNull())
        .drop("_json")
    )


def routed(parsed: DataFrame) -> DataFrame:
    """One row per record with its table, op, ids and status ok / ignored / error."""
    ok = F.col("valid")
    status = F.when(~ok, "error").when(F.col("_env.table").isin(*KNOWN_TABLES), "ok").otherwise("ignored")

    def field(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        field(F.col("_env.table")).alias("table_name"),
        field(F.col("_env.op")).alias("op"),
        field(F.col("_env.lsn")).alias("lsn"),
        field(F.col("_env.after.OrderID")).alias("order_id"),
        field(F.col("_env.after.ProductID")).alias("product_id"),
        field(F.col("_env.after.SupplierID")).alias("supplier_id"),
        status.alias("status"),
    )


def outcomes(parsed: DataFrame) -> DataFrame:
    """The processing outcome of every record; processed_ts is the record's broker time."""
    ok = F.col("valid")

    def field(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        field(F.col("_env.op")).alias("op"),
        field(F.col("_env.table")).alias("table_name"),
        field(F.col("_env.lsn")).alias("lsn"),
        field(F.col("_env.after.OrderID")).alias("order_id"),
        field(F.col("_env.after.ProductID")).alias("product_id"),
        field(F.col("_event_ts")).alias("event_ts"),
        F.col("kafka_ts").alias("processed_ts"),
        field(millis_between(F.col("_event_ts"), F.col("kafka_ts"))).alias("latency_ms"),
        F.when(ok, "success").otherwise("error").alias("status"),
        F.when(~ok, F.concat(F.col("_reason"), F.lit(": "), F.coalesce(F.col("msg_value"), F.lit("<null>")))).alias(
            "error"
        ),
        F.to_date("kafka_ts").alias("processed_date"),
    )


MIRROR_TOPICS = ("cdc.orders", "cdc.order_details")


def mirrored_events(parsed: DataFrame) -> DataFrame:
    """Order and line events that parse as JSON objects with a readable ts, with latency."""
    kept = parsed.filter(
        F.col("topic").isin(*MIRROR_TOPICS) & F.col("_is_object") & F.col("_event_ts").isNotNull()
    )
    return kept.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.col("_event_ts").alias("event_ts"),
        F.col("_env.op").alias("op"),
        F.col("_env.table").alias("table_name"),
        F.col("_env.lsn").alias("lsn"),
        F.col("_env.after.OrderID").alias("order_id"),
        F.col("_env.after.ProductID").alias("product_id"),
        millis_between_rounded(F.col("_event_ts"), F.col("kafka_ts"), 2).alias("latency_ms"),
        F.to_date("_event_ts").alias("event_date"),
    )


def _row_date(c: Column) -> Column:
    return F.to_date(F.try_to_timestamp(c, F.lit(ROW_TS_FORMAT)))


def _placed(parsed: DataFrame, table: str) -> DataFrame:
    """Valid messages of ``table`` whose lsn is a log position; with any other, a change could outrank all later ones."""
    return parsed.filter(F.col("valid") & (F.col("_env.table") == table) & F.regexp_like(F.col("_env.lsn"), F.lit(POSITION_PATTERN)))


def _place_in_position() -> Column:
    """What orders changes of one lsn: their own ``seq``, or the offset if they carry none."""
    own = F.when(F.regexp_like(F.col("_env.seq"), F.lit(POSITION_PATTERN)), F.lower(F.col("_env.seq")))
    return F.coalesce(own, F.lpad(F.col("kafka_offset").cast("string"), 20, "0"))


def header_images(parsed: DataFrame) -> DataFrame:
    """Header changes from valid Orders messages; ties on lsn go to the later seq, or to the later offset."""
    a = "_env.after."
    rows = _placed(parsed, "Orders").filter(F.col(a + "OrderID").isNotNull())
    return rows.select(
        F.col(a + "OrderID").alias("order_id"),
        F.rtrim(F.col(a + "CustomerID")).alias("customer_id"),
        F.col(a + "EmployeeID").alias("employee_id"),
        _row_date(F.col(a + "OrderDate")).alias("order_date"),
        _row_date(F.col(a + "RequiredDate")).alias("required_date"),
        _row_date(F.col(a + "ShippedDate")).alias("shipped_date"),
        F.col(a + "ShipVia").alias("ship_via"),
        F.col(a + "Freight").try_cast("decimal(19,4)").alias("freight"),
        F.col(a + "ShipName").alias("ship_name"),
        F.col(a + "ShipAddress").alias("ship_address"),
        F.col(a + "ShipCity").alias("ship_city"),
        F.col(a + "ShipRegion").alias("ship_region"),
        F.col(a + "ShipPostalCode").alias("ship_postal_code"),
        F.col(a + "ShipCountry").alias("ship_country"),
        F.col("_env.op").alias("op"),
        F.lower(F.col("_env.lsn")).alias("lsn"),
        _place_in_position().alias("seq"),
        F.col("kafka_ts").alias("arrived_at"),
    )


def line_images(parsed: DataFrame) -> DataFrame:
    """Line changes from valid OrderDetails messages."""
    a = "_env.after."
    rows = _placed(parsed, "OrderDetails").filter(F.col(a + "OrderID").isNotNull() & F.col(a + "ProductID").isNotNull())
    return rows.select(
        F.col(a + "OrderID").alias("order_id"),
        F.col(a + "ProductID").alias("product_id"),
        F.col(a + "UnitPrice").try_cast("decimal(19,4)").alias("unit_price"),
        F.col(a + "Quantity").alias("quantity"),
        round_discount(F.col(a + "Discount")).alias("discount"),
        F.col("_env.op").alias("op"),
        F.lower(F.col("_env.lsn")).alias("lsn"),
        _place_in_position().alias("seq"),
        F.col("kafka_ts").alias("arrived_at"),
    )


def supplier_deletes(parsed: DataFrame) -> DataFrame:
    """Supplier ids named by valid delete messages, with the UTC date of their earliest ts."""
    rows = parsed.filter(
        F.col("valid")
        & (F.col("_env.table") == "Suppliers")
        & (F.col("_env.op") == "D")
        & F.col("_env.after.SupplierID").isNotNull()
    )
    return rows.groupBy(F.col("_env.after.SupplierID").alias("supplier_id")).agg(
        F.to_date(F.min("_event_ts")).alias("end_date")
    )

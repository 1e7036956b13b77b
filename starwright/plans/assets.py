"""Employee photos: payload extraction, object storage, the catalog and the dimension link.

A photo column holds a wrapped bitmap: filler bytes, then a bitmap starting
at the magic ``BM``. The payload is everything from the first ``BM``; it is a
real photo when its little-endian size field (bytes 3 to 6) is at least the
54-byte header and fits the payload, otherwise the row needs a fallback avatar.
All checks are built-in binary and string functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.operators.scd import backfill_attributes
from starwright.plans import model

BITMAP_HEADER_BYTES = 54

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("employee_code", T.StringType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("size_bytes", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)


def extract_payload(photos: DataFrame, blob_col: str = "photo") -> DataFrame:
    """Add ``kind`` ('real_photo' or 'fallback_avatar'), ``payload`` and ``size_bytes``."""
    blob = F.col(blob_col)
    start = F.instr(F.decode(blob, "ISO-8859-1"), "BM")
    tail = blob.substr(start, F.octet_length(blob) - start + 1)
    with_tail = photos.withColumn("_tail", F.when(start > 0, tail))
    size_hex = F.hex(F.col("_tail").substr(F.lit(3), F.lit(4)))
    little_endian = F.concat(size_hex.substr(7, 2), size_hex.substr(5, 2), size_hex.substr(3, 2), size_hex.substr(1, 2))
    declared = F.conv(little_endian, 16, 10).cast("long")
    length = F.octet_length("_tail")
    real = (
        F.col("_tail").isNotNull()
        & (length >= 6)
        & (declared >= BITMAP_HEADER_BYTES)
        & (declared <= length)
    )
    real = F.coalesce(real, F.lit(False))
    return (
        with_tail.withColumn("kind", F.when(real, "real_photo").otherwise("fallback_avatar"))
        .withColumn("payload", F.when(real, F.col("_tail")))
        .withColumn("size_bytes", F.when(real, length).cast("int"))
        .drop("_tail")
    )


def object_records(payloads: DataFrame, prefix: str, extension: str, base_url: str, content_type: str) -> DataFrame:
    """Catalog fields of each real photo: code, key, URL, content type and size."""
    real = payloads.filter(F.col("kind") == "real_photo")
    code = F.concat(F.lit(prefix), F.col("employee_id").cast("string"))
    key = F.concat(code, F.lit(extension))
    return real.select(
        code.alias("employee_code"),
        "employee_id",
        key.alias("object_key"),
        F.concat(F.lit(base_url), key).alias("url"),
        F.lit(content_type).alias("content_type"),
        "size_bytes",
        F.lit("real_photo").alias("source"),
        "payload",
    )


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """One catalog row per code: its latest upload."""
    newest = Window.partitionBy("employee_code").orderBy(F.col("uploaded_at").desc(), F.col("object_key").desc())
    return uploads.withColumn("_r", F.row_number().over(newest)).filter("_r = 1").drop("_r")


def link_assets(employees_visible: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current employee rows that gain (or change) their photo key and URL."""
    updates = catalog.select("employee_id", F.col("object_key").alias("photo_object_key"), F.col("url").alias("photo_url"))
    return backfill_attributes(model.EMPLOYEES, employees_visible, updates, ["employee_id"], ["photo_object_key", "photo_url"])

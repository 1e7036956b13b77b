"""Binary objects on shared storage and JSON catalog files.

Objects are written from the executors, one file per row, with a PyArrow
filesystem opened from the target URI (local paths, HDFS, or an object store
PyArrow is configured for), and read back with Spark's ``binaryFile`` source.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.IntegerType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)


def write_objects(objects: DataFrame, root: str, key_col: str = "object_key", body_col: str = "payload") -> DataFrame:
    """Store each row's ``body_col`` bytes at ``root/<key>``; returns one upload record per object.

    Runs as ``mapInPandas`` so the bytes never pass through the driver; the
    returned frame is lazy and the objects are written when it is evaluated.
    """
    target = root.rstrip("/")

    def upload(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from starwright.session import arrow_filesystem

        filesystem, base = arrow_filesystem(target)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            sizes = []
            for key, body in zip(batch[key_col], batch[body_col]):
                data = bytes(body)
                with filesystem.open_output_stream(f"{base}/{key}") as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame(
                {
                    "object_key": batch[key_col].astype(str),
                    "size_bytes": pd.Series(sizes, dtype="int32"),
                    "uploaded_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                }
            )

    return objects.select(key_col, body_col).mapInPandas(upload, WRITTEN_SCHEMA)


def read_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects under ``root`` as (object_key, content, size_bytes)."""
    files = spark.read.format("binaryFile").load(root.rstrip("/"))
    return files.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("object_key"),
        "content",
        F.col("length").cast("int").alias("size_bytes"),
    )


def write_json_catalog(catalog: DataFrame, path: str) -> None:
    """Write catalog records as JSON (one record per line)."""
    catalog.write.mode("overwrite").json(path)


def read_json_catalog(spark: SparkSession, path: str, schema: T.StructType, array_file: bool = False) -> DataFrame:
    """Read catalog records; ``array_file`` reads files holding one JSON array of records."""
    reader = spark.read.schema(schema)
    if array_file:
        reader = reader.option("multiLine", "true")
    return reader.json(path)

"""Access to the order-management source tables.

Each source table is one Parquet dataset ``<folder>/<name>.parquet``. Readers are
lazy: filters and column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.columns import trim_id

SOURCE_TABLES = (
    "src_categories",
    "src_shippers",
    "src_territories",
    "src_customers",
    "src_suppliers",
    "src_products",
    "src_employees",
    "src_employee_territories",
    "src_orders",
    "src_order_details",
    "cdc_changes",
    "cdc_supplier_changes",
    "change_messages",
)


class Sources:
    """Lazy readers for the source tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_location(self, name: str) -> tuple[str, str]:
        """(path, file glob) of a table, for file-stream sources.

        As a pattern, the path may be one file or a folder of files; a stream takes a plain path for a folder.
        """
        return f"{self.folder}/{name}[.]parquet", "*"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def categories(self) -> DataFrame:
        return self.table("src_categories")

    @property
    def shippers(self) -> DataFrame:
        return self.table("src_shippers")

    @property
    def territories(self) -> DataFrame:
        return self.table("src_territories")

    @property
    def customers(self) -> DataFrame:
        """Customer extracts with the business id's trailing blanks removed."""
        return self.table("src_customers").withColumn("customer_id", trim_id("customer_id"))

    @property
    def suppliers(self) -> DataFrame:
        return self.table("src_suppliers")

    @property
    def products(self) -> DataFrame:
        return self.table("src_products")

    @property
    def employees(self) -> DataFrame:
        return self.table("src_employees")

    @property
    def employee_territories(self) -> DataFrame:
        return self.table("src_employee_territories")

    @property
    def orders(self) -> DataFrame:
        return self.table("src_orders").withColumn("customer_id", trim_id("customer_id"))

    @property
    def order_details(self) -> DataFrame:
        """Order lines; an exactly repeated row (a re-sent chunk) counts once.

        The lines are hash-partitioned by order first: the de-duplication is then
        local to each partition and the join to the order headers reuses the
        same partitioning, so the largest table is shuffled once.
        """
        return self.table("src_order_details").repartition("order_id").distinct()

    @property
    def cdc_changes(self) -> DataFrame:
        return self.table("cdc_changes")

    @property
    def change_messages(self) -> DataFrame:
        return self.table("change_messages")


def extract_of_day(extracts: DataFrame, day: dt.date) -> DataFrame:
    """One day's full extract, exact repeats once, without the day column."""
    return extracts.filter(F.col("extracted_on") == F.lit(day)).drop("extracted_on").distinct()


def latest_extract(extracts: DataFrame, key: list[str], as_of: dt.date | None = None) -> DataFrame:
    """The row of each key's latest extract (optionally on or before ``as_of``).

    Implemented as a grouped ``max`` over a struct led by ``extracted_on``, so the
    reduction is partially aggregated before the shuffle and deterministic even
    when one key holds many rows.
    """
    if as_of is not None:
        extracts = extracts.filter(F.col("extracted_on") <= F.lit(as_of))
    rest = [c for c in extracts.columns if c not in key and c != "extracted_on"]
    packed = F.struct(F.col("extracted_on"), *[F.col(c) for c in rest]).alias("_latest")
    return extracts.groupBy(*key).agg(F.max(packed).alias("_latest")).select(*key, "_latest.*").select(
        *key, "extracted_on", *rest
    )

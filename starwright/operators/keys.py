"""Dense, repeatable surrogate keys.

Rows are range-partitioned by the business key and tagged with their partition, then
materialised once with a reliable checkpoint (range bounds are sampled, so they must
not be worked out again). Each partition's row count gives its offset; a local
``row_number`` plus the offset equals a global ``row_number``. Only one row per
partition goes through the offset table, which is broadcast because its size is
bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import checkpoint_root


def assign_surrogate_keys(
    rows: DataFrame,
    order_by: list[str],
    key_col: str,
    start_after: int = 0,
    existing: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Give ``rows`` keys after the current maximum, consecutively in ascending ``order_by`` (NULL first).

    The maximum is ``start_after`` or, when ``existing`` (the dimension) is given,
    its largest ``key_col`` (0 if empty); it enters the offset table as one more
    row, so no scalar has to travel to the driver. ``order_by`` must identify
    rows uniquely; the result then does not depend on partitioning or row order.
    """
    spark = rows.sparkSession
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    if existing is not None:
        base = existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("_n"))
    else:
        base = spark.range(1).select(F.lit(start_after).cast("long").alias("_n"))
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = rows.repartitionByRange(n, *ordering).withColumn("_part", F.spark_partition_id())
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    base = base.select(F.lit(-1).alias("_part"), "_n")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        base.unionByName(counts.select("_part", F.col("_n").cast("long")))
        .select("_part", F.sum("_n").over(before).alias("_offset"))
        .filter(F.col("_part") >= 0)
    )
    local = Window.partitionBy("_part").orderBy(*ordering)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(key_col, (F.col("_offset") + F.row_number().over(local)).cast("long"))
        .drop("_part", "_offset")
    )

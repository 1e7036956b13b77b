"""Session settings: tasks stay small however large a shuffle is."""

from pyspark.sql import functions as F

from starwright.session import configure


def test_a_large_shuffle_gets_more_tasks(spark):
    rows = 6_000_000
    numbers = configure(spark).range(rows).select("id", *[F.rand(i).alias(f"x{i}") for i in range(5)]).repartition("id")
    tasks = numbers.groupBy(F.spark_partition_id()).agg(F.count("id").alias("rows"), *[F.sum(c) for c in numbers.columns])
    assert tasks.agg(F.max("rows"), *[F.count(c) for c in tasks.columns[2:]]).first()[0] < rows / 10


def test_a_persisted_result_keeps_few_partitions(spark):
    counted = configure(spark).range(100).groupBy("id").count().persist()
    try:
        assert counted.count() == 100 and counted.rdd.getNumPartitions() < 10
    finally:
        counted.unpersist()


def test_a_very_common_key_is_dealt_to_several_tasks(spark):
    rows = 6_000_000
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    lines = configure(spark).range(rows).select(key.alias("k"), *[F.rand(i).alias(f"x{i}") for i in range(5)])
    names = spark.range(1000).select(F.col("id").alias("k"), F.col("id").cast("string").alias("name"))
    named = lines.join(names.hint("merge"), "k", "left")
    tasks = named.groupBy(F.spark_partition_id()).agg(F.count("name").alias("rows"), *[F.sum(f"x{i}") for i in range(5)])
    assert tasks.agg(F.max("rows"), *[F.count(c) for c in tasks.columns[2:]]).first()[0] < rows / 5

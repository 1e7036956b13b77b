"""Audit replicas of web archives with hash trees.

An archive file is a sequence of records at rising offsets. Records are hashed, the hashes
of each range of offsets are hashed together, and so on upwards to one root per file. Two
replicas of a file agree if their roots do. Where roots differ, only the branches whose
hashes differ are followed down, which leads to the damaged records without comparing
the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.common import written

RANGE_BYTES = 65_536
FANOUT = 16
LEVELS = 4


def archive_index(pages: DataFrame, pages_per_file: int = 500) -> DataFrame:
    """Lay pages out as archive records: ``file``, ``offset``, ``length``, ``digest`` and ``page_id``.

    A record is a WARC header with the page's address and length, and the page itself. Pages
    with neighbouring ids share a file. Null addresses and pages count as empty; pages with
    no id share a file of their own; repeated pages are records of their own.
    """
    body = F.coalesce("html", F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    hashed = pages.select(
        "page_id", F.coalesce(F.floor(F.col("page_id") / pages_per_file), F.lit(-1)).alias("file"),
        F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest", "page_id")


def _hash_of(place: str) -> Column:
    """One hash of the hashes below a node, in order and with their places."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(place).alias("at"), F.col("digest").alias("digest"))))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["at"], x["digest"])), ","), 256).alias("digest")


def hash_tree(index: DataFrame) -> DataFrame:
    """Nodes ``level``, ``file``, ``node``, ``digest`` over records ``file``, ``offset``, ``digest``.

    Level 0 covers ranges of ``RANGE_BYTES`` offsets, each further level ``FANOUT`` nodes,
    and level ``LEVELS`` a whole file. So a node never gathers more than a bounded number of hashes.
    """
    level = index.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(_hash_of("offset"))
    tree = level.select(F.lit(0).alias("level"), "file", "node", "digest")
    for number in range(1, LEVELS + 1):
        parent = F.lit(0).cast("long") if number == LEVELS else F.floor(F.col("node") / FANOUT)
        level = level.withColumn("parent", parent).groupBy("file", "parent").agg(_hash_of("node")).withColumnRenamed("parent", "node")
        tree = tree.union(level.select(F.lit(number), "file", "node", "digest"))
    return tree


def _differences(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    both = left.withColumnRenamed("digest", "ours").join(right.withColumnRenamed("digest", "theirs"), keys, "full")
    return both.where(~F.col("ours").eqNullSafe(F.col("theirs")))


def find_damage(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records in which a replica's index differs: ``file``, ``offset``, ``problem`` and ``page_id``.

    ``problem`` is ``altered``, ``missing`` (from the replica) or ``extra``. The result is
    empty if all roots agree. Rows repeated at one offset count as one record.
    """
    indexes = [written(i.dropDuplicates(["file", "offset"]), "archive-index") for i in (ours, theirs)]
    trees = [written(hash_tree(i), "hash-tree") for i in indexes]
    at = lambda tree, level: tree.where(F.col("level") == level).select("file", "node", "digest")
    suspects = _differences(at(trees[0], LEVELS), at(trees[1], LEVELS), ["file", "node"]).select("file", "node")
    for level in range(LEVELS - 1, -1, -1):
        parent = F.lit(0).cast("long") if level == LEVELS - 1 else F.floor(F.col("node") / FANOUT)
        above = suspects.withColumnRenamed("node", "parent")
        below = [at(t, level).withColumn("parent", parent).join(above, ["file", "parent"], "left_semi").drop("parent") for t in trees]
        suspects = written(_differences(*below, ["file", "node"]).select("file", "node"), "suspect-ranges")
    node = F.floor(F.col("offset") / RANGE_BYTES)
    ours, theirs = [i.withColumn("node", node).join(suspects, ["file", "node"], "left_semi") for i in indexes]
    differing = _differences(ours.select("file", "offset", "digest", "page_id"),
                             theirs.select("file", "offset", "digest", F.col("page_id").alias("their_id")), ["file", "offset"])
    problem = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("altered")
    return differing.select("file", "offset", problem.alias("problem"), F.coalesce("page_id", "their_id").alias("page_id"))

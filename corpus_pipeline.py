"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, mix and shard it.

``run`` applies the stages in turn. Every stage but the last returns the columns of its
input, and its result is written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import decontamination, mixing, sharding, simhash, toxicity
from starwright.llm.common import table, written
from starwright.llm.corpus_queries import SHARDS


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that are not likely to be toxic."""
    model = toxicity.train(docs, table(spark, source_dir, "labels"))
    return toxicity.score(docs, model).where("score < 0.5").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Rows that share a doc_id are one document; rows without one are kept.
    """
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that repeat no window of a benchmark item."""
    return decontamination.find_passages(docs, table(spark, source_dir, "benchmark")).where(F.size("hits") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, in the order of a mixture that lifts small sources."""
    sizes = mixing.source_sizes(docs)
    return mixing.in_mixture_order(mixing.interleave(docs, mixing.tempered_weights(sizes), sizes))


def assign_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents with the ``shard`` that each belongs to and their ``position`` in the mixture, by which each shard is sorted.

    Files are not read back in the order in which they were written, so the position is
    worked out here. Columns of these names in the input are replaced.
    """
    sizes = mixing.source_sizes(docs)
    placed = mixing.interleave(docs, mixing.tempered_weights(sizes), sizes)
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("shard", "position")]
    return sharding.place(placed.select(*kept, "position"), SHARDS).orderBy(
        "shard", F.col("position").asc_nulls_last(), F.xxhash64("doc_id", F.lit(1)), "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)

"""The corpus operators applied to whole tables with production settings.

Each function takes the session and the folder that holds one Parquet table per name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import decontamination, licenses, manifest, mixing, privacy, quality, repeats, sharding, simhash, tokens, toxicity, whitening
from starwright.llm.common import table
from starwright.session import scratch_folder

SHARDS = [f"shard-{n:03d}" for n in range(256)]


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document, and whether rules and outlier detection keep it."""
    return quality.judge(table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of what is left of it."""
    return repeats.remove_repeats(table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in a mixture that lifts small sources."""
    docs = table(spark, source_dir, "documents")
    sizes = mixing.source_sizes(docs)
    placed = mixing.interleave(docs.select("doc_id", "source"), mixing.tempered_weights(sizes), sizes)
    return placed.select("doc.doc_id", "doc.source", "block", "position")


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document with the character offsets of offending words."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, source_dir, "labels"))
    spans = F.array_join(F.transform("toxic_spans", lambda s: F.concat_ws(":", s["start"], s["end"])), ",")
    return toxicity.score(docs, model).select(
        "doc.doc_id", toxicity.held_out("doc.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), spans.alias("toxic_spans"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies that it belongs to."""
    groups = simhash.near_duplicates(table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shard_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(table(spark, source_dir, "documents").select("doc_id"), SHARDS)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document: how many lines carry one, and which licences they name."""
    found = licenses.find_notices(table(spark, source_dir, "documents").select("doc_id", "text"))
    names = F.array_sort(F.array_distinct(F.transform("license_lines", lambda m: m["license"])))
    return found.select("doc_id", F.size("license_lines").alias("n_notices"), F.array_join(names, ",").alias("licenses"))


def _is(kind: str):
    return lambda span: span["kind"] == kind


def _joined(spans) -> Column:
    """Spans as kind:start:end in order of start, then of the kinds' list, joined by commas."""
    kinds = F.array(*map(F.lit, privacy.KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("order"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: what the patterns find, by kind, and all spans with those the tagger adds."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = privacy.find_personal_data(docs, privacy.train(docs))
    counts = [F.size(F.filter("pattern_spans", _is(k))).cast("long").alias(f"n_{k}") for k in privacy.KINDS]
    return found.select(
        "doc.doc_id", *counts, F.sha2(_joined("pattern_spans"), 256).alias("base_sha256"),
        _joined(F.concat("pattern_spans", "added_spans")).alias("spans"))


def token_records(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document, written as binary records and read back: their place, number and checksum.

    ``tokenizer`` is a byte-level BPE file; by default one of those in the folder that TOKENIZER_DIR names.
    """
    folder = scratch_folder(spark, "token-records")
    tokens.write_records(table(spark, source_dir, "documents"), folder, tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    read = tokens.read_records(tokens.read_index(spark, folder), folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


COMPONENTS = 16


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding in whitened components, one row for each, beside figures of the fit."""
    vectors = whitening.whole_numbers(table(spark, source_dir, "embeddings"))
    model = whitening.fit(vectors, COMPONENTS)
    shares = F.array(*[F.lit(float(x)) for x in model.explained]).cast("array<double>")
    each = whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def manifest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hash tree over all documents, checked against a state in which about one in seven has a wrong length."""
    docs = table(spark, source_dir, "documents")
    wrong = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = manifest.audit(docs, {"n_chars": F.when(wrong, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

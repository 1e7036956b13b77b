"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from starwright.session import scratch_folder

# Texts that a Python task works on at a time; a single longer text is still taken whole.
TEXT_BYTES_AT_A_TIME = 2_000_000


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared folder: computed once, safe from lost executors."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def column(name: str):
    """A top-level column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_groups(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """Texts in order, in lists of bounded total length; a null text counts as empty."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > TEXT_BYTES_AT_A_TIME:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def map_texts(docs: DataFrame, compute: Callable[[list[str]], list[tuple]], fields: str, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``doc``, a struct of the columns in ``keep`` (default: all), and ``fields``.

    ``compute`` gets a list of whole texts and returns one tuple per text. Since the
    document's own columns stay inside the struct, their names cannot clash with ``fields``.
    """
    keep = list(docs.columns if keep is None else keep)
    with_text = "text" in keep
    rest = [column(c).alias(c) for c in keep if c != "text"]
    packed = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("doc"), column("text").cast("string").alias("text"))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([packed.schema["doc"], *([packed.schema["text"]] if with_text else []), *added])
    arrow = [to_arrow_type(f.dataType) for f in added]

    def run(batches):
        for batch in batches:
            doc, text, start = batch.column(0), batch.column(1), 0
            for group in text_groups(text.to_pylist()):
                made = compute(group)
                out = [doc.slice(start, len(group)), *([text.slice(start, len(group))] if with_text else [])]
                out += [pa.array([row[i] for row in made], kind) for i, kind in enumerate(arrow)]
                start += len(group)
                yield pa.RecordBatch.from_arrays(out, names=schema.names)

    mapped = packed.mapInArrow(run, schema)
    doc = F.struct(*[(F.col("text") if c == "text" else F.col("doc").getField(c)).alias(c) for c in keep])
    return mapped.select(doc.alias("doc"), *[F.col(f.name) for f in added])

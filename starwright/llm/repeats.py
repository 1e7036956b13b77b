"""Remove byte strings that already occur earlier in the corpus.

Every string of ``WINDOW`` bytes is a suffix of the corpus, looked at to that depth only.
The suffixes are grouped by their digits, most significant first: a group of one is unique
and leaves, and what is still together after the last pass repeats. Suffixes are not
handled one by one, which would be many times the corpus:

* The leading digit of a window is its block of ``BLOCK`` bytes with the smallest hash.
  Neighbouring windows mostly have the same one, so a stretch of them is one row.
* The next digit is the whole text under the stretch. Where it was seen earlier, all
  windows of the stretch repeat.
* Stretches that share their block but not their whole text with others are cut into
  shorter ones, at fixed distances from the block. Their leading digit is the text that
  all windows of such a part have in common, longer with every pass, so chance matches
  of the block leave. In the last pass a part is one window.

Digits are 64-bit hashes, since only equality counts, not the order of the suffixes.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.common import text_groups

WINDOW = 100
BLOCK = 32
# Windows in a stretch after the first pass, pass by pass.
SHORTER = (16, 1)
_RANDOM = np.random.default_rng(20_240_131)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_BASES = [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class Hashes:
    """Hashes of any stretch of a byte string, from running sums modulo 2**64."""

    def __init__(self, data: np.ndarray, which: int):
        base = np.uint64(_BASES[which])
        back = np.uint64(pow(_BASES[which], -1, 1 << 64))
        powers = np.full(len(data) + 1, base, np.uint64)
        self.back = np.full(len(data) + 1, back, np.uint64)
        powers[0] = self.back[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[which][data] * powers[:-1], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start]).view(np.int64)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in a row, and where each text starts, with the end of the last."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, place, block hash and text hash of each stretch.

    A place holds the first window's start, the block's distance from it and the number of windows.
    """
    data, edges = _joined(texts)
    starts = [np.arange(a, b - WINDOW + 1) for a, b in zip(edges, edges[1:]) if b - a >= WINDOW]
    if not starts:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    start, first = np.concatenate(starts), Hashes(data, 0)
    at = np.arange(len(data) - BLOCK + 1)
    ranked = (first.between(at, at + BLOCK).view(np.uint64) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, blocks = 1, WINDOW - BLOCK + 1
    while span < blocks:
        step = min(span, blocks - span)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        span += step
    chosen = (ranked[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1, [len(chosen)]])
    low, count, block = start[cut[:-1]], np.diff(cut), chosen[cut[:-1]]
    text = np.searchsorted(edges, low, "right") - 1
    whole = Hashes(data, 1).between(low, low + count - 1 + WINDOW)
    return text, _place(low - edges[text], block - low, count), first.between(block, block + BLOCK), whole


def _place(start: np.ndarray, block: np.ndarray, count: np.ndarray) -> np.ndarray:
    return start << 24 | block << 16 | count << 8


def shorter_stretches(text: bytes, places: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Place, hash of the common text and hash of the whole text of the parts that stretches are cut into.

    A part has at most ``size`` windows. Those at the edge of a stretch may have fewer, but
    the text in common is taken as if they were full.
    """
    data = np.frombuffer(text, np.uint8)
    start, block, count = places >> 24, places >> 16 & 255, places >> 8 & 255
    at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    anchor = np.repeat(start + block, count)
    part = (anchor - at) // size
    first = np.append(True, (np.diff(part) != 0) | (np.diff(anchor) != 0))
    low, anchor, part = at[first], anchor[first], part[first]
    count = np.diff(np.append(np.flatnonzero(first), len(at)))
    common = anchor - part * size
    key = Hashes(data, 0).between(common, common + WINDOW + 1 - size)
    return _place(low, anchor - low, count), key, Hashes(data, 1).between(low, low + count - 1 + WINDOW)


ROWS = ["place", "block", "whole"]
# Stands for a null doc_id.
NO_ID = -(1 << 63)
ROWS_AT_A_TIME = 100_000


def _schema(keys: list[str]) -> str:
    return ", ".join(f"{c} long" for c in [*keys, *ROWS])


def _batch(columns, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)


def _stretch_rows(texts: DataFrame, keys: list[str]) -> DataFrame:
    names = [*keys, *ROWS]

    def run(batches):
        for batch in batches:
            named, at = [batch[c].to_numpy() for c in keys], 0
            for group in text_groups(batch["text"].to_pylist()):
                text, *found = stretches([t.encode("utf-8", "replace") for t in group])
                yield _batch((*(x[at + text] for x in named), *found), names)
                at += len(group)

    return texts.select(*keys, "text").mapInArrow(run, _schema(keys))


def _shorter_rows(texts: DataFrame, size: int, keys: list[str]) -> DataFrame:
    names = [*keys, *ROWS]

    def run(batches):
        for batch in batches:
            made, rows = [], 0
            for text, places, *named in zip(*(batch[c].to_pylist() for c in ("text", "places", *keys))):
                found = shorter_stretches(text.encode("utf-8", "replace"), np.array(places), size)
                made.append((*(np.full(len(found[0]), x) for x in named), *found))
                rows += len(found[0])
                if rows >= ROWS_AT_A_TIME:
                    yield _batch(map(np.concatenate, zip(*made)), names)
                    made, rows = [], 0
            if made:
                yield _batch(map(np.concatenate, zip(*made)), names)

    return texts.select(*keys, "text", "places").mapInArrow(run, _schema(keys))


def _seen_earlier(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per document the places that repeat, marked by 1 in the last digit, and those that need a closer look.

    Stretches that share neither block nor text with others are gone.
    """
    here, in_block = F.struct(*keys, "place"), Window.partitionBy("block")
    rows = rows.withColumn("first", F.first(here).over(Window.partitionBy("block", "whole").orderBy(*keys, "place")))
    rows = rows.withColumn("mixed", F.min("whole").over(in_block) != F.max("whole").over(in_block))
    again = here != F.col("first")
    return rows.where(again | F.col("mixed")).groupBy(*keys).agg(F.collect_set(F.col("place") + again.cast("long")).alias("places"))


def _cut(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            rows = []
            for id_, text, places in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data, edge = text.encode("utf-8", "replace"), np.zeros(len(text.encode("utf-8", "replace")) + 1, np.int64)
                place = np.array(places or [], np.int64)
                np.add.at(edge, place >> 24, 1)
                np.add.at(edge, (place >> 24) + (place >> 8 & 255) - 1 + WINDOW, -1)
                gone = np.cumsum(edge)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((id_, len(data), int(gone.sum()), spans, sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _named(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Texts, and the columns that together name one text: ``id``, and ``copy`` if any rows share an id."""
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    shared = texts.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("shared"))
    if shared.isEmpty():
        return texts, ["id"]
    copy = F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0))
    return texts.join(shared, "id", "left").select("id", copy.alias("copy"), "text"), ["id", "copy"]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte is removed if any string of ``WINDOW`` bytes over it also starts earlier, that is
    in a document of smaller doc_id or further ahead in the same one. Null texts count as
    empty. A null doc_id comes before all others. Different texts that share a doc_id, or have
    none, are documents of their own, in order of a hash. Rows that are copies of each other,
    doc_id included, are one document, and each gets its result.
    """
    texts, keys = _named(docs)
    of_kind = lambda again: F.filter("places", lambda p: p % 2 == again)
    places = _seen_earlier(_stretch_rows(texts, keys), keys)
    repeated = places.select(*keys, of_kind(1).alias("places"))
    for size in SHORTER:
        unclear = places.select(*keys, of_kind(0).alias("places")).where(F.size("places") > 0)
        places = _seen_earlier(_shorter_rows(texts.join(unclear, keys), size, keys), keys)
        repeated = repeated.union(places.select(*keys, of_kind(1).alias("places")))
    found = repeated.groupBy(*keys).agg(F.flatten(F.collect_list("places")).alias("places"))
    cut = _cut(texts.join(found, keys, "left").select("id", "text", "places"))
    return cut.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")

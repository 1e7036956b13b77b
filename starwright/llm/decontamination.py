"""Find benchmark passages in documents by a prefix-filtered join with positional checks.

Every item is cut into windows of consecutive words. A window occurs in a document only if
all its words do, so one word is enough to look for: its rarest, counted over all
documents. Where a document has that word, the window's place follows from the word's
position in it. Places that would stick out of the document are dropped and the rest
are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.common import column, map_texts

WINDOW_WORDS = 10
# Characters of benchmark text held by a task at a time; a larger benchmark is taken in several passes.
BLOCK_CHARS = 2_000_000
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split()


class WindowIndex:
    """The distinct windows of a block of benchmark items, sorted by their rarest word."""

    def __init__(self, items: list[tuple[str | None, str]], rarity: dict[bytes, int], window_words: int):
        vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(ids) - window_words + 1)) if ids else ():
                found.setdefault(tuple(ids[start:start + window_words]), set()).add(item)
        count = [0] + [rarity.get(w, 0) for w in vocabulary]
        anchor = {w: min(range(len(w)), key=lambda i: (count[w[i]], w[i])) for w in found}
        windows = sorted(found, key=lambda w: w[anchor[w]])
        self.vocabulary = vocabulary
        self.items = [found[w] for w in windows]
        self.length = np.array([len(w) for w in windows], np.int64)
        self.anchor = np.array([anchor[w] for w in windows], np.int64)
        self.words = np.zeros((len(windows), window_words), np.int32)
        for row, window in enumerate(windows):
            self.words[row, :len(window)] = window
        rare = np.array([w[anchor[w]] for w in windows], np.int64)
        self.first = np.searchsorted(rare, np.arange(len(vocabulary) + 2))

    def search(self, text: str) -> tuple[int, np.ndarray, set[str | None]]:
        """Word count, covered word positions and items of the windows that occur in ``text``."""
        words = words_of(text)
        look_up = self.vocabulary.get
        ids = np.array([look_up(w, 0) for w in words], np.int32)
        at = np.flatnonzero(self.first[ids + 1] > self.first[ids]) if len(ids) else np.zeros(0, np.int64)
        covered, items = [np.zeros(0, np.int64)], set()
        for part in np.array_split(at, len(at) // 10_000 + 1):
            first, last = self.first[ids[part]], self.first[ids[part] + 1]
            window = np.repeat(first - np.cumsum(last - first) + (last - first), last - first) + np.arange((last - first).sum())
            start = np.repeat(part, last - first) - self.anchor[window]
            inside = (start >= 0) & (start + self.length[window] <= len(ids))
            window, start = window[inside], start[inside]
            for offset in range(self.words.shape[1]):
                beyond = self.length[window] <= offset
                same = beyond | (ids[np.minimum(start + offset, len(ids) - 1)] == self.words[window, offset])
                window, start = window[same], start[same]
            for w in np.unique(window):
                items |= self.items[w]
            covered += [s + np.arange(n) for s, n in zip(start, self.length[window])]
        return len(words), np.unique(np.concatenate(covered)), items


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def _rarity(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of a bounded vocabulary occurs in all documents."""
    order = sorted(vocabulary)
    number = {w: i for i, w in enumerate(order)}

    def count(texts: list[str]) -> list[tuple]:
        made = [([], []) for _ in texts]
        ids = np.array([i for t in texts for w in words_of(t) if (i := number.get(w)) is not None], np.int64)
        seen, times = np.unique(ids, return_counts=True)
        made[0] = (seen.tolist(), times.tolist())
        return made

    counted = map_texts(docs, count, "word array<int>, times array<long>", [])
    rows = counted.select(F.explode(F.arrays_zip("word", "times")).alias("w")).groupBy("w.word").agg(F.sum("w.times").alias("n"))
    return {order[r["word"]]: r["n"] for r in rows.toLocalIterator()}


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc`` (all its columns), ``n_words``, ``hits`` and ``items``.

    ``hits`` holds the runs of word positions (start, end exclusive) that any window covers,
    ``items`` the sorted ids of the items with a window in the document. Items shorter than
    a window are one window; null texts and empty ones have no words. A null item_id marks
    words but is not listed.
    """
    rest = F.struct(F.lit(0).alias("_"), *[column(c).alias(c) for c in docs.columns if c != "text"])
    found = docs.select(rest.alias("rest"), "text", F.lit(None).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start:long,end:long>>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in _blocks(benchmark):
        vocabulary = {w for _, text in block for w in words_of(text)}
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(block, _rarity(docs, vocabulary), window_words))

        def search(texts: list[str], index=index) -> list[tuple]:
            made = []
            for text in texts:
                n, covered, items = index.value.search(text)
                cuts = np.flatnonzero(np.diff(covered) > 1) + 1
                runs = [{"start": int(r[0]), "end": int(r[-1]) + 1} for r in np.split(covered, cuts) if len(r)]
                made.append((n, runs, sorted(i for i in items if i is not None)))
            return made

        now = map_texts(found, search, "n long, runs array<struct<start:long,end:long>>, ids array<string>")
        found = now.select("doc.rest", "doc.text", F.col("n").alias("n_words"), F.concat("doc.hits", "runs").alias("hits"),
                           F.array_sort(F.array_union("doc.items", "ids")).alias("items"))
    doc = F.struct(*[(F.col("text") if c == "text" else F.col("rest").getField(c)).alias(c) for c in docs.columns])
    return found.select(doc.alias("doc"), "n_words", _merged("hits").alias("hits"), "items")


def _merged(hits: str):
    """Runs in order, those that overlap or touch made one."""
    return F.aggregate(
        F.array_sort(hits), F.array().cast("array<struct<start:long,end:long>>"),
        lambda done, run: F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= run["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.get(done, F.size(done) - 1)["start"].alias("start"),
                F.greatest(F.get(done, F.size(done) - 1)["end"], run["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(run))),
    )

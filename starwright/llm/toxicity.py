"""Score texts for toxicity with a linear-chain conditional random field over words.

Only whole documents carry labels, so words are labelled first: in a toxic training
document a word counts as toxic if its form or its beginning is far more common in toxic
documents than in clean ones. The field is fitted to these tags. For a new text,
forward-backward passes give each word's probability of being toxic; a document's score
follows from the expected number of toxic words, and the likely ones are its offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.common import map_texts

# Bounds of the labelled sample that the field is fitted to, drawn per label by hash.
TRAIN_DOCS_PER_LABEL = 1_500
TRAIN_DOC_CHARS = 10_000
BEGINNINGS = range(4, 9)
SEED_ODDS = 3.0
# A form needs as many different followers as this share of the toxic training documents.
SUPPORT = 0.01
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256))
_COLUMN, _RUN_IN = 512, 64


def words_of(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def forms(word: bytes) -> list[bytes]:
    """The features of a word: itself, marked as whole, and its beginnings."""
    return [word + b"$", *(word[:n] for n in BEGINNINGS if len(word) > n)]


@dataclass
class Field:
    """Weights of a two-tag chain: per feature for the toxic tag, and per pair of neighbouring tags."""

    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = -4.0
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.array([-2.0, 2.0, 0.0]))

    def potentials(self, words: list[bytes]) -> np.ndarray:
        get, known = self.weights.get, {}
        for word in set(words):
            if total := sum(get(f, 0.0) for f in forms(word)):
                known[word] = total
        return np.array([known.get(w, 0.0) for w in words]) + self.bias

    def marginals(self, unary: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of the toxic tag per word; ``first`` marks each text's first word.

        Also returns the forward and backward odds. The chain is cut into columns that run
        side by side, each started some words early: the influence of a tag fades by a
        fixed factor with every word, since pair weights are bounded.
        """
        forward = self._odds(unary, first, self.pairs)
        last = np.append(first[1:], True)
        backward = self._odds(unary[::-1], last[::-1], self.pairs.T)[::-1]
        both = forward + backward - unary
        return 1 / (1 + np.exp(-np.clip(both, -50, 50))), forward, backward

    def known_toxic(self, words: list[bytes], first: np.ndarray) -> np.ndarray:
        """Probability of the toxic tag per word, and 0 for words without a telling form.

        Those say nothing of a text, but their small probabilities would add up with its length.
        """
        unary = self.potentials(words)
        return np.where(unary != self.bias, self.marginals(unary, first)[0], 0.0)

    def _odds(self, unary: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        n, ((a, b), (c, d)) = len(unary), np.exp(pairs)
        columns = -(-n // _COLUMN)
        at = np.arange(columns)[None, :] * _COLUMN + np.arange(-_RUN_IN, _COLUMN)[:, None]
        held = np.clip(at, 0, n - 1)
        gain, fresh = np.exp(np.clip(unary, -30, 30))[held], first[held] | (at <= 0)
        odds, out = np.ones(columns), np.empty((_COLUMN, columns))
        for row in range(len(at)):
            odds = gain[row] * np.where(fresh[row], 1.0, (b + d * odds) / (a + c * odds))
            if row >= _RUN_IN:
                out[row - _RUN_IN] = odds
        return np.log(out.T.ravel()[:n])

    def judge(self, texts: list[str]) -> list[tuple[float, np.ndarray]]:
        """Score of each text and the numbers of its words that are more likely toxic than not."""
        words = [words_of(t) for t in texts]
        ends = np.cumsum([len(w) for w in words])
        if not len(ends) or not ends[-1]:
            return [(float(self._score(np.zeros(1), np.zeros(1, np.int64))[0]), np.zeros(0, np.int64)) for _ in texts]
        first = np.zeros(ends[-1], bool)
        first[[e - len(w) for e, w in zip(ends, words) if w]] = True
        toxic = self.known_toxic([w for doc in words for w in doc], first)
        starts = ends - [len(w) for w in words]
        scores = self._score(toxic, starts)
        scores[starts == ends] = self._score(np.zeros(1), np.zeros(1, np.int64))[0]
        return [(float(x), np.flatnonzero(toxic[lo:hi] > 0.5)) for x, lo, hi in zip(scores, starts, ends)]

    def _score(self, toxic: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale @ evidence(toxic, starts), -30, 30)))


def evidence(toxic: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What the words' probabilities say about each document: how many are toxic, and how many words there are.

    Squares keep the many near-zero probabilities of a long text from adding up.
    """
    held = np.append(toxic**2, 0.0)
    ends = np.append(starts[1:], len(toxic))
    return np.stack([np.ones(len(starts)), np.log(np.add.reduceat(held, starts) + 0.01), np.log1p(ends - starts)])


def _telling_forms(docs: list[list[bytes]], toxic: np.ndarray) -> set[bytes]:
    """Forms far more common in toxic documents than in clean ones.

    A form needs enough different words after it, so that a passage copied between toxic
    documents does not make all its words telling.
    """
    n = np.bincount(toxic, minlength=2) + 1
    least = max(3, SUPPORT * n[1])
    held = lambda label: ({f for w in set(words) for f in forms(w)} for words, y in zip(docs, toxic) if y == label)
    common = Counter(f for found in held(1) for f in found)
    common = {f: k for f, k in common.items() if k >= least}
    clean = Counter(f for found in held(0) for f in found if f in common)
    telling = {f for f, k in common.items() if np.log((k / n[1]) / ((clean[f] + 0.5) / n[0])) >= SEED_ODDS}
    followers = {f: set() for f in telling}
    for words, label in zip(docs, toxic):
        for word, after in zip(words, words[1:] + [b""]) if label else ():
            for f in telling.intersection(forms(word)):
                followers[f].add(after)
    return {f for f, after in followers.items() if len(after) >= least}


def fit(rows: list[tuple[str, int]], steps: int = 30, rate: float = 0.5) -> Field:
    """Fit the field to texts with labels 0 or 1; without both labels its scores stay near 0."""
    model = Field()
    rows = [(w, y) for t, y in rows if (w := words_of(t))]
    if len({y for _, y in rows}) < 2:
        return model
    docs, toxic = [w for w, _ in rows], np.array([y for _, y in rows])
    telling = _telling_forms(docs, toxic)
    words = [w for doc in docs for w in doc]
    marked = {w for w in set(words) if not telling.isdisjoint(forms(w))}
    tags = np.array([label and w in marked for doc, label in zip(docs, toxic) for w in doc], float)
    ends = np.cumsum([len(d) for d in docs])
    first = np.zeros(len(words), bool)
    first[ends - [len(d) for d in docs]] = True
    number = {f: i for i, f in enumerate(sorted(telling))}
    cells = [(i, number[f]) for i, w in enumerate(words) for f in forms(w) if f in number]
    at, feature = np.array(cells, np.int64).reshape(-1, 2).T
    weights, squares = np.zeros(len(number)), np.full(len(number), 1e-6)
    pair_squares, bias_square = np.full((2, 2), 1e-6), 1e-6
    inner = ~first[1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[:-1][inner].astype(int), tags[1:][inner].astype(int)), 1)
    for _ in range(steps):
        unary = np.bincount(at, weights[feature], len(words)) + model.bias
        p, forward, backward = model.marginals(unary, first)
        slope = np.bincount(feature, (tags - p)[at], len(number)) - 0.01 * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
        left, right = np.exp(forward[:-1][inner]), np.exp(backward[1:][inner])
        joint = np.stack([np.ones_like(left), right, left, left * right]) * np.exp(model.pairs).reshape(4, 1)
        gap = seen - (joint / joint.sum(0)).sum(1).reshape(2, 2)
        pair_squares += gap**2
        model.pairs = np.clip(model.pairs + 0.1 * gap / np.sqrt(pair_squares), -1, 1)
        bias_square += (d := (tags - p).sum()) ** 2
        model.bias += 0.1 * d / np.sqrt(bias_square)
    model.weights = {f: float(weights[i]) for f, i in number.items() if abs(weights[i]) > 0.05}
    design = evidence(model.known_toxic(words, first), ends - [len(d) for d in docs])
    model.scale = _calibrate(design, toxic)
    if model.scale[2] > 0:  # length alone must not make a text toxic
        model.scale = np.append(_calibrate(design[:2], toxic), 0.0)
    return model


def _calibrate(design: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on a document's evidence."""
    beta = np.zeros(len(design))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(beta @ design, -30, 30)))
        slope = design @ (y - p) - 0.1 * beta
        curve = (design * (p * (1 - p))) @ design.T + 0.1 * np.eye(len(beta))
        beta = beta + np.linalg.solve(curve, slope)
    return beta


def held_out(doc_id="doc_id"):
    """Documents that no model may learn from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = TRAIN_DOCS_PER_LABEL) -> Field:
    """Fit the field to a bounded sample of labelled documents that are not held out.

    Up to ``docs_per_label`` documents of each label are drawn in the order of a hash of
    their ids; those with more than ``TRAIN_DOC_CHARS`` characters are left out.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    drawn = [marked.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(docs_per_label) for y in (0, 1)]
    short = docs.select("doc_id", "text").where(F.length("text") <= TRAIN_DOC_CHARS)
    rows = short.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic")
    return fit(sorted((r["text"], r["toxic"]) for r in rows.toLocalIterator()))


def spans_of(text: str, numbers: np.ndarray) -> list[dict[str, int]]:
    """Character offsets (end exclusive) of the words with the given numbers, neighbours joined."""
    if not len(numbers):
        return []
    raw = text.encode("utf-8", "replace")
    place = [m.span() for m in _WORD.finditer(raw)]
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    runs = np.split(numbers, np.flatnonzero(np.diff(numbers) > 1) + 1)
    return [{"start": int(chars[place[r[0]][0]]), "end": int(chars[place[r[-1]][1]])} for r in runs]


def score(docs: DataFrame, model: Field) -> DataFrame:
    """One row per document: ``doc`` (all its columns), ``score`` from 0 to 1 and ``toxic_spans``.

    Null and empty texts get the score of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[str]) -> list[tuple]:
        return [(s, spans_of(t, at)) for t, (s, at) in zip(texts, shared.value.judge(texts))]

    return map_texts(docs, judge, "score double, toxic_spans array<struct<start:long,end:long>>")

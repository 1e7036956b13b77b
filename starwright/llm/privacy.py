"""Find personal data in texts: fixed patterns, and a character-level tagger for what they miss.

The tagger is a bidirectional LSTM with a conditional random field on top, written in
numpy. It learns from the spans that the patterns find in a bounded sample of texts, and
so takes to their surroundings and shapes rather than to exact rules. Long texts are read in
overlapping windows; each character takes its tag from the window in which it lies furthest
from an edge. Every kind of personal data sought here has a digit or an at sign, so only
the surroundings of those are read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.common import map_texts

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE, MARGIN = 64, 32, 16
TRAIN_DOCS, TRAIN_DOC_CHARS, TRAIN_WINDOWS = 2_000, 10_000, 4_000
HIDDEN = 16
LEAST_CERTAINTY = 0.9

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(ascii_letters + digits + "._%+-")
_NUMERIC = {
    # No match begins inside a run of digits, so a long run is looked at once.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_SIGNAL = re.compile(r"[0-9@]")
_SYMBOLS = "\n @.-+()_%:/,=\"'"

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * 2 for d in number[-2::-2]]
    return (sum(map(int, number[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _holds(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in text.split(".")))
    number = _digits(text)
    return 12 <= len(number) <= 19 and passes_luhn(number) if kind == "card" else 9 <= len(number) <= 15


def _emails(text: str) -> list[Span]:
    """Addresses from left to right. Each at sign is looked at once, so long words cost no more than short ones."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        if at >= free and (domain := _DOMAIN.match(text, at + 1)):
            low = at
            while low > free and text[low - 1] in _LOCAL:
                low -= 1
            if low < at:
                found.append((low, domain.end(), 0))
                free = domain.end()
        at = text.find("@", at + 1)
    return found


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind number of what the patterns find, sorted by start, then kind."""
    found = _emails(text) if "@" in text else []
    if re.search("[0-9]", text):
        for kind, pattern in _NUMERIC.items():
            found += [(*m.span(), KINDS.index(kind)) for m in pattern.finditer(text) if _holds(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], s[2]))


def codes_of(text: str) -> np.ndarray:
    """Character classes: one for each of some symbols, and digits, small and large letters, other signs and the rest."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return _CLASSES[np.minimum(points, 128)]


_CLASSES = np.array([
    _SYMBOLS.index(c) + 6 if c in _SYMBOLS else 1 if c.isdigit() else 2 if c.islower() else 3 if c.isupper() else 4 if i < 128 else 5
    for i, c in enumerate(map(chr, range(129)))])


def windows_of(text: str) -> list[int]:
    """Starts of windows that cover every digit and at sign with its surroundings."""
    starts: list[int] = []
    for m in _SIGNAL.finditer(text):
        at = m.start()
        if starts and at + MARGIN <= starts[-1] + WINDOW:
            continue
        starts.append(max(at - MARGIN, starts[-1] + STRIDE if starts else 0))
        while at + MARGIN > starts[-1] + WINDOW:
            starts.append(starts[-1] + STRIDE)
    return starts


def _cut(codes: np.ndarray, starts: list[int]) -> np.ndarray:
    """One column per window; beyond the text the code is 0."""
    padded = np.append(codes, np.zeros(WINDOW, codes.dtype))
    return padded[np.arange(WINDOW)[:, None] + np.array(starts)[None, :]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class Tagger:
    """Weights by name: input, recurrent and bias weights of both directions, output and transition weights."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> Tagger:
        draw = np.random.default_rng(seed)
        tags, codes = len(KINDS) + 1, len(_SYMBOLS) + 6
        weights = {"out_bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for way in ("ahead", "back"):
            weights |= {
                f"{way}_in": draw.normal(0, 0.3, (codes, 4 * HIDDEN)), f"{way}_state": draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)),
                f"{way}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN), f"{way}_out": draw.normal(0, 0.3, (HIDDEN, tags))}
        return cls(weights)

    def _read(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what its training needs."""
        inputs, recurrent = self.weights[f"{way}_in"] + self.weights[f"{way}_bias"], self.weights[f"{way}_state"]
        state = cell = np.zeros((codes.shape[1], HIDDEN))
        states, memory = np.empty((*codes.shape, HIDDEN)), []
        for t in range(len(codes)):
            gates = inputs[codes[t]] + state @ recurrent
            take, keep, show = (_sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell_before = state, cell
            cell = keep * cell + take * new
            shown = np.tanh(cell)
            states[t] = state = show * shown
            memory.append((take, keep, show, new, before, cell_before, shown))
        return states, memory

    def _learn(self, codes: np.ndarray, way: str, memory: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction by back-propagation through time."""
        recurrent = self.weights[f"{way}_state"]
        to_in, to_state = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(recurrent)
        down = cell_down = np.zeros(slope.shape[1:])
        for t in range(len(codes) - 1, -1, -1):
            take, keep, show, new, before, cell_before, shown = memory[t]
            down = down + slope[t]
            cell_down = cell_down + down * show * (1 - shown**2)
            gates = np.hstack([cell_down * new * take * (1 - take), cell_down * cell_before * keep * (1 - keep),
                               down * shown * show * (1 - show), cell_down * take * (1 - new**2)])
            np.add.at(to_in, codes[t], gates)
            to_state += before.T @ gates
            down, cell_down = gates @ recurrent.T, cell_down * keep
        return {f"{way}_in": to_in, f"{way}_state": to_state, f"{way}_bias": to_in.sum(0)}

    def emissions(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, back = self._read(codes, "ahead"), self._read(codes[::-1], "back")
        scores = ahead[0] @ self.weights["ahead_out"] + back[0][::-1] @ self.weights["back_out"] + self.weights["out_bias"]
        return scores, (ahead, back)

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tag probabilities per character, and the forward and backward sums they come from."""
        move = self.weights["move"]
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(scores)):
            ahead[t] += _log_sum(ahead[t - 1][:, :, None] + move, 1)
        for t in range(len(scores) - 2, -1, -1):
            back[t] = _log_sum((back[t + 1] + scores[t + 1])[:, None, :] + move, 2)
        total = _log_sum(ahead[-1], 1)
        return np.exp(ahead + back - total[None, :, None]), ahead, back

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each window, and the probability of each of its tags."""
        scores, _ = self.emissions(codes)
        best, came = scores[0], []
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.weights["move"]
            came.append(paths.argmax(1))
            best = paths.max(1) + scores[t]
        tags, rows = np.empty(codes.shape, np.int64), np.arange(codes.shape[1])
        tags[-1] = best.argmax(1)
        for t in range(len(scores) - 2, -1, -1):
            tags[t] = came[t][rows, tags[t + 1]]
        certainty = np.take_along_axis(self.marginals(scores)[0], tags[:, :, None], 2)[:, :, 0]
        return tags, certainty

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the log-likelihood of the tags, per window."""
        scores, ((ahead, ahead_memory), (back, back_memory)) = self.emissions(codes)
        chance, forward, backward = self.marginals(scores)
        kinds, n = np.eye(scores.shape[2]), codes.shape[1]
        gap = (kinds[tags] - chance) / n
        total = _log_sum(forward[-1], 1)
        pairs = np.exp(forward[:-1, :, :, None] + self.weights["move"] + (scores[1:] + backward[1:])[:, :, None, :] - total[None, :, None, None])
        moved = np.einsum("tbi,tbj->ij", kinds[tags[:-1]], kinds[tags[1:]])
        made = {"move": (moved - pairs.sum((0, 1))) / n, "out_bias": gap.sum((0, 1)),
                "ahead_out": np.einsum("tbh,tbk->hk", ahead, gap), "back_out": np.einsum("tbh,tbk->hk", back[::-1], gap)}
        made |= self._learn(codes, "ahead", ahead_memory, gap @ self.weights["ahead_out"].T)
        return made | self._learn(codes[::-1], "back", back_memory, (gap @ self.weights["back_out"].T)[::-1])


def fit(texts: list[str], steps: int = 250, batch: int = 48, rate: float = 0.02) -> Tagger:
    """Train on the windows of the texts, tagged by the patterns. Without any window the tagger stays empty."""
    codes, tags = [], []
    for text in texts:
        if starts := windows_of(text):
            tag = np.zeros(len(text), np.int64)
            for low, high, kind in pattern_spans(text):
                tag[low:high] = kind + 1
            codes.append(_cut(codes_of(text), starts))
            tags.append(_cut(tag, starts))
    if not codes:
        return Tagger()
    codes, tags = np.hstack(codes), np.hstack(tags)
    draw, model = np.random.default_rng(11), Tagger.fresh()
    drawn = draw.permutation(codes.shape[1])[:TRAIN_WINDOWS]
    first = {k: np.zeros_like(w) for k, w in model.weights.items()}
    second = {k: np.zeros_like(w) for k, w in model.weights.items()}
    for step in range(1, steps + 1):
        part = draw.choice(drawn, min(batch, len(drawn)), replace=False)
        for k, slope in model.gradient(codes[:, part], tags[:, part]).items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
            model.weights[k] = model.weights[k] + rate * (1 - step / (steps + 1)) * change
    return model


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged stretch can be what it is tagged as, allowing for unusual spelling."""
    if KINDS[kind] == "email":
        return "@" in text[1:-1] and not re.search(r"\s", text)
    count = len(_digits(text))
    return {"ip": text.count(".") == 3 and 4 <= count <= 12, "card": 12 <= count <= 19, "phone": 9 <= count <= 15}[KINDS[kind]]


def tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """Spans that the tagger is sure of in each text, from windows decoded side by side."""
    starts = [windows_of(t) if model.weights else [] for t in texts]
    cut = [_cut(codes_of(t), s) for t, s in zip(texts, starts) if s]
    if not cut:
        return [[] for _ in texts]
    parts = [model.decode(c) for c in np.array_split(np.hstack(cut), sum(map(len, starts)) // 4_096 + 1, axis=1)]
    tags, sure = (np.hstack([p[i] for p in parts]) for i in (0, 1))
    depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1
    found, column = [], 0
    for text, own in zip(texts, starts):
        best, tag, certain = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64), np.zeros(len(text))
        for start in own:
            inside = min(WINDOW, len(text) - start)
            at = np.flatnonzero(depth[:inside] > best[start:start + inside])
            best[start + at], tag[start + at], certain[start + at] = depth[at], tags[at, column], sure[at, column]
            column += 1
        found.append(_runs(text, tag, certain) if own else [])
    return found


def _runs(text: str, tag: np.ndarray, certain: np.ndarray) -> list[Span]:
    cut = np.flatnonzero(np.diff(tag, prepend=0, append=0))
    return [(int(low), int(high), int(tag[low]) - 1) for low, high in zip(cut, cut[1:])
            if tag[low] and certain[low:high].mean() >= LEAST_CERTAINTY and _plausible(int(tag[low]) - 1, text[low:high])]


def train(docs: DataFrame, limit: int = TRAIN_DOCS) -> Tagger:
    """Fit the tagger to a bounded sample of texts with digits or at signs.

    Up to ``limit`` such documents are drawn in the order of a hash of their ids; those
    with more than ``TRAIN_DOC_CHARS`` characters are left out.
    """
    pool = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAIN_DOC_CHARS))
    drawn = pool.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi").select("text")
    return fit(sorted(r["text"] for r in rows.toLocalIterator() if r["text"]))


def find_personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """``doc`` (all columns), ``pattern_spans`` and ``added_spans`` of every document.

    Spans have ``start``, ``end`` (exclusive, in characters) and ``kind`` and are sorted by
    start, then kind. Added ones touch none that a pattern found. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(texts: list[str]) -> list[tuple]:
        made = []
        for text, tagged in zip(texts, tagged_spans(texts, shared.value)):
            known = pattern_spans(text)
            added = [s for s in tagged if not any(s[0] < k[1] and k[0] < s[1] for k in known)]
            made.append(tuple([{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans] for spans in (known, added)))
        return made

    spans = "array<struct<start:long,end:long,kind:string>>"
    return map_texts(docs, find, f"pattern_spans {spans}, added_spans {spans}")

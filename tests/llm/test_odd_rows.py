"""Rows that once broke the corpus operators, made up for these tests: ids that are missing or shared, and endless numbers."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from hashlib import sha256

import pytest

from starwright.llm import privacy, repeats

DRAW = random.Random(3)
WORDS = ["".join(DRAW.choices("abdeiklmnorstu", k=6)) for _ in range(200)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


def test_texts_without_an_id_or_with_a_shared_one_are_kept_apart(spark):
    passage = prose(40)
    rows = [(None, prose(60) + passage), (None, passage + prose(300)), (None, None), (4, prose(10) + passage), (4, prose(400) + passage), (5, passage), (5, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    places = {(r["id"], r["text"]): r["copy"] for r in repeats._named(docs)[0].collect()}
    order = lambda row: (row[0] is not None, row[0] or 0, places[repeats.NO_ID if row[0] is None else row[0], row[1] or ""])
    seen, want = set(), []
    for row in sorted(set(rows), key=order):
        data = (row[1] or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = [True] * 100
            seen.add(data[s:s + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want += [(row[0], len(data), sum(gone), sha256(kept).hexdigest())] * rows.count(row)
    got = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in repeats.remove_repeats(docs).collect()]
    assert Counter(got) == Counter(want) and sum(r[2] > 0 for r in got) == 5


def addresses(text: str) -> list[tuple[int, int]]:
    found = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    return [m.span() for m in found if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.group().split(".")))]


@pytest.mark.parametrize("text", ["0" * 5000 + ".0.0.0", "1" * 5000 + ".0.0.0", "a1.2.3.4.5.6.7.8.9", "00256.1.1.1 0255.1.1.1", "1..2.3.4.5", *[
    "".join(DRAW.choices("0123.. ", k=60)) for _ in range(200)]])
def test_addresses_match_the_plain_pattern(text):
    assert [(a, b) for a, b, k in privacy.pattern_spans(text) if privacy.KINDS[k] == "ip"] == addresses(text)


def test_a_million_digits_take_no_longer_than_other_text():
    began = time.process_time()
    assert privacy.pattern_spans("7" * 1_000_000 + " 10.0.0.1") == [(1_000_001, 1_000_009, privacy.KINDS.index("ip"))]
    assert time.process_time() - began < 20

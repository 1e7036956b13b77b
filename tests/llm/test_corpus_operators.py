"""The corpus operators against plain-Python versions, on small texts made up for these tests.

The texts include null, empty, repeated and long ones, and columns whose names clash with results.
"""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from starwright.llm import decontamination, fixity, licenses, mixing, privacy, quality, repeats, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string, position int, license_lines int"
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abdeiklmnorstu", k=DRAW.randint(2, 8))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


PASSAGE = prose(60)
TEXTS = [None, "", " \n\t", "one", "two words", prose(80), PASSAGE, f"{prose(30)}\n{PASSAGE} {prose(20)}", "ab" * 300, "x" * 250,
         f"É{prose(25)} {PASSAGE[:150]}ü", prose(3000), *[prose(DRAW.randint(20, 120)) for _ in range(12)]]
TEXTS += [TEXTS[5], TEXTS[5] + " end", TEXTS[11]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, "old", "old", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_match_a_scan_of_all_of_them(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = [True] * 100
            seen.add(data[s:s + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), sha256(kept).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert any(n for _, n, _, _ in want.values())
    assert repeats.remove_repeats(empty).count() == 0


def test_simhash_groups_match_all_pairs(docs, empty):
    prints = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().decode().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicates(empty).count() == 0


def test_bit_planes_agree_with_counted_bits():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 62, 40, dtype=np.int64)
    prints = np.unique([c ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in draw.integers(0, 62, (6, 2))])
    root = simhash.link_bucket(prints, np.zeros(len(prints), np.int64), 3)
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (int(prints[i]) ^ int(prints[j])).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert root.tolist() == group


def test_benchmark_windows_are_found_exactly(spark, docs, empty):
    items = [(1, PASSAGE), (2, "Two, words!"), (3, None), (4, ""), (None, "one"), (5, PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc"]["doc_id"]: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert len(found) == len(TEXTS) and found[7]["doc"]["score"] == "old"
    assert found[7]["items"] == ["1", "5"] and [(h["start"], h["end"]) for h in found[7]["hits"]] == [(30, 90)]
    assert found[4]["items"] == ["2"] and found[3]["items"] == [] and found[3]["hits"][0]["end"] == 1
    assert found[0]["n_words"] == found[1]["n_words"] == 0 and not found[5]["hits"]
    assert decontamination.find_passages(empty, benchmark).count() == 0
    assert all(not r["hits"] for r in decontamination.find_passages(docs, benchmark.limit(0)).collect())


def test_text_statistics_and_verdicts(docs, empty):
    got = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = (text or "").split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i]["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert quality.judge(empty).count() == 0


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rows = [(i, prose(DRAW.randint(150, 400)), "en", "web", "", "", 0, 0) for i in range(300)]
    rows += [(1000 + i, " | ".join(prose(200).split()), "en", "web", "", "", 0, 0) for i in range(40)]
    kept = {r["doc_id"] for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(300))


def test_small_sources_are_judged_by_their_own_texts(spark):
    brief = lambda n: " ".join(w[:2] for w in prose(n).split())
    rows = [(i, (brief if i % 2 else prose)(DRAW.randint(150, 400)), "en", f"s{i % 2}", "", "", 0, 0) for i in range(120)]
    rows += [(1000, prose(250), "en", "s1", "", "", 0, 0), (1001, brief(250), "en", "s0", "", "", 0, 0)]
    kept = {r["doc_id"] for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(120))


def test_a_growing_source_changes_verdicts_smoothly(spark):
    row = lambda i, text, source: (i, text, None, source, "", "", 0, 0)
    wide = [row(i, prose(DRAW.randint(150, 400)), "web") for i in range(100)]
    small = [row(200 + i, prose(DRAW.randint(150, 400)), None) for i in range(31)]
    junk = [row(900, " | ".join(prose(200).split()), None), row(901, " | ".join(prose(200).split()), "alone")]
    far = []
    for n in (1, 30, 31):
        judged = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(wide + small[:n] + junk, SCHEMA)).collect()}
        assert {i for i, r in judged.items() if not r["kept"]} == {900, 901}
        far.append(judged[200]["distance"])
    assert abs(far[1] - far[2]) < 1


def test_toxic_words_are_learned_and_located(spark, docs, empty):
    rude = ["scoundrel", "rotter", "blackguard"]  # stand-ins for offensive words, made up for this test
    texts = [prose(60) for _ in range(300)]
    labelled = [(t, 0) for t in texts[:150]] + [(" ".join(w for x in t.split() for w in ([x, DRAW.choice(rude)] if DRAW.random() < 0.1 else [x])), 1) for t in texts[150:]]
    model = toxicity.fit(labelled[::2])
    scores = np.array([s for s, _ in model.judge([t for t, _ in labelled[1::2]])])
    assert ((scores >= 0.5) == np.array([y for _, y in labelled[1::2]])).mean() > 0.95
    text = "É Rotter, " + prose(20)
    assert text[slice(*toxicity.spans_of(text, model.judge([text])[0][1])[0].values())] == "Rotter"
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in rows) and rows[0]["doc"]["score"] == "old"
    assert all(r["score"] < 0.5 for r in rows)
    assert toxicity.score(empty, toxicity.fit([])).count() == 0


def test_chain_probabilities_match_all_taggings():
    model = toxicity.Field(pairs=np.array([[0.4, -0.6], [-0.3, 0.8]]))
    unary = np.array([0.3, -1.0, 2.0, 0.1, -0.4])
    total, toxic = 0.0, np.zeros(5)
    for tags in np.ndindex(*[2] * 5):
        weight = np.exp(np.dot(unary, tags) + sum(model.pairs[a, b] for a, b in zip(tags, tags[1:])))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert np.allclose(model.marginals(unary, np.array([True] + [False] * 4))[0], toxic / total)


def test_patterns_and_tagger_find_personal_data(docs, empty):
    # The addresses and numbers are made up for this test.
    text = "mail a.b@c.example.org, host 10.0.0.7 or 999.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999; x@y @"
    assert [(text[a:b], privacy.KINDS[k]) for a, b, k in privacy.pattern_spans(text)] == [
        ("a.b@c.example.org", "email"), ("10.0.0.7", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone")]
    number = lambda n: "".join(DRAW.choices("0123456789", k=n))
    texts = [f"{prose(9)} +{number(1)} ({number(3)}) {number(3)}-{number(4)} {prose(9)}" for _ in range(200)]
    model = privacy.fit(texts[:150], steps=120)
    right = sum(set(privacy.pattern_spans(t)) == set(s) for t, s in zip(texts[150:], privacy.tagged_spans(texts[150:], model)))
    assert right >= 45
    assert all(not r["pattern_spans"] for r in privacy.find_personal_data(docs, model).collect())
    assert privacy.find_personal_data(empty, privacy.Tagger()).count() == 0


def test_every_source_stays_within_one_block_of_its_share():
    quotas = mixing.cycle_quotas({"a": 5.0, "b": 3.0, None: 1.0, "c": 0.01, "none": 0.0}, 200)
    positions = mixing.cycle_positions(quotas)
    assert sorted(p for taken in positions.values() for p in taken) == list(range(200)) and "none" not in quotas
    for source, quota in quotas.items():
        for t in range(201):
            assert abs(sum(p < t for p in positions[source]) - t * quota / 200) < 1


def test_mixture_places_every_document_once(docs, empty):
    sizes = mixing.source_sizes(docs)
    placed = mixing.interleave(docs, mixing.tempered_weights(sizes), sizes, block_chars=500)
    assert placed.where("position is not null").count() == len(TEXTS)
    blocks = placed.select("doc.source", "block", "position").distinct().collect()
    assert len({r["position"] for r in blocks}) == len(blocks)
    ordered = mixing.in_mixture_order(placed)
    assert ordered.columns == docs.columns and ordered.count() == len(TEXTS)
    assert mixing.interleave(empty, {}, {}).count() == 0


def test_shards_share_slots_evenly_and_move_little(docs, empty):
    names = [f"n{i}" for i in range(10)]
    before, after = (sharding.fill_table(s, 10_007) for s in (names, names[:-1]))
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if b != 9 and a != 9) < 0.05 * 10_007
    placed = sharding.place(docs, names)
    assert set(placed.columns) == set(docs.columns) and placed.where("shard like 'n%'").count() == len(TEXTS)
    assert sharding.place(empty, names).count() == 0
    with pytest.raises(ValueError):
        sharding.fill_table(names, 100)


def test_shards_are_sorted_by_mixture_position(spark, docs, empty, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "SHARDS", ["a", "b"])
    long = spark.createDataFrame([(i, "x" * 200_000, "en", f"s{i % 3}", "", "", -1, 0) for i in range(60)], SCHEMA).repartition(7)
    sizes = mixing.source_sizes(long)
    want = {r[0]: r[1] for r in mixing.interleave(long, mixing.tempered_weights(sizes), sizes).select("doc.doc_id", "position").collect()}
    rows = corpus_pipeline.assign_shards(spark, long, "").select("doc_id", "shard", "position").collect()
    assert {r["doc_id"]: r["position"] for r in rows} == want and len(set(want.values())) > 5
    assert [(r["shard"], r["position"]) for r in rows] == sorted((r["shard"], r["position"]) for r in rows)
    assert corpus_pipeline.assign_shards(spark, docs, "").count() == len(TEXTS)
    assert corpus_pipeline.assign_shards(spark, empty, "").count() == 0


def test_license_notices(spark, empty):
    lines = ["Some words.\nReleased under the MIT License.", "this work is LICENSED under the gnu general public license version 3",
             "The license is not under discussion here.", None, "", "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame([(i, t, "", "", "", "", 0, 7) for i, t in enumerate(lines)], SCHEMA)
    found = {r["doc_id"]: [(m["line"], m["license"]) for m in r["license_lines"]] for r in licenses.find_notices(docs).collect()}
    assert found == {0: [(1, "MIT")], 1: [(0, "GPL-3.0-only")], 2: [], 3: [], 4: [], 5: [(0, "CC-BY-NC-4.0"), (1, "Apache-2.0")]}
    assert licenses.find_notices(empty).count() == 0


def test_license_notices_inside_lines_over_lines_and_in_full(spark):
    # The texts around the notices are made up for this test.
    wrap = lambda notice, lead: "\n".join(lead + " ".join(notice.split()[i:i + 9]) for i in range(0, len(notice.split()), 9))
    full = {name: max(licenses.NOTICES[name], key=len) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-or-later", "GPL-3.0-or-later")}
    texts = [("MIT", "Copyright 2024 Example Corp. Released under the MIT License. All else is prose."),
             ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
             *[(name, f"{prose(50)}\n{wrap(text, ' * ')}\n{prose(50)}") for name, text in full.items()]]
    docs = spark.createDataFrame([(i, t, "", "", "", "", 0, 7) for i, (_, t) in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: [m["license"] for m in r["license_lines"]] for r in licenses.find_notices(docs).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(texts)}


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://site.example/{i}", prose(400)) for i in range(1200)] + [(None, None, None)] * 2, "page_id long, url string, html string")
    ours = fixity.archive_index(pages)
    # Damage made up for this test: two records altered, one lost.
    theirs = ours.where("page_id is null or page_id <> 900").selectExpr(
        "file", "offset", "length", "if(page_id in (3, 1199), 'damaged', digest) as digest", "page_id")
    assert {(r["page_id"], r["problem"]) for r in fixity.find_damage(ours, theirs).collect()} == {(3, "altered"), (1199, "altered"), (900, "missing")}
    assert fixity.find_damage(ours, ours).count() == 0

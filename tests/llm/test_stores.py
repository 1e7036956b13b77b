"""Token records, whitened embeddings and the manifest against plain-Python versions, on rows made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm import corpus_queries, manifest, tokens, whitening

TOKENIZER = f"{os.environ.get('TOKENIZER_DIR')}/byte_bpe_50k.json"
DRAW = random.Random(11)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, file string, start long, tree int, at string, size int, root string"


def mess(n: int) -> str:
    """Letters, digits, signs and every kind of white space in any order."""
    return "".join(DRAW.choices(["a", "The", "é", "中", "7", "'s", "'", ".", "<|endoftext|>", " ", " ", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85"], k=n))


TEXTS = [None, "", " ", "word", "word ", " word", "a  b\n  c", "x" * 3000, *[mess(n % 60) for n in range(150)], mess(20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i - 3 if i > 4 else None, t, None if i % 5 == 0 else f"l{i % 3}", None if i % 7 == 0 else "s", None if i % 11 == 0 else i) for i, t in enumerate(TEXTS)]
    rows += [rows[20], rows[20], (rows[30][0], "another text", "l1", "s", 3), (900, "alone", "zz", "s", 5)]
    return spark.createDataFrame([(*r, "f", 1, 2, "at", 3, "r") for r in rows], SCHEMA).repartition(3)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer files")
def test_records_hold_what_the_tokenizer_gives(spark, docs, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "PART_CHARS", 5_000)
    plain = Tokenizer.from_file(TOKENIZER)
    whole = lambda t: plain.encode(t or "", add_special_tokens=False).ids
    encoder = tokens.WordEncoder(TOKENIZER)
    assert [np.frombuffer(x, encoder.kind).tolist() for x in encoder.encode([t or "" for t in TEXTS])] == [whole(t) for t in TEXTS]

    folder = str(tmp_path / "records")
    tokens.write_records(docs, folder, TOKENIZER, end_id=50256)
    index = tokens.read_index(spark, folder)
    read = [(r["start"], r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in tokens.read_records(index, folder).collect()]
    read.sort()
    assert [r[1] for r in read] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i or 0))
    assert [r[0] for r in read] == np.cumsum([0, *(len(r[2]) for r in read[:-1])]).tolist()
    want = sorted((r["doc_id"] or -99, [*whole(r["text"]), 50256]) for r in docs.collect())
    assert sorted((r[1] or -99, r[2]) for r in read) == want
    shuffled = tokens.read_records(index.where("doc_id % 3 = 0").orderBy(F.rand(1)), folder).collect()
    assert sorted((r["doc_id"] or -99, np.frombuffer(r["ids"], "<u4").tolist()) for r in shuffled) == [w for w in want if w[0] != -99 and w[0] % 3 == 0]
    tokens.write_records(docs.limit(0), f"{folder}-empty", TOKENIZER)
    assert tokens.read_records(tokens.read_index(spark, f"{folder}-empty"), f"{folder}-empty").count() == 0


def test_damaged_records_are_errors():
    record = tokens.framed(b"12345678")
    assert tokens.unframed(memoryview(record + b"next")) == b"12345678"
    for at in range(len(record)):
        with pytest.raises((ValueError, tokens.struct.error)):
            tokens.unframed(memoryview(record[:at] + bytes([record[at] ^ 4]) + record[at + 1:]))


def test_components_are_those_of_the_whole_covariance(spark, tmp_path):
    draw = np.random.default_rng(2)
    common = draw.standard_normal((400, 20)).astype("float32") @ np.diag(np.linspace(2, 0.1, 20)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(common)] + [(1000 + i, common[0].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 19 + [None]), (2003, [float("nan")] * 20), (2004, [float("inf")] * 20), (2005, [1.0] * 7), (None, common[1].tolist())]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("x", F.lit(1)).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = corpus_queries.whitened_embeddings(spark, str(tmp_path)).toPandas()

    x = {i: np.floor(64 * np.array(v, float)).astype(np.int64) + 1_000_000 for i, v in [*rows, odd[-1]]}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert len(got) == 16 * len(x) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    known = got[got["vec_id"].notna()]
    table = known.pivot(index="vec_id", columns="component", values="whitened")
    want = np.array([(x[i] * n - sums) / n for i in table.index]) @ vectors / np.sqrt(values)
    signs = np.sign((want * table.to_numpy()).sum(axis=0))
    assert np.abs(want - table.to_numpy() * signs).max() < 1e-9
    assert all(d == int(((x[i] * n - sums) ** 2).sum()) for i, d in zip(known["vec_id"], known["deviation"]))
    shares = known.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values / np.linalg.eigvalsh(centred.T @ centred / n).sum(), rtol=1e-10)


def test_eigenpairs_of_large_and_degenerate_operators():
    draw = np.random.default_rng(4)
    basis = np.linalg.qr(draw.standard_normal((300, 300)))[0]
    for spectrum in (np.linspace(1, 0, 300) ** 2, np.repeat([5.0, 1.0, 0.1], 100), np.append(np.ones(3), np.zeros(297))):
        matrix = (basis * spectrum) @ basis.T
        values, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, 300, 16)
        assert np.allclose(values, np.sort(spectrum)[::-1][:16], atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 and np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-12


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 3.0], [1.0, 5.0]]])
def test_few_embeddings_have_few_components(spark, rows):
    vectors = whitening.whole_numbers(spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, embedding array<float>"))
    model = whitening.fit(vectors, 16)
    assert len(model.values) == (len(rows) > 1)
    assert [len(r["whitened"]) for r in whitening.whiten(vectors, model).collect()] == [int(len(rows) > 1)] * len(rows)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, more: int = 0) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"] and row["n_chars"] + more, row["text"]]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes: list[str]) -> list[list[str]]:
    made = [nodes]
    while len(made[-1]) > 1:
        made.append([digest(*made[-1][i:i + 2]) for i in range(0, len(made[-1]), 2)])
    return made


@pytest.mark.parametrize("height", [12, 2])
def test_manifest_matches_a_tree_built_at_once(docs, height):
    order = lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))
    rows = docs.collect()
    languages = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, x or ""))
    members = [sorted((r for r in rows if r["lang"] == x), key=order) for x in languages]
    trees = [levels([leaf(r) for r in m]) for m in members]
    joint = levels([t[-1][0] for t in trees])
    want = []
    for k, group in enumerate(members):
        for i, row in enumerate(group):
            changed = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
            node, beside = leaf(row, int(changed)), []
            for level, place in [*((x, i >> h) for h, x in enumerate(trees[k][:-1])), *((x, k >> h) for h, x in enumerate(joint[:-1]))]:
                other = level[place ^ 1:(place ^ 1) + 1]
                node = digest(*other, node) if place % 2 else digest(node, *other)
                beside += other
            want.append((row["doc_id"], leaf(row), trees[k][-1][0], joint[-1][0], digest(*beside), node))
    wrong = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = manifest.audit(docs, {"n_chars": F.when(wrong, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}, height)
    got = [tuple(r) for r in found.collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(want, key=key)
    assert {r[3] == r[5] for r in got} == {True, False}
    assert manifest.audit(docs.limit(0), {}).count() == 0

"""A manifest of the corpus as one hash tree, with versions that share what did not change.

Every document is a leaf. The leaves of a language, in order of doc_id, are hashed together
two by two up to one hash, and so are those of all languages up to the root.

Trees are worked on in aligned blocks of neighbouring nodes, so a task holds one
block, however large a language is. The tops of the blocks are the nodes of the next layer,
and so on to the root; on the way down each block learns which hashes stand beside its path
to the root. A changed leaf makes a new version of the tree: only its ancestors are copied,
first those inside its block and then those above it. All other nodes are shared.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starwright.llm.common import column, written
from starwright.operators.keys import assign_surrogate_keys

# Levels of the tree in a block, which then has 4,096 nodes.
BLOCK_LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# What a block knows of the tree above it: hashes to the left and right of its path, one pair a level.
ABOVE = "tree long, at long, subroot string, root string, lefts array<string>, rights array<string>"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: dict[str, Column]) -> Column:
    """Hash of a document's fields, each with its length in bytes so that no two documents read alike."""
    text = [values[c].cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def levels_of(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The levels up to the top of a block, at most ``height`` above ``nodes``, in a tree whose layer has ``size`` nodes."""
    levels = [nodes]
    for _ in range(min(height, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def beside(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """Hashes to the left and to the right of a node's path to the top of its block; empty where none is."""
    lefts, rights = [], []
    for level in levels[:-1]:
        lefts.append(level[place - 1] if place % 2 else "")
        rights.append(level[place + 1] if place % 2 == 0 and place + 1 < len(level) else "")
        place //= 2
    return lefts, rights


def copied_path(node: str, lefts: list[str], rights: list[str]) -> str:
    """The top of the version that ``node`` makes: its ancestors are hashed anew, all beside them is shared."""
    for left, right in zip(lefts, rights):
        node = digest(left, node, right)
    return node


def _in_blocks(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.shiftright("at", height)).groupBy("tree", "block")


def _sorted(block: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    block = block.sort_by("at")
    return block, levels_of(block["digest"].to_pylist(), block["size"][0].as_py(), height)


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the layers of block tops above them, up to one node for each tree."""
    def top(block: pa.Table) -> pa.Table:
        rows, levels = _sorted(block, height)
        at, size = rows["at"][0].as_py() >> height, (rows["size"][0].as_py() - 1 >> height) + 1
        return pa.table({"tree": rows["tree"][:1], "at": [at], "size": [size], "digest": levels[-1]})

    layers, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        narrow = layers[-1].select("tree", "at", "size", "digest")
        layers.append(written(_in_blocks(narrow, height).applyInArrow(top, "tree long, at long, size long, digest string"), "manifest-layer"))
        largest = (largest - 1 >> height) + 1
    return layers


def _downwards(layers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """Extend what the tops of the last layer know to the nodes of the first."""
    kinds = _arrow_schema(ABOVE)

    def extend(block: pa.Table, over: pa.Table) -> pa.Table:
        rows, levels = _sorted(block, height)
        know = over.to_pylist()[0]
        paths = [beside(levels, i) for i in range(len(rows))]
        return pa.table({
            "tree": rows["tree"], "at": rows["at"], "subroot": [know["subroot"]] * len(rows), "root": [know["root"]] * len(rows),
            "lefts": [left + know["lefts"] for left, _ in paths], "rights": [right + know["rights"] for _, right in paths],
        }).cast(kinds)

    for layer in reversed(layers[:-1]):
        above = written(_in_blocks(layer, height).cogroup(above.groupBy("tree", "at")).applyInArrow(extend, ABOVE), "manifest-paths")
    return above


def _arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(fields))


VERSIONS = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string"


def _versions(leaves: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Every leaf with its proof and the root of the version that it leads to."""
    kinds = _arrow_schema(VERSIONS)

    def follow(block: pa.Table, over: pa.Table) -> pa.Table:
        rows, levels = _sorted(block, height)
        know = over.to_pylist()[0]
        upper = know["lefts"], know["rights"]
        unchanged, siblings_above = copied_path(levels[-1][0], *upper), [x for pair in zip(*upper) for x in pair]
        proofs, roots = [], []
        for i, changed in enumerate(rows["changed"].to_pylist()):
            path = beside(levels, i)
            proofs.append(digest(*[x for pair in zip(*path) for x in pair], *siblings_above))
            roots.append(unchanged if changed is None else copied_path(copied_path(changed, *path), *upper))
        return pa.table({
            "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": [know["subroot"]] * len(rows),
            "root": [know["root"]] * len(rows), "proof": proofs, "folded_root": roots,
        }).cast(kinds)

    return _in_blocks(leaves, height).cogroup(above.groupBy("tree", "at")).applyInArrow(follow, VERSIONS)


def _first_and_size(leaves: DataFrame) -> DataFrame:
    return leaves.groupBy("lang").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))


def audit(docs: DataFrame, changes: dict[str, Column], height: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and follow the version that each changed document makes.

    ``changes`` maps fields to their values as found now; documents whose hash stays the same
    have not changed. One row per document: ``doc_id``, ``leaf``, ``subroot`` (of its language)
    and ``root`` of the manifest, ``proof`` (hash of the hashes beside its path to the root)
    and ``folded_root``, the root that the document as found now leads to. It equals ``root``
    only if the document is unchanged.

    Nulls in any field are values of their own, unlike empty texts. Documents without a language
    come before the others, those without doc_id come first in their language, and rows that
    share a doc_id are ordered by their hash. An empty table gives an empty result.
    ``height`` sets how many levels a block spans; the result is the same for any.
    """
    stored = {c: column(c) for c in FIELDS}
    leaf, now = leaf_digest(stored), leaf_digest(stored | changes)
    differs = F.lit(False)
    for c, value in changes.items():
        differs = differs | ~value.eqNullSafe(stored[c])
    leaves = docs.select(
        stored["doc_id"].cast("long").alias("doc_id"), stored["lang"].alias("lang"), leaf.alias("digest"), F.when(differs, now).alias("changed"))
    leaves = assign_surrogate_keys(written(leaves, "manifest-leaves"), ["lang", "doc_id", "digest"], "place")
    leaves = written(leaves, "manifest-places")
    languages = assign_surrogate_keys(_first_and_size(leaves), ["lang"], "tree")
    languages = written(languages, "manifest-languages")
    placed = leaves.alias("l").join(languages.alias("t"), F.col("l.lang").eqNullSafe(F.col("t.lang"))).select(
        "doc_id", "digest", "changed", "tree", "size", (F.col("place") - F.col("first")).alias("at"))

    layers = _layers(placed, height)
    subroots = layers[-1].select("tree", "digest")
    n_languages = languages.count()
    joint = _layers(subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(n_languages).cast("long").alias("size"), "digest"), height)
    nothing = F.array().cast("array<string>")
    top = joint[-1].select("tree", "at", F.lit("").alias("subroot"), F.col("digest").alias("root"), nothing.alias("lefts"), nothing.alias("rights"))
    above = _downwards(joint, top, height).select((F.col("at") + 1).alias("tree"), F.lit(0).cast("long").alias("at"), "root", "lefts", "rights")
    above = above.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select("tree", "at", "subroot", "root", "lefts", "rights")
    return _versions(placed, _downwards(layers[1:], above, height), height)

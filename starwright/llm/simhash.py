"""Near-duplicate documents by SimHash, compared on vertical bit planes.

A document's 64-bit fingerprint takes the majority, bit by bit, of the hashes of its word
shingles. Two documents are linked when their fingerprints differ in few bits, and linked
documents form one component.

Equal fingerprints are merged first. The 64 bits are cut into two blocks more than the
radius; two fingerprints within the radius agree on at least two whole blocks, so only
fingerprints that share a pair of blocks meet. A bucket of such fingerprints is compared
all at once: bit plane ``b`` is one long integer holding bit ``b`` of every fingerprint,
and shifting it lines each fingerprint up with the one ``lag`` places on. Carry-save
counters add up the differing bits of all lanes together, and a lag is given up as soon
as every lane has passed the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.common import map_texts, written

BUCKET_PART = 2_048
PACKET_ROWS = 20_000
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed integer; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(b" ".join(s), 42) for s in shingles]), np.uint8).reshape(-1, 8)
    counts = np.bincount((hashes + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    majority = np.packbits((2 * counts > len(hashes)).ravel())
    return int(majority.view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document; a null text counts as empty."""
    made = map_texts(docs, lambda texts: [(fingerprint(t, shingle_words),) for t in texts], "fingerprint long", ["doc_id"])
    return made.select("doc.doc_id", "fingerprint")


def link_bucket(prints: np.ndarray, buckets: np.ndarray, radius: int) -> np.ndarray:
    """For each row the index of a row it is linked with through its bucket (itself, if first or alone).

    ``buckets`` must be sorted. Links are kept as a forest, so a bucket of n rows yields
    fewer than n of them however many pairs are close.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    as_lanes = lambda flags: int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
    planes = [as_lanes(bits[:, b]) for b in range(64)]
    root, width = np.arange(n), (radius + 1).bit_length()
    start = (1 << width) - 1 - radius  # counters overflow on the first bit beyond the radius
    for lag in range(1, n):
        same = buckets[lag:] == buckets[:-lag]
        if not same.any():
            break
        alive = as_lanes(same)
        counters = [alive if start >> k & 1 else 0 for k in range(width)]
        for plane in planes:
            carry = (plane ^ (plane >> lag)) & alive
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
                if not carry:
                    break
            alive &= ~carry
            if not alive:
                break
        if alive:
            packed = np.frombuffer(alive.to_bytes(n // 8 + 1, "little"), np.uint8)
            close = np.flatnonzero(np.unpackbits(packed, bitorder="little"))
            for i, j in zip(close[(differ := root[close] != root[close + lag])], close[differ] + lag):
                while root[i] != i:
                    i = root[i]
                while root[j] != j:
                    j = root[j]
                root[max(i, j)] = min(i, j)
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def close_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits, directly or through others.

    A bucket with more than ``BUCKET_PART`` fingerprints is cut into parts, and every two
    parts are compared in a task group of their own.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [block[i] | block[j] for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])
    banded = prints.select("fingerprint", F.posexplode(keys).alias("band", "bits"))
    shared = banded.groupBy("band", "bits").count().where("count > 1")
    part = lambda: F.pmod(F.xxhash64("fingerprint"), "parts")
    cells = (
        banded.join(shared, ["band", "bits"])
        .withColumn("parts", F.ceil(F.col("count") / BUCKET_PART))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("fingerprint", F.xxhash64("band", "bits", F.least(part(), "other"), F.greatest(part(), "other")).alias("bucket"))
    )
    cells = written(cells, "simhash-buckets")
    packets = cells.count() // PACKET_ROWS + 1

    def link(packet: pd.DataFrame) -> pd.DataFrame:
        packet = packet.sort_values(["bucket", "fingerprint"], ignore_index=True)
        values = packet["fingerprint"].to_numpy()
        root = link_bucket(values, packet["bucket"].to_numpy(), radius)
        tied = root != np.arange(len(root))
        return pd.DataFrame({"a": values[tied], "b": values[root[tied]]})

    return cells.groupBy(F.pmod("bucket", F.lit(packets)).alias("packet")).applyInPandas(
        lambda packet: link(packet), "a long, b long").where("a != b").distinct()


def _stars(links: DataFrame) -> DataFrame:
    """One round of contraction: larger neighbours, then smaller ones, move to the smallest value near them."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    down = large.where("a != b").distinct()
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    small = down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return small.union(least).where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``a`` and the smallest value ``b`` that its links lead to, for every value but the smallest ones."""
    state = None
    while True:
        links = written(links, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links
        state, links = now, _stars(links)


def components(prints: DataFrame, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest doc_id reachable over links, itself included.

    Texts without words share fingerprint 0 and are linked like any other. Repeated rows
    repeat in the result. A null doc_id is never the smallest unless its component has no other.
    """
    owners = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("owner"))
    linked = connected(close_links(owners.select("fingerprint"), radius))
    grouped = owners.join(linked, F.col("fingerprint") == F.col("a"), "left").select(
        "fingerprint", "owner", F.coalesce("b", "fingerprint").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("owner").alias("component_id"))
    found = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and component of every document, see ``components``."""
    return components(written(fingerprints(docs, shingle_words), "fingerprints"), radius)

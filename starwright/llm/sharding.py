"""Place documents on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own. The
shards take turns, each claiming its most preferred free slot, until the table is
full. All shards then own the same number of slots, give or take one, and when a
shard is added or removed few slots change hands. A document's key hashes to a slot,
and the slot names the shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.common import column

TABLE_SLOTS = 65_537


def _preference(shard: str, slots: int) -> tuple[int, int]:
    """First slot and step of a shard's order; any step below a prime visits every slot."""
    digest = blake2b(shard.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1


def fill_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The number of the shard that owns each slot. ``slots`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each once")
    if slots <= len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime larger than the number of shards")
    orders = [_preference(s, slots) for s in shards]
    owner, wanted, free = [-1] * slots, [0] * len(shards), slots
    while free:
        for shard, (first, step) in enumerate(orders):
            while owner[slot := (first + wanted[shard] * step) % slots] >= 0:
                wanted[shard] += 1
            owner[slot] = shard
            free -= 1
            if not free:
                break
    return owner


def place(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = TABLE_SLOTS) -> DataFrame:
    """``docs`` with a column ``shard``, the name of the shard that holds the row.

    The lookup table has ``slots`` rows whatever the input's size, so it is broadcast.
    Rows of equal key share a shard; rows with a null key all go to one shard. A column
    named ``shard`` in the input is replaced. No row is dropped.
    """
    spark = docs.sparkSession
    lookup = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, slots))], "slot int, shard string"
    )
    kept = [c for c in docs.columns if c != "shard"]
    keyed = docs.select(
        F.struct(*[column(c).alias(c) for c in kept]).alias("doc"),
        F.pmod(F.xxhash64(column(key)), F.lit(slots)).cast("int").alias("slot"),
    )
    return keyed.join(F.broadcast(lookup), "slot").select("doc.*", "shard")

"""Interleave sources so that every prefix of the corpus holds them in their target shares.

Each source is cut into blocks of about equal size. A source of share ``w`` may release
its block ``j`` (from 0) at ``floor(j / w)`` and must place it before ``ceil((j + 1) / w)``.
Taking the released block with the earliest deadline for each position meets every
deadline, so at any position each source has placed its share to within one block.

Shares are kept as whole numbers of positions in a cycle. Schedules repeat after a cycle,
so one cycle is worked out from the shares alone and the blocks of any corpus, however
large, find their positions by arithmetic.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.common import column

CYCLE = 1_000
BLOCK_CHARS = 1_000_000


def cycle_quotas(weights: Mapping[str | None, float], cycle: int = CYCLE) -> dict[str | None, int]:
    """Positions of each source in a cycle: its share by largest remainders, one at least.

    The cycle grows where sources are so many that a twentieth of it would not give each one position.
    """
    weights = {s: w for s, w in weights.items() if w > 0}
    if not weights:
        return {}
    cycle, total = max(cycle, 20 * len(weights)), sum(weights.values())
    spare = cycle - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    quotas = {s: int(x) + 1 for s, x in exact.items()}
    order = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))
    for s in order[: cycle - sum(quotas.values())]:
        quotas[s] += 1
    return quotas


def cycle_positions(quotas: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """The positions in one cycle that each source's blocks take, by earliest deadline among those released."""
    cycle = sum(quotas.values())
    taken: dict[str | None, list[int]] = {s: [] for s in quotas}
    waiting = [(0, i, s) for i, s in enumerate(quotas)]
    released: list[tuple[int, int, str | None]] = []
    heapq.heapify(waiting)
    for position in range(cycle):
        while waiting and waiting[0][0] <= position:
            _, i, s = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(len(taken[s]) + 1) * cycle // quotas[s]), i, s))
        _, i, s = heapq.heappop(released)
        taken[s].append(position)
        if len(taken[s]) < quotas[s]:
            heapq.heappush(waiting, (len(taken[s]) * cycle // quotas[s], i, s))
    return taken


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Characters of each source; a null text counts as one character, as does an empty one."""
    size = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    return {r["source"]: r["chars"] for r in docs.groupBy("source").agg(F.sum(size).alias("chars")).collect()}


def tempered_weights(sizes: Mapping[str | None, int], exponent: float = 0.5) -> dict[str | None, float]:
    """Target weights between proportional (1) and equal (0), which lift small sources."""
    return {s: n**exponent for s, n in sizes.items()}


def interleave(docs: DataFrame, weights: Mapping[str | None, float], sizes: Mapping[str | None, int],
               cycle: int = CYCLE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``doc`` (all its columns), ``block`` and ``position`` of its block in the mixture.

    A document's block follows from a hash, so blocks hold ``block_chars`` characters on
    average and no source has to be numbered or sorted in one task. Every document is
    placed exactly once. Once a source has run out, the others keep their order and its
    positions stay empty. Sources without a positive weight (a null source included, if
    it is not named) get a null position and belong after all others. The table of
    sources comes from the caller's mappings and is broadcast.
    """
    positions = cycle_positions(quotas := cycle_quotas(weights, cycle))
    plan = docs.sparkSession.createDataFrame(
        [(s, max(1, -(-sizes.get(s, 0) // block_chars)), positions[s]) for s in quotas],
        "source string, blocks long, positions array<int>",
    )
    packed = docs.select(F.struct(*[column(c).alias(c) for c in docs.columns]).alias("doc"))
    held = packed.join(F.broadcast(plan), packed["doc"].getField("source").eqNullSafe(plan["source"]), "left")
    block = F.pmod(F.xxhash64(F.col("doc.doc_id")), F.col("blocks"))
    quota = F.size("positions")
    position = F.floor(F.col("block") / quota) * sum(quotas.values()) + F.get("positions", (F.col("block") % quota).cast("int"))
    return held.select("doc", block.alias("block"), "positions").select("doc", "block", position.cast("long").alias("position"))


def in_mixture_order(placed: DataFrame) -> DataFrame:
    """The documents of ``interleave`` sorted by position, shuffled within each block."""
    return placed.orderBy(F.col("position").asc_nulls_last(), F.xxhash64("doc.doc_id", F.lit(1)), "doc.doc_id").select("doc.*")

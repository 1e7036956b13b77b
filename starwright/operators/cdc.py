"""Change-table operators: range scans, operation decoding and netting.

Log positions (LSNs) and sequence values are fixed-width binaries whose byte
order is commit order; scans compare them as they are. Past the scan they are
carried as lower-case hex of equal length, which sorts like the unsigned bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Change-table operation codes and the message op they publish as; 3 is the
# before-image of an update and is never published.
OPERATION_CODES = {1: "D", 2: "I", 4: "U", 5: "U"}


def decode_op(operation) -> Column:
    """1 -> 'D', 2 -> 'I', 4 and 5 -> 'U'; anything else NULL."""
    op = F.col(operation) if isinstance(operation, str) else operation
    expr = F.lit(None).cast("string")
    for code in sorted(OPERATION_CODES, reverse=True):
        expr = F.when(op == code, F.lit(OPERATION_CODES[code])).otherwise(expr)
    return expr


def range_scan(changes: DataFrame, lo: bytes | str, hi: bytes | str, lsn_col: str = "start_lsn") -> DataFrame:
    """Changes whose log position lies in [lo, hi], both inclusive, bytes compared unsigned."""
    return changes.filter(F.col(lsn_col).between(log_position(lo), log_position(hi)))


def log_position(value: bytes | str) -> Column:
    """A position, given as bytes or hex, as a binary literal, which a Parquet scan can filter by."""
    return F.lit(bytearray.fromhex(value) if isinstance(value, str) else bytearray(value))


def decoded_changes(changes: DataFrame) -> DataFrame:
    """Changes with ``op`` decoded; before-images and unknown codes dropped."""
    return changes.filter(F.col("operation").isin(*OPERATION_CODES)).withColumn("op", decode_op("operation"))


def latest_per_key(changes: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The change with the highest ``order`` tuple per key.

    A grouped ``max`` over a struct led by the order columns: partially
    aggregated before the shuffle, so a key holding a third of all changes
    costs no more than any other, and deterministic on ties.
    """
    rest = [c for c in changes.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return changes.groupBy(*key).agg(F.max(packed).alias("_w")).select(*key, "_w.*")

"""Business ids to the surrogate keys of dimension members."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_member_key(
    rows: DataFrame, members: DataFrame, ids: Mapping[str, str], key: str, without_id: int | None = None
) -> DataFrame:
    """``rows`` with the surrogate key of the member that each row's ids name, NULL where there is none.

    ``ids`` maps columns of ``rows`` to the members' business key, compared as one
    value: an address whose region is NULL matches the member whose region is NULL.
    Rows whose ids are all NULL name no member and get ``without_id``, if given.
    ``members`` must hold each business key once.
    """
    directory = members.select(F.struct(*[F.col(b).alias(b) for b in ids.values()]).alias("_member"), F.col(key).alias("_key"))
    named = F.struct(*[F.col(c).cast(members.schema[b].dataType).alias(b) for c, b in ids.items()])
    found = F.col("_key")
    if without_id is not None:
        found = F.when(F.coalesce(*ids).isNotNull(), found).otherwise(F.lit(without_id).cast("long"))
    kept = [c for c in rows.columns if c != key]
    return rows.select(*kept, named.alias("_named")).join(directory, F.col("_named") == F.col("_member"), "left").select(*kept, found.alias(key))

"""Slowly changing dimension merges.

Each merge is a pure function ``(source snapshot, visible dimension rows, load day)
-> delta``: the rows to append under the load's version. Nothing is updated in
place; an expired row is written again with its end date set, under its own
surrogate key. A merge compares tracked columns null-safely and exactly, so NULL
never equals a text placeholder and case and blanks matter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.functions.columns import OPEN_END, conform
from starwright.operators.keys import assign_surrogate_keys

HISTORY = ("is_current", "start_date", "end_date")


@dataclass(frozen=True)
class DimensionSpec:
    """What a merge needs to know about one dimension table."""

    name: str
    key: str
    business_key: tuple[str, ...]
    tracked: tuple[str, ...]
    schema: T.StructType
    scd_type: int = 2
    nullable: frozenset[str] = field(default_factory=frozenset)
    unknown_text: str = "Unknown"

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def has_history(self) -> bool:
        return "is_current" in self.columns

    @property
    def has_inferred(self) -> bool:
        return "is_inferred" in self.columns

    def placeholder(self, day: dt.date) -> dict[str, Column]:
        """A placeholder member's columns: text reads unknown, dates are the load day, numbers 0, the rest NULL."""
        by_type = {"string": self.unknown_text, "date": day, "binary": None}
        values = {f.name: None if f.name in self.nullable else by_type.get(f.dataType.typeName(), 0) for f in self.schema}
        values |= {c: v for c, v in {"is_current": 1, "start_date": day, "end_date": OPEN_END, "is_inferred": 1}.items() if c in values}
        return {f.name: F.lit(values[f.name]).cast(f.dataType) for f in self.schema}

    def conform(self, df: DataFrame) -> DataFrame:
        """The dimension's columns in order, with declared defaults for missing ones."""
        return conform(df, self.schema)


def _all_equal(pairs: list[tuple[Column, Column]]) -> Column:
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in pairs], F.lit(True))


def reject_duplicate_keys(source: DataFrame, business_key: list[str], what: str) -> DataFrame:
    """Drop exact repeats, then fail the job if one key still has two different rows."""
    distinct = source.distinct()
    counted = distinct.withColumn("_copies", F.count(F.lit(1)).over(_by(business_key)))
    message = F.lit(f"{what}: two different rows for one business key in one extract")
    return counted.filter(F.assert_true(F.col("_copies") == 1, message).isNull()).drop("_copies")


def _by(cols):
    return Window.partitionBy(*cols)


def _keys(rows: DataFrame, spec: DimensionSpec, visible: DataFrame, start_after: int | None) -> DataFrame:
    """New keys after ``start_after``, or after the dimension's maximum when it is None."""
    if start_after is None:
        return assign_surrogate_keys(rows, list(spec.business_key), spec.key, existing=visible)
    return assign_surrogate_keys(rows, list(spec.business_key), spec.key, start_after)


def _key_match(spec: DimensionSpec, src: str, cur: str) -> Column:
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{src}.{c}").eqNullSafe(F.col(f"{cur}.{c}")) for c in spec.business_key],
    )


def _new_or_changed(spec: DimensionSpec, source: DataFrame, members: DataFrame) -> DataFrame:
    """Source rows ``s`` beside their member ``c``, with ``_change``: ``new``, or ``changed`` in a tracked column.

    A placeholder always counts as changed, since its real record has come. Rows like their member are left out.
    """
    beside = source.alias("s").join(members.alias("c"), _key_match(spec, "s", "c"), "left")
    kept = [F.col(f"s.{t}").eqNullSafe(F.col(f"c.{t}")) for t in spec.tracked]
    kept += [F.col("c.is_inferred") == 0] if spec.has_inferred else []
    change = F.when(F.col(f"c.{spec.key}").isNull(), "new").when(~reduce(and_, kept, F.lit(True)), "changed")
    return beside.withColumn("_change", change).where(F.col("_change").isNotNull())


def _next_version(spec: DimensionSpec, source: DataFrame, fixed: dict[str, Column]) -> dict[str, Column]:
    """Each column's value after a load: fixed by the load, given by the source, or carried over from the member."""
    given = {c: F.col(f"s.{c}") for c in source.columns if c in spec.columns}
    carried = {c: F.col(f"c.{c}") for c in spec.columns}
    return carried | given | {c: v for c, v in fixed.items() if c in spec.columns}


def scd2_merge(
    spec: DimensionSpec,
    source: DataFrame,
    visible: DataFrame,
    day: dt.date,
    start_after: int | None = None,
) -> DataFrame:
    """Type 2 merge of a full snapshot into a dimension.

    New business key: one current row. Changed tracked value (or a placeholder
    meeting its real record): the current row is written again expired
    (end_date = day, is_current 0, all other columns kept) and a new current row
    gets a new key. Unchanged keys and keys missing from the snapshot: nothing.
    Columns the snapshot lacks (for example links set by other jobs) carry over
    from the previous version.
    """
    touched = _new_or_changed(spec, source, visible.filter(F.col("is_current") == 1))
    closing = {c: F.col(f"c.{c}") for c in spec.columns} | {"is_current": F.lit(0), "end_date": F.lit(day)}
    opening = {"is_current": F.lit(1), "start_date": F.lit(day), "end_date": F.lit(OPEN_END), "is_inferred": F.lit(0)}
    opened = _next_version(spec, source, opening)
    expired = touched.where("_change = 'changed'").select(*[v.alias(c) for c, v in closing.items()])
    fresh = touched.select(*[v.alias(c) for c, v in opened.items() if c != spec.key])
    return spec.conform(expired).unionByName(spec.conform(_keys(fresh, spec, visible, start_after)))


def scd1_merge(
    spec: DimensionSpec,
    source: DataFrame,
    visible: DataFrame,
    start_after: int | None = None,
) -> DataFrame:
    """Type 1 merge: new keys are inserted, changed rows are rewritten under the same key."""
    touched = _new_or_changed(spec, source, visible)
    values = _next_version(spec, source, {"is_inferred": F.lit(0)})
    rewritten = touched.where("_change = 'changed'").select(*[v.alias(c) for c, v in values.items()])
    fresh = touched.where("_change = 'new'").select(*[v.alias(c) for c, v in values.items() if c != spec.key])
    return spec.conform(rewritten).unionByName(spec.conform(_keys(fresh, spec, visible, start_after)))


def insert_only_merge(
    spec: DimensionSpec,
    source: DataFrame,
    visible: DataFrame,
    day: dt.date,
    start_after: int | None = None,
) -> DataFrame:
    """Add each distinct business-key tuple not yet present (NULL equals NULL); members never change."""
    tuples = source.select(*spec.business_key).distinct()
    unseen = tuples.alias("s").join(visible.alias("c"), _key_match(spec, "s", "c"), "left_anti")
    members = unseen.select(
        *spec.business_key,
        F.lit(1).alias("is_current"),
        F.lit(day).alias("start_date"),
        F.lit(OPEN_END).alias("end_date"),
        F.lit(0).alias("is_inferred"),
    )
    return spec.conform(_keys(members, spec, visible, start_after))


def missing_members(spec: DimensionSpec, ids: DataFrame, visible: DataFrame) -> DataFrame:
    """Business keys in ``ids`` that no current member holds. NULL single-column ids name none."""
    bk = list(spec.business_key)
    wanted = ids.select(*bk).distinct()
    if len(bk) == 1:
        wanted = wanted.filter(F.col(bk[0]).isNotNull())
    current = visible.filter(F.col("is_current") == 1) if spec.has_history else visible
    return wanted.alias("s").join(current.alias("c"), _key_match(spec, "s", "c"), "left_anti")


def infer_members(
    spec: DimensionSpec,
    ids: DataFrame,
    visible: DataFrame,
    day: dt.date,
    start_after: int | None = None,
) -> DataFrame:
    """One placeholder member per business key in ``ids`` that no current member holds.

    ``ids`` holds the business-key columns; NULL single-column ids are skipped
    (facts give them key 0). Placeholders are current from ``day`` and carry
    ``is_inferred = 1``; running it twice for the same ids adds nothing.
    """
    values = spec.placeholder(day) | {c: F.col(c) for c in spec.business_key}
    rows = missing_members(spec, ids, visible).select(*[v.alias(c) for c, v in values.items() if c != spec.key])
    return spec.conform(_keys(rows, spec, visible, start_after))


def change_detect(
    old: DataFrame, new: DataFrame, business_key: list[str], tracked: list[str]
) -> DataFrame:
    """Classify keys of two snapshots as new, missing, changed or unchanged."""
    o = old.select(*business_key, *tracked, F.lit(1).alias("_in_old")).alias("o")
    n = new.select(*business_key, *tracked, F.lit(1).alias("_in_new")).alias("n")
    cond = reduce(lambda a, b: a & b, [F.col(f"o.{k}") == F.col(f"n.{k}") for k in business_key])
    joined = o.join(n, cond, "full_outer")
    same = _all_equal([(F.col(f"o.{t}"), F.col(f"n.{t}")) for t in tracked])
    status = (
        F.when(F.col("o._in_old").isNull(), "new")
        .when(F.col("n._in_new").isNull(), "missing")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    keys = [F.coalesce(F.col(f"n.{k}"), F.col(f"o.{k}")).alias(k) for k in business_key]
    return joined.select(*keys, status.alias("status"))


def expire_members(spec: DimensionSpec, visible: DataFrame, ends: DataFrame) -> DataFrame:
    """Close the current members named in ``ends`` (business key, ``end_date``), leaving no successor.

    The start date and all other columns are kept; unknown or already expired
    keys match nothing and write nothing.
    """
    bk = list(spec.business_key)
    current = visible.filter(F.col("is_current") == 1).drop("end_date")
    closed = current.join(ends.select(*bk, "end_date"), bk, "inner").withColumn("is_current", F.lit(0))
    return spec.conform(closed)


def backfill_attributes(
    spec: DimensionSpec, visible: DataFrame, updates: DataFrame, on: list[str], columns: list[str]
) -> DataFrame:
    """Overwrite ``columns`` on current rows matched by ``on``; keys and validity stay.

    Only rows whose values actually change are returned, each to be written as a
    new version of the same surrogate key.
    """
    current = visible.filter(F.col("is_current") == 1) if spec.has_history else visible
    upd = updates.select(*on, *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = current.join(upd, on, "inner")
    differs = ~_all_equal([(F.col(c), F.col(f"_new_{c}")) for c in columns])
    changed = joined.filter(differs)
    for c in columns:
        changed = changed.withColumn(c, F.col(f"_new_{c}"))
    return spec.conform(changed)

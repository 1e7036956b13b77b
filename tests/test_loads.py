"""Loads that fail, are repeated or take turns lose no rows."""

import pytest
from starwright.operators.cdc import range_scan
from starwright.plans.model import schema
from starwright.sources.store import TableStore

ROWS = schema("id long, value string")


def _rows(store, before=None):
    return {r.id: r.value for r in store.latest("t", ROWS, ["id"], before).collect()}


def test_failed_loads_stay_hidden_and_batches_are_applied_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    put = lambda value: lambda v: store.write("t", spark.createDataFrame([(1, value)], ROWS), v)
    store.once("stream a batch 0", put("first"))
    failed = store.begin()
    put("half done")(failed)
    assert _rows(store) == {1: "first"} and _rows(store, failed + 1) == {1: "half done"}
    again = TableStore(spark, store.root)
    daily = again.begin()
    assert daily > failed
    put("daily")(daily)
    again.commit(daily)
    again.once("stream a batch 0", put("repeated"))
    assert _rows(again) == _rows(store) == {1: "daily"}
    again.once("stream b batch 0", put("second stream"))
    assert _rows(store) == {1: "second stream"} and store.unfinished() == [failed]


def test_log_positions_reach_the_scan(spark, sf001):
    changes = spark.read.parquet(f"{sf001}/cdc_changes.parquet")
    plan = range_scan(changes, "00" * 10, "ff" * 10)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(start_lsn" in plan and "LessThanOrEqual(start_lsn" in plan

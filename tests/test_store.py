"""Compaction, buckets and declared defaults of the table store, on small tables made up for these tests."""

import re

import pytest
from pyspark.sql import functions as F

from starwright.plans.model import schema
from starwright.sources.store import StoredTable, TableStore

LINES = schema("order_id long, line long, value string, state int = 1")
TABLES = {
    "lines": StoredTable(LINES, ("order_id", "line"), "order_id"),
    "names": StoredTable(schema("id long, name string"), ("id",)),
    "report": StoredTable(schema("text string")),
}


def load(store, rows, owner=None):
    v = store.begin()
    store.write("lines", store.spark.createDataFrame(rows, "order_id long, line long, value string"), v)
    store.write("names", store.spark.createDataFrame([(1, f"name {v}")], "id long, name string"), v)
    store.write("report", store.spark.createDataFrame([(f"report {v}",)], "text string"), v)
    store.commit(v, owner)
    return v


def lines(store):
    return store.latest("lines", LINES, ["order_id", "line"])


def state(store):
    return sorted(map(tuple, lines(store).collect())), sorted(map(tuple, store.latest("names", TABLES["names"].schema, ["id"]).collect()))


def test_compaction_keeps_what_readers_see(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"), TABLES, buckets=4)
    load(store, [(i, 1, "first") for i in range(100)])
    for n in range(12):
        load(store, [(n, 1, f"load {n}"), (n, 2, "new")], f"stream s batch {n}")
    failed = store.begin()
    store.write("lines", spark.createDataFrame([(5, 1, "never finished")], "order_id long, line long, value string"), failed)
    before, reader = state(store), lines(store)
    assert len(before[0]) == 112 and "never finished" not in str(before)
    files = len(lines(store).inputFiles())

    with monkeypatch.context() as broken:
        def fail(self):
            raise OSError("the disk is full")  # made up for this test

        broken.setattr(TableStore, "_last_batches", fail)
        with pytest.raises(OSError):
            store.compact()
    assert state(store) == before == state(TableStore(spark, store.root, TABLES))

    epoch = store.compact()
    assert state(store) == before == state(TableStore(spark, store.root, TABLES))
    assert sorted(map(tuple, reader.collect())) == before[0]
    assert files > 12 and len(lines(store).inputFiles()) <= 4
    assert store.compact() == epoch and store.epoch() == epoch and store.loads_since_compaction() == 0
    assert store.is_done("stream s batch 11") and not store.is_done("stream s batch 12")
    report = store.history("report", TABLES["report"].schema).collect()
    assert [r["text"] for r in report] == ["report 13"]

    again = load(store, [(3, 1, "after")])
    assert again > epoch and (3, 1, "after", 1) in state(store)[0] and len(state(store)[0]) == 112
    store.compact(buckets=8)
    assert (3, 1, "after", 1) in state(store)[0] and len(state(store)[0]) == 112


def test_undeclared_tables_stop_a_compaction(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), TABLES)
    v = store.begin()
    store.write("other", spark.range(3), v)
    store.commit(v)
    with pytest.raises(ValueError, match="other"):
        store.compact()


def test_few_orders_read_few_buckets_and_joins_leave_the_table_in_place(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), TABLES, buckets=16)
    load(store, [(i, i % 3, "x") for i in range(5000)])
    load(store, [(7, 1, "y")])
    one = lines(store).where(F.col("order_id").isin(7))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 16" in plan and "EqualTo(order_id,7)" in plan
    assert sorted(map(tuple, one.collect())) == [(7, 1, "y", 1)]

    monkey = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        changes = spark.createDataFrame([(7, 1), (8, 2)], "order_id long, line long")
        joined = changes.join(lines(store), ["order_id", "line"], "left")
        text = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", monkey)
    stored = text[text.index("Window"):]
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1 and "Exchange" not in stored


def test_wanted_orders_are_picked_before_versions_are_sorted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), TABLES, buckets=4)
    load(store, [(i, 1, "first") for i in range(100)])
    load(store, [(7, 1, "second"), (7, 2, "new")])
    wanted = spark.createDataFrame([(7,), (8,), (500,)], "order_id long").distinct()
    found = store.latest("lines", LINES, ["order_id", "line"], among=wanted)
    assert sorted(map(tuple, found.collect())) == [(7, 1, "second", 1), (7, 2, "new", 1), (8, 1, "first", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[plan.index("Window"):plan.index("FileScan")]
    assert "LeftSemi" in above_scan and "Exchange" not in above_scan


def test_omitted_columns_get_defaults_and_given_nulls_stay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), TABLES)
    v = store.begin()
    store.write("lines", spark.sql("SELECT 1L AS order_id, 1L AS line"), v)
    store.write("lines", spark.sql("SELECT 2L AS order_id, 1L AS line, CAST(NULL AS INT) AS state"), v)
    store.commit(v)
    assert sorted(map(tuple, lines(store).collect())) == [(1, 1, None, 1), (2, 1, None, None)]

"""The nightly refresh against its SQL statement, run twice, and its load log."""

import pytest

from starwright import jobs
from starwright.plans.refresh import LOAD_LOG, logged_load, refresh
from starwright.plans import model
from starwright.plans.reports_sql import FLAT_LINES_SQL

from tests.conftest import assert_matches_sql


def test_refresh_twice_and_log(spark, sf001):
    wh = jobs.build_cdc_ready(spark, sf001, "refresh-test")
    for _ in range(2):
        assert_matches_sql(refresh(wh, jobs.EXTRACT_DAYS[2], jobs.CDC_LOAD_TIME), sf001, FLAT_LINES_SQL)
    fact = {model.FACT: model.FACT_SCHEMA}
    with pytest.raises(ValueError), logged_load(wh, "broken", fact):
        wh.begin_load()
        raise ValueError("made up for the test")
    log = spark.read.parquet(f"{wh.store.root}/{LOAD_LOG}")
    runs = {(r["load_type"], r["status"]): r["n"] for r in log.groupBy("load_type", "status").agg({"load_number": "count"}).toDF("load_type", "status", "n").collect()}
    assert runs == {("extracts", "success"): 16, ("changes", "success"): 8, ("flat table", "success"): 2, ("broken", "failed"): 1}
    assert log.filter("table_name = 'flat_lines' AND rows_loaded = 0").isEmpty()

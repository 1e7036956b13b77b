"""Incremental loads from the change table and the message stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans import model

from tests import brute_force
from tests.conftest import data_root, rows_equal

BUSINESS = ["order_id", "product_id", "unit_price", "quantity", "discount", "freight", "ship_name",
            "order_date_key", "shipped_date_key", "is_deleted"]


def business_rows(fact) -> list[tuple]:
    return [tuple(r) for r in fact.select(*BUSINESS).collect()]


def business_with_ids(wh):
    """Fact rows with their keys resolved back to business ids."""
    cust = wh.visible(model.CUSTOMERS).select("customer_key", F.col("customer_id").alias("c_id"))
    prod = wh.visible(model.PRODUCTS).select("product_key", F.col("product_id").alias("p_id"))
    fact = wh.fact()
    return fact.join(cust, "customer_key", "left").join(prod, "product_key", "left")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_incremental_load_matches_row_by_row_replay(spark, which):
    folder = f"{data_root()}/{which}"
    want = brute_force.replay_changes(folder)
    got = business_rows(jobs.cdc_incremental_load(spark, folder))
    want_rows = [(k[0], k[1], *[v[c] for c in BUSINESS[2:]]) for k, v in want.items()]
    assert rows_equal(got, want_rows), (len(got), len(want_rows))


def test_window_reports_match_replay(spark, sf001):
    got = sorted(tuple(r) for r in jobs.cdc_window_report(spark, sf001).collect())
    assert got == brute_force.replay_windows(sf001, jobs.WINDOW_ENDS)


def test_stream_gives_the_batch_rows_and_logs_outcomes(spark, sf001):
    batch = business_rows(jobs.cdc_incremental_load(spark, sf001))
    wh = jobs.build_streamed_fact(spark, sf001, "stream-logged")
    assert rows_equal(batch, business_rows(wh.fact()))
    log = spark.read.parquet(f"{wh.store.root}/{jobs.OUTCOME_LOG}")
    assert log.count() == len(brute_force.table(sf001, "change_messages"))
    failed = log.filter("status = 'error'")
    assert failed.count() > 0 and failed.filter("error IS NULL").count() == 0

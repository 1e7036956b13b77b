"""Order analysis, rejects, extract comparison and declared defaults against their SQL statements."""

import pytest

from starwright import jobs
from starwright.plans import analysis, analysis_sql

from tests.conftest import assert_matches_sql, data_root

CASES = {
    "fulfilment_calendar": analysis_sql.FULFILMENT_CALENDAR_SQL,
    "orders_by_weekdays": analysis_sql.ORDERS_BY_WEEKDAYS_SQL,
    "customer_retention": analysis_sql.CUSTOMER_RETENTION_SQL,
    "products_bought_together": analysis_sql.BOUGHT_TOGETHER_SQL,
    "dimension_change_report": analysis_sql.DIMENSION_CHANGES_SQL,
    "load_rejects": analysis_sql.LOAD_REJECTS_SQL,
    "apply_defaults": analysis_sql.DEFAULTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, which):
    folder = f"{data_root()}/{which}"
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, CASES[name])


def test_pairs_come_without_joining_lines_to_themselves(spark, capsys):
    # Made-up lines: a repeated one, one without a product, an order of one product.
    rows = [(1, 7), (1, 7), (1, 5), (1, None), (2, 5), (2, 7), (2, 9), (3, 9)]
    pairs = analysis.bought_together(spark.createDataFrame(rows, "order_id long, product_id long"))
    found = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in pairs.collect()}
    assert found == {(5, 7): (2, 2, 2, 1.5), (5, 9): (1, 2, 2, 0.75), (7, 9): (1, 2, 2, 0.75)}
    capsys.readouterr()
    pairs.explain()
    joins = [step for step in capsys.readouterr().out.splitlines() if "Join" in step]
    assert joins and not any("order_id" in step for step in joins)

"""Reports compared with their SQL statements, and cases that the tables lack."""

import pytest

from starwright import jobs
from starwright.functions.columns import register_sql_functions
from starwright.plans import reports, reports_sql

from tests.conftest import assert_matches_sql, data_root

CASES = {
    "revenue_by_sales_region": reports_sql.REVENUE_BY_SALES_REGION_SQL,
    "revenue_by_team": reports_sql.REVENUE_BY_TEAM_SQL,
    "kpi_tile_text": reports_sql.COUNT_TILES_SQL,
    "feed_audit": reports_sql.FEED_AUDIT_SQL,
    "inferred_backlog": reports_sql.MISSING_MEMBERS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, which):
    folder = f"{data_root()}/{which}"
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, CASES[name])


def test_teams_follow_long_chains_and_circles(spark):
    chain = [(n, n - 1 if n > 1 else None) for n in range(1, 12)]
    circle = [(21, 23), (22, 21), (23, 22), (24, 21)]
    others = [(31, 99), (32, 32)]
    employees = spark.createDataFrame(chain + circle + others, "employee_id long, reports_to long")
    sizes = {r["lead"]: r["count"] for r in reports.team_members(employees).groupBy("lead").count().collect()}
    assert sizes == {n: 12 - n for n in range(1, 12)} | {21: 4, 22: 4, 23: 4, 24: 1, 31: 1, 32: 1}


def test_fmt_int_in_sql(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT fmt_int(1234567), fmt_int(999), fmt_int(-123), fmt_int(9007199254740993), fmt_int(1234.5D), fmt_int(-0.2), fmt_int(NULL)"
    ).first()
    assert list(row) == ["1,234,567", "999", "-123", "9,007,199,254,740,993", "1,235", "0", None]


def test_sales_are_added_up_before_missing_members_are_looked_up(spark, sf001):
    """One shipper is on a large part of all lines; looked up line by line, they would all go to one task."""
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        plan = jobs.inferred_backlog(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)
    assert plan.index("Join LeftAnti") < plan.index("Aggregate")

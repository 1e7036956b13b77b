"""Plan checks: built-in expressions only, filters and columns pushed into the scans."""

import pytest

from starwright import jobs


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


KPI_JOBS = sorted(n for n in dir(jobs) if n.startswith("kpi_") and n != "kpi_employee_directory")


@pytest.mark.parametrize("name", KPI_JOBS)
def test_kpi_plans_stay_in_the_jvm(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_range_filter_reaches_the_orders_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = physical_plan(jobs.kpi_revenue_by_month(spark, sf001))
    assert "GreaterThanOrEqual(order_date,2022-01-01)" in plan
    assert "LessThanOrEqual(order_date,2024-03-31)" in plan


def test_name_lookups_read_only_the_columns_they_need(spark, sf001):
    plan = physical_plan(jobs.kpi_top_customers(spark, sf001))
    customer_scan = [line for line in plan.splitlines() if "src_customers" in line]
    assert customer_scan and all("address" not in line for line in customer_scan)


def test_lines_are_shuffled_once_before_the_header_join(spark, sf001):
    from starwright.plans.sales import order_lines
    from starwright.sources.tables import Sources

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(order_lines(Sources(spark, sf001)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(order_id") == 2, plan


@pytest.mark.parametrize(
    "name",
    ["total_orders", "distinct_products", "distinct_customers", "distinct_employees", "customers_by_country", "orders_by_employee"],
)
def test_counts_read_only_the_ids_of_the_lines(spark, sf001, name):
    plan = physical_plan(getattr(jobs, f"kpi_{name}")(spark, sf001))
    assert not any(c in plan for c in ("unit_price", "quantity", "discount"))

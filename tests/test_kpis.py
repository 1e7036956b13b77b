"""Each KPI job against its reference SQL, on the standard and the odd tables."""

import pytest

from starwright import jobs
from starwright.plans import kpis_sql

from tests.conftest import assert_matches_sql

CASES = {
    "kpi_revenue_by_month": kpis_sql.REVENUE_BY_MONTH_SQL,
    "kpi_total_revenue": kpis_sql.TOTAL_REVENUE_SQL,
    "kpi_total_orders": kpis_sql.TOTAL_ORDERS_SQL,
    "kpi_total_quantity": kpis_sql.TOTAL_QUANTITY_SQL,
    "kpi_avg_order_value": kpis_sql.AVG_ORDER_VALUE_SQL,
    "kpi_aov_by_month": kpis_sql.AOV_BY_MONTH_SQL,
    "kpi_total_freight": kpis_sql.TOTAL_FREIGHT_SQL,
    "kpi_yoy_growth": kpis_sql.YOY_GROWTH_SQL,
    "kpi_revenue_by_year": kpis_sql.REVENUE_BY_YEAR_SQL,
    "kpi_revenue_by_quarter": kpis_sql.REVENUE_BY_QUARTER_SQL,
    "kpi_distinct_products": kpis_sql.DISTINCT_PRODUCTS_SQL,
    "kpi_distinct_categories": kpis_sql.DISTINCT_CATEGORIES_SQL,
    "kpi_distinct_customers": kpis_sql.DISTINCT_CUSTOMERS_SQL,
    "kpi_distinct_employees": kpis_sql.DISTINCT_EMPLOYEES_SQL,
    "kpi_revenue_per_customer": kpis_sql.REVENUE_PER_CUSTOMER_SQL,
    "kpi_revenue_per_employee": kpis_sql.REVENUE_PER_EMPLOYEE_SQL,
    "kpi_top_category": kpis_sql.TOP_CATEGORY_SQL,
    "kpi_top_product": kpis_sql.TOP_PRODUCT_SQL,
    "kpi_top_customer": kpis_sql.TOP_CUSTOMER_SQL,
    "kpi_top_country": kpis_sql.TOP_COUNTRY_SQL,
    "kpi_top_performer": kpis_sql.TOP_PERFORMER_SQL,
    "kpi_revenue_by_category": kpis_sql.REVENUE_BY_CATEGORY_SQL,
    "kpi_top_products": kpis_sql.TOP_PRODUCTS_SQL,
    "kpi_top_customers": kpis_sql.TOP_CUSTOMERS_SQL,
    "kpi_revenue_by_region": kpis_sql.REVENUE_BY_REGION_SQL,
    "kpi_discount_by_category": kpis_sql.DISCOUNT_BY_CATEGORY_SQL,
    "kpi_product_comparison": kpis_sql.PRODUCT_COMPARISON_SQL,
    "kpi_revenue_by_country": kpis_sql.REVENUE_BY_COUNTRY_SQL,
    "kpi_customers_by_country": kpis_sql.CUSTOMERS_BY_COUNTRY_SQL,
    "kpi_revenue_by_employee": kpis_sql.REVENUE_BY_EMPLOYEE_SQL,
    "kpi_orders_by_employee": kpis_sql.ORDERS_BY_EMPLOYEE_SQL,
    "kpi_revenue_by_shipper": kpis_sql.REVENUE_BY_SHIPPER_SQL,
    "kpi_pct_shipped": kpis_sql.PCT_SHIPPED_SQL,
    "kpi_days_to_ship": kpis_sql.DAYS_TO_SHIP_SQL,
    "kpi_shipped_vs_pending": kpis_sql.SHIPPED_VS_PENDING_SQL,
    "kpi_days_to_ship_by_shipper": kpis_sql.DAYS_TO_SHIP_BY_SHIPPER_SQL,
    "kpi_on_time_shipping": kpis_sql.ON_TIME_SHIPPING_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_kpi_matches_sql(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_kpi_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, CASES[name])

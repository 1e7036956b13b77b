"""Monthly sales that follow the published changes, in one go and in many small, repeated and disordered batches."""

import pytest

from starwright import jobs
from starwright.plans.reports_sql import LIVE_SALES_BY_MONTH_SQL

from tests.conftest import assert_matches_sql, data_root


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, which):
    folder = f"{data_root()}/{which}"
    assert_matches_sql(jobs.live_sales_by_month(spark, folder), folder, LIVE_SALES_BY_MONTH_SQL)

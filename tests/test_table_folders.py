"""A source table may be one file or a folder of files: streams read the same records from both."""

import pytest

from starwright import jobs
from starwright.plans.reports_sql import LIVE_SALES_BY_MONTH_SQL
from starwright.sources.tables import SOURCE_TABLES

from tests.conftest import assert_matches_sql, data_root


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables as single files, and as folders of two files each."""
    files, parts = f"{data_root()}/sf0.001", str(tmp_path_factory.mktemp("folders"))
    for name in SOURCE_TABLES:
        spark.read.parquet(f"{files}/{name}.parquet").repartition(2).write.parquet(f"{parts}/{name}.parquet")
    return files, parts


@pytest.mark.parametrize("job", [
    jobs.stream_event_mirror,
    jobs.stream_outcome_log,
    jobs.stream_parse_route,
    jobs.stream_publish_changes,
    jobs.stream_publish_suppliers,
])
def test_streams_read_tables_of_many_files(spark, folders, job):
    whole, split = (sorted(map(str, job(spark, folder).collect())) for folder in folders)
    assert whole and split == whole


def test_monthly_sales_follow_a_table_of_many_files(spark, folders):
    whole, split = folders
    assert_matches_sql(jobs.live_sales_by_month(spark, split), whole, LIVE_SALES_BY_MONTH_SQL)

"""Jobs with a direct SQL statement of their result, compared on the standard and the odd tables."""

import pytest

from starwright import jobs, jobs_sql

from tests.conftest import assert_matches_sql

CASES = {
    "dim_geography": jobs_sql.DIM_GEOGRAPHY_SQL,
    "dim_territories": jobs_sql.DIM_TERRITORIES_SQL,
    "dim_shippers": jobs_sql.DIM_SHIPPERS_SQL,
    "latest_version_scan": jobs_sql.LATEST_VERSION_SCAN_SQL,
    "assign_surrogate_keys": jobs_sql.ASSIGN_SURROGATE_KEYS_SQL,
    "change_detect": jobs_sql.CHANGE_DETECT_SQL,
    "infer_members": jobs_sql.INFER_MEMBERS_SQL,
    "cdc_range_scan": jobs_sql.CDC_RANGE_SCAN_SQL,
    "cdc_decode_op": jobs_sql.CDC_DECODE_OP_SQL,
    "cdc_net_changes": jobs_sql.CDC_NET_CHANGES_SQL,
    "staging_extract": jobs_sql.STAGING_EXTRACT_SQL,
    "reconcile_totals": jobs_sql.RECONCILE_TOTALS_SQL,
    "stream_event_mirror": jobs_sql.STREAM_EVENT_MIRROR_SQL,
    "stream_parse_route": jobs_sql.STREAM_PARSE_ROUTE_SQL,
    "mon_events_by_table": jobs_sql.MON_EVENTS_BY_TABLE_SQL,
    "mon_events_per_minute": jobs_sql.MON_EVENTS_PER_MINUTE_SQL,
    "mon_latency_over_time": jobs_sql.MON_LATENCY_OVER_TIME_SQL,
    "mon_error_count": jobs_sql.MON_ERROR_COUNT_SQL,
    "mon_recent_events": jobs_sql.MON_RECENT_EVENTS_SQL,
    "ops_avg_latency": jobs_sql.OPS_AVG_LATENCY_SQL,
    "ops_events_by_op": jobs_sql.OPS_EVENTS_BY_OP_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, which):
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    assert_matches_sql(getattr(jobs, name)(spark, folder), folder, CASES[name])

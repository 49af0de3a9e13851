import pytest

from hyeto.streaming import alerts, layers, live_tables, sql
from tests.helpers import assert_matches_sql

EXPECTED = {
    alerts.stream_heavy_rain_alerts: sql.HEAVY_RAIN_EPISODES,
    alerts.stream_fetch_error_alerts: sql.FAILURE_BURSTS,
    alerts.stream_silent_places: sql.INACTIVITY_PERIODS,
    layers.stream_gold_labels: sql.FINAL_LABELS,
    live_tables.stream_latest_conditions: sql.LATEST_RECORDS,
    live_tables.stream_hourly_rain: sql.HOURLY_RAIN_COUNTS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED[query], data_dir)

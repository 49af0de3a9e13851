import pytest

from hyeto.weather import predictability, series, sql, summaries
from tests.helpers import assert_matches_sql

EXPECTED = {
    predictability.rain_rate_by_conditions: sql.RAIN_RATES,
    predictability.measure_correlations: sql.CORRELATIONS,
    predictability.persistence_forecast_skill: sql.PERSISTENCE_SKILL,
    series.hourly_resample: sql.HOURLY_GRID,
    series.rolling_rain_totals: sql.ROLLING_RAIN_TOTALS,
    series.rain_spells: sql.RAIN_SPELLS,
    series.time_to_next_rain: sql.TIME_BETWEEN_RAIN,
    series.pressure_tendency: sql.PRESSURE_CHANGES,
    summaries.latest_conditions: sql.LATEST_READINGS,
    summaries.daily_place_summary: sql.DAILY_WEATHER,
    summaries.heaviest_rain_places: sql.PEAK_RAIN_RANKING,
    summaries.catalog_weather_rollup: sql.CATALOG_ROLLUP,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED[query], data_dir)

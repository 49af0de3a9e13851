import pytest

from hyeto.spatial import neighbours, rain_map, sql
from tests.helpers import assert_matches_sql

EXPECTED = {
    neighbours.nearest_reporting_places: sql.NEAREST_REPORTING,
    neighbours.neighbour_rain: sql.RAIN_NEARBY,
    neighbours.neighbour_temperature_check: sql.SPATIAL_TEMPERATURE_OUTLIERS,
    rain_map.rain_map_grid: sql.RAIN_MAP,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, map_dir, query):
    assert_matches_sql(query(spark, map_dir), EXPECTED[query], map_dir)

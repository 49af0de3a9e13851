import pytest

from hyeto.quality import drift, polling, profiles, raw_files, readings, records, sql
from tests.helpers import assert_matches_sql

EXPECTED = {
    drift.measure_drift: sql.DISTRIBUTION_DRIFT,
    polling.failing_places: sql.FAILURE_STREAKS,
    polling.missing_bronze_files: sql.MISSING_FILES,
    polling.slug_collisions: sql.SHARED_SLUGS,
    polling.catalog_id_mismatches: sql.ID_MISMATCHES,
    polling.place_identity_groups: sql.IDENTITY_GROUPS,
    profiles.approx_dominant_places: sql.DOMINANT_PLACES,
    raw_files.scan_bronze_json: sql.TYPED_FILES,
    raw_files.quarantine_bronze: sql.QUARANTINED_FILES,
    raw_files.payload_field_census: sql.FIELD_CENSUS,
    readings.place_attribute_history: sql.ATTRIBUTE_VERSIONS,
    readings.label_gap_audit: sql.LABEL_GAPS,
    readings.measure_range_check: sql.RANGE_FAULTS,
    readings.reading_gaps: sql.SERIES_GAPS,
    readings.stuck_value_runs: sql.STUCK_RUNS,
    readings.temperature_outliers: sql.TEMPERATURE_OUTLIERS,
    records.conflicting_duplicates: sql.CONFLICTING_DUPLICATES,
    records.reading_lateness: sql.LAG_QUANTILES,
    records.layer_reconciliation: sql.PAYLOAD_RECONCILIATION,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED[query], data_dir)

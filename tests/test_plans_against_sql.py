import pytest

from hyeto.plans import (
    backfill,
    catalog,
    compaction,
    incremental,
    ingest,
    publication,
    rebuild,
    sql,
    steps,
    widening,
)
from tests.helpers import assert_matches_sql

EXPECTED = {
    catalog.load_place_catalog: sql.CATALOG_ENTRIES,
    catalog.merge_place_catalog: sql.MERGED_CATALOG,
    compaction.compact_bronze: sql.BRONZE_MANIFEST,
    publication.publish_plain_bronze: sql.PUBLISHED_LINES,
    widening.backfill_payload_fields: sql.WIDENED_SILVER,
    incremental.silver_merge: sql.SILVER_AFTER_MERGE,
    incremental.gold_incremental_refresh: sql.GOLD_CHANGES,
    incremental.ingest_without_rebuild: sql.GOLD_AFTER_INGEST,
    backfill.gold_backfill_dates: sql.BACKFILLED_GOLD,
    backfill.stale_gold_dates: sql.STALE_DATES,
    ingest.ingest_to_bronze: sql.LANDED_BRONZE,
    ingest.bronze_rerun_upsert: sql.SLOTS_AFTER_RERUN,
    ingest.fetch_with_retries: sql.REQUEST_OUTCOMES,
    ingest.ingest_run_summary: sql.RUN_SUMMARIES,
    rebuild.bronze_to_silver: sql.SILVER_FROM_FILES,
    rebuild.silver_to_gold: sql.GOLD_FROM_SILVER,
    rebuild.bronze_to_gold: sql.GOLD_FROM_RECORDS,
    rebuild.ingest_to_gold: sql.GOLD_AFTER_INGEST,
    rebuild.gold_true_next_hour: sql.LABELS_ONE_HOUR_AHEAD,
    steps.scan_place_catalog: sql.LATEST_CATALOG_ENTRIES,
    steps.slug_place_name: sql.PLACE_SLUGS,
    steps.fetch_observations: sql.FETCHED_PAYLOADS,
    steps.split_failed_fetches: sql.FAILED_FETCHES,
    steps.json_payload_roundtrip: sql.RESPONSE_LINES,
    steps.ingest_partition_keys: sql.RESPONSE_PARTITIONS,
    steps.keep_latest_per_slot: sql.LATEST_FETCH_PER_SLOT,
    steps.sink_raw_json: sql.RAW_FILES,
    steps.scan_raw_json: sql.FLAT_FILES,
    steps.flatten_observations: sql.FLATTENED_RECORDS,
    steps.fill_missing_rain: sql.RECORD_RAIN,
    steps.epoch_to_timestamp: sql.RECORD_TIMES,
    steps.filter_valid_keys: sql.VALID_RECORD_KEYS,
    steps.drop_incomplete_rows: sql.COMPLETE_RECORDS,
    steps.dedup_observations: sql.SILVER_FROM_RECORDS,
    steps.sanitize_place_name: sql.RECORD_NAMES,
    steps.event_date: sql.READING_DATES,
    steps.event_hour: sql.READING_HOURS,
    steps.scan_parquet: sql.DATED_SILVER,
    steps.sink_parquet_by_date: sql.DATED_SILVER,
    steps.lead_next_rain: sql.NEXT_RAIN,
    steps.label_rain: sql.RAIN_LABELS,
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), EXPECTED[query], data_dir)

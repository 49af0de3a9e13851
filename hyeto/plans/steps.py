"""Standalone bronze, silver and gold steps, for inspecting each one's output on a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hyeto.functions.clock import from_epoch, ingest_keys, utc_date, utc_hour
from hyeto.functions.json_text import is_json, one_line
from hyeto.functions.measures import rain_or_zero
from hyeto.functions.names import sanitize, slug
from hyeto.operators.cleaning import (
    clean_payloads,
    flatten,
    is_reading,
    parse_payloads,
    payload_field,
    with_calendar_columns,
)
from hyeto.operators.dedup import deduplicate
from hyeto.operators.fetches import (
    get_successful_fetches,
    get_failed_fetches,
    fetch_payloads,
    get_recorded_fetches,
    build_requests,
)
from hyeto.operators.labelling import drop_nulls, with_next_rain, with_rain_label
from hyeto.plans.catalog import get_latest_entries
from hyeto.plans.ingest import load_recorded_ingest
from hyeto.schemas import BRONZE_SLOT_KEY, LINEAGE_COLUMNS, READING_KEY, REQUEST_KEY
from hyeto.sources.bronze import read_bronze, restore_bronze
from hyeto.sources.catalog import parse_catalog
from hyeto.sources.dataset import load, table_path
from hyeto.sources.layers import read_readings, silver_table
from hyeto.workspace import Workspace

_ATTEMPT_KEY = (*REQUEST_KEY, "attempt")


def scan_place_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places to poll when ingesting directly from the catalogue files."""
    return get_latest_entries(parse_catalog(load(spark, data_dir, "catalog_files")))


def slug_place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slug used as each place's bronze file name."""
    return load(spark, data_dir, "places").select(
        "id", "name", slug("name").alias("slug")
    )


def fetch_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body and attempt count of every request that received a payload."""
    ok_fetches = get_recorded_fetches(*load_recorded_ingest(spark, data_dir)).where(
        col("outcome") == "ok"
    )
    return ok_fetches.select(*REQUEST_KEY, "attempts", "responded_at", "body")


def split_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places skipped in each run, with the failure reason."""
    places, runs, service = load_recorded_ingest(spark, data_dir)
    failures = get_failed_fetches(fetch_payloads(build_requests(places, runs), service))
    return failures.select(*REQUEST_KEY, "slug", "attempts", "http_status", "reason")


def json_payload_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each recorded response to bronze's single-line format, or null for invalid JSON."""
    body = col("body")
    line = when(is_json(body), one_line(body))
    return load(spark, data_dir, "api_responses").select(
        *_ATTEMPT_KEY, line.alias("line")
    )


def ingest_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the bronze partition keys for each recorded response."""
    responses = load(spark, data_dir, "api_responses").select(
        *_ATTEMPT_KEY, "responded_at"
    )
    return responses.withColumns(ingest_keys("responded_at"))


def keep_latest_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful request for each bronze slot."""
    successful_fetches = get_successful_fetches(
        get_recorded_fetches(*load_recorded_ingest(spark, data_dir))
    )
    return deduplicate(successful_fetches, BRONZE_SLOT_KEY, LINEAGE_COLUMNS).select(
        *BRONZE_SLOT_KEY, *REQUEST_KEY
    )


def sink_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw files partitioned by date and hour, and read them back as text."""
    bronze_dir = Workspace(spark, "raw").path("bronze")
    restore_bronze(load(spark, data_dir, "bronze_files"), bronze_dir)
    return read_bronze(spark, bronze_dir)


def scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze file with the payload schema and flatten the result."""
    return flatten(parse_payloads(sink_raw_json(spark, data_dir)), BRONZE_SLOT_KEY)


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all bronze records, including invalid ones."""
    return flatten(load(spark, data_dir, "bronze_readings"), ["record_id"])


def fill_missing_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze record's rainfall before and after filling missing values with zero."""
    reported_rain = payload_field("rain_1h")
    return load(spark, data_dir, "bronze_readings").select(
        "record_id",
        reported_rain.alias("reported_rain"),
        rain_or_zero(reported_rain).alias("rain_1h"),
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bronze record's ``dt`` to a timestamp, or null if it is invalid."""
    records = load(spark, data_dir, "bronze_readings")
    return records.select("record_id", "dt", from_epoch(col("dt")).alias("timestamp"))


def filter_valid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze records that have a place ID and a valid timestamp."""
    records = load(spark, data_dir, "bronze_readings")
    return records.where(is_reading()).select("record_id", "id", "dt")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flattened bronze records with null key columns, which labelling would reject."""
    return drop_nulls(flatten_observations(spark, data_dir), *READING_KEY)


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the most recently ingested record for each key."""
    return clean_payloads(
        load(spark, data_dir, "bronze_readings"), precedence=["record_id"]
    )


def sanitize_place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze record's place name and its path-safe form."""
    records = load(spark, data_dir, "bronze_readings")
    return records.select("record_id", "name", sanitize("name").alias("place_name"))


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each silver reading."""
    readings = load(spark, data_dir, "silver_readings")
    return readings.select(*READING_KEY, utc_date("timestamp").alias("date"))


def event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of each silver reading."""
    readings = load(spark, data_dir, "silver_readings")
    return readings.select(*READING_KEY, utc_hour("timestamp").alias("hour"))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver as the labelling job does, recomputing the hour and date columns."""
    return with_calendar_columns(
        read_readings(spark, table_path(data_dir, "silver_readings"))
    )


def sink_parquet_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver as a date-partitioned table and read it back."""
    silver = silver_table(spark, Workspace(spark, "dated").path("silver"))
    silver.overwrite(scan_parquet(spark, data_dir))
    return silver.read()


def lead_next_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rainfall of each silver reading and of the next reading for the same place."""
    readings = with_next_rain(load(spark, data_dir, "silver_readings"))
    return readings.select(*READING_KEY, "rain_1h", "rain_next_hour")


def label_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each silver reading's rain label from the next reading's rainfall."""
    return with_rain_label(lead_next_rain(spark, data_dir)).drop("rain_1h")

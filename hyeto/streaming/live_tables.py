"""Streaming updates to the current conditions and hourly rain count tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from hyeto.functions.clock import start_of_hour
from hyeto.functions.measures import is_wet
from hyeto.operators.cleaning import get_source_fields, extract_readings
from hyeto.operators.sizing import repartition_by_row_count
from hyeto.schemas import (
    DATE,
    DOUBLE,
    LONG,
    MEASURES_SCHEMA,
    READING_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from hyeto.sources.dataset import load
from hyeto.sources.stored_table import StoredTable, SinglePartitionTable
from hyeto.streaming.recount import recompute_affected_hours
from hyeto.streaming.runner import run_foreach_batch, replay_as_stream
from hyeto.workspace import Workspace

_CONDITIONS_SCHEMA = struct(
    struct(place_id=LONG, timestamp=TIMESTAMP, record_id=LONG), MEASURES_SCHEMA
)
_HOURLY_RAIN_SCHEMA = struct(
    country=STRING,
    hour_start=TIMESTAMP,
    readings=LONG,
    wet_readings=LONG,
    peak_rain=DOUBLE,
    date=DATE,
)


def conditions_table(spark: SparkSession, folder: str) -> StoredTable:
    return SinglePartitionTable(
        spark, f"{folder}/conditions", _CONDITIONS_SCHEMA, ("place_id",)
    )


def update_conditions(records: DataFrame, folder: str) -> None:
    """Upsert the latest reading per place; a stale payload never overwrites a newer one."""
    readings = extract_readings(records, ["record_id"])
    conditions_table(records.sparkSession, folder).upsert(
        readings, ["timestamp", "record_id"]
    )


def hourly_rain_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/counts", _HOURLY_RAIN_SCHEMA, ("country", "hour_start")
    )


def update_hourly_rain(records: DataFrame, folder: str, places: DataFrame) -> None:
    """Update total and wet reading counts and peak rainfall per catalogue country and hour."""
    spark = records.sparkSession
    country_lookup = places.select(col("id").alias("catalog_id"), "country")
    readings = (
        extract_readings(records, ["catalog_id"])
        .drop("country")
        .join(country_lookup, "catalog_id", "left")
        .select(
            start_of_hour("timestamp").alias("hour_start"),
            "country",
            *READING_KEY,
            "rain_1h",
        )
    )
    counts_table = hourly_rain_table(spark, folder)
    recompute_affected_hours(
        readings, "hour_start", f"{folder}/seen", counts_table, _count_readings
    )


def _count_readings(readings: DataFrame) -> DataFrame:
    group_keys = ("date", "hour_start", "country")
    partitioned_readings = repartition_by_row_count(readings, *READING_KEY)
    deduplicated = partitioned_readings.groupBy(*group_keys, *READING_KEY).agg(
        F.max("rain_1h").alias("rain_1h")
    )
    return deduplicated.groupBy(*group_keys).agg(
        count("*").alias("readings"),
        count_if(is_wet()).alias("wet_readings"),
        F.max("rain_1h").alias("peak_rain"),
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze records as a stream and return the latest reading per place."""
    workspace = Workspace(spark, "stream-conditions")
    columns = ["record_id", *get_source_fields(*READING_KEY, *MEASURES_SCHEMA.names)]
    records = replay_as_stream(spark, data_dir, "bronze_readings", workspace, columns)
    run_foreach_batch(
        records,
        partial(update_conditions, folder=workspace.root),
        workspace.path("checkpoint"),
    )
    return conditions_table(spark, workspace.root).read()


def stream_hourly_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze records as a stream and return hourly rain counts per country."""
    workspace = Workspace(spark, "stream-hourly")
    columns = ["catalog_id", *get_source_fields(*READING_KEY, "rain_1h")]
    records = replay_as_stream(spark, data_dir, "bronze_readings", workspace, columns)
    process_batch = partial(
        update_hourly_rain,
        folder=workspace.root,
        places=load(spark, data_dir, "places"),
    )
    run_foreach_batch(records, process_batch, workspace.path("checkpoint"))
    return hourly_rain_table(spark, workspace.root).read().drop("date")

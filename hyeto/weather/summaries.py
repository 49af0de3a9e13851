"""Weather summaries by place, day and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    max_by,
    min_by,
    negative,
    struct,
    try_divide,
    when,
)

from hyeto.functions.clock import seconds_between, utc_date
from hyeto.functions.measures import is_wet, rain_amount
from hyeto.operators.cleaning import extract_readings, with_calendar_columns
from hyeto.operators.dedup import get_latest_values, top_n_per_key
from hyeto.operators.series import hour_start, get_latest_hourly_readings
from hyeto.schemas import MEASURES, READING_KEY
from hyeto.sources.dataset import load


def get_latest_readings(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Full outer join each place's latest reading with its catalogue entry.

    ``age_seconds`` is relative to the latest reading across all places.
    """
    latest = get_latest_values(
        readings, ["place_id"], "timestamp", ["timestamp", *MEASURES]
    )
    max_timestamp = readings.agg(F.max("timestamp")).scalar()
    catalog = places.select(col("id").alias("place_id"), "id", "name")
    return latest.join(catalog, "place_id", "full").select(
        "place_id",
        col("id").isNotNull().alias("in_catalog"),
        col("name").alias("catalog_name"),
        "timestamp",
        *MEASURES,
        seconds_between("timestamp", max_timestamp).alias("age_seconds"),
    )


def summarise_daily_weather(records: DataFrame) -> DataFrame:
    """Aggregate daily weather per place, using the last ingested record for each reading.

    Minima and maxima cover all readings; means and rain metrics use the last reading of each hour.
    """
    measures = ["temp", "humidity", "wind_speed", "rain_1h"]
    readings = get_latest_values(
        extract_readings(records, ["record_id"]), READING_KEY, "record_id", measures
    )
    # After deduplication a place has at most 86,400 rows per day, so the hourly and daily
    # aggregations can share one shuffle.
    hourly_stats = (
        with_calendar_columns(readings)
        .repartition("place_id", "date")
        .groupBy("place_id", "date", "hour")
        .agg(
            count("*").alias("readings"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.max("wind_speed").alias("max_wind_speed"),
            *(
                max_by(name, "timestamp").alias(name)
                for name in ("temp", "humidity", "rain_1h")
            ),
        )
    )
    return hourly_stats.groupBy("place_id", "date").agg(
        F.sum("readings").alias("readings"),
        count("*").cast("int").alias("hours"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.max("max_wind_speed").alias("max_wind_speed"),
        avg("temp").alias("mean_temp"),
        avg("humidity").alias("mean_humidity"),
        count_if(is_wet()).cast("int").alias("wet_hours"),
        F.sum(rain_amount()).alias("rain_total"),
    )


def rank_by_peak_rain(readings: DataFrame, places: int = 10) -> DataFrame:
    """Return the top places by peak rain per country and date, with each peak's earliest time."""
    peak_at = min_by("timestamp", struct(negative("rain_1h"), "timestamp"))
    peaks = (
        readings.where(is_wet())
        .groupBy("country", utc_date("timestamp").alias("date"), "place_id")
        .agg(F.max("rain_1h").alias("peak_rain"), peak_at.alias("peak_at"))
    )
    ranked = top_n_per_key(
        peaks, ["country", "date"], [desc("peak_rain"), "place_id"], places
    )
    return ranked.select("country", "date", "rank", "place_id", "peak_rain", "peak_at")


def roll_up_by_catalog(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Roll up hourly readings by catalogue country, status and date, with subtotals."""
    daily_stats = (
        get_latest_hourly_readings(readings, ["temp", "rain_1h"])
        .groupBy("place_id", utc_date(hour_start()).alias("date"))
        .agg(
            count("*").alias("hours"),
            count_if(is_wet()).alias("wet_hours"),
            count("temp").alias("temps"),
            F.sum("temp").alias("temp_sum"),
        )
    )
    level = (
        when(grouping("date") == 0, "day")
        .when(grouping("status") == 0, "status")
        .when(grouping("country") == 0, "country")
        .otherwise("total")
    )
    metrics = {
        "places": count_distinct("place_id"),
        "place_hours": F.sum("hours"),
        "wet_share": F.sum("wet_hours") / F.sum("hours"),
        "mean_temp": try_divide(F.sum("temp_sum"), F.sum("temps")),
    }
    return (
        daily_stats.join(places.withColumnRenamed("id", "place_id"), "place_id", "left")
        .rollup("country", "status", "date")
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", "country", "status", "date", *metrics)
    )


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per place.

    Includes places that are stale, have no readings or are missing from the catalogue.
    """
    readings = load(spark, data_dir, "silver_readings")
    return get_latest_readings(readings, load(spark, data_dir, "places"))


def daily_place_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily weather per place directly from the bronze records."""
    return summarise_daily_weather(load(spark, data_dir, "bronze_readings"))


def heaviest_rain_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten places with the heaviest rain per country and day."""
    return rank_by_peak_rain(load(spark, data_dir, "silver_readings"))


def catalog_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rain and temperature by country, status (city or town) and day."""
    readings = load(spark, data_dir, "silver_readings")
    return roll_up_by_catalog(readings, load(spark, data_dir, "places"))

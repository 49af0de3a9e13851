"""Time series transformations over each place's irregularly spaced readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    max_by,
    sequence,
    unix_seconds,
    when,
)

from hyeto.functions.clock import HOUR, period_start, seconds_between, utc_date
from hyeto.functions.measures import is_wet, rain_amount
from hyeto.operators.labelling import drop_nulls
from hyeto.operators.runs import find_runs
from hyeto.operators.series import (
    PLACE_DAY_KEY,
    hour_start,
    get_latest_hourly_readings,
    with_asof_reading,
    with_surrounding_events,
)
from hyeto.operators.sizing import get_task_count
from hyeto.schemas import MEASURES, READING_KEY
from hyeto.sources.dataset import load

RAIN_WINDOW_HOURS = (3, 24, 72)
_BLOCK_HOURS = 30 * 24


def resample_hourly(readings: DataFrame, fill_hours: int = 3) -> DataFrame:
    """Resample to an hourly grid, forward-filling values less than ``fill_hours`` old."""
    first_hour = ceil(unix_seconds("timestamp") / HOUR)
    grid_hours = [
        period_start(first_hour + offset, HOUR) for offset in range(fill_hours)
    ]
    latest_values = (
        max_by(name, when(col(name).isNotNull(), col("timestamp"))).alias(name)
        for name in MEASURES
    )
    # Shuffle each reading once per date it covers, and only then explode it to its grid hours.
    dates = array_distinct(array(*map(utc_date, grid_hours)))
    return (
        readings.withColumn("date", explode(dates))
        .repartition(
            get_task_count(readings.sparkSession, readings.count()), *PLACE_DAY_KEY
        )
        .withColumn("hour_mark", explode(array(*grid_hours)))
        .where(utc_date("hour_mark").eqNullSafe(col("date")))
        .groupBy(*PLACE_DAY_KEY, "hour_mark")
        .agg(F.max("timestamp").alias("source_timestamp"), *latest_values)
        .drop("date")
    )


def compute_rolling_rain_totals(readings: DataFrame) -> DataFrame:
    """Compute rolling rain totals over 3, 24 and 72 clock hours for each hourly reading."""
    # Partition by time block, replicating the lookback rows that each block's windows need.
    home_block = floor(col("clock_hour") / _BLOCK_HOURS)
    last_block = floor((col("clock_hour") + max(RAIN_WINDOW_HOURS) - 1) / _BLOCK_HOURS)
    block_window = Window.partitionBy("place_id", "block").orderBy("clock_hour")
    totals = {
        f"rain_{hours}h": F.sum(rain_amount()).over(
            block_window.rangeBetween(1 - hours, 0)
        )
        for hours in RAIN_WINDOW_HOURS
    }
    totals["hours_24h"] = count("*").over(block_window.rangeBetween(-23, 0)).cast("int")
    return (
        get_latest_hourly_readings(readings, ["rain_1h"])
        .withColumn("block", explode(sequence(home_block, last_block)))
        .withColumns(totals)
        .where(col("block") == home_block)
        .select("place_id", hour_start().alias("hour_start"), *totals)
    )


def find_rain_spells(readings: DataFrame, max_gap: int = 2 * HOUR) -> DataFrame:
    """Find runs of consecutive wet readings.

    A run ends with a ``dry`` reading, a ``gap`` or the ``end`` of the series.
    """
    flagged = readings.withColumn("wet", is_wet())
    spells = find_runs(
        flagged, ["wet"], max_gap=max_gap, peaks=["rain_1h"], keep=col("wet")
    )
    ended_by = (
        when(col("next_at").isNull(), "end")
        .when(seconds_between("ended_at", "next_at") > max_gap, "gap")
        .otherwise("dry")
    )
    return spells.select(
        "place_id",
        "started_at",
        "ended_at",
        "readings",
        col("rain_1h").alias("peak_rain"),
        ended_by.alias("ended_by"),
    )


def compute_time_between_rain(readings: DataFrame) -> DataFrame:
    """Compute the seconds since the previous rain and until the next, per place and reading."""
    return with_surrounding_events(readings, is_wet(), ["rain_1h"]).select(
        *READING_KEY,
        seconds_between("previous_event.timestamp", "timestamp").alias(
            "seconds_since_rain"
        ),
        seconds_between("timestamp", "next_event.timestamp").alias("seconds_to_rain"),
        col("next_event.rain_1h").alias("next_rain"),
    )


def compute_pressure_changes(readings: DataFrame, hours: int = 3) -> DataFrame:
    """Compute pressure change since the latest reading ``hours`` to ``hours`` + 1 hours earlier."""
    pressures = drop_nulls(readings, "pressure").select(*READING_KEY, "pressure")
    base_columns = {"base_timestamp": "timestamp", "base_pressure": "pressure"}
    joined = with_asof_reading(
        pressures, base_columns, nearest=-hours * HOUR, farthest=-(hours + 1) * HOUR
    )
    change = col("pressure").cast("long") - col("base_pressure")
    return joined.withColumn("pressure_change", change).drop("base_pressure")


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample silver readings to an hourly grid, forward-filling short gaps."""
    return resample_hourly(load(spark, data_dir, "silver_readings"))


def rolling_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling rain totals per place for flood monitoring."""
    return compute_rolling_rain_totals(load(spark, data_dir, "silver_readings"))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spells of continuous rain with their length, peak and end reason."""
    return find_rain_spells(load(spark, data_dir, "silver_readings"))


def time_to_next_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since the previous rain and until the next for each reading."""
    return compute_time_between_rain(load(spark, data_dir, "silver_readings"))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's three-hour pressure change, a standard predictor of rain."""
    return compute_pressure_changes(load(spark, data_dir, "silver_readings"))

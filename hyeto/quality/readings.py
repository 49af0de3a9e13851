"""Silver checks for issues cleaning misses: gaps, stuck sensors, outliers and attribute changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    when,
)

from hyeto.functions.clock import (
    HOUR,
    period_number,
    seconds_between,
    start_of_hour,
    utc_date,
    utc_hour,
)
from hyeto.functions.measures import VALID_RANGES, exceeds, is_wet
from hyeto.operators.labelling import HORIZON_TOLERANCE_SECONDS, drop_nulls
from hyeto.operators.quantiles import with_median
from hyeto.operators.running import with_running_total, with_cumulative_aggregates
from hyeto.operators.runs import find_runs
from hyeto.operators.series import with_next_reading
from hyeto.schemas import DATE, READING_SCHEMA, READING_KEY, STRING, struct
from hyeto.sources.dataset import load
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace

_ATTRIBUTES = ("place_name", "country", "latitude", "longitude")
_SENSORS = ("temp", "pressure", "humidity", "wind_speed")


def build_attribute_history(readings: DataFrame, workspace: Workspace) -> DataFrame:
    """Build an SCD Type 2 history of each place's name, country and position, versioned from 1.

    Readings with a null in any of these attributes neither open nor close a version.
    """
    runs = workspace.keep(find_runs(drop_nulls(readings, *_ATTRIBUTES), _ATTRIBUTES))
    versions = with_running_total(
        runs, "place_id", "started_at", utc_date("started_at"), lit(1)
    )
    return versions.select(
        "place_id",
        col("running").cast("int").alias("version"),
        *_ATTRIBUTES,
        col("started_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        "readings",
    )


def audit_label_gaps(readings: DataFrame) -> DataFrame:
    """Count labels by date and gap to the next reading: ``short``, ``hour``, ``long`` or ``none``."""
    paired_readings = with_next_reading(
        readings, {"next_at": "timestamp", "rain_next_hour": "rain_1h"}
    )
    gap = seconds_between("timestamp", "next_at")
    gap_class = (
        when(gap < HOUR - HORIZON_TOLERANCE_SECONDS, "short")
        .when(gap <= HOUR + HORIZON_TOLERANCE_SECONDS, "hour")
        .when(gap.isNotNull(), "long")
        .otherwise("none")
    )
    return (
        paired_readings.groupBy("date", gap_class.alias("gap_class"))
        .agg(
            count("*").alias("readings"),
            count_if(is_wet("rain_next_hour")).alias("rain_labels"),
        )
        .withColumn("rain_share", col("rain_labels") / col("readings"))
    )


def check_ranges(readings: DataFrame, quarantine_dir: str) -> DataFrame:
    """Count nulls and values outside the physical limits per date and measure.

    Each out-of-range reading is written once to ``quarantine_dir``, with its ``faulty_measures``.
    """
    dated_readings = readings.withColumn("date", utc_date("timestamp"))
    violations = (
        when(~col(name).between(*bounds), name) for name, bounds in VALID_RANGES.items()
    )
    checked_readings = dated_readings.withColumn(
        "faulty_measures", concat_ws(",", *violations)
    )
    schema = struct(READING_SCHEMA, faulty_measures=STRING, date=DATE)
    StoredTable(readings.sparkSession, quarantine_dir, schema, READING_KEY).overwrite(
        checked_readings.where(col("faulty_measures") != "")
    )

    measure_stats = [
        F.struct(
            lit(name).alias("measure"),
            count("*").alias("readings"),
            count_if(col(name).isNull()).alias("nulls"),
            count_if(col(name) < low).alias("too_low"),
            count_if(col(name) > high).alias("too_high"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name, (low, high) in VALID_RANGES.items()
    ]
    daily_stats = dated_readings.groupBy("date").agg(
        array(*measure_stats).alias("findings")
    )
    return daily_stats.select("date", inline("findings"))


def find_gaps(
    readings: DataFrame, workspace: Workspace, outage_percent: int = 10
) -> DataFrame:
    """Find gaps of more than two hours in each place's time series and count their empty hours.

    ``outage_hours`` counts the empty clock hours in which fewer than ``outage_percent`` of all
    places have a reading. It uses a running total, so the cost is independent of the gap's length.
    """
    place_hours = workspace.keep(
        readings.groupBy("place_id", start_of_hour("timestamp").alias("hour")).agg(
            F.min("timestamp").alias("timestamp"), F.max("timestamp").alias("gap_start")
        )
    )
    place_count = place_hours.agg(count_distinct("place_id")).scalar()
    is_polled = (col("count") * 100 >= place_count * outage_percent).cast("long")
    coverage = with_cumulative_aggregates(
        place_hours.groupBy("hour").count().withColumn("polled", is_polled),
        "hour",
        {"polled": F.sum},
    )
    polled_before = col("polled_so_far") - col("polled")
    start_coverage = coverage.select(
        "hour", col("polled_so_far").alias("polled_to_start")
    )
    end_coverage = coverage.select(
        col("hour").alias("end_hour"), polled_before.alias("polled_to_end")
    )

    gap_seconds = seconds_between("gap_start", "gap_end")
    empty_hours = period_number("end_hour", HOUR) - period_number("hour", HOUR) - 1
    return (
        with_next_reading(place_hours, {"gap_end": "timestamp", "end_hour": "hour"})
        .where(gap_seconds > 2 * HOUR)
        .join(start_coverage, "hour")
        .join(end_coverage, "end_hour")
        .select(
            "place_id",
            "gap_start",
            "gap_end",
            gap_seconds.alias("gap_seconds"),
            empty_hours.alias("empty_hours"),
            (empty_hours - col("polled_to_end") + col("polled_to_start")).alias(
                "outage_hours"
            ),
        )
    )


def find_stuck_values(
    readings: DataFrame, min_readings: int = 4, min_seconds: int = 3 * HOUR
) -> DataFrame:
    """Find runs of consecutive readings with identical temperature, pressure, humidity and wind."""
    meets_min_duration = seconds_between("started_at", "ended_at") >= min_seconds
    is_stuck = meets_min_duration & (col("readings") >= min_readings)
    runs = find_runs(drop_nulls(readings, *_SENSORS), _SENSORS, keep=is_stuck)
    return runs.select("place_id", "started_at", "ended_at", "readings", *_SENSORS)


def find_temperature_outliers(
    readings: DataFrame, max_score: float = 5.0, min_readings: int = 10
) -> DataFrame:
    """Find temperatures far from the place's median for that hour of the day.

    The score is in units of the median absolute deviation (MAD), with a floor of 1 K. Both medians
    are computed exactly from a histogram, so the cost of a hot key depends only on its distinct
    temperatures. Each day can add at most 3,600 of these to a group.
    """
    group_keys = ["place_id", "hour"]
    temps = drop_nulls(readings, "temp").withColumn("hour", utc_hour("timestamp"))
    deviation = col("temp") - col("usual_temp")
    histogram = temps.groupBy(*group_keys, "temp").count()
    histogram = with_median(histogram, group_keys, col("temp"), "usual_temp")
    histogram = with_median(histogram, group_keys, F.abs(deviation), "spread")
    outliers = (
        histogram.withColumn(
            "readings", F.sum("count").over(Window.partitionBy(*group_keys))
        )
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .where(
            (col("readings") >= min_readings)
            & exceeds(F.abs("score"), max_score, decimals=6)
        )
    )
    return temps.join(outliers, [*group_keys, "temp"]).select(
        *READING_KEY, "temp", "usual_temp", "spread", "score"
    )


def place_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the names and positions the API has returned for each place, with validity periods."""
    return build_attribute_history(
        load(spark, data_dir, "silver_readings"), Workspace(spark, "history")
    )


def label_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of gold and how many labels have a true one-hour horizon."""
    return audit_label_gaps(load(spark, data_dir, "silver_readings"))


def measure_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically impossible values per day and quarantine the affected readings."""
    quarantine_dir = Workspace(spark, "ranges").path("quarantine")
    return check_ranges(load(spark, data_dir, "silver_readings"), quarantine_dir)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time series gaps, distinguishing single-place outages from polling downtime."""
    return find_gaps(load(spark, data_dir, "silver_readings"), Workspace(spark, "gaps"))


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report places that repeat the same sensor values with new timestamps."""
    return find_stuck_values(load(spark, data_dir, "silver_readings"))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature outliers, such as spikes and unit errors."""
    return find_temperature_outliers(load(spark, data_dir, "silver_readings"))

"""Detect distribution drift between new readings and the rain models' historical training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rint, struct, try_divide

from hyeto.functions.clock import utc_date
from hyeto.operators.cleaning import extract_readings
from hyeto.operators.dedup import deduplicate
from hyeto.operators.running import with_running_total
from hyeto.schemas import MEASURES, READING_KEY
from hyeto.sources.dataset import load
from hyeto.workspace import Workspace

_BLOCKS_PER_UNIT = 4


def find_drift(
    history: DataFrame, new_readings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance to history per country, date and measure.

    The empirical CDF of the new values is a step function, so the maximum difference occurs at or
    just below a new value. The historical CDF is therefore computed once and joined on those
    values instead of being replicated for each date.
    """
    new_counts = workspace.keep(
        _value_counts(new_readings.withColumn("date", utc_date("timestamp")), "date")
    )
    lookup_points = new_counts.select("series", "value", lit(0).alias("count"))
    grouped_history = (
        _value_counts(history).unionByName(lookup_points).groupBy("series", "value")
    )
    block = rint(col("value") * _BLOCKS_PER_UNIT)
    count = col("count")
    running_total = col("running")

    def compute_ecdf(counts: DataFrame, key: str, prefix: str) -> DataFrame:
        cumulative_counts = with_running_total(counts, key, "value", block, count)
        return cumulative_counts.select(
            *(name for name in counts.columns if name != "count"),
            col("total").alias(f"{prefix}_values"),
            try_divide(running_total - count, "total").alias(f"{prefix}_below"),
            try_divide(running_total, "total").alias(f"{prefix}_upto"),
        )

    history_ecdf = compute_ecdf(
        workspace.keep(grouped_history.agg(F.sum(count).alias("count"))),
        "series",
        "history",
    )
    daily_ecdf = compute_ecdf(
        new_counts.withColumn("day", struct("series", "date")), "day", "new"
    )
    ecdf_diffs = [
        F.abs(col(f"new_{bound}") - col(f"history_{bound}"))
        for bound in ("below", "upto")
    ]
    return (
        daily_ecdf.join(history_ecdf, ["series", "value"])
        .groupBy(
            "series.country", "date", "series.measure", "new_values", "history_values"
        )
        .agg(F.max(greatest(*ecdf_diffs)).alias("drift"))
    )


def _value_counts(readings: DataFrame, *group_columns: str) -> DataFrame:
    """Count each value per ``series``, a struct key that makes null countries compare equal."""
    measures = [col(name).cast("double") for name in MEASURES]
    unpivoted = readings.select("country", *group_columns, *measures).unpivot(
        ["country", *group_columns], None, "measure", "value"
    )
    series = struct("country", "measure").alias("series")
    return (
        unpivoted.where(col("value").isNotNull())
        .groupBy(series, *group_columns, "value")
        .count()
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of readings not yet in silver, using all of silver as the baseline."""
    history = load(spark, data_dir, "silver_readings")
    bronze_readings = extract_readings(
        load(spark, data_dir, "bronze_readings"), ["record_id"]
    )
    new_readings = deduplicate(bronze_readings, READING_KEY, ["record_id"]).join(
        history, list(READING_KEY), "anti"
    )
    return find_drift(history, new_readings, Workspace(spark, "drift"))

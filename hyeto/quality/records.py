"""Checks for duplicates, late arrivals and data loss in the typed bronze records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    when,
)

from hyeto.functions.clock import HOUR, seconds_between, utc_date
from hyeto.operators.cleaning import is_reading, extract_readings
from hyeto.operators.dedup import get_latest_values
from hyeto.operators.quantiles import exact_percentile
from hyeto.operators.running import with_running_total
from hyeto.schemas import MEASURES, READING_KEY
from hyeto.sources.dataset import load
from hyeto.workspace import Workspace


def fetch_date() -> Column:
    return utc_date("fetched_at").alias("fetch_date")


def find_conflicts(records: DataFrame) -> DataFrame:
    """Find readings whose duplicates disagree on a measure, and flag those that affect a label."""
    versions = (
        extract_readings(records, ["record_id"])
        .groupBy(*READING_KEY, *MEASURES)
        .agg(count_distinct("record_id").alias("records"))
    )

    def has_conflict(measure: str) -> Column:
        is_partly_null = count(measure).between(1, count("*") - 1)
        return is_partly_null | (F.min(measure) != F.max(measure))

    conflicts = concat_ws(
        ",", *(when(has_conflict(name), name) for name in sorted(MEASURES))
    )
    return (
        versions.groupBy(*READING_KEY)
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("versions"),
            conflicts.alias("differing"),
            ((F.min("rain_1h") <= 0) & (F.max("rain_1h") > 0)).alias("changes_label"),
        )
        .where(col("versions") > 1)
    )


def measure_lateness(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute exact quantiles of the lag in seconds from event time to fetch, per fetch date."""
    lags = extract_readings(records, ["record_id", "fetched_at"]).select(
        "record_id",
        fetch_date(),
        seconds_between("timestamp", "fetched_at").alias("lag"),
        (utc_date("timestamp") < utc_date("fetched_at")).alias("earlier"),
    )
    histogram = workspace.keep(
        lags.distinct()
        .groupBy("fetch_date", "lag")
        .agg(count("*").alias("count"), count_if("earlier").alias("earlier"))
    )
    lag_hour = floor(col("lag") / HOUR)
    return (
        with_running_total(histogram, "fetch_date", "lag", lag_hour, col("count"))
        .groupBy("fetch_date")
        .agg(
            F.sum("count").alias("records"),
            F.sum(when(col("lag") < 0, col("count")).otherwise(0)).alias("ahead"),
            F.sum("earlier").alias("earlier_date"),
            exact_percentile("lag", 50).alias("median_lag"),
            exact_percentile("lag", 99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def reconcile(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the delivered rows per fetch date by their bronze-to-silver outcome."""
    is_missing_id = col("id").isNull().alias("no_id")
    is_valid = is_reading().alias("valid")
    bronze_counts = (
        records.groupBy("record_id", fetch_date(), is_missing_id, is_valid)
        .count()
        .groupBy("fetch_date")
        .agg(
            F.sum("count").alias("delivered"),
            F.sum(col("count") - 1).alias("repeated"),
            count_if("no_id").alias("no_id"),
            count_if(~col("no_id") & ~col("valid")).alias("bad_dt"),
            count_if("valid").alias("valid"),
        )
    )
    readings = extract_readings(records, ["record_id", "fetched_at"])
    silver_keys = silver.select(*READING_KEY, lit(True).alias("stored"))
    deduplicated_counts = (
        get_latest_values(readings, READING_KEY, "record_id", ["fetched_at"])
        .join(silver_keys, list(READING_KEY), "left")
        .groupBy(fetch_date())
        .agg(
            count("stored").alias("in_silver"),
            count_if(col("stored").isNull()).alias("to_load"),
        )
    )
    superseded_count = col("valid") - col("in_silver") - col("to_load")
    return (
        bronze_counts.join(deduplicated_counts, "fetch_date", "left")
        .fillna(0)
        .withColumn("valid", superseded_count)
        .withColumnRenamed("valid", "superseded")
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose silver values depend on which duplicate is kept."""
    return find_conflicts(load(spark, data_dir, "bronze_readings"))


def reading_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late readings arrive, to size the lookback window of incremental jobs."""
    return measure_lateness(
        load(spark, data_dir, "bronze_readings"), Workspace(spark, "lateness")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered payload counts between bronze and silver."""
    records = load(spark, data_dir, "bronze_readings")
    return reconcile(records, load(spark, data_dir, "silver_readings"))

"""Low-cost data profiling of the full history, using mergeable sketches and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from hyeto.operators.cleaning import is_reading
from hyeto.operators.running import with_cumulative_aggregates
from hyeto.quality.records import fetch_date
from hyeto.schemas import DATE, LONG, MEASURES, struct
from hyeto.sources.dataset import load
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace

PERCENTILES = (1, 25, 50, 75, 95, 99)

# 2^14 registers: 16 kB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of an estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_DAILY_SKETCH_SCHEMA = struct(
    delivered=LONG, places=BinaryType(), readings=BinaryType(), fetch_date=DATE
)


def sketch_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, folder, _DAILY_SKETCH_SCHEMA, ("fetch_date",), ("fetch_date",)
    )


def store_daily_sketches(records: DataFrame, folder: str) -> None:
    """Write HyperLogLog sketches of places and readings; ``records`` must cover full fetch dates."""
    sketches = (
        records.where(is_reading())
        .groupBy(fetch_date())
        .agg(
            count("*").alias("delivered"),
            hll_sketch_agg("id", _SKETCH_BITS).alias("places"),
            hll_sketch_agg(xxhash64("id", "dt"), _SKETCH_BITS).alias("readings"),
        )
    )
    sketch_table(records.sparkSession, folder).replace(sketches, clustered=True)


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct place and reading counts without scanning bronze."""
    union_aggs = {"places": hll_union_agg, "readings": hll_union_agg}
    sketch_cols = ("places", "readings", "places_so_far", "readings_so_far")
    return with_cumulative_aggregates(sketches, "fetch_date", union_aggs).select(
        "fetch_date",
        "delivered",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_cols)
    )


def find_dominant_places(records: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return the ids that account for at least ``min_percent`` of a fetch date's payloads.

    Map-side partial aggregation makes exact counts as cheap as a sketch here.
    """
    records_with_id = records.where(col("id").isNotNull())
    place_counts = records_with_id.groupBy(
        fetch_date(), col("id").alias("place_id")
    ).count()
    daily_totals = place_counts.groupBy("fetch_date").agg(
        F.sum("count").alias("day_rows")
    )
    return (
        place_counts.join(daily_totals, "fetch_date")
        .where(col("count") * 100 >= col("day_rows") * min_percent)
        .select(
            "fetch_date", "place_id", "day_rows", col("count").alias("estimated_rows")
        )
    )


def estimate_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate ``PERCENTILES`` of each measure per country, using one mergeable sketch per task."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = [
        F.struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(
                col(name).cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name in MEASURES
    ]
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "at")
    return (
        readings.groupBy("country")
        .agg(array(*summaries).alias("summaries"))
        .select("country", inline("summaries"))
        .select("*", explode(percentile_map).alias("percent", "estimate"))
        .select("country", "measure", "percent", "value_count", "estimate")
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct places and readings in bronze."""
    folder = Workspace(spark, "sketches").path("daily")
    store_daily_sketches(load(spark, data_dir, "bronze_readings"), folder)
    return estimate_distinct(sketch_table(spark, folder).read())


def approx_dominant_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids with a large share of a day's payloads, a sign of wasted requests and data skew."""
    return find_dominant_places(load(spark, data_dir, "bronze_readings"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure per country."""
    return estimate_quantiles(load(spark, data_dir, "silver_readings"))

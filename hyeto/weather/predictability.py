"""Reports on how well current weather conditions predict rain."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    covar_pop,
    date_from_unix_date,
    explode,
    floor,
    get,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hyeto.functions.measures import is_wet
from hyeto.operators.labelling import drop_nulls, with_next_rain
from hyeto.operators.series import get_latest_hourly_readings
from hyeto.schemas import MEASURES
from hyeto.sources.dataset import load

LEAD_HOURS = (1, 3, 6, 12, 24)

_MEASURE_PAIRS = list(combinations(sorted([*MEASURES, "rain_next_hour"]), 2))


def tabulate_rain_rates(readings: DataFrame) -> DataFrame:
    """Compute how often the next reading has rain, by humidity, cloud cover and pressure bucket."""

    def bucketise(measure: str, width: int) -> Column:
        return floor(col(measure) / width) * width

    return (
        drop_nulls(with_next_rain(readings), "rain_next_hour")
        .groupBy(
            bucketise("humidity", 10).alias("humidity_band"),
            bucketise("cloud_cover", 25).alias("cloud_band"),
            bucketise("pressure", 10).alias("pressure_band"),
            is_wet().alias("raining"),
        )
        .agg(
            count("*").alias("examples"),
            count_if(is_wet("rain_next_hour")).alias("rain_examples"),
        )
        .withColumn("rain_rate", col("rain_examples") / col("examples"))
    )


def correlate_measures(readings: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the measures and ``rain_next_hour`` per country.

    Each pair uses only rows where both values are non-null. The correlation is null if either
    value is constant across those rows.
    """
    pair_structs = [
        struct(
            lit(pair_index).alias("pair"),
            when(col(y_col).isNotNull(), col(x_col).cast("double")).alias("x"),
            when(col(x_col).isNotNull(), col(y_col).cast("double")).alias("y"),
        )
        for pair_index, (x_col, y_col) in enumerate(_MEASURE_PAIRS)
    ]
    # Detect constant columns with min/max, since rounding error can make their variance non-zero.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    first_measures, second_measures = (
        lit(list(names)) for names in zip(*_MEASURE_PAIRS)
    )
    return (
        with_next_rain(readings)
        .select("country", inline(array(*pair_structs)))
        .groupBy("country", "pair")
        .agg(
            count("x").alias("pairs"), when(both_vary, coefficient).alias("correlation")
        )
        .select(
            "country",
            get(first_measures, "pair").alias("first_measure"),
            get(second_measures, "pair").alias("second_measure"),
            "pairs",
            "correlation",
        )
    )


def score_persistence(
    readings: DataFrame, lead_hours: Sequence[int] = LEAD_HOURS
) -> DataFrame:
    """Score a persistence (no-change) rain forecast on hourly readings, per date and lead time.

    For each place, each day and the following day are packed into bitmasks with one bit per hour,
    so all forecast/observation pairs for a lead time are compared by a bit shift instead of a join.
    """
    if not all(1 <= lead <= 24 for lead in lead_hours):
        raise ValueError("leads must be between 1 and 24 hours")
    epoch_day = floor(col("clock_hour") / 24)
    hour_offset = (col("clock_hour") - col("day") * 24).cast("int")
    hour_bit = call_function("shiftleft", lit(1).cast("long"), hour_offset)
    daily_masks = (
        get_latest_hourly_readings(readings, ["rain_1h"])
        .withColumn("day", explode(array(epoch_day, epoch_day - 1)))
        .groupBy("place_id", "day")
        .agg(
            bit_or(when(is_wet(), hour_bit).otherwise(0)).alias("wet"),
            bit_or(when(is_wet(), 0).otherwise(hour_bit)).alias("dry"),
        )
    )

    def count_pairs(forecast_col: str, observed_col: str) -> Column:
        shifted_mask = call_function("shiftright", col(observed_col), col("lead_hours"))
        return F.sum(
            bit_count(col(forecast_col).bitwiseAND(2**24 - 1).bitwiseAND(shifted_mask))
        )

    rain_event_count = col("hits") + col("misses") + col("false_alarms")
    return (
        daily_masks.withColumn("lead_hours", explode(lit(list(lead_hours))))
        .groupBy(
            date_from_unix_date(col("day").cast("int")).alias("date"), "lead_hours"
        )
        .agg(
            count_pairs("wet", "wet").alias("hits"),
            count_pairs("dry", "wet").alias("misses"),
            count_pairs("wet", "dry").alias("false_alarms"),
            count_pairs("dry", "dry").alias("correct_dry"),
        )
        .where(rain_event_count + col("correct_dry") > 0)
        .withColumn("threat_score", try_divide("hits", rain_event_count))
    )


def rain_rate_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report next-reading rain frequency by humidity, cloud cover, pressure and current rain."""
    return tabulate_rain_rates(load(spark, data_dir, "silver_readings"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correlations among the measures and with the next reading's rainfall."""
    return correlate_measures(load(spark, data_dir, "silver_readings"))


def persistence_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the persistence baseline for rain models at lead times of up to 24 hours."""
    return score_persistence(load(spark, data_dir, "silver_readings"))

"""Exact quantiles from histograms, so that only distinct values are shuffled and sorted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_median(
    histogram: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each group's median of ``value`` as column ``name``, weighting rows by ``count``.

    For an even count, the median is the mean of the two middle values.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("_value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    midpoint_offset = 2 * F.sum("count").over(running_window) - F.sum("count").over(
        group_window
    )
    lower = F.min(when(col("_past_half") >= 0, col("_value"))).over(group_window)
    upper = F.min(when(col("_past_half") > 0, col("_value"))).over(group_window)
    return (
        histogram.withColumn("_value", value)
        .withColumn("_past_half", midpoint_offset)
        .withColumn(name, (lower + upper) / 2)
        .drop("_value", "_past_half")
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose ``running`` count reaches ``percent`` of ``total``."""
    return F.min(when(col("running") * 100 >= col("total") * percent, col(value_col)))

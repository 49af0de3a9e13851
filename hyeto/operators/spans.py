"""Build time spans and merge those that overlap or are close together (sessionization).

Merging spans is idempotent and order-independent, so a table of merged spans serves as compact
state for a stream that must accept arbitrarily late data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros, when

from hyeto.functions.clock import period_number

_MICROS_PER_SECOND = 1_000_000


def build_spans(
    events: DataFrame, key: str, event_time: Column | str, max_gap: int
) -> DataFrame:
    """Aggregate events into a span (``started_at``, ``ended_at``) per key and ``max_gap`` period."""
    return (
        events.groupBy(key, period_number(event_time, max_gap))
        .agg(F.min(event_time).alias("started_at"), F.max(event_time).alias("ended_at"))
        .select(key, "started_at", "ended_at")
    )


def merge_spans(
    spans: DataFrame, key: str, max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` seconds apart."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = when(is_within(max_previous_end, "started_at", max_gap), 0).otherwise(
        1
    )
    return (
        spans.withColumn("_starts", is_new_span)
        .withColumn("_span", F.sum("_starts").over(window))
        .groupBy(key, "_span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggregates,
        )
        .drop("_span")
    )


def is_within(earlier: Column | str, later: Column | str, seconds: int) -> Column:
    """Check whether ``later`` is at most ``seconds`` after ``earlier``, to the microsecond."""
    return unix_micros(later) - unix_micros(earlier) <= seconds * _MICROS_PER_SECOND

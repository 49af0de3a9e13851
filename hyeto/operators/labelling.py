"""From silver readings to gold: each reading is labelled with the rain that follows it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, lit, min_by, when

from hyeto.functions.clock import HOUR, utc_hour
from hyeto.functions.measures import is_wet, rain_label
from hyeto.functions.names import sanitize
from hyeto.operators.series import (
    PLACE_DAY_KEY,
    add_lookahead_rows,
    drop_lookahead_rows,
    with_next_reading,
    with_asof_reading,
)
from hyeto.operators.sizing import BUCKET, BucketLayout
from hyeto.schemas import GOLD_SCHEMA, READING_KEY

# How far a reading may be from exactly one hour later and still count as the next hour's.
HORIZON_TOLERANCE_SECONDS = 900


def with_rain_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rain_label", rain_label(is_wet("rain_next_hour")))


def with_next_rain(readings: DataFrame, *, in_date_order: bool = False) -> DataFrame:
    """Add ``rain_next_hour``: the rain of the place's next reading, null on its last."""
    return with_next_reading(
        readings, {"rain_next_hour": "rain_1h"}, in_date_order=in_date_order
    )


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop the rows that lack any of ``columns``, with filters that reach the scan."""
    for name in columns:
        rows = rows.where(col(name).isNotNull())
    return rows


def label_readings(
    readings: DataFrame, *, drop_unlabelled: bool = False, in_date_order: bool = False
) -> DataFrame:
    """Gold rows, labelled by the place's next reading whether that is seconds or days later.

    A place's last reading has nothing to go by and is labelled ``no_rain``; ``drop_unlabelled``
    leaves it out instead. ``rain_next_hour`` gives the label away and must not be a feature.
    """
    ahead = with_next_rain(
        drop_nulls(readings, *READING_KEY), in_date_order=in_date_order
    )
    # The date is not derived again: that would hide the rows' order, and cost the writer a sort.
    stored_form = {"place_name": sanitize("place_name"), "hour": utc_hour("timestamp")}
    labelled = with_rain_label(ahead).withColumns(stored_form)
    needed = "rain_next_hour" if drop_unlabelled else "rain_label"
    return drop_nulls(labelled, needed).select(*GOLD_SCHEMA.names)


def summarise_place_days(
    readings: DataFrame, precedence: Sequence[str], *, arrived: bool
) -> DataFrame:
    """Each place's first reading of each ``date``, with the day's ``count`` and ``last_at`` time.

    ``arrived`` tells whether the readings are arrivals or stored ones.
    """
    lent = ("timestamp", "rain_1h", *precedence)
    return readings.groupBy(*PLACE_DAY_KEY).agg(
        *(min_by(name, "timestamp").alias(name) for name in lent),
        F.max("timestamp").alias("last_at"),
        count("*").alias("count"),
        lit(arrived).alias("_arrived"),
    )


def merge_labelled(
    stored: DataFrame,
    arrivals: DataFrame,
    precedence: Sequence[str] = (),
    *,
    summaries: DataFrame,
    lanes: BucketLayout,
) -> DataFrame:
    """Merge readings into labelled ones, and label each arrival and the reading before it.

    Both have one row per key; the greatest ``precedence`` wins, and on a tie the arrival.
    ``stored`` has to hold the neighbours of the arrivals, but may lack any other readings. Adds
    ``old_rain_next_hour`` and the ``change``: ``inserted``, ``relabelled`` or null. The rows are
    dealt into ``lanes`` by date and place, and come out in order of date, place and time.
    ``summaries`` are the ``day_summaries`` of both sides, with which each is read only once here.
    """
    versions = arrivals.withColumn("_arrived", lit(True)).unionByName(
        stored.withColumn("_arrived", lit(False)), allowMissingColumns=True
    )
    days = lanes.deal(
        add_lookahead_rows(
            versions, ["rain_1h", *precedence], per=["_arrived"], openers=summaries
        )
    )
    # A key's two versions lie side by side, the winner first, so one sort serves every step.
    winner_first = map(desc, [*precedence, "_arrived"])
    in_day = Window.partitionBy(*PLACE_DAY_KEY, BUCKET).orderBy(
        "timestamp", *winner_first
    )
    arrived = col("_arrived")
    timestamp = col("timestamp")
    new = col("rain_next_hour")
    old = col("old_rain_next_hour")
    replaces = timestamp.eqNullSafe(lead(timestamp).over(in_day))
    winners = days.withColumns(
        {
            "_beaten": timestamp.eqNullSafe(lag(timestamp).over(in_day)),
            "_inserted": arrived & ~replaces,
            "old_rain_next_hour": when(~arrived, new).when(
                replaces, lead(new).over(in_day)
            ),
        }
    ).where(~col("_beaten"))

    affected = arrived | lead(arrived).over(in_day)
    next_rain = when(affected, lead("rain_1h").over(in_day)).otherwise(old)
    change = when(col("_inserted"), "inserted").when(~new.eqNullSafe(old), "relabelled")
    merged = with_rain_label(
        drop_lookahead_rows(winners.withColumn("rain_next_hour", next_rain))
    )
    return merged.withColumn("change", change).drop(
        "_arrived", "_beaten", "_inserted", BUCKET
    )


def label_at_horizon(
    readings: DataFrame, horizon: int = HOUR, tolerance: int = HORIZON_TOLERANCE_SECONDS
) -> DataFrame:
    """Label by the earliest reading ``horizon`` ± ``tolerance`` seconds later.

    Adds ``label_timestamp``, ``rain_next_hour`` and ``rain_label``, and drops the readings that
    have no such later reading.
    """
    if not 0 <= tolerance < horizon:
        raise ValueError("the tolerance must be at least 0 and less than the horizon")
    ahead = with_asof_reading(
        drop_nulls(readings, *READING_KEY),
        {"label_timestamp": "timestamp", "rain_next_hour": "rain_1h"},
        nearest=horizon - tolerance,
        farthest=horizon + tolerance,
    )
    return with_rain_label(drop_nulls(ahead, "label_timestamp"))

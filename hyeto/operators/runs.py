"""Find runs of consecutive readings with equal values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, struct, when

from hyeto.functions.clock import seconds_between, utc_date


def find_runs(
    readings: DataFrame,
    group_cols: Sequence[str],
    *,
    max_gap: int | None = None,
    peaks: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Split each place's time series into maximal runs with equal values in ``group_cols``.

    A gap of more than ``max_gap`` seconds also ends a run. For each run matching ``keep``, returns
    ``place_id``, ``group_cols``, ``started_at``, ``ended_at``, ``readings``, the maximum of each
    ``peaks`` column, and ``next_at``, the timestamp of the first reading after the run.

    Runs are first found within each day. Only a day's first and last run can cross midnight, so
    merging across days sends at most two rows per place and day to a single task.
    """
    keep = lit(True) if keep is None else keep

    def merge_segments(segments: DataFrame) -> DataFrame:
        window = Window.partitionBy("place_id", "_day").orderBy("started_at")
        values = struct(*group_cols)
        is_adjacent = lag("next_at").over(window).isNull()
        extends_run = is_adjacent & (lag(values).over(window) == values)
        if max_gap is not None:
            extends_run &= (
                seconds_between(lag("ended_at").over(window), "started_at") <= max_gap
            )
        flagged = segments.withColumn(
            "_starts", when(extends_run, 0).otherwise(1)
        ).withColumn("_next_at", coalesce("next_at", lead("started_at").over(window)))
        run_number = F.sum("_starts").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            flagged.withColumn("_run", run_number)
            .groupBy("place_id", "_day", "_run", *group_cols)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("readings").alias("readings"),
                *(F.max(name).alias(name) for name in peaks),
                max_by("_next_at", "started_at").alias("next_at"),
            )
        )

    initial_segments = readings.withColumns(
        {
            "_day": utc_date("timestamp"),
            "started_at": col("timestamp"),
            "ended_at": col("timestamp"),
            "readings": lit(1),
            "next_at": lit(None).cast("timestamp"),
        }
    )
    at_day_boundary = (col("_run") == 1) | col("next_at").isNull()
    # Set _day to null on boundary runs so that they share one window partition per place.
    daily_runs = (
        merge_segments(initial_segments)
        .where(at_day_boundary | keep)
        .withColumn("_day", when(~at_day_boundary, col("_day")))
    )
    return merge_segments(daily_runs).where(keep).drop("_day", "_run")

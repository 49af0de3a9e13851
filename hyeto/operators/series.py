"""Time series operations that never load a place's entire series into one task.

The data can be heavily skewed by place, so readings are never windowed by place alone.
Windows are partitioned by place and day, which is at most 86,400 readings, and the few values
needed from other days are added as temporary boundary rows that are dropped afterwards.

Every function expects one row per ``place_id`` and ``timestamp``, both non-null.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    floor,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from hyeto.functions.clock import DAY, HOUR, period_number, period_start, utc_date
from hyeto.operators.dedup import get_latest_values
from hyeto.operators.sizing import repartition_by_row_count, get_task_count

PLACE_DAY_KEY = ("date", "place_id")


def get_latest_hourly_readings(
    readings: DataFrame, columns: Sequence[str], *, in_series_order: bool = False
) -> DataFrame:
    """Return ``columns`` of the latest reading per place and ``clock_hour`` (hours since 1970).

    Rain amounts of closely spaced readings overlap, so rainfall totals must start from this result.
    With ``in_series_order``, the readings are counted to size the partitions, and the hourly rows
    of each place and day are sorted together so that they compress well in files and shuffles.
    """
    clock_hour = period_number("timestamp", HOUR).alias("clock_hour")
    if not in_series_order:
        return get_latest_values(
            readings, ["place_id", clock_hour], "timestamp", columns
        )
    partitioned = repartition_by_row_count(
        readings.withColumn("date", utc_date("timestamp")), *PLACE_DAY_KEY
    )
    hourly_readings = get_latest_values(
        partitioned, [*PLACE_DAY_KEY, clock_hour], "timestamp", columns
    )
    return hourly_readings.drop("date").sortWithinPartitions("place_id", "clock_hour")


def hour_start(clock_hour: str = "clock_hour") -> Column:
    return period_start(col(clock_hour), HOUR)


def with_hour_start(hours: DataFrame) -> DataFrame:
    """Replace ``clock_hour`` with the ``hour_start`` timestamp."""
    converted = hours.withColumn("clock_hour", hour_start())
    return converted.withColumnRenamed("clock_hour", "hour_start")


def with_next_reading(
    readings: DataFrame, columns: Mapping[str, str], *, in_date_order: bool = False
) -> DataFrame:
    """Add ``date`` and values from the place's next reading, regardless of the time gap.

    ``columns`` maps each output column to its source column. With ``in_date_order``, the single
    shuffle range-partitions by date and place, which leaves the rows ready to be written by date.
    """
    with_lookahead = add_lookahead_rows(
        readings, columns.values(), in_date_order=in_date_order
    )
    place_day_window = Window.partitionBy(*PLACE_DAY_KEY).orderBy("timestamp")
    lead_columns = {
        name: lead(source).over(place_day_window) for name, source in columns.items()
    }
    return drop_lookahead_rows(with_lookahead.withColumns(lead_columns))


def add_lookahead_rows(
    readings: DataFrame,
    columns: Iterable[str],
    *,
    per: Sequence[str] = (),
    in_date_order: bool = False,
    openers: DataFrame | None = None,
) -> DataFrame:
    """Add ``date``, and append the next available day's first reading to each place and day.

    Apart from their keys, lookahead rows carry only ``timestamp`` and ``columns``; remove them with
    ``drop_lookahead_rows``. If the ``per`` columns identify multiple series within a place, each
    series contributes its first reading. Finding these takes a pass over the readings unless they
    are supplied as ``openers``, in which case both DataFrames must already have ``date``.
    """
    lookahead_columns = dict.fromkeys(["timestamp", *columns])
    if openers is None:
        dated_readings = readings.withColumn("date", utc_date("timestamp"))
        openers = dated_readings.groupBy(*PLACE_DAY_KEY, *per).agg(
            *(min_by(name, "timestamp").alias(name) for name in lookahead_columns)
        )
    else:
        dated_readings = readings
        openers = openers.select(*PLACE_DAY_KEY, *per, *lookahead_columns)
    place_window = Window.partitionBy("place_id").orderBy(unix_date("date"))
    previous_date = F.max("date").over(
        place_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    lookahead_rows = openers.withColumn("date", previous_date).where(
        col("date").isNotNull()
    )
    with_lookahead = _union_boundary_rows(dated_readings, lookahead_rows)
    return (
        with_lookahead.repartitionByRange(*PLACE_DAY_KEY)
        if in_date_order
        else with_lookahead
    )


def drop_lookahead_rows(df: DataFrame) -> DataFrame:
    return df.where(~col("_borrowed")).drop("_borrowed")


def with_surrounding_events(
    readings: DataFrame, is_event: Column, columns: Sequence[str] = ()
) -> DataFrame:
    """Add the place's nearest strictly earlier and strictly later readings matching ``is_event``.

    ``previous_event`` and ``next_event`` are structs of ``timestamp`` and ``columns``, or null.
    """
    fields = ["timestamp", *columns]
    dated_readings = readings.withColumn("date", utc_date("timestamp"))
    event_time = when(is_event, col("timestamp"))
    has_event = count(event_time) > 0
    first_event = struct(*(min_by(name, event_time).alias(name) for name in fields))
    last_event = struct(*(max_by(name, event_time).alias(name) for name in fields))
    daily_events = dated_readings.groupBy(*PLACE_DAY_KEY).agg(
        when(has_event, first_event).alias("first"),
        when(has_event, last_event).alias("last"),
    )
    place_window = Window.partitionBy("place_id")
    boundary_events = array(
        _previous_non_null("last", place_window.orderBy("date")),
        _previous_non_null("first", place_window.orderBy(desc("date"))),
    )
    boundary_rows = (
        daily_events.withColumn("around", boundary_events)
        .select(*PLACE_DAY_KEY, explode(array_compact("around")).alias("_event"))
        .withColumn("timestamp", col("_event.timestamp"))
    )

    with_events = dated_readings.withColumn("_event", when(is_event, struct(*fields)))
    place_day_window = Window.partitionBy(*PLACE_DAY_KEY)
    event_columns = {
        "previous_event": _previous_non_null(
            "_event", place_day_window.orderBy("timestamp")
        ),
        "next_event": _previous_non_null(
            "_event", place_day_window.orderBy(desc("timestamp"))
        ),
    }
    num_partitions = get_task_count(readings.sparkSession, readings.count())
    partitioned = _union_boundary_rows(with_events, boundary_rows).repartition(
        num_partitions, *PLACE_DAY_KEY
    )
    return drop_lookahead_rows(partitioned.withColumns(event_columns)).drop("_event")


def with_asof_reading(
    readings: DataFrame, columns: Mapping[str, str], nearest: int, farthest: int
) -> DataFrame:
    """As-of join a series with itself, using a single sort regardless of reading density.

    Searches offsets from ``nearest`` to ``farthest`` seconds (inclusive, negative for the past)
    and adds values from the first match, or nulls. ``columns`` is as in ``with_next_reading``.
    """
    direction = 1 if farthest >= nearest else -1
    tolerance = abs(farthest - nearest)
    position = unix_seconds("timestamp") * direction

    probe_rows = readings.withColumn(
        "_position", position + nearest * direction
    ).withColumn("_block", floor(col("_position") / DAY))
    value_columns = (col(source).alias(name) for name, source in columns.items())
    overlapping_blocks = sequence(
        floor((position - tolerance) / DAY), floor(position / DAY)
    )
    candidates = readings.select(
        "place_id",
        position.alias("_position"),
        struct(position.alias("_position"), *value_columns).alias("_found"),
        explode(overlapping_blocks).alias("_block"),
    )
    block_window = Window.partitionBy("place_id", "_block")
    nearest_candidate = _previous_non_null(
        "_found", block_window.orderBy(desc("_position"), desc("_borrowed"))
    )
    matched = drop_lookahead_rows(
        _union_boundary_rows(probe_rows, candidates).withColumn(
            "_found", nearest_candidate
        )
    )
    within_tolerance = col("_found._position") - col("_position") <= tolerance
    matched_columns = (
        when(within_tolerance, col("_found")[name]).alias(name) for name in columns
    )
    return matched.select(*readings.columns, *matched_columns)


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _union_boundary_rows(df: DataFrame, boundary_rows: DataFrame) -> DataFrame:
    return df.withColumn("_borrowed", lit(False)).unionByName(
        boundary_rows.withColumn("_borrowed", lit(True)), allowMissingColumns=True
    )

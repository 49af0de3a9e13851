"""Per-place date coverage index, so that updates can find adjacent rows without a table scan."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    inline,
    lit,
    unix_date,
    zip_with,
)
from pyspark.sql.types import ArrayType

from hyeto import folders
from hyeto.functions.clock import DAY, period_start, utc_date
from hyeto.operators.spans import merge_spans
from hyeto.schemas import DATE, LONG, struct
from hyeto.session import create_local_dataframe
from hyeto.sources.stored_table import StoredTable, SinglePartitionTable

_SPAN_SCHEMA = struct(place_id=LONG, first_date=DATE, last_date=DATE)
_STATE_SCHEMA = struct(outdated=ArrayType(DATE))


class DateCoverageIndex:
    """Index of the contiguous date spans in a date-partitioned table, about one row per place.

    The index is stored in the table's folder, so a rebuild drops it and it is recomputed on first
    use. Dates are marked stale before being rewritten, so a crash cannot leave it inconsistent.
    """

    def __init__(self, table: StoredTable):
        self._table, self._spark = table, table.spark
        folder = f"{table.path}/_coverage"
        self._state = f"{folder}/state"
        self._spans = SinglePartitionTable(
            table.spark, f"{folder}/spans", _SPAN_SCHEMA, _SPAN_SCHEMA.names
        )

    def spans(self) -> DataFrame:
        """Return the ``first_date`` to ``last_date`` spans in which a place has rows every day."""
        self._bring_up_to_date(self._outdated())
        return self._spans.recovered().read()

    @contextmanager
    def rewriting(self, dates: Iterable[date]) -> Iterator[None]:
        """Wrap a rewrite of ``dates``: mark them stale on entry and refresh them on success."""
        stale_dates = self._outdated()
        if stale_dates is not None:
            stale_dates = sorted({*stale_dates, *dates})
            self._note(stale_dates)
        yield
        if stale_dates is not None:
            self._bring_up_to_date(stale_dates)

    def _outdated(self) -> list[date] | None:
        """Return the stale dates, or None if a full refresh is needed."""
        if not folders.exists(self._spark, self._state):
            return None
        state = self._spark.read.schema(_STATE_SCHEMA).parquet(self._state).first()
        return state and state.outdated

    def _note(self, stale_dates: list[date]) -> None:
        state_df = create_local_dataframe(
            self._spark, _STATE_SCHEMA, [{"outdated": stale_dates}]
        )
        state_df.write.parquet(self._state, mode="overwrite")

    def _bring_up_to_date(self, stale_dates: list[date] | None) -> None:
        if stale_dates == []:
            return
        df = self._table.read(stale_dates and [f"date={day}" for day in stale_dates])
        day = unix_date("date")
        spans_df = df.select(
            "place_id", day.alias("first"), day.alias("last")
        ).distinct()
        if stale_dates is None:
            self._spans.overwrite(_merge_date_spans(spans_df))
        else:
            unchanged_df = _subtract_dates(self._spans.recovered().read(), stale_dates)
            self._spans.replace(
                _merge_date_spans(spans_df.union(unchanged_df)),
                self._spans.partitions(),
            )
        self._note([])


def _subtract_dates(spans_df: DataFrame, dates: list[date]) -> DataFrame:
    """Remove ``dates`` (sorted ascending) from the spans and return the remainder as epoch days."""
    first = unix_date("first_date")
    last = unix_date("last_date")
    epoch_days = lit([(day - date(1970, 1, 1)).days for day in dates])
    split_points = F.filter(epoch_days, lambda day: day.between(first, last))
    subspans = zip_with(
        array_prepend(split_points, first - 1),
        array_append(split_points, last + 1),
        lambda lower, upper: F.struct(
            (lower + 1).alias("first"), (upper - 1).alias("last")
        ),
    )
    return spans_df.select("place_id", inline(subspans)).where(
        col("first") <= col("last")
    )


def _merge_date_spans(spans_df: DataFrame) -> DataFrame:
    bounds = (period_start(col(column).cast(LONG), DAY) for column in ("first", "last"))
    timestamps_df = spans_df.select("place_id", *bounds).toDF(
        "place_id", "started_at", "ended_at"
    )
    merged_df = merge_spans(timestamps_df, "place_id", DAY)
    return merged_df.select(
        "place_id", *map(utc_date, ("started_at", "ended_at"))
    ).toDF(*_SPAN_SCHEMA.names)

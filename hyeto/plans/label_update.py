"""Upsert and delete labelled readings, relabelling the reading that precedes each one."""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    date_from_unix_date,
    desc,
    explode,
    unix_date,
    when,
)

from hyeto.operators.labelling import summarise_place_days, merge_labelled
from hyeto.operators.series import with_next_reading
from hyeto.operators.sizing import BucketLayout
from hyeto.schemas import READING_KEY
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace


class LabelUpdate:
    """An incremental merge of incoming readings, unique by key, into a labelled table.

    ``spans`` holds contiguous date ranges, ``first_date`` to ``last_date``, in which a ``place_id``
    has stored rows on every date. They locate the readings adjacent to an incoming one across gaps
    of any length, so only those partitions are read. Readings in ``gone`` are deleted; their
    predecessors (see ``find_readings_before_deleted``) must be included in ``incoming``.

    Incoming and existing rows are aggregated once per place and day, and the summaries are
    materialised in ``workspace``. Only the merge rescans the rows. ``arrived_days`` holds the
    summaries of the incoming readings.
    """

    def __init__(
        self,
        table: StoredTable,
        incoming: DataFrame,
        spans: DataFrame,
        workspace: Workspace,
        precedence: Sequence[str] = (),
        gone: DataFrame | None = None,
    ):
        summary_dir = workspace.path(f"days-{uuid.uuid4().hex}")
        incoming_summaries = summarise_place_days(incoming, precedence, arrived=True)
        incoming_summaries.write.parquet(f"{summary_dir}/arrived")
        reader = incoming.sparkSession.read.schema(incoming_summaries.schema)
        self.arrived_days = reader.parquet(f"{summary_dir}/arrived")

        changed_days = self.arrived_days.select("place_id", "date")
        if gone is not None:
            changed_days = changed_days.union(gone.select("place_id", "date"))
        affected_dates = _get_affected_dates(changed_days, spans).collect()
        existing = table.read([f"date={day}" for day, _ in affected_dates])
        if gone is not None:
            existing = existing.join(gone, list(READING_KEY), "left_anti")
        summarise_place_days(existing, precedence, arrived=False).write.parquet(
            f"{summary_dir}/stored"
        )
        summaries = reader.parquet(summary_dir, recursiveFileLookup=True)

        bucket_layout = BucketLayout(summaries, ["date"], "place_id")
        # Merged rows are sorted by key, but Spark only tracks that up to place_id and would re-sort.
        self._table = replace(table, key=["place_id"])
        self._merged = merge_labelled(
            existing, incoming, precedence, summaries=summaries, lanes=bucket_layout
        )
        self.own_dates = [day for day, is_touched in affected_dates if is_touched]
        self._other_dates = [
            day for day, is_touched in affected_dates if not is_touched
        ]

    def changes(self) -> DataFrame:
        """Return the inserted and updated labels. Must be evaluated before the update is applied."""
        changed = self._merged.where(col("change").isNotNull())
        label_columns = ("old_rain_next_hour", "rain_next_hour", "rain_label")
        return changed.select(*READING_KEY, "change", *label_columns, "date")

    def apply(self, changes: DataFrame) -> None:
        """Overwrite only the date partitions with incoming rows, deleted rows or ``changes``."""
        dates = list(self.own_dates)
        if self._other_dates:
            adjacent_changes = changes.where(col("date").isin(self._other_dates))
            dates += [
                day for (day,) in adjacent_changes.select("date").distinct().collect()
            ]
        if dates:
            rows = self._merged.where(col("date").isin(dates))
            self._table.replace(rows, [f"date={day}" for day in dates], clustered=True)


def find_readings_before_deleted(
    gone: DataFrame, table: StoredTable, spans: DataFrame
) -> DataFrame:
    """Return the retained rows whose next reading is among the deleted readings in ``gone``."""
    existing = table.read(
        [f"date={day}" for day, _ in _get_affected_dates(gone, spans).collect()]
    )
    deleted_keys = gone.select("place_id", col("timestamp").alias("next_at"))
    return (
        with_next_reading(existing, {"next_at": "timestamp"})
        .join(deleted_keys, deleted_keys.columns, "left_semi")
        .join(gone, list(READING_KEY), "left_anti")
    )


def _get_affected_dates(changed_rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the changed dates plus each place's nearest stored date before and after them."""
    epoch_day = unix_date("date")
    changed_days = changed_rows.select(
        "place_id", "date", epoch_day.alias("first"), epoch_day.alias("last")
    ).distinct()
    stored_ranges = spans.select(
        "place_id",
        unix_date("first_date").alias("first"),
        unix_date("last_date").alias("last"),
    )
    preceding_window = Window.partitionBy("place_id").rangeBetween(
        Window.unboundedPreceding, -1
    )
    prev_range_end = F.max("last").over(preceding_window.orderBy("first"))
    next_range_start = F.min("first").over(preceding_window.orderBy(desc("last")))
    affected_days = array(
        when(prev_range_end >= epoch_day, epoch_day - 1).otherwise(prev_range_end),
        epoch_day,
        when(next_range_start <= epoch_day, epoch_day + 1).otherwise(next_range_start),
    )
    return (
        changed_days.unionByName(stored_ranges, allowMissingColumns=True)
        .withColumn("around", affected_days)
        .where(col("date").isNotNull())
        .select("first", explode(array_compact("around")).alias("day"))
        .groupBy(date_from_unix_date("day").alias("date"))
        .agg(bool_or(col("day") == col("first")).alias("is_touched"))
    )

"""Index of the event-time hours in each bronze partition, used to locate duplicate readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from hyeto.functions.clock import HOUR, period_number
from hyeto.operators.cleaning import flatten, parse_payloads
from hyeto.schemas import INGEST_HOUR_KEY, LONG, STRING, struct
from hyeto.sources.bronze import BronzeTable, explode_lines
from hyeto.sources.layers import LakePaths
from hyeto.sources.stored_table import SinglePartitionTable

_ENTRY_SCHEMA = struct(bronze_hour=STRING, clock_hour=LONG)


class HourIndex:
    """Lazily built index: each bronze partition is scanned once, on the first lookup that needs it.

    The index is stored in the gold folder, so rebuilding gold drops it.
    """

    def __init__(self, bronze: BronzeTable, lake: LakePaths):
        self._bronze = bronze
        self._table = SinglePartitionTable(
            bronze.spark, f"{lake.gold}/_runs/hours", _ENTRY_SCHEMA, _ENTRY_SCHEMA.names
        )

    def forget_from(self, first_hour: str) -> None:
        """Invalidate bronze partitions from ``first_hour`` onwards, as they may have changed."""
        if any(hour >= first_hour for hour in self._entered()):
            retained_df = self._table.read().where(col("bronze_hour") < first_hour)
            self._table.replace(retained_df, self._table.partitions())

    def hours_with(self, readings_df: DataFrame, before: str) -> list[str]:
        """Return bronze partitions prior to ``before`` that may hold duplicates of the readings."""
        clock_hour = period_number("timestamp", HOUR).alias("clock_hour")
        unindexed_hours = sorted(
            {h for h in self._bronze.partitions() if h < before} - self._entered()
        )
        if unindexed_hours:
            payloads_df = parse_payloads(
                explode_lines(self._bronze.read(unindexed_hours))
            )
            bronze_hour = format_string("date=%s/hour=%s", *INGEST_HOUR_KEY).alias(
                "bronze_hour"
            )
            entries_df = (
                flatten(payloads_df, INGEST_HOUR_KEY)
                .select(bronze_hour, clock_hour)
                .distinct()
            )
            self._table.replace(self._table.read().union(entries_df))
        lookup_hours_df = readings_df.select(clock_hour).distinct()
        return sorted(
            _collect_bronze_hours(
                self._table.read().join(lookup_hours_df, "clock_hour", "left_semi")
            )
        )

    def _entered(self) -> set[str]:
        return (
            set()
            if self._table.recovered().is_new()
            else _collect_bronze_hours(self._table.read())
        )


def _collect_bronze_hours(entries_df: DataFrame) -> set[str]:
    return {hour for (hour,) in entries_df.select("bronze_hour").distinct().collect()}

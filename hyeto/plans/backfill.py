"""Detect gold partitions that are out of sync with silver, and backfill a date range."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnull, lit, min_by, when, xxhash64

from hyeto.functions.clock import utc_midnight
from hyeto.operators.cleaning import with_calendar_columns
from hyeto.operators.labelling import label_readings
from hyeto.plans.incremental import silver_merge
from hyeto.schemas import GOLD_SCHEMA, READING_SCHEMA, READING_KEY
from hyeto.sources.coverage import DateCoverageIndex
from hyeto.sources.dataset import load
from hyeto.sources.layers import gold_table
from hyeto.workspace import Workspace

BACKFILL_FIRST_DATE = date(2025, 9, 22)
BACKFILL_LAST_DATE = date(2025, 9, 28)


def find_stale_dates(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the dates that need a backfill because ``gold`` differs from labelled ``silver``.

    ``fault`` is ``missing`` or ``surplus`` if only one side has the date, else ``different``. Each
    side is aggregated to a row count and checksum per date, which avoids a row-level join.
    """
    expected = _compute_checksums(label_readings(silver)).toDF(
        "date", "silver_rows", "expected"
    )
    actual = _compute_checksums(gold).toDF("date", "gold_rows", "stored")
    is_stale = (col("expected") != col("stored")) | (
        col("silver_rows") != col("gold_rows")
    )
    mismatch_type = (
        when(col("gold_rows") == 0, "missing")
        .when(col("silver_rows") == 0, "surplus")
        .otherwise("different")
    )
    comparison = expected.join(actual, "date", "full").fillna(0)
    return comparison.where(is_stale).select(
        "date", mismatch_type.alias("fault"), "silver_rows", "gold_rows"
    )


def _compute_checksums(gold: DataFrame) -> DataFrame:
    """Compute a row count and checksum per date.

    Labels are hashed separately with their key, so labelling need not shuffle the other columns.
    """
    label_columns = ("rain_next_hour", "rain_label")
    reading_columns = [name for name in GOLD_SCHEMA.names if name not in label_columns]
    reading_hashes = gold.select("date", lit(1).alias("rows"), _hash(*reading_columns))
    label_hashes = gold.select(
        "date", lit(0).alias("rows"), _hash(*READING_KEY, *label_columns)
    )
    return (
        reading_hashes.union(label_hashes)
        .groupBy("date")
        .agg(F.sum("rows"), bit_xor("hash"))
    )


def _hash(*columns: str) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns)).alias("hash")


def backfill_gold(
    silver: DataFrame, gold_dir: str, first_date: date, last_date: date
) -> None:
    """Rebuild gold from ``first_date`` to ``last_date`` inclusive, matching a full rebuild.

    Labels at the end of the range come from each place's first reading after it; no other rows
    from later dates are shuffled. Dates in the range that have no readings end up empty.
    """
    if last_date < first_date:
        raise ValueError(f"the range {first_date} to {last_date} is empty")
    end_exclusive = last_date + timedelta(days=1)
    in_range = silver.where(_on_or_after_date(first_date) & _before_date(end_exclusive))
    lookahead_rows = (
        silver.where(_on_or_after_date(end_exclusive))
        .groupBy("place_id")
        .agg(
            *(
                min_by(name, "timestamp").alias(name)
                for name in ("timestamp", "rain_1h")
            )
        )
    )
    readings = in_range.select(*READING_SCHEMA.names).unionByName(
        lookahead_rows, allowMissingColumns=True
    )
    labelled = label_readings(readings, in_date_order=True).where(
        col("date") <= last_date
    )

    gold = gold_table(silver.sparkSession, gold_dir).recovered()
    first_partition = f"date={first_date}"
    last_partition = f"date={last_date}"
    existing_partitions = [
        name for name in gold.partitions() if first_partition <= name <= last_partition
    ]
    dates = (
        first_date + timedelta(days=n) for n in range((end_exclusive - first_date).days)
    )
    with DateCoverageIndex(gold).rewriting(dates):
        gold.replace(labelled, existing_partitions, clustered=True)


def _on_or_after_date(day: date) -> Column:
    """Filter on both ``date`` (partition pruning) and ``timestamp`` (row group skipping)."""
    return (col("date") >= day) & (col("timestamp") >= utc_midnight(day))


def _before_date(day: date) -> Column:
    return (col("date") < day) & (col("timestamp") < utc_midnight(day))


def stale_gold_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold dates made stale by merging the dataset's bronze records into silver."""
    gold = label_readings(load(spark, data_dir, "silver_readings"))
    return find_stale_dates(silver_merge(spark, data_dir), gold)


def gold_backfill_dates(
    spark: SparkSession,
    data_dir: str,
    first_date: date = BACKFILL_FIRST_DATE,
    last_date: date = BACKFILL_LAST_DATE,
) -> DataFrame:
    """Backfill a date range from the dataset's silver table and return the gold rows."""
    gold_dir = Workspace(spark, "backfill").path("gold")
    silver = with_calendar_columns(load(spark, data_dir, "silver_readings"))
    backfill_gold(silver, gold_dir, first_date, last_date)
    return gold_table(spark, gold_dir).read()

"""Export every ingested payload, parsed once, to an append-only table of typed bronze records.

Bronze files are overwritten in place and keep one response per slot. Records are immutable and keep
every response, as required by the merges, the streams and the late-data and duplicate checks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_date, unix_seconds

from hyeto.operators.cleaning import flatten, parse_payloads
from hyeto.operators.running import with_running_total
from hyeto.plans.ingest import (
    PAYLOADS,
    fetch_missing,
    journal_table,
    load_recorded_ingest,
)
from hyeto.schemas import REQUEST_KEY
from hyeto.sources.layers import LakePaths, records_table
from hyeto.workspace import Workspace

# Each date has its own range of record ids. Ids for all dates up to the year 9999 fit in 63 bits.
_IDS_PER_DATE = 2**41
_BLOCKS_PER_SECOND = 64


def export_records(
    spark: SparkSession, bronze_dir: str, records_dir: str, since: date | None = None
) -> None:
    """Append the payloads from the ingest journal that have not been exported yet.

    If ``since`` is given, runs from earlier dates are not read.
    """
    fetches = journal_table(spark, bronze_dir).read().where(col("result") == PAYLOADS)
    if since:
        fetches = fetches.where(col("date") >= since)
    records = records_table(spark, records_dir)
    existing = records.read_beside(fetches)
    new_fetches = fetches.join(existing, list(REQUEST_KEY), "left_anti")
    with_ids = _with_record_id(
        new_fetches.withColumnRenamed("responded_at", "fetched_at"), existing
    )
    records.append(parse_payloads(with_ids))


def _with_record_id(new_fetches: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign sequential ids by fetch second, continuing from each date's highest ``record_id``."""
    block = struct(
        unix_seconds("fetched_at"), F.hash(*REQUEST_KEY) % _BLOCKS_PER_SECOND
    )
    requests = new_fetches.withColumn("request", struct(*REQUEST_KEY))
    last_ids = existing.groupBy("date").agg(F.max("record_id").alias("last_id"))
    last_id = coalesce("last_id", unix_date("date").cast("long") * _IDS_PER_DATE)
    return (
        with_running_total(requests, "date", "request", block, lit(1))
        .join(last_ids, "date", "left")
        .select(*new_fetches.columns, (last_id + col("running")).alias("record_id"))
    )


def export_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all recorded runs and return their typed records, flattened."""
    lake = LakePaths(Workspace(spark, "records").root)
    fetch_missing(*load_recorded_ingest(spark, data_dir), lake.bronze)
    export_records(spark, lake.bronze, lake.records)
    records = records_table(spark, lake.records).read()
    return flatten(records, ["record_id", "catalog_id", "fetched_at"])

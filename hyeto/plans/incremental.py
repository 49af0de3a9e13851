"""Incremental updates of silver and gold that rewrite only the affected date partitions.

All updates are idempotent and safe to rerun, even after an interruption.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from hyeto import folders
from hyeto.operators.cleaning import (
    clean_payloads,
    conform_readings,
    parse_payloads,
    extract_readings,
    with_calendar_columns,
)
from hyeto.operators.fetches import get_successful_fetches
from hyeto.operators.sizing import FILE_BYTES_PER_BUCKET, bounded_scans
from hyeto.plans.ingest import ingest, load_recorded_ingest, overwritten_payloads_table
from hyeto.plans.label_update import LabelUpdate, find_readings_before_deleted
from hyeto.plans.rebuild import rebuild_gold, run_all
from hyeto.schemas import BRONZE_SLOT_KEY, READING_KEY, SILVER_SCHEMA
from hyeto.sources.bronze import (
    bronze_table,
    explode_lines,
    restore_bronze,
    with_partition_columns,
)
from hyeto.sources.coverage import DateCoverageIndex
from hyeto.sources.dataset import load, table_path
from hyeto.sources.hour_index import HourIndex
from hyeto.sources.layers import (
    LakePaths,
    gold_table,
    read_progress,
    read_records,
    silver_table,
    write_progress,
)
from hyeto.sources.service import Service
from hyeto.streaming.runner import run_foreach_batch, read_table_stream
from hyeto.workspace import Workspace

_KEY = list(READING_KEY)


def run_incrementally(
    places: DataFrame,
    runs: DataFrame,
    service: Service,
    lake_dir: str,
    *,
    min_success_ratio: float = 0.0,
) -> None:
    """Ingest ``runs`` and incrementally update silver and gold to match a full rebuild.

    Bronze is processed from the first hour the runs write to, or from where the last complete run
    left off if that is earlier. A reading whose file was overwritten falls back to its duplicate
    in an earlier hour, and is deleted if there is none.
    """
    spark = runs.sparkSession
    lake = LakePaths(lake_dir)
    fetches = ingest(places, runs, service, lake.bronze, min_success_ratio)
    bronze = bronze_table(spark, lake.bronze)
    ingested_hours = bronze.partitions_of(
        with_partition_columns(get_successful_fetches(fetches))
    )
    first_hour = min([read_progress(spark, lake) or "", *ingested_hours])
    # Duplicates in later hours take precedence over new rows, which matters when resuming old runs.
    hours = [hour for hour in bronze.partitions() if hour >= first_hour]
    if not hours:
        return
    index = HourIndex(bronze, lake)
    index.forget_from(first_hour)
    with Workspace(spark, "arrivals") as workspace:
        upserts, deletes = workspace.keep(_parse_and_clean(bronze.read(hours))), None
        overwritten = _parse_and_clean(
            overwritten_payloads_table(spark, lake.bronze).read(hours)
        )
        orphaned_keys = workspace.keep(
            overwritten.join(upserts, _KEY, "left_anti").select(*_KEY, "date")
        )
        if not orphaned_keys.isEmpty():
            earlier_readings = _parse_and_clean(
                bronze.read(index.hours_with(orphaned_keys, before=first_hour))
            )
            fallbacks = workspace.keep(
                earlier_readings.join(orphaned_keys, _KEY, "left_semi")
            )
            upserts = upserts.unionByName(fallbacks)
            deletes = workspace.keep(orphaned_keys.join(fallbacks, _KEY, "left_anti"))
        silver_table(spark, lake.silver).upsert(
            upserts, deleting=deletes, from_files=True
        )
        refresh_gold(upserts, lake.gold, workspace, deletes)
    write_progress(spark, lake, hours[-1])


def _parse_and_clean(files: DataFrame) -> DataFrame:
    return clean_payloads(
        parse_payloads(explode_lines(files)), precedence=BRONZE_SLOT_KEY
    )


def merge_silver(records: DataFrame, silver_dir: str) -> None:
    """Upsert typed bronze records into silver, keeping the highest ``record_id`` per reading."""
    upserts = conform_readings(extract_readings(records, ["record_id"]))
    silver_table(records.sparkSession, silver_dir).upsert(
        upserts, ["record_id"], from_files=True
    )


def refresh_gold(
    upserts: DataFrame,
    gold_dir: str,
    workspace: Workspace,
    deletes: DataFrame | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Upsert silver rows (one per key) into gold and return the label change log.

    Readings whose key and date are in ``deletes`` are removed. The log lists the ``inserted`` and
    ``relabelled`` readings and is materialized in ``workspace``. It is written to ``log_dir``
    before gold is modified, unless a previous attempt at this update already wrote it.
    """
    spark = upserts.sparkSession
    gold = gold_table(spark, gold_dir).recovered()
    coverage = DateCoverageIndex(gold)
    spans = coverage.spans()
    if deletes is not None:
        predecessors = find_readings_before_deleted(deletes, gold, spans).select(
            *SILVER_SCHEMA.names
        )
        upserts = upserts.unionByName(predecessors.join(upserts, _KEY, "left_anti"))
    # Cap the split size: cleaning the upserts and publishing gold both sort a task's whole input.
    with bounded_scans(spark, FILE_BYTES_PER_BUCKET):
        upserts = workspace.keep(upserts)
    update = LabelUpdate(gold, upserts, spans, workspace, gone=deletes)
    changes = workspace.keep(update.changes())
    if log_dir and not folders.exists(spark, log_dir):
        staging_dir = f"{log_dir.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        changes.drop("date").write.parquet(staging_dir)
        folders.move(spark, staging_dir, log_dir)
    with coverage.rewriting(update.own_dates), bounded_scans(
        spark, FILE_BYTES_PER_BUCKET
    ):
        update.apply(changes)
    return changes.drop("date")


def merge_new_records(spark: SparkSession, records_dir: str, silver_dir: str) -> None:
    """Run ``merge_silver`` on the files in ``records_dir`` not yet processed for this table."""
    _process_new_records(
        spark, records_dir, silver_dir, lambda batch: merge_silver(batch, silver_dir)
    )


def refresh_from_new_records(
    spark: SparkSession, records_dir: str, gold_dir: str, changes_dir: str
) -> None:
    """Run ``refresh_gold`` on files not yet processed for this table, logging changes per batch."""

    def refresh_batch(records: DataFrame) -> None:
        record_ids = records.select("record_id").distinct()
        max_id, checksum = record_ids.agg(
            F.max("record_id"), bit_xor(xxhash64("record_id"))
        ).first()
        with Workspace(spark, "refresh") as workspace:
            log_dir = f"{changes_dir}/batch={max_id}_{checksum}"
            upserts = clean_payloads(records, ["record_id"], in_date_order=True)
            refresh_gold(upserts, gold_dir, workspace, log_dir=log_dir)

    _process_new_records(spark, records_dir, gold_dir, refresh_batch)


def _process_new_records(
    spark: SparkSession,
    records_dir: str,
    table_dir: str,
    update_fn: Callable[[DataFrame], None],
) -> None:
    """Call ``update_fn`` for each micro-batch of unprocessed records.

    The checkpoint is stored inside the table, so a rebuilt table restarts from the first file.
    """

    def process_batch(batch: DataFrame) -> None:
        # Include newer duplicates so a late record cannot overwrite one with a higher id.
        # File statistics let the scan skip older files.
        min_id = batch.agg(F.min("record_id")).first()[0]
        if min_id is not None:
            records = read_records(batch.sparkSession, records_dir)
            update_fn(
                records.where(col("record_id") >= min_id).join(
                    batch, ["id", "dt"], "left_semi"
                )
            )

    stream = read_table_stream(spark, records_dir, "bronze_readings")
    run_foreach_batch(stream, process_batch, f"{table_dir}/_records/checkpoint")


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dataset's bronze records into a copy of its silver table and return the result."""
    silver = silver_table(spark, Workspace(spark, "merge").path("silver"))
    silver.copy_from(with_calendar_columns(load(spark, data_dir, "silver_readings")))
    merge_silver(load(spark, data_dir, "bronze_readings"), silver.path)
    return silver.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the dataset's silver, apply its bronze records and return the change log."""
    workspace = Workspace(spark, "refresh")
    rebuild_gold(spark, table_path(data_dir, "silver_readings"), workspace.path("gold"))
    upserts = clean_payloads(
        load(spark, data_dir, "bronze_readings"), ["record_id"], in_date_order=True
    )
    return refresh_gold(upserts, workspace.path("gold"), workspace)


def ingest_without_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold built from the dataset's raw files, with recorded runs applied incrementally."""
    lake = LakePaths(Workspace(spark, "incremental").root)
    ingest_args = load_recorded_ingest(spark, data_dir)
    restore_bronze(load(spark, data_dir, "bronze_files"), lake.bronze)
    run_all(*ingest_args, lake.root, start_at="silver")
    run_incrementally(*ingest_args, lake.root)
    return gold_table(spark, lake.gold).read()

"""Ingest job: query the service for every place in every run and land the responses in bronze.

Fetching is a side effect, so its results are persisted to a journal before any downstream use.
Requests already in the journal are never repeated, which makes the job safe to restart.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    first,
    lit,
    row_number,
    unix_seconds,
    when,
)

from hyeto.functions.clock import utc_date
from hyeto.operators.cleaning import parse_payloads
from hyeto.operators.dedup import deduplicate
from hyeto.operators.fetches import (
    get_successful_fetches,
    get_failed_fetches,
    fetch_payloads,
    get_recorded_fetches,
    build_requests,
    summarise_runs,
)
from hyeto.schemas import (
    BRONZE_FILE_SCHEMA,
    BRONZE_SLOT_KEY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    LINEAGE_COLUMNS,
    REQUEST_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from hyeto.session import run_concurrently
from hyeto.sources.bronze import bronze_table, restore_bronze, with_partition_columns
from hyeto.sources.dataset import load, load_for_parsing
from hyeto.sources.service import RESPONSE_SCHEMA, RecordedService, Service
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace

log = logging.getLogger(__name__)

# Bronze subdirectory for the journal and run reports. Payload readers ignore it.
LOG_FOLDER = "_ingest"
PAYLOADS = "payloads"
FAILURES = "failures"

_REQUEST_SCHEMA = struct(run_id=LONG, catalog_id=LONG, slug=STRING)
_FETCH_SCHEMA = struct(
    _REQUEST_SCHEMA, RESPONSE_SCHEMA, outcome=STRING, result=STRING, date=DATE
)
_FAILED_PLACE_SCHEMA = struct(
    _REQUEST_SCHEMA, attempts=INT, http_status=INT, reason=STRING, date=DATE
)
_RUN_SUMMARY_SCHEMA = struct(
    run_id=LONG,
    started_at=TIMESTAMP,
    successful=LONG,
    total=LONG,
    attempts=LONG,
    recovered=LONG,
    success_ratio=DOUBLE,
    date=DATE,
)


def create_run(spark: SparkSession, started_at: datetime) -> DataFrame:
    """Create a single run row whose ``run_id`` is its start time in epoch seconds."""
    start_time = lit(started_at)
    return spark.range(1).select(
        unix_seconds(start_time).alias("run_id"), start_time.alias("started_at")
    )


def journal_table(spark: SparkSession, bronze_dir: str) -> StoredTable:
    """Return the fetch journal of a bronze directory, partitioned by ``result`` and run date.

    Valid payloads are stored under ``result=payloads`` and failures under ``result=failures``.
    """
    path = f"{bronze_dir}/{LOG_FOLDER}/fetches"
    return StoredTable(spark, path, _FETCH_SCHEMA, REQUEST_KEY, ("result", "date"))


def overwritten_payloads_table(spark: SparkSession, bronze_dir: str) -> StoredTable:
    """Return the archive of payloads overwritten by later responses, partitioned like bronze."""
    schema = struct(BRONZE_FILE_SCHEMA, date=STRING, hour=STRING)
    path = f"{bronze_dir}/{LOG_FOLDER}/replaced"
    return StoredTable(spark, path, schema, BRONZE_SLOT_KEY, ("date", "hour"))


def land_payloads(payloads: DataFrame, bronze_dir: str) -> None:
    """Upsert payloads into bronze by slot key, first archiving the bodies they overwrite."""
    spark = payloads.sparkSession
    slot_key = list(BRONZE_SLOT_KEY)
    bronze = bronze_table(spark, bronze_dir)
    incoming = with_partition_columns(payloads)
    existing = bronze.read_beside(incoming)
    combined = incoming.withColumn("new", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    if bronze.is_new():
        bronze.replace(deduplicate(combined, slot_key, LINEAGE_COLUMNS))
        return
    latest_first = Window.partitionBy(*slot_key[::-1]).orderBy(
        *map(desc, [*LINEAGE_COLUMNS, "new"])
    )
    ranked = combined.withColumns(
        {
            "place": row_number().over(latest_first),
            "kept": first("body").over(latest_first),
        }
    )
    is_overwritten = col("new").isNull() & (col("body") != col("kept"))
    with Workspace(spark, "landing") as workspace:
        ranked = workspace.keep(
            ranked.where((col("place") == 1) | is_overwritten).drop("kept")
        )
        overwritten_payloads_table(spark, bronze_dir).append(
            ranked.where(col("place") > 1)
        )
        bronze.replace(ranked.where(col("place") == 1))


def fetch_missing(
    places: DataFrame, runs: DataFrame, service: Service, bronze_dir: str
) -> DataFrame:
    """Send the requests that are not yet in the journal and return all fetches for ``runs``."""
    journal = journal_table(runs.sparkSession, bronze_dir)
    run_date = utc_date("started_at")
    result_values = explode(lit([PAYLOADS, FAILURES]))
    partitions = journal.partitions_of(
        runs.select(result_values.alias("result"), run_date.alias("date"))
    )

    completed = journal.read(partitions)
    pending = build_requests(places, runs).join(
        completed, list(REQUEST_KEY), "left_anti"
    )
    result = when(col("outcome") == "ok", PAYLOADS).otherwise(FAILURES)
    # Avoid a shuffle after the non-deterministic fetch: a retried task gets different responses
    # and must overwrite its own output instead of feeding tasks that have already finished.
    journal.append(
        fetch_payloads(pending, service).withColumns(
            {"result": result, "date": run_date}
        ),
        clustered=True,
    )
    return journal.read(partitions).join(runs, "run_id", "left_semi")


def ingest(
    places: DataFrame,
    runs: DataFrame,
    service: Service,
    bronze_dir: str,
    min_success_ratio: float = 0.0,
) -> DataFrame:
    """Fetch and land the payloads for ``runs``, write the run reports and return the fetches.

    A response overwrites only its own slot, so a failed place keeps its existing file and hour
    partitions with no successful fetch are not rewritten. Failed places only fail the job if a run
    falls below ``min_success_ratio``; the error is raised after all payloads have landed.
    """
    if places.isEmpty():
        raise ValueError("the catalogue holds no places")
    spark = runs.sparkSession
    log_dir = f"{bronze_dir}/{LOG_FOLDER}"
    fetches = fetch_missing(places, runs, service, bronze_dir)
    land_payloads(get_successful_fetches(fetches), bronze_dir)

    failures_table = StoredTable(
        spark, f"{log_dir}/failed_places", _FAILED_PLACE_SCHEMA, REQUEST_KEY
    )
    summary_table = StoredTable(
        spark, f"{log_dir}/runs", _RUN_SUMMARY_SCHEMA, ("run_id",)
    )
    summary = summarise_runs(fetches, runs, places).withColumn(
        "date", utc_date("started_at")
    )
    run_concurrently(
        spark,
        StoredTable.upsert,
        [(failures_table, get_failed_fetches(fetches)), (summary_table, summary)],
    )

    failed_run_ids = []
    for run in sorted(summary_table.read().join(runs, "run_id", "left_semi").collect()):
        log.info(
            "run %d: %d of %d places landed", run.run_id, run.successful, run.total
        )
        if run.success_ratio < min_success_ratio:
            failed_run_ids.append(run.run_id)
    if failed_run_ids:
        raise RuntimeError(
            f"too few places landed in runs {failed_run_ids}; see {failures_table.path}"
        )
    return fetches


def load_recorded_ingest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, RecordedService]:
    """Load a dataset's place catalogue, ingest runs and recorded service."""
    service = RecordedService(load_for_parsing(spark, data_dir, "api_responses"))
    return (
        load(spark, data_dir, "places"),
        load(spark, data_dir, "ingest_runs"),
        service,
    )


def ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded runs into a new bronze directory and return its contents."""
    bronze_dir = Workspace(spark, "ingest").path("bronze")
    ingest(*load_recorded_ingest(spark, data_dir), bronze_dir)
    return (
        bronze_table(spark, bronze_dir)
        .read()
        .select(*BRONZE_SLOT_KEY, *REQUEST_KEY, "body")
    )


def bronze_rerun_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all recorded runs into existing bronze and return the action taken for each slot."""
    bronze_dir = Workspace(spark, "rerun").path("bronze")
    existing = load(spark, data_dir, "bronze_files")
    restore_bronze(existing, bronze_dir)
    fetches = ingest(*load_recorded_ingest(spark, data_dir), bronze_dir)

    slot_key = list(BRONZE_SLOT_KEY)
    upserted = parse_payloads(bronze_table(spark, bronze_dir).read())
    write_counts = (
        get_successful_fetches(fetches)
        .groupBy(slot_key)
        .agg(count("*").alias("writes"))
    )
    action = (
        when(col("writes") == 0, "kept")
        .when(col("existed"), "replaced")
        .otherwise("added")
    )
    return (
        upserted.join(write_counts, slot_key, "left")
        .join(existing.select(*slot_key, lit(True).alias("existed")), slot_key, "left")
        .fillna({"writes": 0})
        .select(*slot_key, action.alias("action"), "writes", "run_id", "dt")
    )


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all requests, store payloads and failures separately, and return each outcome."""
    bronze_dir = Workspace(spark, "fetch").path("bronze")
    fetches = fetch_missing(*load_recorded_ingest(spark, data_dir), bronze_dir)
    return fetches.select(*REQUEST_KEY, "attempts", "http_status", "outcome")


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful and total place counts for each recorded run."""
    places, runs, service = load_recorded_ingest(spark, data_dir)
    return summarise_runs(get_recorded_fetches(places, runs, service), runs, places)

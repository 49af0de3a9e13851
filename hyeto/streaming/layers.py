"""Streaming updates to the silver, rain label and rain score tables."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from hyeto.functions.clock import DAY, utc_date
from hyeto.models.examples import examples_of
from hyeto.models.training import (
    fit_classifier,
    save,
    training_set,
    with_rain_probability,
)
from hyeto.operators.cleaning import (
    clean_payloads,
    get_source_fields,
    parse_payloads,
    extract_readings,
)
from hyeto.operators.dedup import get_latest_values
from hyeto.operators.spans import merge_spans, build_spans
from hyeto.plans.label_update import LabelUpdate
from hyeto.schemas import (
    BRONZE_SLOT_KEY,
    DATE,
    DOUBLE,
    LONG,
    MEASURES,
    READING_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from hyeto.sources.bronze import restore_bronze, read_bronze_stream
from hyeto.sources.dataset import load
from hyeto.sources.layers import silver_table
from hyeto.sources.stored_table import StoredTable, SinglePartitionTable
from hyeto.streaming.runner import (
    run_foreach_batch,
    replay_as_stream,
    replay_batch_bytes,
)
from hyeto.workspace import Workspace

_RECORD_SCHEMA = struct(record_id=LONG, place_id=LONG, timestamp=TIMESTAMP)
_LABEL_SCHEMA = struct(
    _RECORD_SCHEMA, rain_1h=DOUBLE, rain_next_hour=DOUBLE, rain_label=STRING, date=DATE
)
_COVERAGE_SCHEMA = struct(place_id=LONG, started_at=TIMESTAMP, ended_at=TIMESTAMP)
_SCORE_SCHEMA = struct(_RECORD_SCHEMA, rain_probability=DOUBLE, date=DATE)


def add_to_silver(files: DataFrame, silver_dir: str) -> None:
    """Clean raw files and append the readings that are not already in the silver table."""
    with Workspace(files.sparkSession, "batch") as workspace:
        readings = workspace.keep(
            clean_payloads(parse_payloads(files), precedence=BRONZE_SLOT_KEY)
        )
        silver = silver_table(files.sparkSession, silver_dir)
        silver.append(silver.unseen(readings))


def labels_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/labels", _LABEL_SCHEMA, READING_KEY)


def update_labels(records: DataFrame, folder: str) -> None:
    """Upsert each reading's label and update the preceding reading's label, regardless of age.

    A separate coverage table tracks the spans in which each place has a reading every day. It has
    about one row per place and identifies the date partitions to read without scanning history.
    """
    spark = records.sparkSession
    coverage_table = SinglePartitionTable(
        spark, f"{folder}/coverage", _COVERAGE_SCHEMA, ("place_id", "started_at")
    )
    existing_spans = coverage_table.recovered().read()
    date_bounds = {
        "first_date": utc_date("started_at"),
        "last_date": utc_date("ended_at"),
    }
    readings = extract_readings(records, ["record_id"])
    latest_readings = get_latest_values(
        readings, READING_KEY, "record_id", ["record_id", "rain_1h"]
    )

    with Workspace(spark, "batch") as workspace:
        incoming_readings = workspace.keep(
            latest_readings.withColumn("date", utc_date("timestamp"))
        )
        labels = labels_table(spark, folder).recovered()
        update = LabelUpdate(
            labels,
            incoming_readings,
            existing_spans.withColumns(date_bounds),
            workspace,
            ["record_id"],
        )
        update.apply(update.changes())
        boundary_timestamps = explode(array("timestamp", "last_at")).alias("timestamp")
        daily_bounds = update.arrived_days.select("place_id", boundary_timestamps)
        combined_spans = existing_spans.union(
            build_spans(daily_bounds, "place_id", "timestamp", DAY)
        )
        coverage_table.replace(merge_spans(combined_spans, "place_id", DAY))


def scores_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/scores", _SCORE_SCHEMA, ("record_id",))


def add_scores(records: DataFrame, folder: str, model: PipelineModel) -> None:
    """Append the predicted rain probability for each record that has not been scored yet."""
    scores = scores_table(records.sparkSession, folder)
    readings = extract_readings(records, ["record_id"]).withColumn(
        "date", utc_date("timestamp")
    )
    # Score before deduplicating to shuffle one probability per record instead of all its measures.
    scored = with_rain_probability(readings, model).select(*_SCORE_SCHEMA.names)
    deduplicated = scored.dropDuplicates(["record_id"])
    scores.append(
        deduplicated.join(scores.read_beside(readings), "record_id", "left_anti")
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw bronze files as a stream, clean them and return the silver table."""
    workspace = Workspace(spark, "stream-silver")
    bronze_dir = workspace.path("bronze")
    silver_dir = workspace.path("silver")
    restore_bronze(load(spark, data_dir, "bronze_files"), bronze_dir)
    files = read_bronze_stream(spark, bronze_dir, replay_batch_bytes(spark, bronze_dir))
    run_foreach_batch(
        files,
        partial(add_to_silver, silver_dir=silver_dir),
        workspace.path("checkpoint"),
    )
    return silver_table(spark, silver_dir).read()


def stream_gold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze records as a stream and return the rain labels."""
    workspace = Workspace(spark, "stream-labels")
    columns = ["record_id", *get_source_fields(*READING_KEY, "rain_1h")]
    records = replay_as_stream(spark, data_dir, "bronze_readings", workspace, columns)
    run_foreach_batch(
        records,
        partial(update_labels, folder=workspace.root),
        workspace.path("checkpoint"),
    )
    return labels_table(spark, workspace.root).read().drop("record_id", "date")


def stream_rain_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on silver readings, then score bronze records replayed as a stream."""
    workspace = Workspace(spark, "stream-scores")
    examples = training_set(
        examples_of(load(spark, data_dir, "silver_readings")), workspace
    )
    save(fit_classifier(examples, workspace), workspace.path("model"))

    columns = ["record_id", *get_source_fields(*READING_KEY, *MEASURES)]
    records = replay_as_stream(spark, data_dir, "bronze_readings", workspace, columns)
    score_batch = partial(
        add_scores,
        folder=workspace.root,
        model=PipelineModel.load(workspace.path("model")),
    )
    run_foreach_batch(records, score_batch, workspace.path("checkpoint"))
    return scores_table(spark, workspace.root).read().drop("date")

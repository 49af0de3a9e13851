"""Full rebuilds of silver and gold, and the end-to-end pipeline.

A rebuild overwrites the whole table, so date partitions no longer in its input are dropped.
"""

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from hyeto.operators.cleaning import clean_payloads, conform_readings, parse_payloads
from hyeto.operators.labelling import label_readings, label_at_horizon
from hyeto.plans.ingest import ingest, load_recorded_ingest
from hyeto.schemas import BRONZE_SLOT_KEY, READING_KEY
from hyeto.sources.bronze import bronze_table, read_bronze, restore_bronze
from hyeto.sources.dataset import load, table_path
from hyeto.sources.layers import (
    LakePaths,
    gold_table,
    read_readings,
    silver_table,
    write_progress,
)
from hyeto.sources.service import Service
from hyeto.workspace import Workspace

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


def rebuild_silver(spark: SparkSession, bronze_dir: str, silver_dir: str) -> None:
    """Rebuild silver from all JSON under ``bronze_dir``, keeping the duplicate in the last slot."""
    payloads = parse_payloads(read_bronze(spark, bronze_dir))
    silver_table(spark, silver_dir).overwrite(
        clean_payloads(payloads, precedence=BRONZE_SLOT_KEY)
    )


def rebuild_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    *,
    drop_unlabelled: bool = False,
) -> None:
    """Label all readings under ``silver_dir``. Labelling and writing share a single shuffle."""
    readings = read_readings(spark, silver_dir)
    gold = label_readings(readings, drop_unlabelled=drop_unlabelled, in_date_order=True)
    gold_table(spark, gold_dir).overwrite(gold, clustered=True)


def rebuild_gold_by_horizon(
    spark: SparkSession, silver_dir: str, gold_dir: str, horizon: int, tolerance: int
) -> None:
    """Rebuild gold, labelling ``horizon`` +/- ``tolerance`` seconds ahead instead of one reading.

    Readings with no match in that window are dropped. Incremental jobs do not support this table.
    """
    labelled = label_at_horizon(read_readings(spark, silver_dir), horizon, tolerance)
    gold_table(spark, gold_dir).overwrite(conform_readings(labelled))


def rebuild_from_records(records: DataFrame, silver_dir: str, gold_dir: str) -> None:
    """Rebuild silver and gold from typed bronze records, deduplicating by highest ``record_id``."""
    spark = records.sparkSession
    silver_table(spark, silver_dir).overwrite(
        clean_payloads(records, precedence=["record_id"])
    )
    rebuild_gold(spark, silver_dir, gold_dir)


def run_all(
    places: DataFrame,
    runs: DataFrame,
    service: Service,
    lake_dir: str,
    *,
    start_at: str = "bronze",
    min_success_ratio: float = 0.0,
) -> None:
    """Ingest, clean and label into ``bronze``, ``silver`` and ``gold`` under ``lake_dir``.

    Each stage reads the previous stage's output, and a failure stops the downstream stages.
    Rerunning with the same runs repeats no fetches; use ``start_at`` to skip completed stages.
    """
    spark = runs.sparkSession
    lake = LakePaths(lake_dir)
    stages = {
        "bronze": lambda: ingest(places, runs, service, lake.bronze, min_success_ratio),
        "silver": lambda: rebuild_silver(spark, lake.bronze, lake.silver),
        "gold": lambda: rebuild_gold(spark, lake.silver, lake.gold),
    }
    for layer in LAYERS[LAYERS.index(start_at) :]:
        start_time = time.monotonic()
        stages[layer]()
        log.info("%s is up to date after %.1f s", layer, time.monotonic() - start_time)
    if start_at != "gold":
        hour_partitions = bronze_table(spark, lake.bronze).partitions()
        write_progress(spark, lake, max(hour_partitions, default=None))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from the dataset's raw files and return it."""
    lake = LakePaths(Workspace(spark, "silver").root)
    restore_bronze(load(spark, data_dir, "bronze_files"), lake.bronze)
    rebuild_silver(spark, lake.bronze, lake.silver)
    return silver_table(spark, lake.silver).read()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from the dataset's silver readings and return it."""
    gold_dir = Workspace(spark, "gold").path("gold")
    rebuild_gold(spark, table_path(data_dir, "silver_readings"), gold_dir)
    return gold_table(spark, gold_dir).read()


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the dataset's typed bronze records and return gold."""
    lake = LakePaths(Workspace(spark, "history").root)
    records = load(spark, data_dir, "bronze_readings")
    rebuild_from_records(records, lake.silver, lake.gold)
    return gold_table(spark, lake.gold).read()


def ingest_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed bronze with the dataset's raw files, run all three stages and return gold."""
    lake = LakePaths(Workspace(spark, "lake").root)
    restore_bronze(load(spark, data_dir, "bronze_files"), lake.bronze)
    run_all(*load_recorded_ingest(spark, data_dir), lake.root)
    return gold_table(spark, lake.gold).read()


def gold_true_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label readings using the rainfall about one hour later instead of the next row's."""
    readings = load(spark, data_dir, "silver_readings")
    return label_at_horizon(readings.select(*READING_KEY, "rain_1h"))

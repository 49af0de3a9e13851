"""Publish bronze as plain JSON Lines for consumers that only know the payload schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hyeto import folders
from hyeto.functions.json_text import is_json
from hyeto.operators.cleaning import parse_payloads
from hyeto.schemas import (
    BRONZE_FILE_SCHEMA,
    BRONZE_SLOT_KEY,
    INGEST_HOUR_KEY,
    STRING,
    struct,
)
from hyeto.session import run_concurrently
from hyeto.sources.bronze import bronze_table, explode_lines, restore_bronze
from hyeto.sources.dataset import load
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace

_PARTITION_SCHEMA = struct(date=STRING, hour=STRING)


def published_table(spark: SparkSession, folder: str) -> StoredTable:
    schema = struct(struct(body=STRING), _PARTITION_SCHEMA)
    return StoredTable(
        spark, folder, schema, ("body",), _PARTITION_SCHEMA.names, "text"
    )


def quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the quarantine table for invalid JSON, which readers of the published data ignore."""
    schema = struct(BRONZE_FILE_SCHEMA, _PARTITION_SCHEMA)
    return StoredTable(
        spark, f"{folder}/_set_aside", schema, BRONZE_SLOT_KEY, _PARTITION_SCHEMA.names
    )


def publish_bronze(spark: SparkSession, bronze_dir: str, output_dir: str) -> None:
    """Write each body that is a single valid JSON value verbatim as a line in its hour partition.

    ``bronze_dir`` is the bronze root or one of its date partitions, and is never modified. Only the
    hour partitions present in the input are overwritten in the output.
    """
    published = published_table(spark, output_dir)
    quarantine = quarantine_table(spark, output_dir)
    with Workspace(spark, "publication") as workspace:
        lines = explode_lines(bronze_table(spark, bronze_dir).read())
        flagged_lines = workspace.keep(
            lines.withColumn("is_json", is_json(col("body")))
        )
        partitions = published.partitions_of(flagged_lines)
        outputs = [
            (published, flagged_lines.where("is_json")),
            (quarantine, flagged_lines.where("NOT is_json")),
        ]
        run_concurrently(
            spark, lambda table, df: table.replace(df, partitions), outputs
        )
    for partition_dir in (f"{output_dir}/{partition}" for partition in partitions):
        for name in list(folders.list_entries(spark, partition_dir)):
            if name.startswith("part-") and name.endswith(".txt"):
                folders.move(
                    spark,
                    f"{partition_dir}/{name}",
                    f"{partition_dir}/{name[:-4]}.json",
                )


def publish_plain_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset's raw files and read the lines back with their keys."""
    workspace = Workspace(spark, "plain-bronze")
    restore_bronze(load(spark, data_dir, "bronze_files"), workspace.path("bronze"))
    publish_bronze(spark, workspace.path("bronze"), workspace.path("plain"))
    lines = (
        published_table(spark, workspace.path("plain"))
        .read()
        .toDF("body", *INGEST_HOUR_KEY)
    )
    return parse_payloads(lines).select(*INGEST_HOUR_KEY, "id", "dt", "body")

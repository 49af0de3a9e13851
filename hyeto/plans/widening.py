"""Schema evolution for silver: backfill previously unparsed payload fields from the raw files."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from hyeto import folders
from hyeto.functions.json_text import extract_typed_value
from hyeto.operators.cleaning import (
    clean_payloads,
    parse_payloads,
    with_calendar_columns,
)
from hyeto.operators.observed import DistinctValueObserver
from hyeto.schemas import (
    BRONZE_SLOT_KEY,
    DOUBLE,
    INT,
    READING_KEY,
    SILVER_SCHEMA,
    STRING,
    struct,
)
from hyeto.sources.bronze import read_bronze, restore_bronze
from hyeto.sources.dataset import load
from hyeto.sources.layers import LakePaths, silver_table
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace


class PayloadField(NamedTuple):
    """A mapping from a JSON ``path``, e.g. ``weather[0].main``, to a column ``name`` and ``type``."""

    path: str
    name: str
    type: DataType


EXTRA_PAYLOAD_FIELDS = (
    PayloadField("visibility", "visibility", INT),
    PayloadField("wind.deg", "wind_deg", INT),
    PayloadField("wind.gust", "wind_gust", DOUBLE),
    PayloadField("weather[0].main", "weather_main", STRING),
)


def widened_silver_table(
    spark: SparkSession, folder: str, fields: Sequence[PayloadField]
) -> StoredTable:
    """Return silver extended with ``fields``, which are null in partitions written without them."""
    schema = struct(SILVER_SCHEMA, **{field.name: field.type for field in fields})
    return replace(silver_table(spark, folder), schema=schema)


def widen_silver(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str,
    fields: Sequence[PayloadField],
) -> None:
    """Backfill ``fields`` from each reading's deduplicated bronze record, or null if it has none.

    Only date partitions with a reading in bronze are rewritten, preserving previously added
    columns. A merge or rebuild writes only the base silver columns, so rerun this afterwards.
    """
    field_names = [field.name for field in fields]
    if len({*SILVER_SCHEMA.names, *field_names}) < len(SILVER_SCHEMA) + len(
        field_names
    ):
        raise ValueError("the new columns need names of their own")
    silver = widened_silver_table(spark, silver_dir, fields).recovered()
    field_columns = [
        extract_typed_value(col("body"), path, data_type).alias(name)
        for path, name, data_type in fields
    ]
    payloads = parse_payloads(read_bronze(spark, bronze_dir)).withColumn(
        "new", F.struct(*field_columns)
    )
    with Workspace(spark, "widening") as workspace:
        deduplicated = clean_payloads(payloads, BRONZE_SLOT_KEY, carry=["new"])
        join_key = [*READING_KEY, "date"]
        source_observer = DistinctValueObserver(
            deduplicated.select(*join_key, "new.*"), ["date"]
        )
        source_rows = workspace.keep(source_observer.rows).withColumn(
            "_has_source", lit(True)
        )
        partitions = folders.filter_existing(
            spark, silver_dir, silver.partitions_of(source_observer.values())
        )
        if silver.read(partitions).isEmpty():
            return
        existing = spark.read.parquet(
            *(f"{silver_dir}/{partition}" for partition in partitions), mergeSchema=True
        )
        existing_extra_fields = [
            column
            for column in existing.schema
            if column.name not in silver.schema.names
        ]
        silver = replace(
            silver, schema=struct(silver.schema, StructType(existing_extra_fields))
        )
        widened = (
            silver.read(partitions)
            .drop(*field_names)
            .join(source_rows, join_key, "left")
        )
        match_observer = DistinctValueObserver(
            widened, ["date"], where=col("_has_source")
        )
        silver.replace(
            match_observer.rows,
            only=lambda: silver.partitions_of(match_observer.values()),
        )


def backfill_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the dataset's readings and raw files, adding visibility, wind and weather."""
    lake = LakePaths(Workspace(spark, "widened").root)
    restore_bronze(load(spark, data_dir, "bronze_files"), lake.bronze)
    silver = silver_table(spark, lake.silver)
    silver.copy_from(with_calendar_columns(load(spark, data_dir, "silver_readings")))
    silver.upsert(
        clean_payloads(parse_payloads(read_bronze(spark, lake.bronze)), BRONZE_SLOT_KEY)
    )
    widen_silver(spark, lake.bronze, lake.silver, EXTRA_PAYLOAD_FIELDS)
    return widened_silver_table(spark, lake.silver, EXTRA_PAYLOAD_FIELDS).read()

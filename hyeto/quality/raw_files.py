"""Profile the raw files and quarantine those that cleaning would silently drop."""

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, inline, pandas_udf, when

from hyeto.functions.json_text import is_json, is_object, shape
from hyeto.operators.cleaning import is_reading, parse_payloads, payload_field
from hyeto.schemas import (
    BRONZE_FILE_SCHEMA,
    BRONZE_SLOT_KEY,
    INGEST_HOUR_KEY,
    STRING,
    struct,
)
from hyeto.sources.bronze import explode_lines
from hyeto.sources.dataset import load_for_parsing
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace

_SCALAR_TYPES = {str: "string", int: "number", bool: "boolean", type(None): "null"}


def parse_raw_files(files: DataFrame) -> DataFrame:
    """Return each file's slot key and payload fields, without filters, defaults or deduplication."""
    measures = ("temp", "pressure", "humidity", "wind_speed", "cloud_cover", "rain_1h")
    return parse_payloads(explode_lines(files)).select(
        *BRONZE_SLOT_KEY,
        "is_object",
        "id",
        "name",
        "dt",
        payload_field("country").alias("country"),
        payload_field("latitude").alias("lat"),
        payload_field("longitude").alias("lon"),
        *(payload_field(name).alias(name) for name in measures),
    )


def quarantine(files: DataFrame, folder: str) -> DataFrame:
    """Sort files into the tables ``verdict=accepted`` and ``verdict=quarantined`` of ``folder``.

    Both are written in one pass, and must add up to the input. Returns the quarantined files, each
    with the first ``reason`` why it yields no reading. A file of several lines is judged line by
    line, as cleaning reads it.
    """
    files = explode_lines(files)
    reason = (
        when(is_reading(), None)
        .when(col("body") == "", "empty")
        .when(~is_json(col("body")), "not_json")
        .when(~col("is_object"), "not_object")
        .when(col("id").isNull(), "no_id")
        .when(col("dt").isNull(), "no_dt")
        .otherwise("dt_out_of_range")
    )
    verdict = when(is_reading(), "accepted").otherwise("quarantined")
    schema = struct(BRONZE_FILE_SCHEMA, reason=STRING, verdict=STRING, date=STRING)
    table = StoredTable(
        files.sparkSession, folder, schema, BRONZE_SLOT_KEY, ("verdict", "date")
    )
    validation_cols = {"reason": reason, "verdict": verdict, "date": col("ingest_date")}
    table.overwrite(parse_payloads(files).withColumns(validation_cols))

    written_counts = dict(table.read().groupBy("verdict").count().collect())
    expected_count = files.count()
    if sum(written_counts.values()) != expected_count:
        raise RuntimeError(
            f"{expected_count} files went in, but {written_counts} were written"
        )
    quarantined = table.read().where(col("verdict") == "quarantined")
    return quarantined.select(*BRONZE_SLOT_KEY, "reason", "body")


def count_fields(files: DataFrame) -> DataFrame:
    """Return the file count and the first and last hour seen for each JSON path and type.

    Only JSON objects are counted. Files are grouped by JSON structure first, so only the few
    distinct structures need to be traversed.
    """
    body = col("body")
    object_shape = when(is_object(body), shape(body)).otherwise("{}")
    shapes = (
        explode_lines(files)
        .groupBy(
            object_shape.alias("shape"), concat_ws(" ", *INGEST_HOUR_KEY).alias("seen")
        )
        .count()
        .groupBy("shape")
        .agg(
            F.sum("count").alias("files"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    extract_fields_udf = pandas_udf(
        _extract_fields, "array<struct<path: string, json_type: string>>"
    )
    return (
        shapes.select("*", inline(extract_fields_udf("shape")))
        .groupBy("path", "json_type")
        .agg(
            F.sum("files").alias("files"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _extract_fields(shapes: pd.Series) -> pd.Series:
    return shapes.map(
        lambda text: [
            {"path": path, "json_type": json_type}
            for path, json_type in set(_walk_json(text))
        ]
    )


def _walk_json(text: str) -> Iterator[tuple[str, str]]:
    # Parse objects as tuples of key-value pairs to preserve duplicate keys.
    stack = list(json.loads(text, object_pairs_hook=tuple))
    while stack:
        path, value = stack.pop()
        path = path.encode(errors="replace").decode()
        if isinstance(value, tuple):
            yield path, "object"
            stack += [(f"{path}.{key}", member) for key, member in value]
        elif isinstance(value, list):
            yield path, "array"
            stack += [(f"{path}[]", element) for element in value]
        else:
            yield path, _SCALAR_TYPES[type(value)]


def scan_bronze_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files with the payload schema, keeping track of each row's source file."""
    return parse_raw_files(load_for_parsing(spark, data_dir, "bronze_files"))


def quarantine_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw files that cleaning would drop, each with a rejection reason."""
    folder = Workspace(spark, "quarantine").path("files")
    return quarantine(load_for_parsing(spark, data_dir, "bronze_files"), folder)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields observed in API payloads, to detect schema drift."""
    return count_fields(load_for_parsing(spark, data_dir, "bronze_files"))

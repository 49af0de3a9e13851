"""The place catalogue: source JSON files and the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, substring_index

from hyeto.functions.json_text import (
    parse_array_elements,
    finite_or_null,
    parse_object,
    with_optimizer_barrier,
)
from hyeto.schemas import PLACE_SCHEMA
from hyeto.sources.stored_table import StoredTable, SinglePartitionTable
from hyeto.sources.text_files import read_whole_files


def catalog_table(spark: SparkSession, folder: str) -> StoredTable:
    return SinglePartitionTable(spark, folder, PLACE_SCHEMA, ("id",))


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue file, or a folder of them, as ``file_name``, ``modified_at``, ``body``."""
    files_df = read_whole_files(spark, [path])
    file_name = substring_index("path", "/", -1).alias("file_name")
    return files_df.select(file_name, "modified_at", "body")


def parse_catalog(files_df: DataFrame) -> DataFrame:
    """Parse each file's JSON array into one typed row per element, with a 0-based ``position``.

    A file with no elements yields one row with a null position, and ``readable`` indicates whether
    it contained a complete array. Missing fields and wrongly typed numbers become null.
    """
    arrays_df = files_df.withColumn(
        "array", with_optimizer_barrier(parse_array_elements(col("body")))
    )
    elements_df = arrays_df.select(
        "file_name",
        "modified_at",
        col("array").isNotNull().alias("readable"),
        posexplode_outer("array").alias("position", "element"),
    )
    return (
        elements_df.withColumn("place", parse_object(col("element"), PLACE_SCHEMA))
        .select("file_name", "modified_at", "readable", "position", "place.*")
        .withColumns(
            {"lat": finite_or_null(col("lat")), "lon": finite_or_null(col("lon"))}
        )
    )

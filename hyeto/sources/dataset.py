"""Dataset readers. A dataset is a folder with one ``<table>.parquet`` file or directory per table.

A lake can also be used as a dataset: a missing table falls back to the corresponding layer.
"""

from pyspark.sql import DataFrame, SparkSession

from hyeto import folders, schemas
from hyeto.sources.bronze import bronze_table
from hyeto.sources.layers import LakePaths
from hyeto.sources.stored_table import require_published

TABLE_SCHEMAS = {
    "places": schemas.PLACE_SCHEMA,
    "catalog_files": schemas.CATALOG_FILE_SCHEMA,
    "ingest_runs": schemas.INGEST_RUN_SCHEMA,
    "api_responses": schemas.API_RESPONSE_SCHEMA,
    "bronze_files": schemas.BRONZE_FILE_SCHEMA,
    "bronze_readings": schemas.BRONZE_READING_SCHEMA,
    "silver_readings": schemas.READING_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the dataset with its declared schema."""
    schema = TABLE_SCHEMAS[table]
    path = table_path(data_dir, table)
    lake = LakePaths(data_dir)
    if not folders.exists(spark, path):
        if table == "bronze_files" and folders.exists(spark, lake.bronze):
            return bronze_table(spark, lake.bronze).read().select(*schema.names)
        layer_paths = {
            "places": lake.catalog,
            "bronze_readings": lake.records,
            "silver_readings": lake.silver,
        }
        path = layer_paths.get(table, path)
        require_published(spark, path)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def load_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of JSON text, repartitioning it if at least half the cores would be idle.

    JSON compresses so well that a file too small to be split can still be slow to parse.
    """
    df = load(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )

"""The date-partitioned Parquet layers and their paths within a lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hyeto import folders
from hyeto.schemas import (
    BRONZE_READING_SCHEMA,
    DATE,
    GOLD_SCHEMA,
    LONG,
    READING_SCHEMA,
    READING_KEY,
    SILVER_SCHEMA,
    STRING,
    struct,
)
from hyeto.session import create_local_dataframe
from hyeto.sources.stored_table import StoredTable, require_published

# Stored in the gold folder, so that progress resets when gold is overwritten outside a run.
_PROGRESS_FOLDER = "_runs/progress"
_PROGRESS_SCHEMA = struct(bronze_hour=STRING)


@dataclass(frozen=True)
class LakePaths:
    """Paths of all layers under a lake root."""

    root: str

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def read_progress(spark: SparkSession, lake: LakePaths) -> str | None:
    """Return the high-water mark: the last bronze partition known to be in silver and gold."""
    path = f"{lake.gold}/{_PROGRESS_FOLDER}"
    progress = (
        folders.exists(spark, path)
        and spark.read.schema(_PROGRESS_SCHEMA).json(path).first()
    )
    return progress.bronze_hour if progress else None


def write_progress(
    spark: SparkSession, lake: LakePaths, bronze_hour: str | None
) -> None:
    progress_df = create_local_dataframe(
        spark, _PROGRESS_SCHEMA, [{"bronze_hour": bronze_hour}]
    )
    progress_df.write.json(f"{lake.gold}/{_PROGRESS_FOLDER}", mode="overwrite")


def records_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of typed bronze records with their ``run_id``, partitioned by run date."""
    schema = struct(BRONZE_READING_SCHEMA, run_id=LONG, date=DATE)
    return StoredTable(spark, folder, schema, ("record_id",))


def silver_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of clean readings, partitioned by event date, sorted by place and time."""
    return StoredTable(spark, folder, SILVER_SCHEMA, READING_KEY)


def gold_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of labelled readings, partitioned and sorted like silver."""
    return StoredTable(spark, folder, GOLD_SCHEMA, READING_KEY)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed bronze records from all Parquet files under a folder, regardless of layout."""
    require_published(spark, folder)
    return spark.read.schema(BRONZE_READING_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Load readings from all Parquet files under a folder, regardless of layout."""
    require_published(spark, folder)
    return spark.read.schema(READING_SCHEMA).parquet(folder, recursiveFileLookup=True)

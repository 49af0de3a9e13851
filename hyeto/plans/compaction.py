"""Compact small bronze files into an archive with a few large files per date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, octet_length, xxhash64

from hyeto.schemas import (
    BRONZE_FILE_SCHEMA,
    BRONZE_SLOT_KEY,
    INGEST_HOUR_KEY,
    STRING,
    struct,
)
from hyeto.sources.dataset import load
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace


def archive_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, folder, struct(BRONZE_FILE_SCHEMA, date=STRING), BRONZE_SLOT_KEY
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """Compute file counts, byte sizes and a checksum of names and bodies per ingest hour."""
    body_bytes = octet_length("body").cast("long")
    return files.groupBy(*INGEST_HOUR_KEY).agg(
        count("*").alias("source_files"),
        count_if(body_bytes == 0).alias("empty_files"),
        F.sum(body_bytes).alias("body_bytes"),
        F.max(body_bytes).alias("largest_bytes"),
        bit_xor(xxhash64("slug", "body")).alias("checksum"),
    )


def compact(files: DataFrame, archive_dir: str) -> None:
    """Upsert bronze files into the archive byte for byte, including malformed and empty ones.

    A file replaces the archived copy with the same slot key, so reruns are idempotent. The output
    is published only if its manifest matches the manifest of the input.
    """
    archive = archive_table(files.sparkSession, archive_dir)
    incoming = files.select(*BRONZE_FILE_SCHEMA.names, col("ingest_date").alias("date"))
    archived = archive.read_beside(incoming)
    merged = incoming.unionByName(
        archived.join(incoming, list(BRONZE_SLOT_KEY), "left_anti")
    )

    def verify_manifest(written: DataFrame) -> None:
        manifests = build_manifest(merged).unionByName(build_manifest(written))
        mismatch = (
            manifests.groupBy(*manifests.columns)
            .count()
            .where(col("count") != 2)
            .first()
        )
        if mismatch:
            hour = f"{mismatch.ingest_date} {mismatch.ingest_hour}"
            raise RuntimeError(
                f"the packed files of hour {hour} differ from their source"
            )

    archive.replace(merged, verify=verify_manifest)


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the dataset's raw files and return the archive manifest."""
    archive_dir = Workspace(spark, "compact").path("archive")
    compact(load(spark, data_dir, "bronze_files"), archive_dir)
    return build_manifest(archive_table(spark, archive_dir).read()).drop("checksum")

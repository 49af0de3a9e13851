"""Text file readers. File listings are never collected to the Python driver process."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.pandas.types import to_arrow_schema

from hyeto import folders
from hyeto.files import list_visible_entries
from hyeto.schemas import LONG, STRING, TIMESTAMP, struct
from hyeto.session import create_local_dataframe

_ENTRY_SCHEMA = struct(path=STRING, size=LONG)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return scanned text as ``body``, with its file's ``path``, ``size`` and ``modified_at``."""
    escaped_path = replace("_metadata.file_path", lit("+"), lit("%2B"))
    return text_df.select(
        url_decode(escaped_path).alias("path"),
        col("_metadata.file_size").alias("size"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("body"),
    )


def read_whole_files(
    spark: SparkSession, paths: Sequence[str], depth: int = 0
) -> DataFrame:
    """Recursively read ``paths`` into one row per file, with the ``with_file_metadata`` columns.

    Spark's scan skips empty files, so they are listed on the executors and get a null
    ``modified_at``. The folders ``depth`` levels below ``paths`` are distributed across tasks.
    """
    non_empty_files_df = with_file_metadata(
        spark.read.text(list(paths), wholetext=True, recursiveFileLookup=True)
    )
    entries_df = create_local_dataframe(
        spark, _ENTRY_SCHEMA, ({"path": folders.qualify_path(spark, p)} for p in paths)
    )
    for _ in range(depth):
        entries_df = entries_df.mapInArrow(
            partial(_list_empty_files, descend=False), _ENTRY_SCHEMA
        )
        entries_df = entries_df.repartition(spark.sparkContext.defaultParallelism)
    empty_files_df = entries_df.mapInArrow(
        partial(_list_empty_files, descend=True), _ENTRY_SCHEMA
    )
    return non_empty_files_df.union(
        empty_files_df.select("*", lit(None).cast(TIMESTAMP), lit(""))
    )


def _list_empty_files(
    batches: Iterator[pa.RecordBatch], descend: bool
) -> Iterator[pa.RecordBatch]:
    """List each folder's empty files. Recurse into subfolders if ``descend``, else yield them."""

    def walk(folder: str) -> Iterator[dict]:
        for path, size in list_visible_entries(folder):
            if size is None and descend:
                yield from walk(path)
            elif not size:
                yield {"path": path, "size": size}

    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        entries = list(walk(entry["path"])) if entry["size"] is None else [entry]
        yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(_ENTRY_SCHEMA))

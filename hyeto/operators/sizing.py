"""Utilities for sizing shuffles by row count.

Spark sizes tasks by compressed bytes. Readings compress so well that a default-sized task holds
many millions of them, which take gigabytes of memory once they are sorted or hashed.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from hyeto.schemas import INT, LONG, struct
from hyeto.session import create_local_dataframe

ROWS_PER_TASK = 500_000
# One to three million readings.
FILE_BYTES_PER_TASK = 32 * 2**20
# About ``ROWS_PER_TASK`` readings.
FILE_BYTES_PER_BUCKET = FILE_BYTES_PER_TASK // 4

BUCKET = "_lane"

# Smaller buckets would only produce tiny files.
_MIN_ROWS_PER_BUCKET = 25_000
_PARTITION_EXTENT_SCHEMA = struct(_partition=LONG, _start=LONG, _rows=LONG)
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks: one per ``ROWS_PER_TASK`` rows, and at least one per core."""
    return max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )


def repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``. Triggers a count first, so ``df`` should be cheap to read."""
    return df.repartition(get_task_count(df.sparkSession, df.count()), *keys)


class BucketLayout:
    """Maps a table's consecutive partitions to equal-sized buckets, one per task.

    A bucket holds several small partitions or part of a large one, up to about ``ROWS_PER_TASK``
    rows. Rows with the same partition and ``key`` are co-located. ``counts`` holds the row
    ``count`` per partition, or per group within one. One row per partition is collected.
    """

    def __init__(self, counts: DataFrame, partition_by: Sequence[str], key: str):
        spark = counts.sparkSession
        self._partition = xxhash64(*partition_by).alias("_partition")
        self._key = key
        partition_stats = counts.groupBy(*partition_by).agg(
            self._partition,
            F.sum("count").alias("_rows"),
            F.max("count").alias("_largest"),
        )
        extents, total_rows, self.largest_group = {}, 0, 0
        for stats in sorted(
            partition_stats.collect(), key=lambda row: list(map(str, row))
        ):
            extents[stats["_partition"]] = {**stats.asDict(), "_start": total_rows}
            total_rows += stats["_rows"]
            self.largest_group = max(self.largest_group, stats["_largest"])
        self._extents = create_local_dataframe(
            spark, _PARTITION_EXTENT_SCHEMA, extents.values()
        )
        default_size = math.ceil(
            total_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._rows_per_lane = min(
            max(default_size, _MIN_ROWS_PER_BUCKET), ROWS_PER_TASK
        )
        self._tasks = max(math.ceil(total_rows / self._rows_per_lane), 1)

    def deal(self, df: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
        """Shuffle rows into their buckets, sorting each input partition by ``sorted_by`` first.

        Adds the ``BUCKET`` column. A window partitioned by it needs no additional shuffle.
        """
        position = col("_start") + pmod(xxhash64(self._key), "_rows")
        bucketed = (
            df.select("*", self._partition)
            .join(broadcast(self._extents), "_partition", "left")
            .select(
                *df.columns, (position / self._rows_per_lane).cast(INT).alias(BUCKET)
            )
        )
        # Sort after the join, since Spark optimizes away any sort that precedes one.
        presorted = bucketed.sortWithinPartitions(*sorted_by) if sorted_by else bucketed
        return presorted.repartitionById(self._tasks, BUCKET)


@contextmanager
def bounded_scans(
    spark: SparkSession, max_bytes: int = FILE_BYTES_PER_TASK
) -> Iterator[None]:
    """Temporarily cap the session's input split size so no task reads more than it can sort."""
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", original_value.lower()).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, min(configured_bytes, max_bytes))
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_value)

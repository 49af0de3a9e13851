"""Partitioned tables that are updated in place, a few partitions at a time.

Spark's dynamic partition overwrite deletes a partition before moving the new files in, so a crash
in between would lose data. Updates are therefore written in full to a staging folder and published
from there. If publishing is interrupted, reads fail until the next writer completes it.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import avg, lit, spark_partition_id
from pyspark.sql.types import StructType

from hyeto import folders
from hyeto.operators.dedup import deduplicate, deduplicate_clustered
from hyeto.operators.observed import DistinctValueObserver
from hyeto.operators.sizing import bounded_scans
from hyeto.session import create_local_dataframe
from hyeto.workspace import Workspace

# Spark's readers skip names that start with an underscore.
_STAGING_FOLDER = "_staged"
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"

_MIN_ROWS_PER_FILE = 5_000


def require_published(spark: SparkSession, path: str) -> None:
    """Raise if the table has an incomplete update, since some of its partitions may be missing."""
    if _find_unpublished_stages(spark, path):
        raise RuntimeError(
            f"an update of {path} is unfinished; let it end, or run it again"
        )


def _find_unpublished_stages(spark: SparkSession, path: str) -> list[str]:
    stages = (
        f"{path}/{_STAGING_FOLDER}/{name}"
        for name in folders.list_entries(spark, f"{path}/{_STAGING_FOLDER}")
    )
    markers = [_READY_MARKER, _PUBLISHED_MARKER]
    return [
        stage
        for stage in stages
        if folders.filter_existing(spark, stage, markers) == [_READY_MARKER]
    ]


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` whose rows are identified by ``key`` and sorted by it within each file.

    A key always maps to the same partition. Partitions are named by their path relative to the
    table, such as ``date=2025-10-04``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ("date",)
    file_format: str = "parquet"

    def partitions(self) -> list[str]:
        """Return the existing partitions in sorted order."""
        return self._partitions_below(self.path)

    def is_new(self) -> bool:
        return not any(
            "=" in name for name in folders.list_entries(self.spark, self.path)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` maps to, whether or not they exist yet."""
        return sorted(
            "/".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in df.select(*self.partition_by).distinct().collect()
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or the given ``partitions`` that exist without listing the rest."""
        require_published(self.spark, self.path)
        if partitions is None:
            paths = [] if self.is_new() else [self.path]
        else:
            paths = [f"{self.path}/{name}" for name in self._existing(partitions)]
        return (
            self._load(self.path, paths)
            if paths
            else create_local_dataframe(self.spark, self.schema)
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` maps to."""
        return self.read([] if self.recovered().is_new() else self.partitions_of(df))

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the whole table. ``clustered`` input is written without another shuffle."""
        self._writer(df, clustered).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def copy_from(self, df: DataFrame) -> None:
        """Overwrite the table from a file-backed DataFrame, which is scanned twice.

        The write skips the shuffle unless that would produce many small files.
        """
        with bounded_scans(df.sparkSession):
            row_counts_df = df.groupBy(spark_partition_id(), *self.partition_by).count()
            rows_per_file = row_counts_df.agg(avg("count")).first()[0] or 0
            self.overwrite(df, clustered=rows_per_file >= _MIN_ROWS_PER_FILE)

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        self._writer(df, clustered).save(self.path, mode="append")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet."""
        return df.join(self.read_beside(df), list(self.key), "left_anti")

    def upsert(
        self,
        df: DataFrame,
        precedence: Sequence[str] = (),
        deleting: DataFrame | None = None,
        *,
        from_files: bool = False,
    ) -> None:
        """Upsert ``df`` into the partitions that it maps to.

        For each key, the row with the highest ``precedence`` is kept, and ties go to the new row.
        Existing rows rank lowest on precedence columns that the table does not store. ``deleting``
        holds the keys and partition columns of existing rows to delete in the same update.

        The merge reads ``df`` more than once, so it is materialized to scratch storage first,
        unless ``from_files`` indicates that it is read directly from files.
        """
        if from_files:
            self._merge(df, df, precedence, deleting)
            return
        with Workspace(self.spark, "upsert") as workspace:
            partition_observer = DistinctValueObserver(df, self.partition_by)
            materialized_df = workspace.keep(partition_observer.rows)
            self._merge(
                materialized_df, partition_observer.values(), precedence, deleting
            )

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[str] = (),
        *,
        clustered: bool = False,
        verify: Callable[[DataFrame], None] | None = None,
        only: Callable[[], Sequence[str]] | None = None,
    ) -> None:
        """Overwrite the partitions that ``df`` maps to, and truncate the rest of ``partitions``.

        ``verify`` receives the staged rows and can raise to prevent them from being published.
        ``only`` is called after staging and returns the staged partitions to publish.
        If ``df`` derives from this table, it must be read through ``recovered()``.
        """
        if self.recovered().is_new() and verify is None and only is None:
            self._overwrite_partitions(df, clustered)
            return

        stage = f"{self.path}/{_STAGING_FOLDER}/{uuid.uuid4().hex}"
        self._writer(df, clustered).save(stage)
        if verify is not None:
            verify(self._load_written(stage, [stage]))
        if only is not None:
            for name in set(self._partitions_below(stage)) - set(only()):
                fs, staged_path = folders.resolve_path(self.spark, f"{stage}/{name}")
                fs.delete(staged_path, True)
        folders.touch(self.spark, f"{stage}/{_READY_MARKER}")
        published = self._publish(stage)
        for name in self._existing(sorted(set(partitions) - set(published))):
            empty_df = create_local_dataframe(self.spark, self.schema).drop(
                *self.partition_by
            )
            empty_df.write.save(
                f"{self.path}/{name}", self.file_format, mode="overwrite"
            )

        # Delete the marker first, so that a partially deleted staging folder is never republished.
        for staged_path in (f"{stage}/{_READY_MARKER}", stage):
            fs, resolved_path = folders.resolve_path(self.spark, staged_path)
            fs.delete(resolved_path, True)

    def recovered(self) -> Self:
        """Finish publishing any interrupted update from a previous writer and return this table."""
        for stage in _find_unpublished_stages(self.spark, self.path):
            self._publish(stage)
            folders.touch(self.spark, f"{stage}/{_PUBLISHED_MARKER}")
        return self

    def _merge(
        self,
        df: DataFrame,
        partition_values_df: DataFrame,
        precedence: Sequence[str],
        deleting: DataFrame | None,
    ) -> None:
        """Upsert ``df``, which must map to the same partitions as ``partition_values_df``."""
        if deleting is None:
            existing_df = self.read_beside(partition_values_df)
            partitions = []
        else:
            partitions = self.partitions_of(
                partition_values_df.unionByName(deleting, allowMissingColumns=True)
            )
            existing_df = (
                self.recovered()
                .read(partitions)
                .join(deleting, list(self.key), "left_anti")
            )
        combined_df = df.withColumn("_new", lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        with bounded_scans(df.sparkSession):
            self.replace(
                self._winners(combined_df, [*precedence, "_new"]),
                partitions,
                clustered=True,
            )

    def _winners(self, df: DataFrame, precedence: Sequence[str]) -> DataFrame:
        """Deduplicate by key, keeping the highest ``precedence``, and cluster rows for writing."""
        return deduplicate_clustered(df, self.partition_by, self.key, precedence)

    def _publish(self, stage: str) -> list[str]:
        """Move new partitions in and copy over existing ones, so staged data survives a crash."""
        staged = self._partitions_below(stage)
        existing = self._existing(staged)
        if existing:
            replacements_df = self._load_written(
                stage, [f"{stage}/{name}" for name in existing]
            )
            self._overwrite_partitions(replacements_df, clustered=True)
        for name in sorted(set(staged) - set(existing)):
            folders.move(self.spark, f"{stage}/{name}", f"{self.path}/{name}")
        return staged

    def _partitions_below(self, root: str) -> list[str]:
        paths = [root]
        for column in self.partition_by:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in folders.list_entries(self.spark, parent)
                if name.startswith(f"{column}=")
            ]
        return sorted(path.removeprefix(f"{root}/") for path in paths)

    def _existing(self, partitions: Sequence[str]) -> list[str]:
        return folders.filter_existing(self.spark, self.path, partitions)

    def _load(self, root: str, paths: list[str]) -> DataFrame:
        return self._load_written(root, paths)

    def _load_written(self, root: str, paths: list[str]) -> DataFrame:
        """Read files known to have been written by this class."""
        df = self.spark.read.load(paths, self.file_format, self.schema, basePath=root)
        return df.select(*self.schema.names)

    def _overwrite_partitions(self, df: DataFrame, clustered: bool) -> None:
        self._writer(df, clustered).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def _writer(self, df: DataFrame, clustered: bool) -> DataFrameWriter:
        partitioned_df = self._arranged(df.select(*self.schema.names), clustered)
        sorted_df = partitioned_df.sortWithinPartitions(*self.partition_by, *self.key)
        return sorted_df.write.format(self.file_format).partitionBy(*self.partition_by)

    def _arranged(self, df: DataFrame, clustered: bool) -> DataFrame:
        # Unlike repartition, the rebalance hint splits a skewed partition across several tasks.
        return df if clustered else df.hint("rebalance", *self.partition_by)


@dataclass(frozen=True)
class SinglePartitionTable(StoredTable):
    """A table with about one row per place, fully rewritten on every update.

    All rows are stored in the single partition ``part=all``, with one file per task.
    """

    partition_by: Sequence[str] = ("part",)

    def partitions_of(self, df: DataFrame) -> list[str]:
        return ["part=all"]

    def upsert(
        self,
        df: DataFrame,
        precedence: Sequence[str] = (),
        deleting: DataFrame | None = None,
        *,
        from_files: bool = False,
    ) -> None:
        """Upsert ``df``, always in a single pass, as there are no partitions to find or size."""
        self._merge(df, df, precedence, deleting)

    def _winners(self, df: DataFrame, precedence: Sequence[str]) -> DataFrame:
        return deduplicate(df, self.key, precedence)

    def _arranged(self, df: DataFrame, clustered: bool) -> DataFrame:
        return df.withColumn("part", lit("all"))

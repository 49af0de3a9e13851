"""Materialised intermediate tables and skew-resistant lookup joins."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hyeto import folders
from hyeto.operators.salting import salted_join
from hyeto.workspace import Workspace

BROADCAST_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    # A row can hold megabytes, so the writer must check its buffer size from the first row.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back, cleaning up shuffle files eagerly."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialise_result(df: DataFrame, purpose: str) -> DataFrame:
    """Store a result until the application ends, so that its upstream tables can be deleted."""
    return ScratchSpace(df.sparkSession, purpose).keep(df)


class ScratchSpace(Workspace):
    """A workspace for corpus-sized intermediate tables."""

    def keep(self, df: DataFrame) -> DataFrame:
        return materialise(df, self.path(uuid.uuid4().hex))

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "left",
        spread: str | None = None,
    ) -> DataFrame:
        """Join ``df`` with ``lookup_df``, which must have one row per join ``key``.

        The lookup table is materialised, then broadcast if its size on disk is at most
        ``BROADCAST_BYTES``. Otherwise both sides are shuffled. For skewed keys, set ``spread`` to
        a column used to salt the rows across all partitions; ``df`` is then read twice.
        """
        spark = df.sparkSession
        path = self.path(uuid.uuid4().hex)
        lookup_df = materialise(lookup_df, path)
        if folders.size(spark, path) <= BROADCAST_BYTES:
            return df.join(broadcast(lookup_df), key, how)
        if spread is None:
            return df.join(lookup_df, key, how)
        return salted_join(df, lookup_df, key, spread, how)

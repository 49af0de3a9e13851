"""Deduplication by key. Each operator reduces map-side, so heavily duplicated keys are cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, max_by, row_number

from hyeto.operators import sizing


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank`` column."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def deduplicate(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Keep the whole row with the highest ``precedence`` per key; nulls rank lowest.

    ``precedence`` defaults to all non-key columns, making the result independent of row order.
    """
    order_cols = precedence or [name for name in df.columns if name not in keys] or keys
    # Keys are listed coarse to fine, but sorting is fastest with a high-cardinality column first.
    reversed_keys = keys[::-1]
    return top_n_per_key(
        df, reversed_keys, list(map(desc_nulls_last, order_cols)), 1
    ).drop("rank")


def deduplicate_clustered(
    df: DataFrame,
    partition_by: Sequence[str],
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Like ``deduplicate``, but use the same shuffle to cluster the rows for writing.

    The output is sorted by ``partition_by``, which the keys must determine, and then by the keys.
    Large partitions are bucketed by the first key, so those columns are scanned twice.
    """
    layout = sizing.BucketLayout(
        df.groupBy(*partition_by, keys[0]).count(), partition_by, keys[0]
    )
    if layout.largest_group > sizing.ROWS_PER_TASK:
        # The largest group does not fit in one bucket, so reduce duplicates map-side first.
        df = deduplicate(df, keys, precedence)
    # Rows of one time series are similar and compress to half the size when stored together.
    bucketed = layout.deal(df, sorted_by=keys)
    order_by = list(map(desc_nulls_last, precedence))
    return top_n_per_key(
        bucketed, [*partition_by, *keys, sizing.BUCKET], order_by, 1
    ).select(*df.columns)


def get_latest_values(
    df: DataFrame, keys: Sequence[Column | str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``order_by`` per key, including nulls.

    Tied rows must be duplicates. For numeric columns this is a hash aggregation with no sort.
    """
    return df.groupBy(*keys).agg(
        *(max_by(name, order_by).alias(name) for name in columns)
    )

"""Two-level running totals: a cumulative sum per block, plus an offset from preceding blocks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, explode, sequence, year


def with_running_total(
    df: DataFrame, key: str, order_by: str, block: Column, amount: Column
) -> DataFrame:
    """Add each key's inclusive cumulative sum (``running``) and ``total`` of ``amount``.

    ``block`` must be non-decreasing in ``order_by``. A task holds one block of a key rather than
    all its rows. The input is scanned twice, so materialise it first if it is expensive to compute.
    """
    with_block = df.withColumns({"_block": block, "_amount": amount})
    key_window = Window.partitionBy(key)
    offsets = (
        with_block.groupBy(key, "_block")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            key,
            "_block",
            (
                F.sum("_amount").over(key_window.orderBy("_block")) - col("_amount")
            ).alias("_offset"),
            F.sum("_amount").over(key_window).alias("total"),
        )
    )
    block_window = Window.partitionBy(key, "_block").orderBy(order_by)
    return (
        with_block.join(offsets, [key, "_block"])
        .withColumn("running", col("_offset") + F.sum("_amount").over(block_window))
        .drop("_block", "_amount", "_offset")
    )


def with_cumulative_aggregates(
    periods: DataFrame,
    time_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative ``<column>_so_far`` columns to a DataFrame with one row per date, hour or run.

    ``aggregates`` maps columns to functions that can re-aggregate their own results, such as a sum
    or a sketch union. The window is partitioned by year and seeded with earlier years' totals.
    """
    df = periods.withColumn("_year", year(time_col))
    max_year = df.agg(F.max("_year")).scalar()
    prior_year_totals = (
        df.groupBy(col("_year").alias("_from"))
        .agg(*(agg(name).alias(name) for name, agg in aggregates.items()))
        .withColumn("_until", max_year)
        .withColumn("_year", explode(sequence("_from", "_until")))
        .where(col("_year") > col("_from"))
        .drop("_from", "_until")
    )
    window = Window.partitionBy("_year").orderBy(asc_nulls_first(time_col), *then_by)
    return (
        df.unionByName(prior_year_totals, allowMissingColumns=True)
        .withColumns(
            {
                f"{name}_so_far": agg(name).over(window)
                for name, agg in aggregates.items()
            }
        )
        .where(col(time_col).isNotNull())
        .drop("_year")
    )

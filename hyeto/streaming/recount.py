"""Incremental per-period aggregates that stay exact with late or duplicate rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, spark_partition_id

from hyeto.functions.clock import HOUR, period_number, utc_date, utc_hour
from hyeto.operators.sizing import get_task_count
from hyeto.sources.stored_table import StoredTable
from hyeto.workspace import Workspace


def recompute_affected_hours(
    batch: DataFrame,
    period_col: str,
    seen_dir: str,
    summary_table: StoredTable,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute aggregates for the hours in which ``batch`` has previously unseen rows.

    Distinct rows are stored in ``seen_dir``, partitioned by the date and hour of ``period_col``, so
    a batch reads only its own hours. ``summary_table`` is partitioned by that column's date.
    """
    spark = batch.sparkSession
    incoming_rows = batch.withColumns(
        {"date": utc_date(period_col), "hour": utc_hour(period_col)}
    )
    seen_table = StoredTable(
        spark, seen_dir, incoming_rows.schema, (period_col,), ("date", "hour")
    )
    with Workspace(spark, "batch") as workspace:
        existing_rows = seen_table.read_beside(incoming_rows)
        new_rows = workspace.keep(_find_new_rows(incoming_rows, existing_rows))
        partitions = summary_table.recovered().partitions_of(new_rows)
        if not partitions:
            return
        affected_hours = new_rows.select(
            period_number(period_col, HOUR).alias("touched")
        ).distinct()
        join_condition = period_number(period_col, HOUR) == col("touched")
        recomputed = aggregate(
            existing_rows.join(affected_hours, join_condition, "left_semi").union(
                new_rows
            )
        )
        unaffected = summary_table.read(partitions).join(
            affected_hours, join_condition, "left_anti"
        )
        summary_table.replace(unaffected.unionByName(recomputed), partitions)
        # Mark rows as seen last, so a batch that fails before this point is reprocessed on retry.
        seen_table.append(new_rows)


def _find_new_rows(incoming_rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return distinct incoming rows not yet stored, keeping task size bounded as batches grow."""
    columns = incoming_rows.columns
    combined_rows = incoming_rows.withColumn(
        "_source", spark_partition_id()
    ).unionByName(existing_rows, allowMissingColumns=True)
    num_partitions = get_task_count(incoming_rows.sparkSession, combined_rows.count())
    # Deduplicate per source partition first to avoid skew from heavily duplicated rows.
    return (
        combined_rows.repartition(num_partitions, *columns, "_source")
        .distinct()
        .repartition(num_partitions, *columns)
        .groupBy(*columns)
        .agg(bool_and(col("_source").isNotNull()).alias("_unseen"))
        .where("_unseen")
        .select(*columns)
    )

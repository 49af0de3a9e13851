"""Cross join places with a schedule, such as one request per run or one expected file per hour."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, pmod, sequence

ROWS_PER_TASK = 2_000_000
_BUCKETS_PER_TASK = 8


def bucketed_cross_join(
    df: DataFrame, key: str, schedule: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the cross join of ``df`` and ``schedule``.

    Rows are bucketed by ``key`` and the schedule is replicated to each bucket, so the work is
    spread evenly across tasks and neither side has to fit in memory. Both sides are counted first
    to allocate one task per ``rows_per_task`` rows of the Cartesian product.
    """
    both_sides = df.select(lit(True).alias("is_row")).union(schedule.select(lit(False)))
    output_count = both_sides.agg(
        count_if("is_row") * count_if(~col("is_row"))
    ).first()[0]
    num_tasks = max(
        math.ceil(output_count / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    num_buckets = num_tasks * _BUCKETS_PER_TASK
    bucketed = df.withColumn("_lane", pmod(F.hash(key), lit(num_buckets)))
    replicated = schedule.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return (
        bucketed.repartition(num_tasks, "_lane")
        .join(replicated.repartition(num_tasks, "_lane"), "_lane")
        .drop("_lane")
    )

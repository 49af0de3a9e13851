"""Imputation of missing temperatures from neighbouring places.

Values propagate into gaps breadth-first, with the round recorded in ``fill_round``. A value still
missing after a round had no known neighbour before it, so the next round needs only the newly
filled values: the frontier.

Positions are static, so each neighbourhood is computed once, as a few parts: individual places,
or whole bounding boxes in dense areas. Each round aggregates the frontier by part and joins the
sums to the missing rows.

These tables grow with the number of places, but compress so well that Spark would underestimate
their size and broadcast them through the driver in every round. Hints force sort-merge joins.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hyeto.functions.clock import HOUR, period_number
from hyeto.operators.labelling import drop_nulls
from hyeto.operators.point_index import LEAF_SIZE, PointIndex
from hyeto.operators.schedule import bucketed_cross_join
from hyeto.operators.series import get_latest_hourly_readings, with_hour_start
from hyeto.sources.dataset import load
from hyeto.spatial.positions import NEIGHBOUR_RADIUS_KM, POSITION, latest_positions
from hyeto.workspace import Workspace

_PLACE_HOUR_KEY = ["place_id", "clock_hour"]


def fill_temperatures(
    readings_df: DataFrame,
    workspace: Workspace,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Impute missing temperatures per place and polled hour with the mean of known neighbours.

    ``temp``, ``fill_round`` and ``sources`` are null if no known value is reachable via neighbours.
    """
    places_df = workspace.keep(latest_positions(readings_df).drop(*POSITION))
    index = PointIndex(places_df, radius_km, workspace, leaf_size=leaf_size)
    neighbour_parts_df, part_members_df = index.parts_within(places_df)

    hours_df = readings_df.select(
        period_number("timestamp", HOUR).alias("clock_hour")
    ).distinct()
    frontier_df = workspace.keep(
        get_latest_hourly_readings(drop_nulls(readings_df, "temp"), ["temp"])
    )
    expected_df = bucketed_cross_join(
        places_df.select("place_id"), "place_id", workspace.keep(hours_df)
    )
    gaps_df = missing_df = workspace.keep(
        expected_df.join(frontier_df.hint("merge"), _PLACE_HOUR_KEY, "left_anti")
    )

    filled_dfs = []
    for fill_round in count(1):
        part_sums_df = (
            frontier_df.join(part_members_df.hint("merge"), "place_id")
            .groupBy("clock_hour", "part")
            .agg(F.sum("temp").alias("total"), F.count("*").alias("sources"))
        )
        means_df = (
            missing_df.join(neighbour_parts_df.hint("merge"), "place_id")
            .join(part_sums_df.hint("merge"), ["clock_hour", "part"], "left")
            .groupBy(*_PLACE_HOUR_KEY)
            .agg(
                (F.sum("total") / F.sum("sources")).alias("temp"),
                lit(fill_round).alias("fill_round"),
                F.sum("sources").alias("sources"),
            )
        )
        round_df = workspace.keep(means_df)
        frontier_df = drop_nulls(round_df, "temp")
        filled_dfs.append(frontier_df)
        if frontier_df.isEmpty():
            break
        still_missing_df = round_df.where(col("temp").isNull()).select(*_PLACE_HOUR_KEY)
        active_hours_df = frontier_df.select("clock_hour").distinct()
        missing_df = still_missing_df.join(active_hours_df, "clock_hour", "left_semi")
    imputed_df = reduce(DataFrame.union, filled_dfs)
    return with_hour_start(
        gaps_df.join(imputed_df.hint("merge"), _PLACE_HOUR_KEY, "left")
    )


def fill_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the hourly temperatures missing from silver using neighbouring places."""
    return fill_temperatures(
        load(spark, data_dir, "silver_readings"), Workspace(spark, "fill")
    )

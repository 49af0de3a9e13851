"""Nearest-neighbour lookups and neighbourhood aggregates over readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, rint, when

from hyeto.functions.geo import AXES, arc_km
from hyeto.functions.measures import exceeds, is_wet
from hyeto.operators.labelling import drop_nulls
from hyeto.operators.point_index import PointIndex, locate, nearest_points
from hyeto.operators.quantiles import with_median
from hyeto.operators.series import with_hour_start
from hyeto.operators.sizing import repartition_by_row_count
from hyeto.sources.dataset import load
from hyeto.spatial.positions import (
    NEIGHBOUR_RADIUS_KM,
    POSITION,
    latest_positions,
    located_hours,
)
from hyeto.workspace import Workspace

_PLACE_HOUR_KEY = ["place_id", "clock_hour"]


def find_nearest_reporting(
    places: DataFrame, readings: DataFrame, workspace: Workspace, k: int = 3
) -> DataFrame:
    """Find the ``k`` nearest places with readings for each catalogue place, at any distance."""
    query_points = places.select("id", "lat", "lon").toDF("place_id", *POSITION)
    return nearest_points(
        locate(query_points), latest_positions(readings), k, workspace
    ).select(
        col("place_id").alias("catalog_id"),
        "rank",
        col("neighbour_place_id").alias("place_id"),
        "distance_km",
    )


def summarise_nearby_rain(
    readings: DataFrame, workspace: Workspace, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Summarise rain at the neighbours of each hourly reading.

    Returns the total and wet neighbour counts, the maximum neighbour rainfall and the distance to
    the nearest wet neighbour.
    """
    hourly_readings = workspace.keep(located_hours(readings, ["rain_1h"]))
    targets = hourly_readings.drop("rain_1h")
    index = PointIndex(
        hourly_readings.withColumn("wet", is_wet()),
        radius_km,
        workspace,
        on=["clock_hour"],
    )
    neighbour_is_wet = col("neighbour_wet")
    # Add one placeholder row per target so that targets without neighbours stay in the output.
    placeholder_rows = repartition_by_row_count(
        hourly_readings.select(*_PLACE_HOUR_KEY), *_PLACE_HOUR_KEY
    )
    summary = (
        index.within(targets, by=["wet"], totals={"rain_1h": F.max})
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(*_PLACE_HOUR_KEY)
        .agg(
            _count_neighbours_if(neighbour_is_wet.isNotNull()).alias("neighbours"),
            _count_neighbours_if(neighbour_is_wet).alias("wet_neighbours"),
            F.max(when(neighbour_is_wet, col("neighbour_rain_1h"))).alias(
                "max_neighbour_rain"
            ),
            arc_km(F.min(when(neighbour_is_wet, col("chord_km")))).alias(
                "nearest_rain_km"
            ),
            bool_or(neighbour_is_wet & col("chord_km").isNull()).alias("unmeasured"),
        )
    )
    if index.has_crowds:
        # Pre-aggregated index cells have no distance, so run a separate nearest-neighbour search.
        summary = workspace.keep(summary)
        nearest_wet = nearest_points(
            targets.join(summary.where("unmeasured"), _PLACE_HOUR_KEY, "left_semi"),
            hourly_readings.where(is_wet()),
            1,
            workspace,
            radius_km=radius_km,
            on=["clock_hour"],
            exclude_self=True,
        ).select(*_PLACE_HOUR_KEY, "distance_km")
        nearest_rain_km = coalesce("distance_km", "nearest_rain_km")
        summary = summary.join(nearest_wet, _PLACE_HOUR_KEY, "left").withColumn(
            "nearest_rain_km", nearest_rain_km
        )
    return with_hour_start(summary.drop("unmeasured", "distance_km"))


def find_spatial_temperature_outliers(
    readings: DataFrame,
    workspace: Workspace,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    max_difference: float = 10.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Find hourly temperatures more than ``max_difference`` from their neighbours' exact median.

    The median can only differ that much if at least half the neighbours do. That check is applied
    as a pre-filter on whole kelvins, so medians are computed only for the few remaining candidates.
    """
    hourly_readings = workspace.keep(
        drop_nulls(located_hours(readings, ["temp"]), "temp").drop(*POSITION)
    )
    index = PointIndex(
        hourly_readings.withColumn("kelvin", rint("temp")),
        radius_km,
        workspace,
        ["clock_hour"],
    )

    difference = col("neighbour_kelvin") - col("temp")
    deviating_count = greatest(
        _count_neighbours_if(difference >= max_difference - 0.5),
        _count_neighbours_if(-difference >= max_difference - 0.5),
    )
    candidates = (
        index.within(hourly_readings, by=["kelvin"])
        .groupBy(*_PLACE_HOUR_KEY, "temp", *AXES)
        .agg(F.sum("count").alias("neighbours"), deviating_count.alias("far_off"))
        .where(col("neighbours").between(min_neighbours, 2 * col("far_off")))
        .drop("far_off")
    )
    neighbour_temps = index.within(workspace.keep(candidates), by=["temp"])
    return (
        with_median(neighbour_temps, _PLACE_HOUR_KEY, col("neighbour_temp"), "median")
        .groupBy(*_PLACE_HOUR_KEY, "temp", "neighbours")
        .agg(F.max("median").alias("neighbour_temp"))
        .where(
            exceeds(
                F.abs(col("temp") - col("neighbour_temp")), max_difference, decimals=3
            )
        )
        .transform(with_hour_start)
    )


def _count_neighbours_if(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def nearest_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fallback places for each catalogue place, since the API may never return its own ID."""
    places = load(spark, data_dir, "places")
    readings = load(spark, data_dir, "silver_readings")
    return find_nearest_reporting(places, readings, Workspace(spark, "nearest"))


def neighbour_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nearby rain and the distance to it for each place and hour."""
    return summarise_nearby_rain(
        load(spark, data_dir, "silver_readings"), Workspace(spark, "nearby")
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature outliers relative to neighbouring places in the same hour."""
    readings = load(spark, data_dir, "silver_readings")
    return find_spatial_temperature_outliers(readings, Workspace(spark, "contradicted"))

"""Interpolation of hourly rainfall onto a regular latitude/longitude grid."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from hyeto.functions.clock import utc_date
from hyeto.functions.geo import EARTH_RADIUS_KM, haversine, km_of_haversine
from hyeto.functions.measures import rain_amount
from hyeto.operators.series import hour_start
from hyeto.operators.sizing import get_task_count
from hyeto.sources.dataset import load
from hyeto.spatial.positions import NEIGHBOUR_RADIUS_KM, located_hours

# Pads the candidate node range to allow for rounding error; the distance filter drops any extras.
_TOLERANCE_DEGREES = 1e-6
_BAND_DEGREES = 4


def interpolate_rain(
    readings: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    nodes_per_degree: int = 4,
) -> DataFrame:
    """Interpolate rainfall at grid nodes by inverse squared distance weighting within a radius.

    Each reading is exploded to its few nearby nodes, which avoids a join. Range partitioning by
    time and location lets most nodes be aggregated before the shuffle, while still spreading dense
    clusters across tasks. Distances are clamped to a minimum of 1 km.
    """
    num_partitions = get_task_count(readings.sparkSession, readings.count())
    latitude_band = floor(col("latitude") / _BAND_DEGREES)
    partitioned_readings = located_hours(readings, ["rain_1h"]).repartitionByRange(
        num_partitions, utc_date(hour_start()), latitude_band, "longitude", "place_id"
    )
    weight = 1 / F.pow(greatest("distance", lit(1.0)), 2)
    return (
        _with_nodes_in_radius(partitioned_readings, radius_km, nodes_per_degree)
        .groupBy(hour_start().alias("hour_start"), "lat_index", "lon_index")
        .agg(
            count("*").alias("sources"),
            (F.sum(weight * rain_amount()) / F.sum(weight)).alias("rain"),
        )
    )


def _with_nodes_in_radius(
    points: DataFrame, radius_km: float, nodes_per_degree: int
) -> DataFrame:
    """Explode points to nodes in the radius, adding ``lat_index``, ``lon_index``, ``distance``."""
    latitude = col("latitude")
    longitude = col("longitude")
    lon_delta = col("east")
    pole_index = 90 * nodes_per_degree
    antimeridian_index = 180 * nodes_per_degree
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius) + _TOLERANCE_DEGREES
    sin_lon_delta = least(
        math.sin(math.radians(lat_delta)) / cos(radians(latitude)), lit(1.0)
    )
    # Null when the radius includes a pole, where every longitude is in range.
    lon_delta_expr = when(
        F.abs(latitude) + lat_delta < 90, degrees(asin(sin_lon_delta))
    )

    lat_indices = sequence(
        greatest(ceil((latitude - lat_delta) * nodes_per_degree), lit(-pole_index)),
        least(floor((latitude + lat_delta) * nodes_per_degree), lit(pole_index)),
    )
    lon_indices = sequence(
        coalesce(
            ceil((longitude - lon_delta) * nodes_per_degree), lit(-antimeridian_index)
        ),
        coalesce(
            floor((longitude + lon_delta) * nodes_per_degree),
            lit(antimeridian_index - 1),
        ),
    )
    # Precompute the haversine terms shared by all nodes in a grid row.
    row_latitude = col("row") / nodes_per_degree
    row_terms = {
        "along": haversine(row_latitude - latitude),
        "narrowing": cos(radians(latitude)) * cos(radians(row_latitude)),
    }
    lon_term = col("narrowing") * haversine(
        col("column") / nodes_per_degree - longitude
    )
    node_columns = {
        "lat_index": col("row").cast("int"),
        "lon_index": (
            pmod(col("column") + antimeridian_index, 2 * antimeridian_index)
            - antimeridian_index
        ).cast("int"),
        "distance": km_of_haversine(col("share")),
    }
    return (
        points.withColumn("east", lon_delta_expr)
        .withColumn("row", explode(lat_indices))
        .withColumns(row_terms)
        .withColumn("column", explode(lon_indices))
        .withColumn("share", col("along") + lon_term)
        .where(col("share") <= math.sin(angular_radius / 2) ** 2)
        .withColumns(node_columns)
    )


def rain_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly rainfall from silver readings onto a quarter-degree grid."""
    return interpolate_rain(load(spark, data_dir, "silver_readings"))

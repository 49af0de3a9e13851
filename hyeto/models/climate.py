"""Cluster places into climate types by their average weather."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from hyeto.functions.measures import is_wet
from hyeto.operators.labelling import drop_nulls
from hyeto.operators.series import get_latest_hourly_readings
from hyeto.sources.dataset import load
from hyeto.workspace import Workspace

PROFILE_COLUMNS = ("mean_temp", "mean_humidity", "mean_wind_speed", "wet_share")

_AVERAGED_MEASURES = ("temp", "humidity", "wind_speed")
# K-means can converge to a poor local optimum. Restart it while the unexplained fraction of the
# variance exceeds this threshold.
_ACCEPTABLE_COST = 0.45
_MAX_STARTS = 5


def build_climate_profiles(readings: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute ``PROFILE_COLUMNS`` for each place.

    Only places with at least ``min_hours`` hourly readings and all three means are included.
    """
    profiles = (
        get_latest_hourly_readings(readings, [*_AVERAGED_MEASURES, "rain_1h"])
        .groupBy("place_id")
        .agg(
            count("*").alias("hours"),
            *(avg(name).alias(f"mean_{name}") for name in _AVERAGED_MEASURES),
            avg(is_wet().cast("double")).alias("wet_share"),
        )
    )
    return drop_nulls(profiles.where(col("hours") >= min_hours), *PROFILE_COLUMNS).drop(
        "hours"
    )


def cluster_profiles(
    profiles: DataFrame, centres_dir: str, workspace: Workspace, num_clusters: int = 5
) -> DataFrame:
    """Assign each profile a ``cluster`` using k-means on features scaled to unit variance.

    The cluster centres are written to ``centres_dir`` in the original, unscaled units.
    """
    profiles, num_places = workspace.keep_counted(profiles)
    stddevs = profiles.agg(*map(stddev_pop, PROFILE_COLUMNS)).first()
    scaled_cols = [
        col(name) / stddev for name, stddev in zip(PROFILE_COLUMNS, stddevs) if stddev
    ]

    cluster = lit(0)
    if scaled_cols:
        centres = _fit_centres(
            profiles,
            scaled_cols,
            num_clusters,
            _ACCEPTABLE_COST * num_places * len(scaled_cols),
        )
        cluster = _nearest_centre(
            scaled_cols,
            _reseed_empty_clusters(profiles, scaled_cols, centres, num_clusters),
        )["cluster"]
    clustered = profiles.withColumn("cluster", cluster)
    clustered.groupBy("cluster").agg(
        count("*").alias("places"), *(avg(name).alias(name) for name in PROFILE_COLUMNS)
    ).write.parquet(centres_dir, mode="overwrite")
    return clustered


def _fit_centres(
    profiles: DataFrame,
    scaled_cols: list[Column],
    num_clusters: int,
    cost_threshold: float,
) -> list[list[float]]:
    features_df = profiles.select(
        array_to_vector(array(*scaled_cols)).alias("features")
    )
    fits = []
    for seed in range(_MAX_STARTS):
        model = KMeans(k=num_clusters, seed=seed, tol=0.01).fit(features_df)
        fits.append(
            (model.summary.trainingCost, [c.tolist() for c in model.clusterCenters()])
        )
        if fits[-1][0] <= cost_threshold:
            break
    return sorted(min(fits)[1])


def _reseed_empty_clusters(
    profiles: DataFrame,
    scaled_cols: list[Column],
    centres: list[list[float]],
    num_clusters: int,
) -> list[list[float]]:
    """Reseed each cluster that k-means left empty at the profile farthest from any centre."""
    while True:
        nonempty_clusters = (
            profiles.select(
                array(*scaled_cols).alias("point"),
                _nearest_centre(scaled_cols, centres).alias("to"),
            )
            .groupBy("to.cluster")
            .agg(F.max(struct("to.distance", "point")).alias("farthest"))
            .collect()
        )
        distance, point = max(row.farthest for row in nonempty_clusters)
        centres = [centres[row.cluster] for row in sorted(nonempty_clusters)]
        if len(centres) == num_clusters or distance == 0:
            return centres
        centres.append(point)


def _nearest_centre(scaled_cols: list[Column], centres: list[list[float]]) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and ``cluster`` index."""
    candidates = (
        struct(
            sum(
                F.pow(feature - coord, 2) for feature, coord in zip(scaled_cols, centre)
            ).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centre in enumerate(centres)
    )
    return array_min(array(*candidates))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the places in the silver readings table into five climate types."""
    workspace = Workspace(spark, "climate")
    profiles = build_climate_profiles(load(spark, data_dir, "silver_readings"))
    return cluster_profiles(profiles, workspace.path("centres"), workspace)

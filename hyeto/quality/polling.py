"""Data quality checks for catalogue entries that are not polled as intended."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    posexplode,
    when,
)

from hyeto.functions.geo import great_circle_km, is_valid_position
from hyeto.functions.names import slug
from hyeto.operators.components import with_component
from hyeto.operators.fetches import get_recorded_fetches, is_success
from hyeto.operators.running import with_cumulative_aggregates
from hyeto.operators.salting import salted_join
from hyeto.operators.schedule import bucketed_cross_join
from hyeto.plans.ingest import load_recorded_ingest
from hyeto.schemas import BRONZE_SLOT_KEY, INGEST_HOUR_KEY, REQUEST_KEY
from hyeto.sources.dataset import load
from hyeto.workspace import Workspace


def find_failure_streaks(
    fetches: DataFrame, places: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the failed run count and the longest and current failure streak per failing place.

    Runs in which every place fails are excluded, as they say nothing about an individual place.
    The rest are numbered, and streaks are derived from gaps in a place's successful run numbers.
    """
    successes = workspace.keep(
        fetches.where(is_success()).select(*REQUEST_KEY, "started_at")
    )
    runs = successes.select("run_id", "started_at", lit(1).alias("runs")).distinct()
    runs, run_count = workspace.keep_counted(runs)
    numbered_runs = with_cumulative_aggregates(
        runs, "started_at", {"runs": F.sum}, then_by=["run_id"]
    )

    run_number = col("runs_so_far")
    prev_run_number = lag(run_number, default=0).over(
        Window.partitionBy("catalog_id").orderBy(run_number)
    )
    streak_stats = (
        successes.join(numbered_runs, ["run_id", "started_at"])
        .withColumn("streak", run_number - prev_run_number - 1)
        .groupBy("catalog_id")
        .agg(
            (run_count - count("*")).alias("failed_runs"),
            greatest(F.max("streak"), run_count - F.max(run_number)).alias(
                "longest_streak"
            ),
            (run_count - F.max(run_number)).alias("current_streak"),
            F.max("started_at").alias("last_success_at"),
        )
    )
    return (
        places.select(col("id").alias("catalog_id"))
        .join(streak_stats, "catalog_id", "left")
        .fillna(run_count, ["failed_runs", "longest_streak", "current_streak"])
        .where(col("failed_runs") > 0)
    )


def find_missing_files(places: DataFrame, files: DataFrame) -> DataFrame:
    """Return the places whose file is ``absent`` or ``empty``, for each ingest hour with files."""
    place_slugs = places.select(
        col("id").alias("catalog_id"), slug("name").alias("slug")
    )
    ingest_hours = files.select(*INGEST_HOUR_KEY).distinct()
    # Look up files once per slug, even when several places share it.
    expected_files = bucketed_cross_join(
        place_slugs.select("slug").distinct(), "slug", ingest_hours
    )
    landed_files = files.select(*BRONZE_SLOT_KEY, (col("body") == "").alias("empty"))
    reason = when(col("empty").isNull(), "absent").when(col("empty"), "empty")
    missing_files = (
        expected_files.join(landed_files, list(BRONZE_SLOT_KEY), "left")
        .select(
            *INGEST_HOUR_KEY, col("slug").alias("missing_slug"), reason.alias("reason")
        )
        .where(col("reason").isNotNull())
    )
    return missing_files.join(
        place_slugs, col("missing_slug").eqNullSafe(col("slug"))
    ).select(*INGEST_HOUR_KEY, "catalog_id", "slug", "reason")


def find_slug_collisions(places: DataFrame) -> DataFrame:
    """Return the places with a non-unique slug, and the number of places that share it."""
    place_slugs = places.select("id", "name", slug("name").alias("slug"))
    slug_counts = place_slugs.groupBy("slug").agg(count("*").alias("sharing_places"))
    return place_slugs.join(
        slug_counts.where(col("sharing_places") > 1), "slug"
    ).select("id", "name", "slug", "sharing_places")


def find_id_mismatches(records: DataFrame, places: DataFrame) -> DataFrame:
    """Return the count, time range and distance per mismatched pair of requested and returned ids.

    The distance is from the catalogue's position to the position in the last ingested response.
    """
    mismatches = (
        records.where(col("id") != col("catalog_id"))
        .select(
            "record_id",
            "catalog_id",
            "fetched_at",
            col("id").alias("place_id"),
            "coord.*",
        )
        .distinct()
        .groupBy("catalog_id", "place_id")
        .agg(
            count("*").alias("records"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            max_by("lat", "record_id").alias("latitude"),
            max_by("lon", "record_id").alias("longitude"),
        )
    )
    requested_places = places.select(col("id").alias("catalog_id"), "lat", "lon")
    known_ids = places.select(
        col("id").alias("place_id"), lit(True).alias("in_catalog")
    )
    distance = when(
        is_valid_position("lat", "lon") & is_valid_position(),
        great_circle_km(*map(col, ("lat", "lon", "latitude", "longitude"))),
    )
    return (
        mismatches.join(requested_places, "catalog_id", "left")
        .join(known_ids, "place_id", "left")
        .select(
            "catalog_id",
            "place_id",
            "records",
            "first_fetched_at",
            "last_fetched_at",
            col("in_catalog").isNotNull().alias("in_catalog"),
            distance.alias("distance_km"),
        )
    )


def find_connected_ids(records: DataFrame, workspace: Workspace) -> DataFrame:
    """Group ids into connected components, with an edge from each requested id to the returned id."""
    edges = workspace.keep(
        records.select(col("catalog_id").alias("a"), col("id").alias("b")).distinct()
    )
    vertices = (
        edges.select(posexplode(array("a", "b")).alias("end", "member_id"))
        .where(col("member_id").isNotNull())
        .groupBy("member_id")
        .agg((F.min("end") == 0).alias("polled"))
    )
    members = workspace.keep(with_component(vertices, "member_id", edges, workspace))
    component_stats = members.groupBy("component").agg(
        F.min("member_id").alias("group_id"),
        count("*").alias("group_size"),
        count_if("polled").alias("polled_members"),
    )
    return salted_join(members, component_stats, "component", "member_id").drop(
        "component", "polled"
    )


def failing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report places that fail across ingest runs, so their catalogue entries can be fixed."""
    places, runs, service = load_recorded_ingest(spark, data_dir)
    fetches = get_recorded_fetches(places, runs, service)
    return find_failure_streaks(fetches, places, Workspace(spark, "streaks"))


def missing_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing or empty bronze files to fetch when resuming an interrupted ingest."""
    places = load(spark, data_dir, "places")
    files = load(spark, data_dir, "bronze_files")
    return find_missing_files(places, files)


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report places that share a file name, and so overwrite each other's readings."""
    return find_slug_collisions(load(spark, data_dir, "places"))


def catalog_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue ids for which the API returns a different place id."""
    records = load(spark, data_dir, "bronze_readings")
    return find_id_mismatches(records, load(spark, data_dir, "places"))


def place_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that resolve to one another; polling more than one per group may be redundant."""
    return find_connected_ids(
        load(spark, data_dir, "bronze_readings"), Workspace(spark, "identity")
    )

"""Scalability tests: check that query plans are efficient and hot keys do not skew shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lead,
    lit,
    rand,
    randn,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from hyeto.functions.clock import DAY
from hyeto.operators.cleaning import with_calendar_columns
from hyeto.operators.labelling import label_readings
from hyeto.operators.salting import SALT, salt_hot_keys, salted_join
from hyeto.operators.schedule import bucketed_cross_join
from hyeto.plans import backfill, ingest, rebuild, steps
from hyeto.quality import polling, readings, records
from hyeto.schemas import READING_KEY
from hyeto.sources.dataset import load, table_path
from hyeto.sources.layers import silver_table
from hyeto.sources.stored_table import StoredTable
from hyeto.weather import predictability, series, summaries
from hyeto.workspace import Workspace
from tests.helpers import START_EPOCH_SECONDS, collect_sorted_rows

ROWS = 60_000
DAYS = 100
# Smaller shuffles contain aggregates, which have too few keys to distribute evenly.
LARGE_SHUFFLE_BYTES = 100_000
MAX_PARTITION_SHARE = 0.3


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write skewed data: half of silver is one place, and half of bronze duplicates one reading."""
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    row_id = col("number")
    is_hot_key = row_id % 2 == 0
    place_id = when(is_hot_key, 0).otherwise(row_id % 1000)
    seconds = START_EPOCH_SECONDS + row_id * (DAYS * DAY // ROWS)
    temp = 270 + 20 * rand(1)
    rain = greatest(randn(2), lit(0.0))
    base_df = spark.range(0, ROWS, 1, 2).toDF("number")
    silver_columns = {
        "place_id": place_id,
        "timestamp": timestamp_seconds(seconds),
        "rain_1h": rain,
        **dict.fromkeys(("place_name", "country"), lit("X")),
        **dict.fromkeys(("latitude", "longitude", "temp", "wind_speed"), temp),
        **dict.fromkeys(("cloud_cover", "pressure", "humidity"), F.hash(row_id) % 100),
    }
    bronze_columns = {
        "record_id": row_id,
        "catalog_id": place_id,
        "fetched_at": timestamp_seconds(seconds),
        "id": place_id,
        "dt": when(is_hot_key, START_EPOCH_SECONDS).otherwise(seconds),
        "main": struct(temp.alias("temp")),
    }
    for table, columns in (
        ("silver_readings", silver_columns),
        ("bronze_readings", bronze_columns),
    ):
        base_df.withColumns(columns).write.parquet(table_path(output_dir, table))
    return output_dir


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def measure_shuffle_sizes(df):
    """Execute the query and yield the partition sizes, in bytes, of each shuffle."""
    df.toArrow()
    stack = [get_executed_plan(df)]
    while stack:
        node = stack.pop()
        node_name = node.nodeName()
        if node_name == "ShuffleQueryStage" and node.mapStats().isDefined():
            yield list(node.mapStats().get().bytesByPartitionId())
        if node_name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]


def largest_partition_share(shuffles):
    return max(
        max(sizes) / sum(sizes)
        for sizes in shuffles
        if sum(sizes) > LARGE_SHUFFLE_BYTES
    )


def test_skew_check_detects_window_partitioned_only_by_place(spark, skewed_dir):
    place_window = Window.partitionBy("place_id").orderBy("timestamp")
    silver_df = load(spark, skewed_dir, "silver_readings")
    naive_df = silver_df.withColumn("next", lead("rain_1h").over(place_window))
    assert (
        largest_partition_share(measure_shuffle_sizes(naive_df)) > MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize(
    "query",
    [
        steps.dedup_observations,
        steps.lead_next_rain,
        rebuild.gold_true_next_hour,
        readings.place_attribute_history,
        readings.stuck_value_runs,
        readings.temperature_outliers,
        records.conflicting_duplicates,
        records.layer_reconciliation,
        records.reading_lateness,
        predictability.measure_correlations,
        series.hourly_resample,
        series.pressure_tendency,
        series.rain_spells,
        series.rolling_rain_totals,
        series.time_to_next_rain,
        summaries.daily_place_summary,
    ],
)
def test_hot_keys_do_not_skew_shuffle_partitions(spark, skewed_dir, monkeypatch, query):
    shuffles, original_keep = [], Workspace.keep

    def instrumented_keep(workspace, df):
        shuffles.extend(measure_shuffle_sizes(df))
        return original_keep(workspace, df)

    monkeypatch.setattr(Workspace, "keep", instrumented_keep)
    shuffles.extend(measure_shuffle_sizes(query(spark, skewed_dir)))
    assert largest_partition_share(shuffles) < MAX_PARTITION_SHARE


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_join_distributes_giant_component_across_partitions(
    spark, without_broadcasts
):
    component = (
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 500).alias("component")
    )
    members_df = spark.range(ROWS).select(xxhash64("id").alias("member"), component)
    names_df = spark.range(400).select(
        col("id").alias("component"), (-col("id")).alias("name")
    )
    unsalted_df = members_df.join(names_df, "component", "left")
    salted_df = salted_join(members_df, names_df, "component", "member", "left")
    assert (
        largest_partition_share(measure_shuffle_sizes(salted_df))
        < MAX_PARTITION_SHARE
        < largest_partition_share(measure_shuffle_sizes(unsalted_df))
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


def test_cross_join_parallelism_scales_with_row_count(spark):
    hours_df = spark.range(50).toDF("hour")
    joined_df = bucketed_cross_join(spark.range(400), "id", hours_df, rows_per_task=500)
    sizes_df = (
        joined_df.groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
    )
    total_rows, max_partition_rows = sizes_df.first()
    assert total_rows == 20_000 and max_partition_rows <= 1500


def test_salting_splits_only_hot_keys_and_preserves_join_result(spark, work):
    join_key = when(col("id") < 900, 0).otherwise(col("id") % 5).alias("key")
    left_df = spark.range(1000).select("id", join_key)
    right_df = spark.range(6).select(
        col("id").alias("partner"), (col("id") % 3).alias("key")
    )
    salted_df, replicated_df = salt_hot_keys(
        left_df, right_df, ["key"], "id", 100, work
    )

    expected = collect_sorted_rows(left_df.join(right_df, "key"), "id", "partner")
    assert (
        collect_sorted_rows(
            salted_df.join(replicated_df, ["key", SALT]), "id", "partner"
        )
        == expected
    )
    assert salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 150
    assert collect_sorted_rows(replicated_df.groupBy("key").count()) == [
        (0, 20),
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize(
    "query",
    [
        ingest.ingest_run_summary,
        polling.missing_bronze_files,
        steps.split_failed_fetches,
        steps.scan_raw_json,
        steps.dedup_observations,
        steps.label_rain,
    ],
)
def test_layer_plans_avoid_python_udfs_and_nested_loop_joins(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir)).toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def test_labelled_rows_need_no_extra_sort_before_write(spark, odd_dir):
    gold_df = label_readings(
        load(spark, odd_dir, "silver_readings"), in_date_order=True
    )
    plan = get_executed_plan(
        gold_df.sortWithinPartitions("date", *READING_KEY)
    ).toString()
    post_window_plan = plan.partition("Window")[0]
    assert "Sort" not in post_window_plan and "Exchange" not in post_window_plan


def test_scan_prunes_unused_columns(spark, odd_dir):
    plan = get_executed_plan(steps.lead_next_rain(spark, odd_dir)).toString()
    expected_schema = "place_id:bigint,timestamp:timestamp,rain_1h:double"
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {expected_schema}


def test_backfill_prunes_date_partitions_in_every_scan(
    spark, odd_dir, tmp_path, monkeypatch
):
    silver = silver_table(spark, f"{tmp_path}/silver")
    silver.overwrite(with_calendar_columns(load(spark, odd_dir, "silver_readings")))
    written_dfs = []
    monkeypatch.setattr(
        StoredTable, "replace", lambda _table, df, *_, **__: written_dfs.append(df)
    )
    backfill.backfill_gold(
        silver.read(), f"{tmp_path}/gold", date(2025, 10, 3), date(2025, 10, 4)
    )
    filters = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_executed_plan(*written_dfs).toString()
    )
    assert filters and all(">= 2025-10-0" in condition for condition in filters)

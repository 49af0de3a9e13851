"""Check shuffle volume, partition sizes and broadcasts, using synthetic weather data."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    md5,
    pmod,
    randn,
    sequence,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
)

from hyeto.functions.clock import HOUR
from hyeto.operators import sizing
from hyeto.operators.labelling import label_readings
from hyeto.plans import backfill, incremental
from hyeto.sources.dataset import load, table_path
from hyeto.spatial import gap_filling, neighbours, rain_map
from hyeto.streaming.live_tables import hourly_rain_table, update_hourly_rain
from hyeto.weather import series
from tests.helpers import START_EPOCH_SECONDS, collect_sorted_rows, write_table
from tests.test_scale import (
    MAX_PARTITION_SHARE,
    largest_partition_share,
    get_executed_plan,
    measure_shuffle_sizes,
)

GRID_SIZE = 20
HOURS = 48
NUM_READINGS = GRID_SIZE * GRID_SIZE * HOURS


@pytest.fixture(scope="module")
def weather_dir(spark, tmp_path_factory):
    """Write hourly readings for a grid of places about 15 km apart, with rain bands moving east."""
    output_dir = str(tmp_path_factory.mktemp("weather"))
    row_id = col("number")
    place_id = floor(row_id / HOURS)
    hour = row_id % HOURS
    grid_row = floor(place_id / GRID_SIZE)
    grid_column = place_id % GRID_SIZE
    latitude = 0.14 * grid_row + F.hash(place_id) % 1000 / 50_000
    longitude = 0.14 * grid_column + F.hash(-place_id) % 1000 / 50_000
    seconds = START_EPOCH_SECONDS + hour * HOUR + pmod(F.hash(row_id), lit(600))
    rain = when(pmod(grid_column - 2 * hour, lit(16)) < 6, 1.5).otherwise(0.0)
    temp = F.round(285 + randn(1), 2) + when(row_id % 997 == 0, 20).otherwise(0)
    name = md5(place_id.cast("string"))
    silver_columns = {
        "place_id": place_id,
        "place_name": name,
        "latitude": latitude,
        "longitude": longitude,
        "timestamp": timestamp_seconds(seconds),
        "temp": temp,
        "rain_1h": rain,
    }
    bronze_columns = {
        "record_id": row_id,
        "catalog_id": place_id,
        "id": place_id,
        "name": name,
        "dt": seconds + 24 * HOUR,
        "coord": struct(longitude.alias("lon"), latitude.alias("lat")),
        "main": struct(temp.alias("temp")),
    }
    base_df = spark.range(0, NUM_READINGS, 1, 1).toDF("number")
    base_df.withColumns(silver_columns).write.parquet(
        table_path(output_dir, "silver_readings")
    )
    fetch_ordered_df = base_df.withColumns(bronze_columns).sortWithinPartitions("dt")
    fetch_ordered_df.write.parquet(table_path(output_dir, "bronze_readings"))
    return output_dir


@pytest.fixture
def shuffles_in(monkeypatch):
    """Return a function that runs a job and collects shuffle sizes for its writes and result."""

    def run_job(job, *job_args):
        shuffles = []

        def instrument(write):
            def instrumented_write(writer, *args, **options):
                shuffles.extend(measure_shuffle_sizes(writer._df))
                write(writer, *args, **options)

            return instrumented_write

        with monkeypatch.context() as patch:
            for name in ("parquet", "save"):
                patch.setattr(
                    DataFrameWriter, name, instrument(getattr(DataFrameWriter, name))
                )
            result_df = job(*job_args)
        return (
            shuffles
            if result_df is None
            else [*shuffles, *measure_shuffle_sizes(result_df)]
        )

    return run_job


def bytes_per_reading(shuffles):
    return sum(map(sum, shuffles)) / NUM_READINGS


def test_stale_date_detection_shuffles_only_label_inputs(spark, weather_dir):
    silver_df = load(spark, weather_dir, "silver_readings")
    stale_df = backfill.find_stale_dates(
        silver_df, label_readings(silver_df.where("place_id > 0"))
    )
    assert bytes_per_reading(measure_shuffle_sizes(stale_df)) < 36


def test_refresh_shuffles_incoming_rows_in_series_order(
    spark, weather_dir, shuffles_in
):
    shuffles = shuffles_in(incremental.gold_incremental_refresh, spark, weather_dir)
    assert bytes_per_reading(shuffles) < 175


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ROWS_PER_TASK and return the number of tasks the readings then require."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", NUM_READINGS // 40)
    return 40


def test_batch_parallelism_scales_with_row_count(
    spark, weather_dir, tmp_path, shuffles_in, small_tasks
):
    write_table(
        tmp_path,
        "places",
        [{"id": n, "country": "GB"} for n in range(GRID_SIZE * GRID_SIZE)],
    )
    batch_df = load(spark, weather_dir, "bronze_readings")
    places_df = load(spark, tmp_path, "places")
    shuffles = shuffles_in(
        update_hourly_rain, batch_df.union(batch_df), str(tmp_path), places_df
    )
    *hash_shuffles, _write_shuffle = (
        sizes for sizes in shuffles if sum(sizes) > 5 * NUM_READINGS
    )
    assert min(map(len, hash_shuffles)) >= small_tasks
    counts_df = hourly_rain_table(spark, str(tmp_path)).read()
    assert (
        collect_sorted_rows(counts_df, "readings") == [(GRID_SIZE * GRID_SIZE,)] * HOURS
    )


def test_merge_uses_single_shuffle(spark, weather_dir, tmp_path, shuffles_in):
    batch_df = load(spark, weather_dir, "bronze_readings")
    for _ in range(2):
        assert (
            len(shuffles_in(incremental.merge_silver, batch_df, f"{tmp_path}/silver"))
            == 1
        )


def test_merge_splits_large_date_partitions_and_deduplicates(
    spark, weather_dir, tmp_path, shuffles_in, small_tasks
):
    batch_df = load(spark, weather_dir, "bronze_readings")
    duplicate_id = explode(sequence(lit(NUM_READINGS), lit(2 * NUM_READINGS)))
    duplicates_df = batch_df.where("record_id = 0").withColumn(
        "record_id", duplicate_id
    )
    duplicates_df = duplicates_df.withColumn("name", col("record_id").cast("string"))
    shuffles = shuffles_in(
        incremental.merge_silver, batch_df.union(duplicates_df), f"{tmp_path}/silver"
    )
    assert largest_partition_share(shuffles) < MAX_PARTITION_SHARE
    merged = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/silver"), "timestamp", "place_name"
    )
    assert len(merged) == NUM_READINGS
    assert [name for _, name in merged if len(name) < 32] == [str(2 * NUM_READINGS)]


def test_rain_map_aggregates_grid_nodes_before_shuffle(spark, weather_dir):
    assert (
        bytes_per_reading(
            measure_shuffle_sizes(rain_map.rain_map_grid(spark, weather_dir))
        )
        < 39
    )


def test_temperature_check_shuffles_each_position_once_per_day(
    spark, weather_dir, shuffles_in
):
    shuffles = shuffles_in(neighbours.neighbour_temperature_check, spark, weather_dir)
    assert bytes_per_reading(shuffles) < 145


def test_resampling_parallelism_scales_with_row_count(spark, weather_dir, small_tasks):
    resampled_df = series.hourly_resample(spark, weather_dir)
    assert (
        "Aggregate"
        not in get_executed_plan(resampled_df).toString().rpartition("Exchange")[2]
    )
    assert min(map(len, measure_shuffle_sizes(resampled_df))) >= small_tasks


def test_gap_filling_does_not_broadcast_values_or_neighbourhoods(
    spark, weather_dir, work
):
    broadcast_columns = set()
    original_keep = work.keep

    def instrumented_keep(df):
        df.toArrow()
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for exchange_input in re.findall(r"\) BroadcastExchange\nInput.*", plan):
            broadcast_columns.update(re.findall(r"(\w+)#", exchange_input))
        return original_keep(df)

    work.keep = instrumented_keep
    with_gaps_df = load(spark, weather_dir, "silver_readings").where("temp < 286")
    assert not work.keep(gap_filling.fill_temperatures(with_gaps_df, work)).isEmpty()
    assert "clock_hour" in broadcast_columns and not broadcast_columns & {
        "temp",
        "part",
    }


def test_neighbour_rain_shuffles_each_position_once_per_day(
    spark, weather_dir, shuffles_in
):
    assert (
        bytes_per_reading(shuffles_in(neighbours.neighbour_rain, spark, weather_dir))
        < 120
    )


def test_time_to_next_rain_parallelism_scales_with_row_count(
    spark, weather_dir, small_tasks
):
    result_df = series.time_to_next_rain(spark, weather_dir)
    sizes_df = result_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("seconds_to_rain")
    )
    assert (
        max(size for _, size, _ in sizes_df.collect())
        < 2.5 * NUM_READINGS / small_tasks
    )

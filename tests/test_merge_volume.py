"""Test shuffle volume and output files for silver copies and merges, using synthetic weather data."""

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from hyeto.functions.clock import DAY
from hyeto.operators import sizing
from hyeto.operators.cleaning import extract_readings, with_calendar_columns
from hyeto.operators.dedup import deduplicate_clustered
from hyeto.plans.incremental import silver_merge
from hyeto.schemas import READING_KEY
from hyeto.sources.dataset import load
from hyeto.sources.layers import silver_table
from tests import test_shuffle_volume as volume
from tests.helpers import list_partition_files
from tests.test_scale import measure_shuffle_sizes

weather_dir = volume.weather_dir
shuffles_in = volume.shuffles_in


def test_salting_dates_adds_minimal_shuffle_overhead(spark, weather_dir, monkeypatch):
    def measure_shuffle_bytes_per_reading():
        readings_df = with_calendar_columns(
            extract_readings(load(spark, weather_dir, "bronze_readings"))
        )
        deduplicated_df = deduplicate_clustered(
            readings_df, ["date"], READING_KEY, ["temp"]
        )
        return volume.bytes_per_reading(measure_shuffle_sizes(deduplicated_df))

    baseline_bytes = measure_shuffle_bytes_per_reading()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", volume.NUM_READINGS // 4)
    assert measure_shuffle_bytes_per_reading() < 1.1 * baseline_bytes


def test_merge_target_copy_is_not_shuffled(spark, weather_dir, shuffles_in):
    assert len(shuffles_in(silver_merge, spark, weather_dir)) == 1


def test_copy_writes_one_file_per_date_from_unclustered_input(
    spark, weather_dir, tmp_path
):
    readings_df = load(spark, weather_dir, "silver_readings").repartition(4)
    shifted_timestamp = timestamp_seconds(
        unix_seconds("timestamp") + col("place_id") % 10 * DAY
    )
    silver = silver_table(spark, str(tmp_path))
    silver.copy_from(
        with_calendar_columns(readings_df.withColumn("timestamp", shifted_timestamp))
    )
    assert [
        len(file_names) for file_names in list_partition_files(tmp_path).values()
    ] == [1] * 11
    assert silver.read().count() == volume.NUM_READINGS


@pytest.mark.parametrize(
    "chosen, bounded", [("1GB", 2**25), ("16m", 2**24), ("4096", 2**12)]
)
def test_bounded_scans_caps_and_restores_max_partition_bytes(spark, chosen, bounded):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    session.conf.set(config_key, chosen)
    with pytest.raises(InterruptedError), sizing.bounded_scans(session):
        assert session.conf.get(config_key) == str(bounded)
        raise InterruptedError
    assert session.conf.get(config_key) == chosen

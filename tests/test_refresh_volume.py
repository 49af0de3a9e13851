"""Check per-task data volume during an incremental label refresh, using synthetic weather data."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from hyeto.operators import sizing
from hyeto.operators.cleaning import clean_payloads, with_calendar_columns
from hyeto.operators.dedup import deduplicate, deduplicate_clustered
from hyeto.plans.incremental import refresh_gold
from hyeto.plans.rebuild import rebuild_gold
from hyeto.schemas import READING_KEY
from hyeto.sources.dataset import load, table_path
from tests import test_shuffle_volume as volume
from tests.helpers import make_reading, create_readings_df, collect_sorted_rows
from tests.test_scale import get_executed_plan

weather_dir = volume.weather_dir
small_tasks = volume.small_tasks


def test_refresh_sort_sizes_are_bounded(
    spark, weather_dir, tmp_path, work, small_tasks, monkeypatch
):
    rebuild_gold(spark, table_path(weather_dir, "silver_readings"), str(tmp_path))
    writes = []

    def instrument(write):
        def instrumented_write(writer, *args, **options):
            df = writer._df
            if {"place_name", "change"} & set(df.columns):
                partition_ids = df.select(
                    "*", spark_partition_id().alias("task")
                ).toArrow()["task"]
                max_rows = max(partition_ids.value_counts().field("counts").to_pylist())
                split_bytes = (
                    spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
                )
                writes.append(
                    (
                        max_rows,
                        split_bytes,
                        get_executed_plan(df.select("*")).toString(),
                    )
                )
            write(writer, *args, **options)

        return instrumented_write

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, instrument(getattr(DataFrameWriter, name))
        )
    incoming_df = clean_payloads(
        load(spark, weather_dir, "bronze_readings"), ["record_id"], in_date_order=True
    )
    refresh_gold(incoming_df, str(tmp_path), work)

    clean_write, changelog_write, merge_write, publish_write = writes
    assert (
        max(max_rows for max_rows, _, _ in (clean_write, changelog_write, merge_write))
        < 2.5 * sizing.ROWS_PER_TASK
    )
    assert (
        max(split_bytes for _, split_bytes, _ in (clean_write, publish_write))
        <= sizing.FILE_BYTES_PER_BUCKET
    )
    post_window_plan = merge_write[2].partition("Window")[0]
    assert "Sort" not in post_window_plan and "Exchange" not in post_window_plan
    for path in tmp_path.glob("date=*/*.parquet"):
        keys = pq.read_table(path, columns=list(READING_KEY))
        assert keys == keys.sort_by([(name, "ascending") for name in READING_KEY])


def test_clustered_deduplication_handles_null_keys_duplicates_and_empty_input(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 3)
    edge_cases = [
        make_reading(1, 0),
        make_reading(1, 0, 2.0),
        make_reading(None, 0),
        make_reading(2, 10**6),
    ]
    edge_cases += [
        {**make_reading(place_id, 0), "timestamp": None} for place_id in (1, None)
    ]
    for rows in (edge_cases, edge_cases * 2, []):
        readings_df = with_calendar_columns(create_readings_df(spark, rows))
        deduplicated_df = deduplicate_clustered(
            readings_df, ["date"], READING_KEY, ["rain_1h"]
        )
        assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
            deduplicate(readings_df, READING_KEY, ["rain_1h"])
        )

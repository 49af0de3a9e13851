"""Tests for row evaluation counts during silver upserts and schema widening, using synthetic payloads."""

from pyspark.sql import functions as F

from hyeto.functions.clock import DAY
from hyeto.operators.cleaning import with_calendar_columns
from hyeto.plans.widening import (
    EXTRA_PAYLOAD_FIELDS,
    widen_silver,
    widened_silver_table,
)
from hyeto.sources.layers import silver_table
from hyeto.workspace import Workspace
from tests.helpers import (
    START_EPOCH_SECONDS,
    at,
    with_row_counter,
    list_partition_files,
    make_reading,
    create_readings_df,
    collect_sorted_rows,
    write_files,
)
from tests.test_bronze import make_json_line


def test_upsert_evaluates_input_rows_once(spark, tmp_path):
    silver = silver_table(spark, str(tmp_path))
    silver.overwrite(
        with_calendar_columns(
            create_readings_df(spark, [make_reading(1, 0), make_reading(2, DAY)])
        )
    )
    new_readings = [
        make_reading(1, 0, 2.0),
        make_reading(1, 0, 2.0),
        make_reading(None, 0, 3.0),
    ]
    rows_evaluated = spark.sparkContext.accumulator(0)
    for rows in (new_readings, []):
        silver.upsert(
            with_row_counter(
                with_calendar_columns(create_readings_df(spark, rows)), rows_evaluated
            )
        )
    assert collect_sorted_rows(silver.read(), "place_id", "rain_1h") == [
        (1, 2.0),
        (2, 0.0),
        (None, 3.0),
    ]
    assert rows_evaluated.value == len(new_readings)


def test_widening_reads_sources_once(spark, tmp_path, monkeypatch):
    silver = silver_table(spark, f"{tmp_path}/silver")
    silver.overwrite(
        with_calendar_columns(
            create_readings_df(spark, [make_reading(1, 0), make_reading(2, 0)])
        )
    )
    write_files(
        tmp_path / "bronze",
        {f"{n}.json": make_json_line(n, visibility=n) for n in (1, 2)},
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_keep = Workspace.keep
    monkeypatch.setattr(
        Workspace,
        "keep",
        lambda work, df: with_row_counter(original_keep(work, df), rows_read),
    )
    widen_silver(spark, f"{tmp_path}/bronze", silver.path, EXTRA_PAYLOAD_FIELDS)
    assert rows_read.value == 2


def test_widening_does_not_rewrite_partitions_without_matching_readings(
    spark, tmp_path
):
    silver = silver_table(spark, f"{tmp_path}/silver")
    existing_readings = [
        make_reading(1, 0),
        make_reading(1, 0),
        make_reading(None, 0),
        make_reading(2, DAY),
    ]
    silver.overwrite(
        with_calendar_columns(create_readings_df(spark, existing_readings))
    )
    (tmp_path / "silver/date=2025-10-03").mkdir()
    files_before = list_partition_files(tmp_path / "silver")
    bronze_files = {
        "odd/cut.json": '{"id',
        "odd/no_id.json": make_json_line(None, visibility=1),
        "empty_date/a.json": make_json_line(1, dt=START_EPOCH_SECONDS + 2 * DAY),
        "other_place/a.json": make_json_line(
            3, dt=START_EPOCH_SECONDS + DAY, visibility=3
        ),
        "a.json": make_json_line(1, visibility=5),
    }
    write_files(tmp_path / "bronze", bronze_files)
    for subdir in ("odd", "empty_date", "other_place"):
        widen_silver(
            spark, f"{tmp_path}/bronze/{subdir}", silver.path, EXTRA_PAYLOAD_FIELDS
        )
        assert list_partition_files(tmp_path / "silver") == files_before

    widen_silver(spark, f"{tmp_path}/bronze", silver.path, EXTRA_PAYLOAD_FIELDS)
    assert (
        list_partition_files(tmp_path / "silver")["date=2025-10-02"]
        == files_before["date=2025-10-02"]
    )
    widened_df = widened_silver_table(spark, silver.path, EXTRA_PAYLOAD_FIELDS).read()
    assert collect_sorted_rows(widened_df, "place_id", "timestamp", "visibility") == [
        (1, at(0), 5),
        (1, at(0), 5),
        (2, at(DAY), None),
        (None, at(0), None),
    ]

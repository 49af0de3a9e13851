"""Tests for an incrementally updated data lake and its downstream jobs."""

import json
from datetime import date
from unittest.mock import patch

import pytest

from hyeto.functions.clock import DAY, HOUR
from hyeto.operators.cleaning import flatten, parse_payloads
from hyeto.plans.backfill import find_stale_dates
from hyeto.plans.export import export_bronze_records, export_records
from hyeto.plans.incremental import run_incrementally
from hyeto.plans.ingest import fetch_missing, create_run
from hyeto.plans.label_update import LabelUpdate
from hyeto.plans.rebuild import run_all
from hyeto.plans.steps import fetch_observations
from hyeto.quality.raw_files import scan_bronze_json
from hyeto.quality.records import conflicting_duplicates
from hyeto.schemas import PLACE_SCHEMA, READING_SCHEMA, READING_KEY
from hyeto.sources.layers import LakePaths, gold_table, read_readings, read_records
from hyeto.weather.series import rain_spells
from tests.helpers import (
    at,
    list_partition_files,
    frame,
    collect_sorted_rows,
    write_files,
)
from tests.services import make_payload, recorded

# Synthetic data: {run start: {place ID: (reading time, rainfall)}}. The last run is applied out of
# order, so its version of a reading is superseded by the one from a later ingest hour.
RUNS = {
    0: {1: (0, 0.0), 2: (0, 1.0)},
    2 * DAY: {1: (2 * DAY, 2.0)},
    2 * DAY + HOUR: {1: (2 * DAY + HOUR, 3.0), 2: (DAY, 4.0)},
    DAY: {2: (DAY, 9.0)},
}


@pytest.fixture(scope="module")
def polling(spark):
    places_df = frame(
        spark,
        PLACE_SCHEMA,
        [{"id": 1, "name": "North Quay"}, {"id": 2, "name": "Highmoor"}],
    )

    def make_run_args(start):
        responses = [
            (start, place_id, 200, make_payload(place_id, seconds, rain={"1h": rain}))
            for place_id, (seconds, rain) in RUNS.get(start, {}).items()
        ]
        return places_df, create_run(spark, at(start)), recorded(spark, *responses)

    return make_run_args


@pytest.fixture(scope="module")
def lake(spark, polling, tmp_path_factory):
    """Build a lake incrementally. The second run fails before updating gold and is not retried."""
    lake = LakePaths(str(tmp_path_factory.mktemp("lake")))
    for start in RUNS:
        if start == 2 * DAY:
            fail_before_gold_write = patch.object(
                LabelUpdate, "apply", side_effect=InterruptedError
            )
            with fail_before_gold_write, pytest.raises(InterruptedError):
                run_incrementally(*polling(start), lake.root)
        else:
            run_incrementally(*polling(start), lake.root)
    export_records(spark, lake.bronze, lake.records)
    return lake


def test_incremental_labels_match_full_rebuild(spark, lake):
    gold_df = gold_table(spark, lake.gold).read()
    assert collect_sorted_rows(gold_df, *READING_KEY, "rain_1h", "rain_next_hour") == [
        (1, at(0), 0.0, 2.0),
        (1, at(2 * DAY), 2.0, 3.0),
        (1, at(2 * DAY + HOUR), 3.0, None),
        (2, at(0), 1.0, 4.0),
        (2, at(DAY), 4.0, None),
    ]
    assert find_stale_dates(read_readings(spark, lake.silver), gold_df).isEmpty()


def test_reading_is_reverted_or_deleted_when_source_file_is_overwritten(
    spark, tmp_path
):
    places_df = frame(
        spark,
        PLACE_SCHEMA,
        [{"id": place_id, "name": f"Place {place_id}"} for place_id in (1, 2)],
    )
    runs = {
        0: {1: (-5 * DAY, 0.0), 2: (0, 1.0)},
        HOUR: {1: (-3 * DAY, 2.0), 2: (0, 3.0)},
        HOUR + 60: {1: (HOUR, 0.0), 2: (HOUR, 4.0)},
    }
    for start, readings in runs.items():
        responses = [
            (start, n, 200, make_payload(n, dt, rain={"1h": rain}))
            for n, (dt, rain) in readings.items()
        ]
        service = recorded(spark, *responses)
        run_incrementally(
            places_df, create_run(spark, at(start)), service, str(tmp_path)
        )
    gold_df = gold_table(spark, f"{tmp_path}/gold").read()
    assert collect_sorted_rows(gold_df, *READING_KEY, "rain_1h", "rain_next_hour") == [
        (1, at(-5 * DAY), 0.0, 0.0),
        (1, at(HOUR), 0.0, None),
        (2, at(0), 1.0, 4.0),
        (2, at(HOUR), 4.0, None),
    ]
    assert find_stale_dates(
        read_readings(spark, f"{tmp_path}/silver"), gold_df
    ).isEmpty()


def test_incremental_run_skips_hours_processed_by_rebuild(spark, polling, tmp_path):
    def write_bronze_file(hour, payload):
        write_files(
            tmp_path / f"bronze/date=2025-09-30/hour={hour}",
            {"a.json": json.dumps(payload)},
        )

    write_bronze_file("00", {"id": 7, "dt": 0})
    write_bronze_file("01", {"id": 8, "dt": 0})
    run_all(*polling(0), str(tmp_path), start_at="silver")
    write_bronze_file("00", {"id": 9, "dt": 0})
    run_incrementally(*polling(0), str(tmp_path))
    gold_df = gold_table(spark, f"{tmp_path}/gold").read()
    assert collect_sorted_rows(gold_df, "place_id") == [(1,), (2,), (7,), (8,)]


def test_run_with_no_ingested_data_skips_downstream_layers(polling, tmp_path):
    run_incrementally(*polling(5 * DAY), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["bronze"]


def test_reports_read_from_lake_layers(spark, lake):
    assert scan_bronze_json(spark, lake.root).count() == 6
    assert collect_sorted_rows(
        conflicting_duplicates(spark, lake.root), *READING_KEY
    ) == [(2, at(DAY))]
    assert collect_sorted_rows(rain_spells(spark, lake.root), "peak_rain") == [
        (1.0,),
        (3.0,),
        (4.0,),
    ]


def test_export_is_append_only_and_idempotent(spark, polling, tmp_path):
    lake = LakePaths(str(tmp_path))
    for start in (0, 2 * DAY):
        fetch_missing(*polling(start), lake.bronze)
    export_records(spark, lake.bronze, lake.records, since=date(2025, 10, 2))
    exported_files = list_partition_files(tmp_path / "records")
    assert list(exported_files) == ["date=2025-10-03"]

    fetch_missing(*polling(2 * DAY + HOUR), lake.bronze)
    for _ in range(2):
        export_records(spark, lake.bronze, lake.records)
    assert (
        exported_files["date=2025-10-03"]
        < list_partition_files(tmp_path / "records")["date=2025-10-03"]
    )
    sorted_records = collect_sorted_rows(
        read_records(spark, lake.records), "record_id", "fetched_at"
    )
    run_starts = [0, 0, 2 * DAY, 2 * DAY + HOUR, 2 * DAY + HOUR]
    assert [fetched_at for _, fetched_at in sorted_records] == list(map(at, run_starts))


def test_export_creates_one_record_per_fetched_payload(spark, data_dir):
    records_df = export_bronze_records(spark, data_dir)
    fetched_df = parse_payloads(fetch_observations(spark, data_dir))
    expected = collect_sorted_rows(flatten(fetched_df, ["catalog_id", "responded_at"]))
    assert (
        collect_sorted_rows(
            records_df, *READING_SCHEMA.names, "catalog_id", "fetched_at"
        )
        == expected
    )
    assert len(set(collect_sorted_rows(records_df, "record_id"))) == len(expected)

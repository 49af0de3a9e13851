"""Tests for streaming jobs with out-of-order data, replayed batches and failure recovery."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hyeto.functions.clock import DAY, HOUR
from hyeto.operators.cleaning import conform_readings, parse_payloads, extract_readings
from hyeto.schemas import API_RESPONSE_SCHEMA, PLACE_SCHEMA, READING_KEY
from hyeto.sources.bronze import read_bronze_stream
from hyeto.sources.dataset import TABLE_SCHEMAS, load, table_path
from hyeto.sources.layers import silver_table
from hyeto.streaming import alerts, layers, live_tables, sql
from hyeto.streaming.runner import run_foreach_batch, replay_as_stream
from hyeto.workspace import Workspace
from tests.helpers import (
    START_EPOCH_SECONDS,
    assert_matches_sql,
    at,
    with_row_counter,
    list_partition_files,
    frame,
    make_record,
    records,
    collect_sorted_rows,
    stop_while_publishing,
    write_files,
)


def make_table_reader(table_factory, *excluded_columns):
    return (
        lambda spark, output_dir: table_factory(spark, output_dir)
        .read()
        .drop("date", *excluded_columns)
    )


JOBS = {
    alerts.update_heavy_rain_alerts: (
        make_table_reader(alerts.episodes_table),
        sql.HEAVY_RAIN_EPISODES,
    ),
    alerts.update_fetch_error_alerts: (
        make_table_reader(alerts.bursts_table),
        sql.FAILURE_BURSTS,
    ),
    alerts.update_silence_alerts: (alerts.silence_alerts, sql.INACTIVITY_PERIODS),
    layers.update_labels: (
        make_table_reader(layers.labels_table, "record_id"),
        sql.FINAL_LABELS,
    ),
    live_tables.update_conditions: (
        make_table_reader(live_tables.conditions_table),
        sql.LATEST_RECORDS,
    ),
    live_tables.update_hourly_rain: (
        make_table_reader(live_tables.hourly_rain_table),
        sql.HOURLY_RAIN_COUNTS,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_after_out_of_order_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path, job
):
    read_output, expected_sql = JOBS[job]
    table_name = (
        "api_responses"
        if job is alerts.update_fetch_error_alerts
        else "bronze_readings"
    )
    extra_args = (
        [load(spark, odd_dir, "places")]
        if job is live_tables.update_hourly_rain
        else []
    )
    rows = pq.read_table(table_path(odd_dir, table_name)).to_pylist()
    random.Random(2).shuffle(rows)

    def process_batch(batch):
        job(frame(spark, TABLE_SCHEMAS[table_name], batch), str(tmp_path), *extra_args)

    process_batch(rows[:300])
    with stop_while_publishing():
        process_batch(rows[300:-20])
    for batch in (rows[300:-20], [], rows[-20:] + rows[:5]):
        process_batch(batch)
    assert_matches_sql(read_output(spark, str(tmp_path)), expected_sql, odd_dir)


def test_silver_stream_deduplicates_by_reading_key(spark, data_dir):
    source_df = conform_readings(
        extract_readings(parse_payloads(load(spark, data_dir, "bronze_files")))
    )
    silver_df = layers.stream_bronze_to_silver(spark, data_dir)
    assert collect_sorted_rows(silver_df, *READING_KEY) == sorted(
        set(collect_sorted_rows(source_df, *READING_KEY))
    )
    assert set(collect_sorted_rows(silver_df)) <= set(collect_sorted_rows(source_df))


def test_stream_recovers_from_failure_between_write_and_checkpoint(spark, tmp_path):
    def write_bronze_files(*file_ids):
        payloads = {
            f"{n}.json": f'{{"id": {n % 10}, "dt": {START_EPOCH_SECONDS}}}'
            for n in file_ids
        }
        write_files(
            tmp_path / "bronze" / f"hour={file_ids[0]}",
            {**payloads, "cut.json": '{"id'},
        )

    def run_stream(process_batch):
        run_foreach_batch(
            read_bronze_stream(spark, f"{tmp_path}/bronze", 2),
            process_batch,
            f"{tmp_path}/checkpoint",
        )

    def write_then_fail(batch_df):
        write_to_silver(batch_df)
        raise OSError("stopped")

    write_to_silver = partial(layers.add_to_silver, silver_dir=f"{tmp_path}/silver")
    write_bronze_files(1, 2)
    with pytest.raises(StreamingQueryException):
        run_stream(write_then_fail)
    write_bronze_files(11, 3)
    run_stream(write_to_silver)
    silver_df = silver_table(spark, f"{tmp_path}/silver").read()
    assert collect_sorted_rows(silver_df, "place_id") == [(1,), (2,), (3,)]


def test_replay_delivers_all_rows_in_multiple_batches(spark, odd_dir, work):
    batch_sizes = []
    stream_df = replay_as_stream(spark, odd_dir, "bronze_readings", work)
    run_foreach_batch(
        stream_df,
        lambda batch_df: batch_sizes.append(batch_df.count()),
        work.path("checkpoint"),
    )
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == load(spark, odd_dir, "bronze_readings").count()
    )


@pytest.mark.parametrize("files", [1, 2, 3, 50])
def test_replay_result_is_independent_of_file_count(spark, odd_dir, tmp_path, files):
    table = pq.read_table(table_path(odd_dir, "bronze_readings"))
    (tmp_path / "records").mkdir()
    for file_index in range(files):
        rows = table.take(list(range(file_index, len(table), files)))
        pq.write_table(rows, tmp_path / f"records/{file_index}.parquet")
    conditions_df = live_tables.stream_latest_conditions(spark, str(tmp_path))
    assert_matches_sql(conditions_df, sql.LATEST_RECORDS, odd_dir)


def test_batches_are_bounded_by_bytes(spark, odd_dir, work):
    batch_sizes = []
    stream_df = replay_as_stream(
        spark, odd_dir, "bronze_readings", work, ["record_id"], batch_bytes=1
    )
    run_foreach_batch(
        stream_df,
        lambda batch_df: batch_sizes.append(batch_df.count()),
        work.path("checkpoint"),
    )
    assert (
        len(batch_sizes) == 12
        and sum(batch_sizes) == load(spark, odd_dir, "bronze_readings").count()
    )


def test_hourly_rain_update_reads_only_affected_partitions_and_deduplicates(
    spark, tmp_path
):
    def update_counts(*rows):
        live_tables.update_hourly_rain(
            records(spark, rows), str(tmp_path), frame(spark, PLACE_SCHEMA, [])
        )

    update_counts(
        make_record(1, 1, 0), make_record(2, 1, HOUR), make_record(3, 1, HOUR)
    )
    # Corrupt this hour partition so the test fails if the update reads it.
    write_files(
        tmp_path / "seen/date=2025-10-01/hour=0", {"unreadable.parquet": "not Parquet"}
    )
    update_counts(make_record(2, 1, HOUR), make_record(4, 2, HOUR, 1.0))
    counts_df = live_tables.hourly_rain_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(counts_df, "hour_start", "readings") == [
        (at(0), 1),
        (at(HOUR), 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/seen/date=2025-10-01/hour=1").count() == 2


def test_label_update_scans_batch_once_to_aggregate_and_once_to_merge(
    spark, tmp_path, monkeypatch
):
    history = [make_record(5, 1, 0, 1.0), make_record(6, 1, 2 * DAY, 2.0)]
    layers.update_labels(records(spark, history), str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    original_keep = Workspace.keep
    monkeypatch.setattr(
        Workspace,
        "keep",
        lambda work, df: with_row_counter(original_keep(work, df), rows_read),
    )
    superseded_record = make_record(1, 1, 2 * DAY, 9.0)
    late_record = make_record(7, 1, HOUR)
    null_key_records = [
        make_record(8, None, 0, 9.0),
        {**make_record(9, 1, 0, 9.0), "dt": None},
    ]
    batch = [
        superseded_record,
        late_record,
        late_record,
        make_record(10, 1, 2 * HOUR, 3.0),
        *null_key_records,
    ]
    for rows in (batch, []):
        layers.update_labels(records(spark, rows), str(tmp_path))

    labels_df = layers.labels_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(labels_df, "timestamp", "rain_next_hour") == [
        (at(0), 0.0),
        (at(HOUR), 3.0),
        (at(2 * HOUR), 2.0),
        (at(2 * DAY), None),
    ]
    coverage_intervals = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/coverage"), "started_at", "ended_at"
    )
    assert coverage_intervals == [(at(0), at(2 * HOUR)), (at(2 * DAY), at(2 * DAY))]
    assert rows_read.value == 2 * 3


def test_label_update_skips_unaffected_date_partitions(spark, tmp_path):
    history = [make_record(day, 1, day * DAY) for day in range(5)] + [
        make_record(9, 2, 0)
    ]
    layers.update_labels(records(spark, history), str(tmp_path))
    # Corrupt this date partition so the test fails if the update reads it.
    write_files(
        tmp_path / "labels/date=2025-10-03", {"unreadable.parquet": "not Parquet"}
    )
    new_records = [make_record(10, 1, 7 * DAY, 1.5), make_record(11, 2, 7 * DAY, 1.5)]
    layers.update_labels(records(spark, new_records), str(tmp_path))

    labels_df = layers.labels_table(spark, str(tmp_path)).read(
        ["date=2025-10-01", "date=2025-10-05"]
    )
    assert collect_sorted_rows(labels_df, *READING_KEY, "rain_next_hour") == [
        (1, at(0), 0.0),
        (1, at(4 * DAY), 1.5),
        (2, at(0), 1.5),
    ]


def test_late_reading_merges_two_episodes_across_midnight(spark, tmp_path):
    for time_offsets in ([DAY - 2 * HOUR, DAY + 2 * HOUR], [DAY]):
        batch_df = records(
            spark, [make_record(seconds, 1, seconds, 4.0) for seconds in time_offsets]
        )
        alerts.update_heavy_rain_alerts(batch_df, str(tmp_path))
    episodes_df = alerts.episodes_table(spark, str(tmp_path)).read().drop("date")
    assert collect_sorted_rows(episodes_df) == [
        (1, at(DAY - 2 * HOUR), at(DAY + 2 * HOUR), 3, 4.0)
    ]


def test_late_successful_responses_retract_failure_alert(spark, tmp_path):
    for attempt, status, expected_windows in [
        (1, 429, [(at(-300),), (at(0),)]),
        (2, 200, []),
    ]:
        response = {
            "run_id": 1,
            "attempt": attempt,
            "responded_at": at(10),
            "http_status": status,
        }
        batch_df = frame(
            spark,
            API_RESPONSE_SCHEMA,
            [{**response, "catalog_id": n} for n in range(5)],
        )
        alerts.update_fetch_error_alerts(batch_df, str(tmp_path))
        assert (
            collect_sorted_rows(
                alerts.bursts_table(spark, str(tmp_path)).read(), "window_start"
            )
            == expected_windows
        )


def test_inactivity_alert_is_opened_closed_and_retracted(spark, tmp_path):
    def update_and_collect_alerts(*events):
        batch_df = records(
            spark,
            [make_record(0, place_id, hours * HOUR) for place_id, hours in events],
        )
        alerts.update_silence_alerts(batch_df, str(tmp_path))
        return collect_sorted_rows(
            alerts.silence_alerts(spark, str(tmp_path)).where("catalog_id = 1")
        )

    assert update_and_collect_alerts((1, 0), (2, 0), (2, 7)) == [(1, at(0), None)]
    assert update_and_collect_alerts((1, 12)) == [(1, at(0), at(12 * HOUR))]
    assert update_and_collect_alerts((1, 6)) == []
    files_before = list_partition_files(tmp_path)["alerts/date=2025-10-01"]
    assert update_and_collect_alerts((1, 60)) == [(1, at(12 * HOUR), at(60 * HOUR))]
    assert list_partition_files(tmp_path)["alerts/date=2025-10-01"] == files_before

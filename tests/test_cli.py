import json
from functools import partial

import pytest

from hyeto import cli
from hyeto.plans import sql
from hyeto.quality.sql import QUARANTINED_FILES, RANGE_FAULTS, SHARED_SLUGS
from hyeto.reports import REPORTS
from hyeto.sources.bronze import restore_bronze
from hyeto.sources.dataset import load, table_path
from hyeto.sources.http_service import HttpService
from hyeto.streaming.sql import LATEST_RECORDS
from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
    write_files,
)
from tests.services import API_KEY, SCRIPTED_RESPONSES, URL, ScriptedTransport


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "start_session", lambda _name: spark)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_pipeline_runs_end_to_end_from_catalog_to_gold(
    spark, run, tmp_path, monkeypatch, caplog
):
    places = [{"id": n, "name": f"Place {n}", "lat": n, "lon": 0} for n in (1, 2, 6)]
    write_files(tmp_path, {"places.json": json.dumps(places, indent=4)})
    transport = partial(ScriptedTransport, SCRIPTED_RESPONSES)
    monkeypatch.setattr(
        cli, "HttpService", partial(HttpService, first_wait=0, transport=transport)
    )
    command = f"run --catalog ~/places.json --url {URL} --lake ~/lake"

    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    assert run(command) == 1
    monkeypatch.setenv(cli.API_KEY_VARIABLE, API_KEY)
    assert run(command) == 0
    assert "2 of 3 places landed" in caplog.text and API_KEY not in caplog.text
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/lake/gold"), "place_id"
    ) == [(1,), (6,)]

    assert run(f"{command} --incremental --started-at 2100-01-01") == 0
    assert run("export-records --bronze ~/lake/bronze --records ~/lake/records") == 0
    assert spark.read.parquet(f"{tmp_path}/lake/records").count() == 4
    assert run("check-gold --silver ~/lake/silver --gold ~/lake/gold") == 0
    assert run("check-gold --silver ~/lake/silver --gold ~/missing") == 1


@pytest.mark.parametrize(
    "line",
    [
        "silver --bronze ~/missing --silver ~/out",
        "gold --silver ~/missing --gold ~/out",
        "backfill-gold --silver ~/missing --gold ~/out --first 2025-10-01 --last 2025-10-02",
        "compact --bronze ~/missing --archive ~/out",
        "export-records --bronze ~/missing --records ~/out",
        "report rain_spells --data ~/missing --output ~/out",
        "stream scores --input ~/missing --output ~/out --checkpoint ~/checkpoint",
    ],
)
def test_failed_job_exits_with_code_one_and_writes_nothing(run, tmp_path, line):
    assert run(line) == 1
    assert not any(tmp_path.iterdir())


def test_silver_compact_and_quarantine_commands_process_raw_files(
    spark, run, odd_dir, tmp_path
):
    restore_bronze(load(spark, odd_dir, "bronze_files"), f"{tmp_path}/bronze")
    assert run("silver --bronze ~/bronze --silver ~/silver") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/silver"), sql.SILVER_FROM_FILES, odd_dir
    )
    assert run("compact --bronze ~/bronze/date=2025-10-01 --archive ~/archive") == 0
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    assert_matches_sql(archive_df.drop("date"), sql.RAW_FILES, odd_dir)
    assert run("quarantine --bronze ~/bronze --output ~/sorted") == 0
    quarantined_df = spark.read.parquet(f"{tmp_path}/sorted/verdict=quarantined")
    assert quarantined_df.count() == len(fetch_sql_rows(QUARANTINED_FILES, odd_dir))


def test_rebuild_refresh_and_backfill_produce_same_gold(spark, run, odd_dir, tmp_path):
    records_option = f"--records {table_path(odd_dir, 'bronze_readings')}"
    assert run(f"history {records_option} --silver ~/silver --gold ~/rebuilt") == 0
    assert (
        run(f"refresh-gold {records_option} --gold ~/refreshed --changes ~/changes")
        == 0
    )
    assert run(f"merge-silver {records_option} --silver ~/merged") == 0
    assert run("gold --silver ~/merged --gold ~/backfilled") == 0
    date_options = "--first 2025-10-02 --last 2025-10-12"
    assert (
        run(f"backfill-gold --silver ~/merged --gold ~/backfilled {date_options}") == 0
    )
    for dir_name in ("rebuilt", "refreshed", "backfilled"):
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{dir_name}"), sql.GOLD_FROM_RECORDS, odd_dir
        )


def test_gold_command_labels_by_time_horizon(spark, run, odd_dir, tmp_path):
    silver_path = table_path(odd_dir, "silver_readings")
    assert run(f"gold --silver {silver_path} --gold ~/gold --horizon 3600") == 0
    columns = ("place_id", "timestamp", "rain_next_hour", "rain_label")
    expected_sql = f"SELECT {', '.join(columns)} FROM ({sql.LABELS_ONE_HOUR_AHEAD})"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/gold").select(*columns), expected_sql, odd_dir
    )


def test_report_check_stream_and_train_commands(spark, run, odd_dir, tmp_path):
    silver_path, records_path = (
        table_path(odd_dir, name) for name in ("silver_readings", "bronze_readings")
    )
    sql_by_command = {
        f"report slug_collisions --data {odd_dir}": SHARED_SLUGS,
        f"check-ranges --silver {silver_path} --quarantine ~/faulty": RANGE_FAULTS,
    }
    for command, expected_sql in sql_by_command.items():
        assert run(f"{command} --output ~/out") == 0
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/out"), expected_sql, odd_dir)
    assert (
        run(
            f"stream conditions --input {records_path} --output ~/live --checkpoint ~/state"
        )
        == 0
    )
    conditions_df = spark.read.parquet(f"{tmp_path}/live/conditions").drop("part")
    assert_matches_sql(conditions_df, LATEST_RECORDS, odd_dir)
    assert (
        run(f"train climate --silver {silver_path} --model ~/centres --output ~/out")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/centres").count() == 5


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []

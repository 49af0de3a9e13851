import logging
from dataclasses import replace
from functools import partial

import pytest

from hyeto.functions.clock import HOUR
from hyeto.plans import rebuild
from hyeto.plans.ingest import LOG_FOLDER, ingest, create_run
from hyeto.schemas import PLACE_SCHEMA
from hyeto.sources.bronze import bronze_table
from hyeto.sources.http_service import HttpService
from hyeto.sources.layers import gold_table
from tests.helpers import (
    START_EPOCH_SECONDS,
    at,
    list_partition_files,
    frame,
    collect_sorted_rows,
    write_files,
)
from tests.services import (
    API_KEY,
    SCRIPTED_RESPONSES,
    URL,
    ScriptedTransport,
    recorded,
    make_scripted_service,
)

NAMES = [
    "North Quay",
    "Marsh-on-Sea",
    "Ford upon Wend",
    "Twinport",
    "twinport",
    "Highmoor",
    None,
]


@pytest.fixture(scope="module")
def places(spark):
    rows = [
        {"id": n, "name": name, "lat": float(n), "lon": 0.5}
        for n, name in enumerate(NAMES, 1)
    ]
    return frame(spark, PLACE_SCHEMA, rows)


@pytest.fixture(scope="module")
def polled(spark, places, tmp_path_factory):
    bronze_dir = tmp_path_factory.mktemp("bronze")
    return bronze_dir, ingest(
        places, create_run(spark, at(0)), make_scripted_service(), str(bronze_dir)
    )


def test_request_sets_api_key_user_agent_and_timeouts_and_retries_with_backoff():
    transport = ScriptedTransport(SCRIPTED_RESPONSES)
    delays = []
    service = HttpService(
        URL, API_KEY, "agent/1", transport=lambda: transport, sleep=delays.append
    )
    responses = [
        service.ask(service.connect(), {"lat": 8.0, "lon": -0.5}) for _ in range(50)
    ]

    assert responses[0] == {"lat": 8.0, "lon": -0.5, "attempts": 5, "http_status": None}
    request, options = transport.sent[0]
    assert request.url == f"{URL}?lat=8.0&lon=-0.5&appid={API_KEY}"
    assert request.headers["User-Agent"] == "agent/1"
    assert options["timeout"] == (10, 20)
    assert len(delays) == 50 * 4
    for retry, max_delay in enumerate([1, 2, 4, 8]):
        assert (
            0
            <= min(delays[retry::4])
            < max_delay / 2
            < max(delays[retry::4])
            <= max_delay
        )


def test_final_statuses_are_not_retried():
    service = replace(make_scripted_service(), final_statuses={401})
    assert service.ask(service.connect(), {"lat": 2.0, "lon": 0.0})["attempts"] == 1


def test_api_key_is_required_and_excluded_from_repr():
    with pytest.raises(ValueError, match="API key"):
        HttpService(URL, "")
    assert API_KEY not in repr(HttpService(URL, API_KEY))


def test_ingest_returns_outcome_per_place(polled):
    assert collect_sorted_rows(
        polled[1], "catalog_id", "attempts", "http_status", "outcome"
    ) == [
        (1, 3, 200, "ok"),
        (2, 5, 401, "http_error"),
        (3, 1, 200, "not_json"),
        (4, 1, 200, "ok"),
        (5, 2, 200, "ok"),
        (6, 1, 200, "ok"),
        (7, 1, 200, "ok"),
    ]


def test_ingest_stores_full_payloads_on_one_line_and_deduplicates_by_slug(
    spark, polled
):
    bodies = dict(
        collect_sorted_rows(bronze_table(spark, str(polled[0])).read(), "slug", "body")
    )
    assert set(bodies) == {"north_quay", "twinport", "highmoor"}
    assert (
        bodies["highmoor"]
        == f'{{"id": 6,"dt": {START_EPOCH_SECONDS},"name": "Ŵyn","extra": [1.0]}}'
    )


def test_ingest_logs_failed_places_and_run_summary(spark, polled):
    log_dir = f"{polled[0]}/{LOG_FOLDER}"
    failed_places = collect_sorted_rows(
        spark.read.parquet(f"{log_dir}/failed_places"), "catalog_id", "reason"
    )
    assert failed_places == [(2, "http_error"), (3, "not_json"), (7, "no_name")]
    runs_df = spark.read.parquet(f"{log_dir}/runs")
    assert collect_sorted_rows(
        runs_df, "successful", "total", "attempts", "recovered"
    ) == [(4, 7, 14, 2)]


def test_failures_are_stored_separately_without_api_key(spark, polled):
    failures_df = spark.read.parquet(
        f"{polled[0]}/{LOG_FOLDER}/fetches/result=failures"
    )
    assert collect_sorted_rows(failures_df, "catalog_id") == [(2,), (3,)]
    assert API_KEY not in str(polled[1].collect())


def test_ingest_rejects_empty_catalog(spark, tmp_path):
    with pytest.raises(ValueError, match="no places"):
        ingest(
            frame(spark, PLACE_SCHEMA, []),
            create_run(spark, at(0)),
            make_scripted_service(),
            str(tmp_path),
        )


def test_ingest_with_no_successes_raises_only_when_min_success_ratio_is_set(
    spark, places, tmp_path, caplog
):
    run_ingest = partial(
        ingest, places, create_run(spark, at(0)), recorded(spark), str(tmp_path)
    )
    with caplog.at_level(logging.INFO, "hyeto"):
        run_ingest()
    assert "0 of 7 places landed" in caplog.text
    with pytest.raises(RuntimeError, match="too few places"):
        run_ingest(min_success_ratio=0.5)


def test_rerun_upserts_by_slot_key_and_preserves_other_hour_partitions(
    spark, places, tmp_path
):
    existing_bodies = {"north_quay": "1", "highmoor": '{"cut', "a b+é": ""}
    write_files(
        tmp_path / "date=2025-10-01/hour=00",
        {f"{slug}.json": body for slug, body in existing_bodies.items()},
    )
    write_files(tmp_path / "date=2025-10-01/hour=01", {"north_quay.json": "2"})

    service = recorded(spark, (60, 1, 200, "3"), (60, 6, 500, "4"), (HOUR, 1, 404, "5"))
    runs_df = create_run(spark, at(60)).union(create_run(spark, at(HOUR)))
    ingest(places, runs_df, service, str(tmp_path))
    ingest(
        places,
        create_run(spark, at(30)),
        recorded(spark, (30, 1, 200, "6")),
        str(tmp_path),
    )

    assert collect_sorted_rows(
        bronze_table(spark, str(tmp_path)).read(), "ingest_hour", "slug", "body"
    ) == [
        ("00", "a b+é", ""),
        ("00", "highmoor", '{"cut'),
        ("00", "north_quay", "3"),
        ("01", "north_quay", "2"),
    ]
    assert list_partition_files(tmp_path)["date=2025-10-01/hour=01"] == {
        "north_quay.json"
    }


def test_stage_failure_skips_downstream_stages_and_restart_does_not_refetch(
    spark, places, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    run_df = create_run(spark, at(0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(rebuild, "rebuild_silver", raise_disk_full)
        rebuild.run_all(places, run_df, make_scripted_service(), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["bronze"]

    # No responses are scripted, so any HTTP request would fail the job.
    for start_at in ("bronze", "silver"):
        rebuild.run_all(
            places, run_df, make_scripted_service({}), str(tmp_path), start_at=start_at
        )
        gold_df = gold_table(spark, f"{tmp_path}/gold").read()
        assert collect_sorted_rows(gold_df, "place_id") == [(1,), (4,), (6,)]

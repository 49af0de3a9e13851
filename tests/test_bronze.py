"""Tests for bronze directories populated by multiple writers. All payloads are synthetic."""

import json
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from hyeto.functions.json_text import is_json, parse_object
from hyeto.plans.compaction import archive_table, compact
from hyeto.plans.ingest import ingest, create_run
from hyeto.plans.publication import publish_bronze, quarantine_table
from hyeto.plans.rebuild import rebuild_silver
from hyeto.plans.widening import (
    EXTRA_PAYLOAD_FIELDS,
    widen_silver,
    widened_silver_table,
)
from hyeto.quality.raw_files import quarantine, parse_raw_files
from hyeto.schemas import BRONZE_FILE_SCHEMA, PAYLOAD_SCHEMA, PLACE_SCHEMA
from hyeto.sources import bronze
from hyeto.sources.bronze import bronze_table, restore_bronze, read_bronze_stream
from hyeto.sources.layers import silver_table
from hyeto.streaming.layers import add_to_silver
from hyeto.streaming.runner import BATCH_BYTES, run_foreach_batch
from tests.helpers import (
    START_EPOCH_SECONDS,
    at,
    list_partition_files,
    frame,
    collect_sorted_rows,
    stop_while_publishing,
    write_files,
)
from tests.services import make_payload, recorded

HOUR_PARTITION = "date=2025-10-01/hour=00"


def make_json_line(place_id, **fields):
    return json.dumps({"id": place_id, "dt": START_EPOCH_SECONDS, **fields})


@pytest.fixture
def mixed(spark, tmp_path, monkeypatch):
    """Write places 1 to 12 to bronze as packed, Spark-written and standalone files, plus invalid files."""
    monkeypatch.setattr(bronze, "MAX_SLOT_BYTES", 100)
    bronze_dir = tmp_path / "bronze"
    packed_row = {
        "ingest_date": "2025-10-01",
        "ingest_hour": "00",
        "slug": "packed",
        "body": make_json_line(1),
    }
    restore_bronze(frame(spark, BRONZE_FILE_SCHEMA, [packed_row]), str(bronze_dir))
    payloads_df = spark.range(2, 7, 1, 1).withColumn("dt", lit(START_EPOCH_SECONDS))
    payloads_df.write.json(f"{bronze_dir}/{HOUR_PARTITION}", mode="append")
    standalone_files = {
        "a b+c.json": make_json_line(7),
        "deeper/a b+c.json": make_json_line(8),
        "two.json": f"{make_json_line(9)}\r\n{make_json_line(10)}\n",
        "marked.json": "\ufeff" + make_json_line(11),
        "stamped.json": f'{{"ingest_date":"2025-10-01","id":12,"dt":{START_EPOCH_SECONDS}}}',
        "pretty.json": make_payload(99),
        "empty é.json": "",
    }
    write_files(bronze_dir / HOUR_PARTITION, standalone_files)
    return str(bronze_dir)


def read_silver_place_ids(spark, silver_dir):
    return [
        place_id
        for (place_id,) in collect_sorted_rows(
            silver_table(spark, silver_dir).read(), "place_id"
        )
    ]


def test_batch_stream_and_quarantine_return_same_readings(spark, mixed, tmp_path):
    rebuild_silver(spark, mixed, f"{tmp_path}/batch")
    process_batch = partial(add_to_silver, silver_dir=f"{tmp_path}/stream")
    run_foreach_batch(
        read_bronze_stream(spark, mixed, BATCH_BYTES),
        process_batch,
        f"{tmp_path}/checkpoint",
    )
    rejected_df = quarantine(bronze_table(spark, mixed).read(), f"{tmp_path}/sorted")
    accepted_df = parse_raw_files(
        spark.read.parquet(f"{tmp_path}/sorted/verdict=accepted")
    )

    assert read_silver_place_ids(spark, f"{tmp_path}/batch") == list(range(1, 13))
    assert read_silver_place_ids(spark, f"{tmp_path}/stream") == list(range(1, 13))
    assert collect_sorted_rows(accepted_df, "id") == [
        (place_id,) for place_id in range(1, 13)
    ]
    assert dict(collect_sorted_rows(rejected_df, "slug", "reason")) == {
        "empty é": "empty",
        "pretty": "not_json",
    }


def test_ingest_preserves_existing_rows_in_hour_partition(spark, mixed):
    rows_before = collect_sorted_rows(bronze_table(spark, mixed).read(), "slug", "body")
    places_df = frame(spark, PLACE_SCHEMA, [{"id": 13, "name": "Zed"}])
    ingest(
        places_df,
        create_run(spark, at(0)),
        recorded(spark, (0, 13, 200, make_json_line(13))),
        mixed,
    )
    rows_after = collect_sorted_rows(bronze_table(spark, mixed).read(), "slug", "body")
    assert rows_after == [*rows_before, ("zed", make_json_line(13))]
    assert len(rows_before) == 13 and bronze_table(spark, mixed).partitions() == [
        HOUR_PARTITION
    ]


def test_compacts_many_small_files_without_calling_input_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    bodies = {
        (f"{n % 4:02d}", f"place_{n}"): make_json_line(n) if n % 10 else ""
        for n in range(2000)
    }
    files = {f"hour={hour}/{slug}.json": body for (hour, slug), body in bodies.items()}
    write_files(tmp_path / "bronze/date=2025-10-01", files)
    compact(bronze_table(spark, f"{tmp_path}/bronze").read(), f"{tmp_path}/archive")
    archive_df = archive_table(spark, f"{tmp_path}/archive").read()
    expected = sorted((*key, body) for key, body in bodies.items())
    assert collect_sorted_rows(archive_df, "ingest_hour", "slug", "body") == expected


def test_end_of_text_sentinel_cannot_be_spoofed(spark):
    texts = [('1,"_end_of_text"]',), ('{"id":1,"dt":2},{"_end_of_text":1}',)]
    df = spark.createDataFrame(texts, "text string")
    text_col = col("text")
    result_df = df.select(is_json(text_col), parse_object(text_col, PAYLOAD_SCHEMA))
    assert list(map(tuple, result_df.collect())) == [(False, None)] * 2


def test_published_bronze_is_readable_with_only_payload_schema(spark, mixed, tmp_path):
    write_files(
        tmp_path / "plain/date=2025-09-30/hour=23", {"part-0.json": make_json_line(0)}
    )
    files_before = list_partition_files(tmp_path / "bronze")
    for _ in range(2):
        publish_bronze(spark, mixed, f"{tmp_path}/plain")
    published_df = spark.read.schema(PAYLOAD_SCHEMA).json(
        f"{tmp_path}/plain", pathGlobFilter="*.json"
    )
    assert collect_sorted_rows(published_df, "id") == [
        (place_id,) for place_id in range(13)
    ]
    quarantined_df = quarantine_table(spark, f"{tmp_path}/plain").read()
    assert set(collect_sorted_rows(quarantined_df, "slug")) == {
        ("empty é",),
        ("pretty",),
    }
    assert list_partition_files(tmp_path / "bronze") == files_before


def test_widening_rewrites_only_dates_with_raw_files_and_recovers_from_interruption(
    spark, tmp_path
):
    files = {
        "a.json": make_json_line(1, visibility=5, wind={"deg": 1, "gust": 1.5}),
        "b.json": make_json_line(
            1, visibility="7", wind={"gust": 3}, weather=[{"main": "Rég"}, {}]
        ),
        "c.json": make_json_line(
            2, visibility=2**31, wind={"deg": 90.0}, weather=[{"main": 5}]
        ),
        "d.json": make_json_line(
            3, visibility=9, wind={"deg": 270, "gust": "2"}, weather={"main": "x"}
        ),
    }
    bronze_dir = f"{tmp_path}/bronze/new"
    silver_dir = f"{tmp_path}/silver"
    write_files(tmp_path / "bronze/new", files)
    write_files(
        tmp_path / "bronze/old", {"e.json": make_json_line(4, dt=0, visibility=1)}
    )
    rebuild_silver(spark, f"{tmp_path}/bronze", silver_dir)
    files_before = list_partition_files(tmp_path / "silver")["date=1970-01-01"]

    widen_silver(spark, bronze_dir, silver_dir, EXTRA_PAYLOAD_FIELDS[:1])
    with stop_while_publishing():
        widen_silver(spark, bronze_dir, silver_dir, EXTRA_PAYLOAD_FIELDS[1:])
    widen_silver(spark, bronze_dir, silver_dir, EXTRA_PAYLOAD_FIELDS[1:])
    widened_df = widened_silver_table(spark, silver_dir, EXTRA_PAYLOAD_FIELDS).read()
    assert collect_sorted_rows(
        widened_df, "place_id", *(field.name for field in EXTRA_PAYLOAD_FIELDS)
    ) == [
        (1, None, None, 3.0, "Rég"),
        (2, None, None, None, None),
        (3, 9, 270, None, None),
        (4, None, None, None, None),
    ]
    assert list_partition_files(tmp_path / "silver")["date=1970-01-01"] == files_before

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, unix_seconds

from hyeto.functions.clock import DAY
from hyeto.operators.cleaning import clean_payloads
from hyeto.operators.labelling import label_readings, label_at_horizon
from hyeto.plans.rebuild import rebuild_from_records, rebuild_gold, rebuild_silver
from hyeto.schemas import GOLD_SCHEMA
from hyeto.sources.layers import gold_table
from tests.helpers import (
    at,
    list_partition_files,
    make_reading,
    create_readings_df,
    make_record,
    records,
    collect_sorted_rows,
    write_files,
)

# Synthetic payloads; the last one is deliberately truncated.
PAYLOADS = [
    '{"id":1,"name":"North Quay","dt":1704146400,"coord":{"lat":54.0,"lon":-1.5},'
    '"sys":{"country":"GB"},"main":{"temp":280.25,"pressure":1012,"humidity":81},'
    '"wind":{"speed":4},"clouds":{"all":75},"extra":[{"x":1}]}',
    '{"id":1,"name":"North Quay","dt":1704150000,"rain":{"1h":0.5}}',
    '{"id":1,"name":"North Quay","dt":1704150000,"rain":{"1h":0.5}}',
    '{"id":1,"name":"North Quay","dt":1704153600,"rain":{"3h":2.0}}',
    '{"id":1,"name":"North Quay","dt":1704171600,"rain":{"1h":1.2}}',
    '{"id":2,"name":"Â/B\\\\C:D  E-f","dt":1704146400,"rain":{"1h":3.0}}',
    '{"id":3,"dt":1704146400,"main":{"temp":275.5,"pressure":1012.5,"humidity":90}}',
    '{"id":3,"dt":1704147000,"rain":{"1h":0.1}}',
    '{"id":3,"dt":1704150300,"rain":{"1h":0.0}}',
    '{"name":"No Id","dt":1704146400}',
    '{"id":4,"name":"No Time"}',
    '{"message":"valid JSON, not a reading"}',
    '{"id":5,"name":"Cut Off","dt":17041',
]


def minutes_since_start():
    return ((unix_seconds("timestamp") - 1704146400) / 60).cast("int").alias("minutes")


def build_gold_table(spark, lake, payloads):
    folders = ["date=2020-05-05/hour=01", "date=2020-05-06/hour=02/deeper", "."]
    files = {
        f"{folders[n % 3]}/place_{n}.json": payload
        for n, payload in enumerate(payloads)
    }
    write_files(
        lake / "bronze", {**files, "empty.json": "", "binary.json": b"\xff\x00{"}
    )
    rebuild_silver(spark, f"{lake}/bronze", f"{lake}/silver")
    rebuild_gold(spark, f"{lake}/silver", f"{lake}/gold")
    return gold_table(spark, f"{lake}/gold").read()


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    return tmp_path_factory.mktemp("lake")


@pytest.fixture(scope="module")
def gold(spark, lake):
    return build_gold_table(spark, lake, PAYLOADS)


def test_rebuild_converts_raw_files_to_labelled_readings(gold):
    columns = (
        "place_id",
        minutes_since_start(),
        "place_name",
        "rain_1h",
        "rain_next_hour",
        "rain_label",
    )
    assert collect_sorted_rows(gold, *columns) == [
        (1, 0, "North_Quay", 0.0, 0.5, "rain"),
        (1, 60, "North_Quay", 0.5, 0.0, "no_rain"),
        (1, 120, "North_Quay", 0.0, 1.2, "rain"),
        (1, 420, "North_Quay", 1.2, None, "no_rain"),
        (2, 0, "Â_B_C_D__E-f", 3.0, None, "no_rain"),
        (3, 0, None, 0.0, 0.1, "rain"),
        (3, 10, None, 0.1, 0.0, "no_rain"),
        (3, 65, None, 0.0, None, "no_rain"),
    ]


def test_type_mismatch_nulls_only_the_affected_measure(gold):
    with_temp_df = gold.where(col("temp").isNotNull())
    columns = (
        "place_id",
        "country",
        "latitude",
        "temp",
        "pressure",
        "humidity",
        "wind_speed",
    )
    assert collect_sorted_rows(with_temp_df, *columns) == [
        (1, "GB", 54.0, 280.25, 1012, 81, 4.0),
        (3, None, None, 275.5, None, 90, None),
    ]


def test_layers_are_partitioned_by_event_date(gold, lake):
    assert gold.schema == GOLD_SCHEMA
    for layer in ("silver", "gold"):
        assert set(list_partition_files(lake / layer)) == {
            "date=2024-01-01",
            "date=2024-01-02",
        }


def test_drop_unlabelled_removes_last_reading_per_place(gold):
    actual = collect_sorted_rows(
        label_readings(gold, drop_unlabelled=True), "place_id", minutes_since_start()
    )
    assert actual == [(1, 0), (1, 60), (1, 120), (3, 0), (3, 10)]


def test_labels_at_fixed_time_horizon(gold):
    labelled_df = label_at_horizon(gold.select("place_id", "timestamp", "rain_1h"))
    actual = collect_sorted_rows(
        labelled_df, "place_id", minutes_since_start(), "rain_next_hour"
    )
    assert actual == [(1, 0, 0.5), (1, 60, 0.0), (3, 0, 0.0), (3, 10, 0.0)]


def test_bronze_without_valid_readings_produces_empty_tables(spark, tmp_path):
    gold_df = build_gold_table(spark, tmp_path, PAYLOADS[9:])
    assert gold_df.schema == GOLD_SCHEMA and gold_df.isEmpty()


def test_missing_input_raises_and_leaves_table_unchanged(spark, gold, lake):
    files_before = list_partition_files(lake / "silver")
    with pytest.raises(AnalysisException):
        rebuild_silver(spark, f"{lake}/mistyped", f"{lake}/silver")
    assert list_partition_files(lake / "silver") == files_before


def test_rebuild_drops_partitions_missing_from_input(spark, tmp_path):
    rows = [make_record(1, 1, 0), make_record(2, 1, DAY)]
    for input_rows in (rows, rows[1:]):
        rebuild_from_records(
            records(spark, input_rows), f"{tmp_path}/silver", f"{tmp_path}/gold"
        )
    assert set(list_partition_files(tmp_path)) == {
        "silver/date=2025-10-02",
        "gold/date=2025-10-02",
    }


def test_labelling_ignores_rows_with_null_keys(spark):
    rows = [
        make_reading(1, 0),
        {**make_reading(1, 5, 9.0), "timestamp": None},
        make_reading(None, 5, 9.0),
    ]
    assert collect_sorted_rows(
        label_readings(create_readings_df(spark, rows)), "place_id", "rain_next_hour"
    ) == [(1, None)]


def test_deduplication_keeps_same_whole_record_regardless_of_order(spark):
    duplicates = [
        make_record(1, 1, 0, 2.0, main={"temp": 280.0}),
        make_record(2, 1, 0, main={"temp": 281.0}),
    ]
    for rows in (duplicates, duplicates[::-1]):
        assert collect_sorted_rows(
            clean_payloads(records(spark, rows)), "temp", "rain_1h"
        ) == [(281.0, 0.0)]


SECONDS = st.sampled_from(
    [0, 1, DAY - 1, DAY, DAY + 1, 2 * DAY - 1, 40 * DAY, 9000 * DAY]
)


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), SECONDS, st.sampled_from([None, -1.0, 0.2, 7.0]))
    )
)
def test_labels_use_latest_records_in_event_time_order(spark, observations):
    rows = [
        make_record(record_id, *observation)
        for record_id, observation in enumerate(observations)
    ]
    gold_df = label_readings(
        clean_payloads(records(spark, rows[::-1] + rows), ["record_id"])
    )

    series = sorted(
        {
            (place_id, seconds): rain or 0.0 for place_id, seconds, rain in observations
        }.items()
    )
    expected = [
        (place_id, at(seconds), rain, next_rain if next_place_id == place_id else None)
        for ((place_id, seconds), rain), ((next_place_id, _), next_rain) in zip(
            series, [*series[1:], ((None, None), None)]
        )
    ]
    assert (
        collect_sorted_rows(
            gold_df, "place_id", "timestamp", "rain_1h", "rain_next_hour"
        )
        == expected
    )

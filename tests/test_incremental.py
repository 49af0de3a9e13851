from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from hyeto.functions.clock import DAY, HOUR
from hyeto.operators.cleaning import clean_payloads, with_calendar_columns
from hyeto.operators.labelling import label_readings
from hyeto.plans.backfill import backfill_gold, find_stale_dates
from hyeto.plans.incremental import (
    merge_new_records,
    merge_silver,
    refresh_from_new_records,
    refresh_gold,
)
from hyeto.plans.rebuild import rebuild_from_records, rebuild_gold
from hyeto.sources.coverage import DateCoverageIndex
from hyeto.sources.dataset import load
from hyeto.sources.layers import gold_table, silver_table
from tests.helpers import (
    at,
    list_partition_files,
    make_record,
    records,
    collect_sorted_rows,
    stop_while_publishing,
    write_files,
)

HISTORY = [
    make_record(1, 1, 0, 1.0),
    make_record(2, 1, 9 * DAY, 2.0),
    make_record(3, 2, 2 * DAY, 3.0),
    make_record(4, 2, 5 * DAY, 4.0),
    make_record(5, 2, 5 * DAY + 2 * HOUR, 5.0),
    make_record(6, 3, 4 * DAY, 6.0),
]
# A late-arriving reading days from the previous and next readings, a name update, and a new place.
ARRIVALS = [
    make_record(7, 1, 5 * DAY),
    make_record(8, 2, 5 * DAY, 4.0, name="New Name"),
    make_record(9, 4, 11 * DAY, 7.0),
]


@pytest.fixture
def lake(spark, tmp_path):
    rebuild_from_records(
        records(spark, HISTORY), f"{tmp_path}/silver", f"{tmp_path}/gold"
    )
    return tmp_path


def create_cleaned_df(spark, rows):
    return clean_payloads(records(spark, rows), ["record_id"])


def list_rewritten_partitions(files_before, folder):
    files_after = list_partition_files(folder)
    return sorted(
        name[-2:]
        for name in files_before | files_after
        if files_before.get(name) != files_after.get(name)
    )


def test_merge_rewrites_only_affected_partitions(spark, lake):
    files_before = list_partition_files(lake / "silver")
    for _ in range(2):
        merge_silver(records(spark, ARRIVALS), f"{lake}/silver")
        merged_df = silver_table(spark, f"{lake}/silver").read()
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            create_cleaned_df(spark, HISTORY + ARRIVALS)
        )
    assert list_rewritten_partitions(files_before, lake / "silver") == ["06", "12"]


def test_interrupted_merge_recovers_without_data_loss(spark, lake):
    with stop_while_publishing():
        merge_silver(records(spark, ARRIVALS), f"{lake}/silver")
    assert "date=2025-10-06" not in list_partition_files(lake / "silver")
    with pytest.raises(RuntimeError, match="unfinished"):
        rebuild_gold(spark, f"{lake}/silver", f"{lake}/gold")

    next_batch = [make_record(10, 2, 5 * DAY + 2 * HOUR, 8.0)]
    for rows in (ARRIVALS, next_batch, []):
        merge_silver(records(spark, rows), f"{lake}/silver")
    merged_df = silver_table(spark, f"{lake}/silver").read()
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        create_cleaned_df(spark, HISTORY + ARRIVALS + next_batch)
    )


def test_refresh_relabels_across_dates_and_rewrites_only_affected_partitions(
    spark, lake, work
):
    files_before = list_partition_files(lake / "gold")
    changes_df = refresh_gold(create_cleaned_df(spark, ARRIVALS), f"{lake}/gold", work)
    assert collect_sorted_rows(changes_df) == [
        (1, at(0), "relabelled", 2.0, 0.0, "no_rain"),
        (1, at(5 * DAY), "inserted", None, 2.0, "rain"),
        (4, at(11 * DAY), "inserted", None, None, "no_rain"),
    ]
    assert list_rewritten_partitions(files_before, lake / "gold") == ["01", "06", "12"]
    assert refresh_gold(
        create_cleaned_df(spark, ARRIVALS), f"{lake}/gold", work
    ).isEmpty()


def test_interrupted_refresh_matches_full_rebuild_after_retry(
    spark, odd_dir, tmp_path, work
):
    silver = silver_table(spark, f"{tmp_path}/silver")
    silver.overwrite(with_calendar_columns(load(spark, odd_dir, "silver_readings")))
    rebuild_gold(spark, silver.path, f"{tmp_path}/gold")
    new_records_df = load(spark, odd_dir, "bronze_readings")

    with stop_while_publishing():
        refresh_gold(
            clean_payloads(new_records_df, ["record_id"]), f"{tmp_path}/gold", work
        )
    refresh_gold(
        clean_payloads(new_records_df, ["record_id"]), f"{tmp_path}/gold", work
    )

    merge_silver(new_records_df, silver.path)
    assert collect_sorted_rows(
        gold_table(spark, f"{tmp_path}/gold").read()
    ) == collect_sorted_rows(label_readings(silver.read()))


def test_new_record_touches_only_affected_partitions_and_change_log_survives_interruption(
    spark, lake
):
    def append_and_process(*rows):
        records(spark, rows).coalesce(1).write.parquet(f"{lake}/records", mode="append")
        merge_new_records(spark, f"{lake}/records", f"{lake}/silver")
        refresh_from_new_records(
            spark, f"{lake}/records", f"{lake}/gold", f"{lake}/changes"
        )

    append_and_process(*HISTORY)
    # Corrupt an unaffected partition so that the test fails if it is read.
    write_files(lake / "gold/date=2025-10-03", {"unreadable.parquet": "not Parquet"})
    silver_files = list_partition_files(lake / "silver")
    gold_files = list_partition_files(lake / "gold")
    fail_after_gold_write = patch.object(
        DateCoverageIndex, "_bring_up_to_date", side_effect=[None, OSError]
    )
    with fail_after_gold_write, pytest.raises(StreamingQueryException):
        append_and_process(make_record(8, 1, 12 * DAY, 1.5))
    # This late-arriving record has a lower record_id, so the previous record takes precedence.
    append_and_process(make_record(7, 1, 12 * DAY, 0.0))

    assert list_rewritten_partitions(silver_files, lake / "silver") == ["13"]
    assert list_rewritten_partitions(gold_files, lake / "gold") == ["10", "13"]
    assert collect_sorted_rows(spark.read.parquet(f"{lake}/changes").drop("batch")) == [
        (1, at(9 * DAY), "relabelled", None, 1.5, "rain"),
        (1, at(12 * DAY), "inserted", None, None, "no_rain"),
    ]


def test_refresh_accounts_for_backfill_changes(spark, lake, work):
    gold = gold_table(spark, f"{lake}/gold")
    DateCoverageIndex(gold).spans()
    corrected_rows = [*HISTORY[:1], *HISTORY[2:], make_record(7, 1, 6 * DAY)]
    backfill_gold(
        create_cleaned_df(spark, corrected_rows),
        gold.path,
        date(2025, 10, 1),
        date(2025, 10, 10),
    )
    new_rows = [make_record(8, 1, 20 * DAY, 1.0)]
    refresh_gold(create_cleaned_df(spark, new_rows), gold.path, work)
    assert collect_sorted_rows(gold.read()) == collect_sorted_rows(
        label_readings(create_cleaned_df(spark, corrected_rows + new_rows))
    )


def test_backfill_overwrites_only_requested_date_range(spark, lake):
    gold = gold_table(spark, f"{lake}/gold")
    files_before = list_partition_files(lake / "gold")
    rows_before = collect_sorted_rows(gold.read())
    corrected_df = create_cleaned_df(
        spark,
        [*HISTORY[:2], make_record(7, 1, 3 * DAY), make_record(8, 3, 5 * DAY - 1)],
    )
    start_date = date(2025, 10, 3)
    end_date = date(2025, 10, 5)
    backfill_gold(corrected_df, gold.path, start_date, end_date)

    expected = [row for row in rows_before if not start_date <= row[-1] <= end_date]
    expected += [
        row
        for row in collect_sorted_rows(label_readings(corrected_df))
        if start_date <= row[-1] <= end_date
    ]
    assert collect_sorted_rows(gold.read()) == sorted(expected)
    assert list_rewritten_partitions(files_before, lake / "gold") == ["03", "04", "05"]


def test_backfill_rejects_reversed_date_range(spark, tmp_path):
    with pytest.raises(ValueError, match="empty"):
        backfill_gold(
            create_cleaned_df(spark, []),
            str(tmp_path),
            date(2025, 10, 2),
            date(2025, 10, 1),
        )


def test_stale_dates_are_detected_then_repaired_by_backfill(spark, lake):
    gold = gold_table(spark, f"{lake}/gold")
    assert find_stale_dates(create_cleaned_df(spark, HISTORY), gold.read()).isEmpty()

    silver_df = create_cleaned_df(spark, HISTORY[:-1] + ARRIVALS)
    assert collect_sorted_rows(find_stale_dates(silver_df, gold.read())) == [
        (date(2025, 10, 1), "different", 1, 1),
        (date(2025, 10, 5), "surplus", 0, 1),
        (date(2025, 10, 6), "different", 3, 2),
        (date(2025, 10, 12), "missing", 1, 0),
    ]
    backfill_gold(silver_df, gold.path, date(2025, 10, 1), date(2025, 10, 12))
    assert find_stale_dates(silver_df, gold.read()).isEmpty()


def test_date_is_stale_when_value_moves_to_adjacent_column(spark):
    old_rows, new_rows = (
        [make_record(1, 1, 0, main={measure: 90})]
        for measure in ("pressure", "humidity")
    )
    assert (
        find_stale_dates(
            create_cleaned_df(spark, new_rows),
            label_readings(create_cleaned_df(spark, old_rows)),
        ).count()
        == 1
    )

"""Compare approximate statistics with exact values and verify the quality checks' output tables."""

from collections import defaultdict

from pyspark.sql.functions import col

from hyeto.functions.measures import VALID_RANGES
from hyeto.operators.sql import IS_VALID_READING, to_utc
from hyeto.quality import profiles
from hyeto.quality.raw_files import quarantine
from hyeto.quality.readings import check_ranges
from hyeto.schemas import BRONZE_FILE_SCHEMA, MEASURES, READING_KEY
from hyeto.sources.dataset import load
from tests.helpers import at, collect_sorted_rows, fetch_sql_rows


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    keys_sql = f"SELECT {to_utc('fetched_at')}::DATE d, id, dt FROM bronze_readings WHERE {IS_VALID_READING}"
    for day, *key in fetch_sql_rows(keys_sql, data_dir):
        keys_by_day[day].append(tuple(key))

    estimates = collect_sorted_rows(profiles.approx_distinct_readings(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (day, len(keys)) for day, keys in keys_by_day.items()
    ]
    cumulative_keys = set()
    for day, _, *estimated in estimates:
        cumulative_keys |= set(keys_by_day[day])
        exact = [
            n
            for keys in (set(keys_by_day[day]), cumulative_keys)
            for n in (len(dict(keys)), len(keys))
        ]
        assert all(
            abs(e - n) <= max(2, 0.05 * n)
            for e, n in zip(estimated, exact, strict=True)
        )


def test_incrementally_stored_sketches_match_single_batch(spark, odd_dir, tmp_path):
    records_df = load(spark, odd_dir, "bronze_readings")
    before_cutoff = col("fetched_at") < at(11 * 86400)
    for date_filter in (before_cutoff, ~before_cutoff, before_cutoff):
        profiles.store_daily_sketches(records_df.where(date_filter), str(tmp_path))
    incremental_df = profiles.estimate_distinct(
        profiles.sketch_table(spark, str(tmp_path)).read()
    )
    columns = ("fetch_date", "delivered", "places", "places_so_far")
    single_batch_df = profiles.approx_distinct_readings(spark, odd_dir)
    assert collect_sorted_rows(incremental_df, *columns) == collect_sorted_rows(
        single_batch_df, *columns
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for country, *values in collect_sorted_rows(
        load(spark, data_dir, "silver_readings"), "country", *MEASURES
    ):
        for measure, value in zip(MEASURES, values):
            if value is not None:
                groups[country, measure].append(value)

    estimates = defaultdict(list)
    for country, measure, percentile, count, estimate in collect_sorted_rows(
        profiles.approx_measure_quantiles(spark, data_dir)
    ):
        values = groups[country, measure]
        assert count == len(values) and estimate in values
        assert (
            sum(value <= estimate for value in values) * 100
            >= (percentile - 0.5) * count
        )
        assert (
            sum(value < estimate for value in values) * 100
            <= (percentile + 0.5) * count
        )
        estimates[country, measure].append(estimate)
    assert set(estimates) == set(groups)
    assert all(
        len(quantiles) == 6 and quantiles == sorted(quantiles)
        for quantiles in estimates.values()
    )


def test_every_file_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    files_df = load(spark, odd_dir, "bronze_files")
    rejected_df = quarantine(files_df, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/verdict=accepted")
    output_rows = collect_sorted_rows(
        accepted_df, *BRONZE_FILE_SCHEMA.names
    ) + collect_sorted_rows(rejected_df, *BRONZE_FILE_SCHEMA.names)
    assert sorted(output_rows) == collect_sorted_rows(files_df)


def test_out_of_range_readings_are_quarantined_once_with_violations(
    spark, odd_dir, tmp_path
):
    readings_df = load(spark, odd_dir, "silver_readings")
    check_ranges(readings_df, str(tmp_path))
    expected = []
    for place_id, timestamp, *values in collect_sorted_rows(
        readings_df, *READING_KEY, *VALID_RANGES
    ):
        violations = [
            name
            for (name, (low, high)), value in zip(VALID_RANGES.items(), values)
            if value is not None and not low <= value <= high
        ]
        if violations:
            expected.append((place_id, timestamp, ",".join(violations)))
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path)), *READING_KEY, "faulty_measures"
        )
        == expected
    )

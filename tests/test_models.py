"""Evaluate the models on held-out dates and compare deterministic results with NumPy references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from hyeto.functions.clock import HOUR
from hyeto.models import climate, forecasts, odds, per_place
from hyeto.operators.sql import (
    PLACE_WINDOW,
    HOURLY_READINGS,
    DEDUPLICATED_RECORDS,
    SILVER,
    VALID_RECORDS,
)
from hyeto.sources.dataset import load
from hyeto.streaming.layers import stream_rain_scoring
from tests.helpers import (
    assert_matches_sql,
    at,
    make_reading,
    create_readings_df,
    collect_sorted_rows,
    run_sql,
)

JOIN_KEYS = ["place_id", "timestamp"]


def load_examples(data_dir, table=SILVER):
    """Return readings labelled with the next reading's rain, and the five latest dates."""
    readings_pdf = run_sql(
        f"""SELECT *, timestamp::DATE AS date, lead(rain_1h) OVER {PLACE_WINDOW} AS next_rain,
            (lead(timestamp) OVER {PLACE_WINDOW})::DATE AS next_date FROM {table}""",
        data_dir,
    ).to_pandas()
    examples = readings_pdf[readings_pdf.next_rain.notna()]
    return (
        examples.assign(rain=examples.next_rain > 0),
        sorted(set(readings_pdf.date))[-5:],
    )


def join_ground_truth(result_df, truth_pdf, join_keys=JOIN_KEYS):
    """Validate the result and join it to the ground truth, asserting a one-to-one match."""
    result_pdf = result_df.toArrow().to_pandas()
    result_pdf["timestamp"] = result_pdf.timestamp.dt.tz_localize(None)
    assert not result_pdf.isna().any().any()
    joined = result_pdf.merge(truth_pdf, on=join_keys, validate="one_to_one")
    assert len(joined) == len(result_pdf) == len(truth_pdf)
    if "rain_label" in joined:
        assert (joined.rain_label == np.where(joined.rain, "rain", "no_rain")).all()
    if "rain_probability" in joined:
        assert joined.rain_probability.between(0, 1).all()
    return joined


def area_under_curve(scored):
    ranks = scored.rain_probability.rank()
    n_pos = scored.rain.sum()
    return (ranks[scored.rain].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scored) - n_pos)
    )


def mse_ratio(truth, predicted, baseline):
    return ((predicted - truth) ** 2).mean() / ((baseline - truth) ** 2).mean()


def test_classifier(spark, data_dir, sample_dir):
    examples, test_dates = load_examples(data_dir)
    scored = join_ground_truth(
        forecasts.rain_classifier(spark, data_dir),
        examples[examples.date >= test_dates[0]],
    )
    assert (
        (scored.predicted_label == "rain") == (scored.rain_probability >= 0.5)
    ).all()
    if data_dir == sample_dir:
        base_rate = examples[examples.next_date < test_dates[0]].rain.mean()
        assert area_under_curve(scored) >= 0.85
        assert mse_ratio(scored.rain, scored.rain_probability, base_rate) <= 0.7


def test_calibration_bins_include_zero_and_one(spark):
    rows = [
        (0.0, "no_rain"),
        (0.05, "rain"),
        (0.1, "no_rain"),
        (0.9, "no_rain"),
        (1.0, "rain"),
    ]
    predictions_df = spark.createDataFrame(
        rows, "rain_probability double, rain_label string"
    )
    bins = sorted(collect_sorted_rows(forecasts.compute_calibration(predictions_df)))
    assert bins == [(0.0, 2, 0.025, 0.5), (0.1, 1, 0.1, 0.0), (0.9, 2, 0.95, 0.5)]


def test_probabilities_are_calibrated_on_held_out_dates(spark, sample_dir):
    examples, test_dates = load_examples(sample_dir)
    bins = forecasts.rain_calibration(spark, sample_dir).toArrow().to_pandas()
    assert bins.examples.sum() == (examples.date >= test_dates[0]).sum()
    calibration_errors = (bins.mean_probability - bins.rain_share).abs()
    assert np.average(calibration_errors, weights=bins.examples) < 0.05


def test_amount_regression(spark, data_dir, sample_dir):
    examples, test_dates = load_examples(data_dir)
    examples = examples[examples.next_rain.between(0, 300)]
    result_df = forecasts.rain_amount_regression(spark, data_dir)
    scored = join_ground_truth(result_df, examples[examples.date >= test_dates[0]])
    assert (scored.rain_next_hour == scored.next_rain).all() and (
        scored.predicted_rain >= 0
    ).all()
    if data_dir == sample_dir:
        training_mean = examples[examples.next_date < test_dates[0]].next_rain.mean()
        assert mse_ratio(scored.next_rain, scored.predicted_rain, training_mean) <= 0.75


def test_backtest(spark, data_dir, sample_dir, work):
    examples, test_dates = load_examples(data_dir)
    result_df = forecasts.backtest(
        load(spark, data_dir, "silver_readings"), work.path("errors"), work
    )
    scored = join_ground_truth(result_df, examples[examples.date >= test_dates[0]])
    report = collect_sorted_rows(
        spark.read.parquet(work.path("errors")), "test_date", "model_error"
    )
    assert (scored.test_date == scored.date).all() and [
        test_date for test_date, _ in report
    ] == test_dates
    for test_date, error in report:
        training = examples[examples.next_date < test_date]
        fold = scored[scored.date == test_date]
        assert (fold.train_examples == len(training)).all()
        assert np.allclose(fold.baseline_probability, training.rain.mean())
        assert error == pytest.approx(((fold.rain_probability - fold.rain) ** 2).mean())
    if data_dir == sample_dir:
        assert (
            mse_ratio(scored.rain, scored.rain_probability, scored.baseline_probability)
            <= 0.7
        )


def test_models_per_place(spark, data_dir, sample_dir):
    examples, test_dates = load_examples(data_dir)
    training = examples[examples.next_date < test_dates[0]]
    label_stats = training.groupby("place_id").rain.agg(["size", "nunique"])
    eligible_ids = label_stats[
        (label_stats["size"] >= 100) & (label_stats["nunique"] == 2)
    ].index
    result_df = per_place.per_place_rain_models(spark, data_dir)
    scored = join_ground_truth(result_df, examples[examples.date >= test_dates[0]])
    assert (
        scored.model_kind
        == np.where(scored.place_id.isin(eligible_ids), "own", "fallback")
    ).all()
    fallback = scored[scored.model_kind == "fallback"]
    assert len(fallback) and np.allclose(
        fallback.rain_probability, training.rain.mean()
    )
    if data_dir == sample_dir:
        assert (
            mse_ratio(scored.rain, scored.rain_probability, training.rain.mean()) <= 0.7
        )


def test_place_models_are_trained_independently(spark, work):
    # Rain follows cloud at the first place, and a clear sky at the second.
    clouds = [(hour + 1) // 2 % 2 * 100 for hour in range(12 * 24)]
    rows = [
        make_reading(
            place_id,
            hour * HOUR,
            float((hour // 2 + place_id) % 2),
            cloud_cover=cloud_cover,
        )
        for place_id in (0, 1)
        for hour, cloud_cover in enumerate(clouds)
    ]
    scored_df = per_place.train_place_models(
        create_readings_df(spark, rows), work.path("models")
    )
    predictions = collect_sorted_rows(scored_df, "rain_label", "rain_probability")
    assert all(p > 0.9 if label == "rain" else p < 0.1 for label, p in predictions)
    assert collect_sorted_rows(spark.read.parquet(work.path("models")), "place_id") == [
        (0,),
        (1,),
    ]


def test_models_handle_empty_training_set(spark, work):
    readings_df = create_readings_df(spark, [make_reading(1, 0), make_reading(1, HOUR)])
    classified_df = forecasts.train_classifier(
        readings_df, work.path("classifier"), work
    )
    per_place_df = per_place.train_place_models(readings_df, work.path("models"))
    for scored_df in (classified_df, per_place_df):
        assert collect_sorted_rows(scored_df, "rain_probability") == [(0.5,)]
    assert (
        forecasts.train_amount_model(readings_df, work.path("amount"), work)
        .first()
        .predicted_rain
        >= 0
    )
    assert forecasts.backtest(readings_df, work.path("errors"), work).isEmpty()
    assert odds.fit_odds_ratios(readings_df).isEmpty()


def fit_reference_odds_ratios(examples):
    feature_columns = ["cloud_cover", "temp", "pressure", "humidity", "wind_speed"]
    complete = examples.dropna(subset=feature_columns)
    x = complete[feature_columns].assign(raining=complete.rain_1h > 0).astype(float)
    x = ((x - x.mean()) / x.std()).fillna(0).assign(intercept=1.0)
    penalty = np.diag([0.01] * 6 + [0])
    weights = np.zeros(7)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x.values @ weights))
        gradient = x.values.T @ (p - complete.rain.values) / len(x) + penalty @ weights
        hessian = (x.values.T * p * (1 - p)) @ x.values / len(x) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    return dict(zip(x.columns, np.exp(weights)))


def test_odds_ratios_match_reference_fit(spark, data_dir):
    actual = dict(odds.rain_odds_ratios(spark, data_dir).collect())
    assert actual == pytest.approx(
        fit_reference_odds_ratios(load_examples(data_dir)[0]), rel=1e-7
    )


def test_constant_feature_has_odds_ratio_of_one(spark, odd_dir):
    constant_wind_df = load(spark, odd_dir, "silver_readings").withColumn(
        "wind_speed", lit(0.1)
    )
    expected = fit_reference_odds_ratios(
        load_examples(odd_dir)[0].assign(wind_speed=1.0)
    )
    assert dict(odds.fit_odds_ratios(constant_wind_df).collect()) == pytest.approx(
        expected, rel=1e-7
    )


def test_climate_clusters(spark, data_dir):
    result_df = climate.climate_clusters(spark, data_dir)
    profiles_sql = f"""SELECT place_id, avg(temp) AS mean_temp, avg(humidity) AS mean_humidity,
        avg(wind_speed) AS mean_wind_speed, avg((rain_1h > 0)::INTEGER) AS wet_share FROM {HOURLY_READINGS}
        GROUP BY 1
        HAVING count(*) >= 24 AND mean_temp + mean_humidity + mean_wind_speed IS NOT NULL"""
    assert_matches_sql(result_df.drop("cluster"), profiles_sql, data_dir)

    places = result_df.toArrow().to_pandas()
    scaled = places[list(climate.PROFILE_COLUMNS)].transform(
        lambda v: (v - v.mean()) / v.std()
    )
    residuals = scaled - scaled.groupby(places.cluster).transform("mean")
    assert set(places.cluster) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.5 * (scaled**2).sum().sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_assigns_one_cluster_per_distinct_profile(spark, work, distinct):
    temps = [
        280.0 + index**4
        for index in range(distinct)
        for _ in range(1 if index else 300)
    ]
    schema = ", ".join(f"{name} double" for name in climate.PROFILE_COLUMNS)
    profiles_df = spark.createDataFrame(
        [(temp, 70.1, 3.0, 0.1) for temp in temps], schema
    )
    clustered_df = climate.cluster_profiles(profiles_df, work.path("centres"), work)
    assignments = set(collect_sorted_rows(clustered_df, "cluster", "mean_temp"))
    assert sorted(cluster for cluster, _ in assignments) == list(range(distinct))
    centroids_df = spark.read.parquet(work.path("centres"))
    assert set(collect_sorted_rows(centroids_df, "cluster", "mean_temp")) == assignments


def test_streaming_scores(spark, data_dir, sample_dir):
    keys_sql = f"SELECT DISTINCT record_id, place_id, timestamp FROM {VALID_RECORDS}"
    records = run_sql(keys_sql, data_dir)
    scores = join_ground_truth(
        stream_rain_scoring(spark, data_dir),
        records.to_pandas(),
        ["record_id", *JOIN_KEYS],
    )
    if data_dir == sample_dir:
        latest_scores = scores.sort_values("record_id").drop_duplicates(
            JOIN_KEYS, keep="last"
        )
        truth_pdf = load_examples(data_dir, DEDUPLICATED_RECORDS)[0]
        assert (
            area_under_curve(pd.merge(latest_scores, truth_pdf, on=JOIN_KEYS)) >= 0.85
        )

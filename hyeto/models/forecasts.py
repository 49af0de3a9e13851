"""Models that predict rain at the next reading, evaluated on the most recent held-out days."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, least, lit

from hyeto.functions.measures import VALID_RANGES, RAIN, rain_label
from hyeto.models.examples import (
    examples_of,
    hold_out,
    latest_dates,
    split_at,
    squared_error,
)
from hyeto.models.training import (
    fit_classifier,
    fit_regression,
    known_before,
    save,
    training_set,
    with_rain_probability,
)
from hyeto.operators.labelling import with_rain_label
from hyeto.schemas import DATE, DOUBLE, LONG, READING_KEY, STRING, TIMESTAMP, struct
from hyeto.session import run_concurrently, create_local_dataframe
from hyeto.sources.dataset import load
from hyeto.workspace import Workspace

log = logging.getLogger(__name__)

_BACKTEST_SCHEMA = struct(
    place_id=LONG,
    timestamp=TIMESTAMP,
    test_date=DATE,
    train_examples=LONG,
    rain_label=STRING,
    baseline_probability=DOUBLE,
    rain_probability=DOUBLE,
)


def train_classifier(
    readings: DataFrame, model_dir: str, workspace: Workspace
) -> DataFrame:
    """Train and save a rain classifier, and return its predictions for the held-out days."""
    train_df, test_df = hold_out(readings)
    model = fit_classifier(training_set(train_df, workspace), workspace)
    save(model, model_dir)
    return with_rain_label(with_rain_probability(test_df, model)).select(
        *READING_KEY,
        "rain_label",
        "rain_probability",
        rain_label(col("rain_probability") >= 0.5).alias("predicted_label"),
    )


def compute_calibration(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the count, mean prediction and observed rain rate per ``rain_probability`` bin.

    The model is well calibrated where ``rain_share`` is close to ``mean_probability``.
    """
    bin_index = least(floor(col("rain_probability") * num_bins), lit(num_bins - 1))
    return predictions.groupBy((bin_index / num_bins).alias("band_start")).agg(
        count("*").alias("examples"),
        avg("rain_probability").alias("mean_probability"),
        avg((col("rain_label") == RAIN).cast("double")).alias("rain_share"),
    )


def train_amount_model(
    readings: DataFrame, model_dir: str, workspace: Workspace
) -> DataFrame:
    """Train and save a regressor for next-reading rainfall (mm), and return held-out predictions.

    Examples whose target is an error code are excluded.
    """
    is_valid_amount = col("rain_next_hour").between(*VALID_RANGES["rain_1h"])
    train_df, test_df = (
        examples.where(is_valid_amount) for examples in hold_out(readings)
    )
    train_set = training_set(
        train_df.withColumn("label", col("rain_next_hour")), workspace
    )
    model = fit_regression(train_set, workspace)
    save(model, model_dir)
    predicted_rain = greatest("prediction", lit(0.0)).alias("predicted_rain")
    return model.transform(test_df).select(
        *READING_KEY, "rain_next_hour", predicted_rain
    )


def backtest(readings: DataFrame, report_dir: str, workspace: Workspace) -> DataFrame:
    """Run a walk-forward backtest, scoring each recent day with a model trained on earlier days.

    The baseline always predicts the training set's rain rate. The mean squared errors of the model
    and the baseline are logged and written to ``report_dir``, one row per test date.
    """
    spark = readings.sparkSession
    test_dates = latest_dates(readings)
    first_date = min(test_dates, default=date.max)
    examples = training_set(examples_of(readings), workspace)
    test_df = workspace.keep(split_at(readings, first_date)[1])

    def train_and_score(test_date: date) -> DataFrame | None:
        train_df = known_before(examples, test_date)
        size, positives = train_df.agg(count("*"), F.sum("label")).first()
        if not size:
            return None
        model = fit_classifier(train_df, workspace)
        scored = with_rain_probability(test_df.where(col("date") == test_date), model)
        return scored.withColumns(
            {
                "train_examples": lit(size).cast(LONG),
                "baseline_probability": lit(positives / size),
            }
        )

    folds = [
        df
        for df in run_concurrently(spark, train_and_score, zip(test_dates))
        if df is not None
    ]
    if not folds:
        return create_local_dataframe(spark, _BACKTEST_SCHEMA)
    combined = with_rain_label(reduce(DataFrame.union, folds)).withColumnRenamed(
        "date", "test_date"
    )
    scored = workspace.keep(combined.select(*_BACKTEST_SCHEMA.names, "label"))
    errors = scored.groupBy("test_date").agg(
        count("*").alias("examples"),
        avg(squared_error("rain_probability")).alias("model_error"),
        avg(squared_error("baseline_probability")).alias("baseline_error"),
    )
    errors.write.parquet(report_dir, mode="overwrite")
    for row in sorted(spark.read.schema(errors.schema).parquet(report_dir).collect()):
        log.info("%s: %d examples, error %.4f against a baseline of %.4f", *row)
    return scored.drop("label")


def rain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for the gold rain/no-rain label and score the five latest days."""
    workspace = Workspace(spark, "classifier")
    return train_classifier(
        load(spark, data_dir, "silver_readings"), workspace.path("model"), workspace
    )


def rain_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier's calibration on the five latest days."""
    return compute_calibration(rain_classifier(spark, data_dir))


def rain_amount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rainfall at each place's next reading for the five latest days."""
    workspace = Workspace(spark, "amount")
    return train_amount_model(
        load(spark, data_dir, "silver_readings"), workspace.path("model"), workspace
    )


def rain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier with daily retraining over the five latest days."""
    workspace = Workspace(spark, "backtest")
    return backtest(
        load(spark, data_dir, "silver_readings"), workspace.path("errors"), workspace
    )

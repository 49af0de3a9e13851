"""Odds ratios of rain for each weather measure."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev, when

from hyeto.functions.measures import is_wet
from hyeto.models.examples import examples_of
from hyeto.operators.labelling import drop_nulls
from hyeto.schemas import DOUBLE, STRING, struct
from hyeto.session import create_local_dataframe
from hyeto.sources.dataset import load
from hyeto.workspace import Workspace

_MEASURE_COLUMNS = ("cloud_cover", "temp", "pressure", "humidity", "wind_speed")
_TERMS = (*_MEASURE_COLUMNS, "raining")
_ODDS_SCHEMA = struct(term=STRING, odds_ratio=DOUBLE)


def fit_odds_ratios(readings: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Return the odds ratio of rain per standard deviation of each measure, plus the intercept.

    Fits one logistic regression on all complete examples, minimising the mean log loss plus
    ``l2_penalty`` times the sum of squared coefficients. The result is empty unless both classes
    are present.
    """
    spark = readings.sparkSession
    complete_examples = drop_nulls(examples_of(readings), *_MEASURE_COLUMNS).select(
        *_MEASURE_COLUMNS, is_wet().cast("double").alias("raining"), "label"
    )
    with Workspace(spark, "odds") as workspace:
        examples = workspace.keep(complete_examples)
        stats = examples.agg(
            *(
                when(F.min(name) < F.max(name), array(avg(name), stddev(name))).alias(
                    name
                )
                for name in examples.columns
            )
        ).first()
        if stats["label"] is None:
            return create_local_dataframe(spark, _ODDS_SCHEMA)

        scaled = (
            (col(name) - stats[name][0]) / stats[name][1] if stats[name] else lit(0.0)
            for name in _TERMS
        )
        # Spark halves the L2 penalty. Use a tight tolerance, as the coefficients are the output.
        regression = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-12
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector(array(*scaled)))
        )

    coefficients = dict(
        zip(_TERMS, model.coefficients.toArray()), intercept=model.intercept
    )
    ratios = (
        {"term": term, "odds_ratio": math.exp(value)}
        for term, value in coefficients.items()
    )
    return create_local_dataframe(spark, _ODDS_SCHEMA, ratios)


def rain_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute odds ratios of rain from all silver readings."""
    return fit_odds_ratios(load(spark, data_dir, "silver_readings"))

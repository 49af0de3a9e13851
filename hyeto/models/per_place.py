"""Per-place rain classifiers for places with enough history.

Each model is a ridge least-squares classifier. Its sufficient statistics are a fixed set of sums,
so one aggregation fits all models and no task has to hold all of a place's rows.
"""

import operator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pandas_udf,
    try_divide,
    when,
)

from hyeto.models.examples import hold_out
from hyeto.models.features import FEATURES
from hyeto.operators.labelling import with_rain_label
from hyeto.schemas import READING_KEY
from hyeto.sources.dataset import load
from hyeto.workspace import Workspace

MIN_EXAMPLES = 100

# L2 penalty on each feature weight, roughly equivalent to this many examples showing no effect.
_RIDGE_PENALTY = 3.0
# Linear predictions can fall outside [0, 1], and a few hundred examples do not justify more
# confidence than this.
_MAX_PROBABILITY = 0.99

_TERMS = ("constant", *FEATURES)
_PRODUCT_INDICES = np.triu_indices(len(_TERMS) + 1)


def fit_place_models(
    examples: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Fit one model per place and return its ``examples``, ``rain_examples`` and ``weights``.

    The first weight is the intercept. The weights are null unless the place has at least
    ``min_examples`` examples and both classes.
    """
    variables = [*_TERMS, "label"]
    sums = (
        F.sum(col(variables[i]) * col(variables[j])) for i, j in zip(*_PRODUCT_INDICES)
    )
    place_stats = (
        _with_terms(examples)
        .groupBy("place_id")
        .agg(
            count("*").alias("examples"),
            count_if(col("label") == 1).alias("rain_examples"),
            array(*sums).alias("sums"),
        )
    )
    has_both_classes = col("rain_examples").between(1, col("examples") - 1)
    solve_udf = pandas_udf(_solve_normal_equations, "array<double>")
    weights = when(
        (col("examples") >= min_examples) & has_both_classes, solve_udf("sums")
    )
    return place_stats.withColumn("weights", weights).drop("sums")


def score_by_place(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``rain_probability`` from each place's model, falling back to the overall rain rate.

    ``model_kind`` records which was used: ``own`` or ``fallback``.
    """
    base_rate = coalesce(
        try_divide(F.sum("rain_examples"), F.sum("examples")), lit(0.5)
    )
    has_model = col("weights").isNotNull()
    weighted_terms = (col("weights")[i] * col(term) for i, term in enumerate(_TERMS))
    probability = when(
        has_model, _clip_probability(reduce(operator.add, weighted_terms))
    )
    return (
        _with_terms(readings)
        .join(models.select("place_id", "weights"), "place_id", "left")
        .select(
            *readings.columns,
            when(has_model, "own").otherwise("fallback").alias("model_kind"),
            probability.otherwise(models.agg(base_rate).scalar()).alias(
                "rain_probability"
            ),
        )
    )


def train_place_models(readings: DataFrame, models_dir: str) -> DataFrame:
    """Train the models, save them as a table, and score the held-out days with them."""
    train_df, test_df = hold_out(readings)
    models = fit_place_models(train_df)
    models.write.parquet(models_dir, mode="overwrite")
    saved_models = readings.sparkSession.read.schema(models.schema).parquet(models_dir)
    scored = with_rain_label(score_by_place(test_df, saved_models))
    return scored.select(*READING_KEY, "model_kind", "rain_label", "rain_probability")


def _with_terms(readings: DataFrame) -> DataFrame:
    features = {name: expr(expression) for name, expression in FEATURES.items()}
    return readings.withColumns({"constant": lit(1.0), **features})


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(1 - _MAX_PROBABILITY)), lit(_MAX_PROBABILITY)
    )


def _solve_normal_equations(sums: pd.Series) -> pd.Series:
    """Solve the ridge normal equations for a batch of places."""
    size = len(_TERMS)
    rows, columns = _PRODUCT_INDICES
    gram = np.zeros((len(sums), size + 1, size + 1))
    gram[:, rows, columns] = gram[:, columns, rows] = np.stack(sums)
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (size - 1))
    weights = np.linalg.solve(gram[:, :size, :size] + penalty, gram[:, :size, size:])
    return pd.Series(list(weights[:, :, 0]))


def per_place_rain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rain classifier per place and score the five latest days."""
    models_dir = Workspace(spark, "per-place").path("models")
    return train_place_models(load(spark, data_dir, "silver_readings"), models_dir)

"""Shared feature engineering and model fitting helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    lit,
    rint,
    transform,
    weekday,
)

from spanledger.session import materialize

HOURS = range(24)

# Bin width used to aggregate training rows with similar feature values.
_FEATURE_RESOLUTION = 0.1


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5


def smoothed_rate(
    successes: Column, trials: Column, prior: Column | float, prior_trials: float
) -> Column:
    """Return the success rate smoothed towards ``prior``, weighted as ``prior_trials`` trials."""
    return (successes + prior_trials * prior) / (trials + prior_trials)


def fit_glm(
    train_df: DataFrame,
    label: Column,
    features: Sequence[Column],
    time_col: str,
    family: str,
) -> Column:
    """Fit a generalised linear model on ``features`` and the hour and weekend flag of ``time_col``.

    Rows are first aggregated into bins weighted by row count, so each iteration scans a table
    whose size depends on the feature ranges rather than on the number of input rows.

    Returns:
        The linear predictor, as an expression usable on any DataFrame with the same columns.
    """
    features = [feature.cast("double") for feature in (*features, is_weekend(time_col))]
    bins = [
        rint(feature / _FEATURE_RESOLUTION) * _FEATURE_RESOLUTION
        for feature in features
    ]
    hour_one_hot = transform(
        lit(list(HOURS)), lambda hour: (hour == col("hour")).cast("double")
    )
    binned_df = materialize(
        train_df.groupBy(array(*bins).alias("cell"), F.hour(time_col).alias("hour"))
        .agg(avg(label).alias("label"), count("*").alias("rows"))
        .withColumn("features", array_to_vector(concat("cell", hour_one_hot)))
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="rows", regParam=1e-4, tol=1e-3
    )
    model = regression.fit(binned_df)
    weights = model.coefficients.toArray().tolist()
    hour_effect = lit(weights[len(features) :])[F.hour(time_col)]
    return sum(
        (w * feature for w, feature in zip(weights, features)),
        hour_effect + model.intercept,
    )

"""Next-hour forecasts of direction, absolute return and closing rate.

Each model is fitted on the training set and scores the test set. Without training examples, the
models fall back to a probability of 0.5, the currency's `usual_move` and an unchanged rate.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.binding import array_literal
from tickloom.market.bars import MAX_MOVE
from tickloom.models.features import ACTIVITY_FEATURES, TREND_FEATURES

logger = logging.getLogger(__name__)

# Calibration buckets with fewer examples than this use the quantile pooled over all buckets.
MIN_EXAMPLES = 30

_RIDGE = 1e-3
_MAX_LOG_ODDS = 10.0
_STEPS_PER_LOG_UNIT = 500
_AGE_BUCKETS = 5

# Round coefficients so that they do not depend on floating-point summation order.
_DECIMALS = 6


def forecast_direction(examples: DataFrame) -> DataFrame:
    """Predict the probability of a rise using logistic regression on the trend features.

    Returns (hour_start, currency, went_up, up_probability).
    """
    examples = examples.where(F.col("log_return") != 0)
    went_up = F.col("log_return") > 0
    # No intercept: market drift in the training period does not generalize to later periods.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE, fitIntercept=False, tol=1e-4
    )
    log_odds = _fit_linear_model(estimator, examples, went_up, TREND_FEATURES)
    probability = 1 / (1 + F.exp(-_clip(log_odds, _MAX_LOG_ODDS)))
    return _select_test_predictions(
        examples, went_up.alias("went_up"), probability.alias("up_probability")
    )


def forecast_move(examples: DataFrame, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    """Predict the median absolute return, which minimizes absolute error.

    Returns (hour_start, currency, actual_move, predicted_move).
    """
    abs_return = F.abs("log_return")
    median = _error_quantile(examples, abs_return, 0.5, min_examples)
    return _select_test_predictions(
        examples, abs_return.alias("actual_move"), median.alias("predicted_move")
    )


def forecast_close(
    examples: DataFrame, coverage: float = 0.9, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Forecast the closing rate with a prediction interval.

    Returns (hour_start, currency, close_rate, forecast_rate, low_rate, high_rate).

    The interval is calibrated to contain a `coverage` fraction of the training closes, separately
    for each history-length bucket with at least `min_examples` examples.
    """
    usual_move = F.col("usual_move")
    estimator = GeneralizedLinearRegression(regParam=_RIDGE, fitIntercept=False)
    label = _clip(F.try_divide("log_return", usual_move), 3.0)
    drift = usual_move * _fit_linear_model(
        estimator, examples.where(usual_move > 0), label, TREND_FEATURES
    )
    margin = _error_quantile(
        examples, F.abs(F.col("log_return") - drift), coverage, min_examples
    )
    forecast = F.col("previous_close") * F.exp(drift)
    return _select_test_predictions(
        examples,
        F.col("close_rate"),
        forecast.alias("forecast_rate"),
        (forecast * F.exp(-margin)).alias("low_rate"),
        (forecast * F.exp(margin)).alias("high_rate"),
    )


def _error_quantile(
    examples: DataFrame, error: Column, quantile: float, min_examples: int
) -> Column:
    """Estimate a conditional `quantile` of the non-negative `error` from the training set.

    A regression adjusts `usual_move` for recent activity and time of day. That scale is then
    calibrated with the empirical quantile of the scaled errors, with no distributional assumption.
    """
    usual_move = F.col("usual_move")
    # The offset keeps the many near-zero moves from dominating the fit in log space.
    label = F.ln(F.try_divide(error, usual_move) + 0.25)
    estimator = GeneralizedLinearRegression(regParam=_RIDGE)
    valid_examples = examples.where(usual_move > 0)
    scale = usual_move * F.exp(
        _fit_linear_model(estimator, valid_examples, label, ACTIVITY_FEATURES)
    )
    factor = _calibration(
        valid_examples.where("is_training"), error / scale, quantile, min_examples
    )
    return F.least(factor * scale, F.lit(2 * MAX_MOVE))


def _calibration(
    training: DataFrame, ratio: Column, quantile: float, min_examples: int
) -> Column:
    """Return the training `quantile` of `ratio` for each row's history-length bucket.

    Currencies with a short history are harder to predict, and their proportion grows with the
    data. Quantiles come from a log-scale histogram, which unlike a sketch is independent of row
    order.
    """
    age_bucket = F.least(
        F.floor(F.log2(F.rint(1 / F.col("novelty")))), F.lit(_AGE_BUCKETS - 1)
    )
    ratio_bin = F.ceil(F.log1p(ratio) * _STEPS_PER_LOG_UNIT)
    histogram = sorted(
        training.groupBy(ratio_bin.alias("step"), age_bucket.alias("age"))
        .count()
        .collect()
    )

    def estimate_quantile(bins: list[Row], fallback: float) -> float:
        cum_counts = [0, *accumulate(row["count"] for row in bins)]
        if cum_counts[-1] < min_examples:
            logger.info(
                "%d examples are too few for a quantile of their own", cum_counts[-1]
            )
            return fallback
        quantile_bin = bins[bisect_left(cum_counts, quantile * cum_counts[-1]) - 1]
        return math.expm1(quantile_bin["step"] / _STEPS_PER_LOG_UNIT)

    # With too few examples, assume that errors are exponentially distributed.
    pooled = estimate_quantile(histogram, fallback=-math.log(1 - quantile))
    bins_by_age = (
        [row for row in histogram if row["age"] == n] for n in range(_AGE_BUCKETS)
    )
    return array_literal(
        [estimate_quantile(bins, pooled) for bins in bins_by_age], "double"
    )[age_bucket]


def _fit_linear_model(
    estimator: Estimator, examples: DataFrame, label: Column, features: Sequence[str]
) -> Column:
    """Fit a linear model on the training set and return its linear predictor as an expression."""
    training = examples.where("is_training").withColumn("label", label.cast("double"))
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(0.0)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = estimator.fit(assembler.transform(training))
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (weight * F.col(name) for weight, name in zip(weights, features))
    return sum(terms, F.lit(round(model.intercept, _DECIMALS)))


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def _select_test_predictions(examples: DataFrame, *columns: Column) -> DataFrame:
    return examples.where(~F.col("is_training")).select(
        "hour_start", "currency", *columns
    )

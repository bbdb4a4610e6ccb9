"""Anomaly scoring: the probability that a tick is a feed error rather than a market move."""

from __future__ import annotations

import logging
import math
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.binding import evaluate_once
from tickloom.functions.rates import is_positive_finite, parse_float
from tickloom.functions.times import epoch_hour
from tickloom.operators.lookup import join_lookup
from tickloom.operators.median import count_rates, weighted_medians
from tickloom.operators.ticks import usable_ticks
from tickloom.scratch import MaterializedResult, store

logger = logging.getLogger(__name__)

_NEIGHBOUR_HOURS = 3

# Hourly volatility floor (even for pegged rates) and default for currencies with no history.
_MIN_MOVE = 1e-4
_DEFAULT_MOVE = 0.02

# Errors are assumed to be log-uniform within a factor of 1000 of the true rate.
_ERROR_DENSITY = 1 / (2 * math.log(1000))

_HOUR_KEYS = ["currency", "hour"]
_LEVELS = ("level", "level_before", "level_after")
_BINS_PER_DOUBLING = 4


def score_ticks(
    ticks: DataFrame, min_ticks: int = 5, max_iterations: int = 200
) -> DataFrame:
    """Add `expected_rate`, `deviation` and `error_probability` to (currency, rate, ts) ticks.

    `deviation` is the logarithmic distance from the expected rate, in the currency's usual hourly
    moves. A real move carries the ticks around it along and so shifts the expected rate; an error
    stands alone. A rate that is not a finite positive number is an error for certain.

    An hour with fewer than `min_ticks` cannot outvote a wrong one and consults its neighbours. The
    error model is fitted until it settles; if that takes over `max_steps`, a warning is logged.
    """
    ticks = ticks.withColumn("hour", epoch_hour("ts"))
    # Fitting uses only these counts, so the ticks are scanned once to fit and once to score.
    counts = count_rates(usable_ticks(ticks), _HOUR_KEYS)
    baselines = store(_hourly_baselines(counts, min_ticks))
    mixture = _fit_mixture(
        _with_deviation(counts, F.col("rate"), baselines), max_iterations
    )
    probability = mixture.error_probability(F.col("deviation"), F.col("usual_move"))
    return (
        _with_deviation(ticks, evaluate_once(parse_float("rate")), baselines)
        .withColumn("error_probability", F.coalesce(probability, F.lit(1.0)))
        .drop("hour", "tick_count", "value", "usual_move", *_LEVELS)
    )


def _with_deviation(
    rows: DataFrame, rate: Column, baselines: MaterializedResult
) -> DataFrame:
    """Add the `expected_rate` for each row's hour and the `deviation` of `rate` from it."""
    valid_rate = F.when(is_positive_finite("value"), F.col("value"))
    return (
        join_lookup(rows, baselines, _HOUR_KEYS, "left", key_rows="tick_count")
        .withColumn("value", rate)
        .withColumn("expected_rate", _nearest_level(valid_rate))
        .withColumn(
            "deviation", F.ln(valid_rate / F.col("expected_rate")) / F.col("usual_move")
        )
    )


def _nearest_level(rate: Column) -> Column:
    """Return the baseline level closest to `rate` among the current and adjacent hours.

    If the rate jumps within an hour, ticks in the shorter part match an adjacent hour's level.
    """
    distances = {
        level: F.abs(rate - F.col(level)) / F.least(rate, level) for level in _LEVELS
    }
    min_distance = F.least(*distances.values())
    nearest = (
        F.when(distance == min_distance, F.col(level))
        for level, distance in distances.items()
    )
    return F.coalesce(*nearest, "level")


def _hourly_baselines(counts: DataFrame, min_ticks: int) -> DataFrame:
    """Compute the median-based level, adjacent levels and `usual_move` per currency and hour."""
    currency_window = Window.partitionBy("currency")
    hour_window = currency_window.orderBy("hour")
    median = F.col("median_rate")
    nearby = F.collect_list(median).over(
        hour_window.rangeBetween(-_NEIGHBOUR_HOURS, _NEIGHBOUR_HOURS)
    )
    # Use the currency's overall median as a tiebreaker when the number of hours is even.
    overall_median = F.percentile_approx(median, 0.5).over(currency_window)
    candidates = F.when(
        F.size(nearby) % 2 == 0, F.array_append(nearby, overall_median)
    ).otherwise(nearby)
    rolling_median = F.sort_array("votes")[F.shiftright(F.size("votes"), 1)]
    level = F.when(F.col("tick_count") >= min_ticks, median).otherwise(rolling_median)

    elapsed_hours = F.col("hour") - F.lag("hour").over(hour_window)
    move = F.abs(F.ln(median / F.lag(median).over(hour_window))) / F.sqrt(elapsed_hours)
    typical_move = F.least(
        F.percentile_approx("move", 0.6).over(currency_window), F.lit(2 * _DEFAULT_MOVE)
    )
    small_sample_floor = _DEFAULT_MOVE / F.count("*").over(currency_window)
    return (
        weighted_medians(counts, _HOUR_KEYS)
        .withColumns({"votes": candidates, "move": move})
        .withColumn("level", level)
        .select(
            "currency",
            "hour",
            "tick_count",
            "level",
            F.lag("level").over(hour_window).alias("level_before"),
            F.lead("level").over(hour_window).alias("level_after"),
            F.greatest(typical_move, small_sample_floor, F.lit(_MIN_MOVE)).alias(
                "usual_move"
            ),
        )
    )


@dataclass(frozen=True)
class _MixtureModel:
    """Mixture of uniform errors (prior `error_share`) and Student-t(3) inliers (scale `width`)."""

    error_share: float
    width: float

    def error_probability(
        self, deviation: Column | np.ndarray, usual_move: Column | np.ndarray
    ) -> Column | np.ndarray:
        peak_density = 2 / (math.pi * math.sqrt(3) * self.width)
        inlier_density = (
            (1 - self.error_share)
            * peak_density
            / (1 + (deviation / self.width) ** 2 / 3) ** 2
        )
        error_density = usual_move * (self.error_share * _ERROR_DENSITY)
        return error_density / (error_density + inlier_density)


def _fit_mixture(deviations: DataFrame, max_iterations: int) -> _MixtureModel:
    """Fit by expectation-maximization on a log-scale histogram of at most a few thousand bins."""

    def to_log_bin(value: Column) -> Column:
        bin_index = F.rint(F.log2(value) * _BINS_PER_DOUBLING)
        return F.coalesce(F.pow(F.lit(2), bin_index / _BINS_PER_DOUBLING), F.lit(0.0))

    histogram = deviations.groupBy(
        to_log_bin(F.abs("deviation")), to_log_bin(F.col("usual_move"))
    ).sum("weight")
    deviation, usual_move, count = (
        np.array(sorted(histogram.collect())).reshape(-1, 3).T
    )
    mixture = _MixtureModel(error_share=0.01, width=1.0)
    for _ in range(max_iterations):
        errors = count * mixture.error_probability(deviation, usual_move)
        # A tick that is itself the hourly median carries no information about the scale.
        inliers = (count - errors) * (deviation > 0)
        t_weights = 4 / (3 + (deviation / mixture.width) ** 2)
        previous = mixture
        mixture = _MixtureModel(
            error_share=float((errors.sum() + 1) / (count.sum() + 100)),
            width=math.sqrt(
                ((inliers * t_weights * deviation**2).sum() + 1) / (inliers.sum() + 1)
            ),
        )
        if np.allclose(astuple(previous), astuple(mixture), rtol=1e-9, atol=0):
            return mixture
    logger.warning("the error model has not settled after %d steps", max_iterations)
    return mixture

"""Segmentation of each currency's history into calm and turbulent volatility regimes.

Uses a two-state jump model (Bemporad, Breschi, Piga and Boyd, "Fitting jump models", 2018):
returns follow a Laplace distribution whose scale depends on the regime, and each regime switch
incurs a penalty. Scales and regime assignments are fitted alternately until convergence.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.times import HOUR, epoch_hour
from tickloom.market.bars import hourly_returns
from tickloom.operators.scan import scan_groups

_SEGMENT_COLUMNS = (
    "currency string, regime_no int, regime string, start_hour bigint, end_hour bigint,"
    " hour_count bigint, volatility double"
)

# Minimum regime scale as a fraction of the overall scale, since rates can stay constant.
_MIN_WIDTH = 0.2


def find_regimes(
    ticks: DataFrame, switch_cost: float = 3.0, max_refits: int = 50
) -> DataFrame:
    """Return one row per segment of a currency's consecutive hourly returns in the same regime.

    The columns are currency, regime_no (from 1), regime ("calm" or "turbulent"), start_hour and
    end_hour (its first and last return), hour_count, and volatility, the root mean square return.
    `switch_cost` is the log-likelihood penalty per regime switch. Regimes are relative to each
    currency, so one with constant volatility is calm throughout. If the fit has not converged
    after `max_refits` iterations, it is used as is and a warning goes to the task log.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_COLUMNS))

    def segment_groups(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        groups = (table[start:end] for start, end in pairwise(offsets))
        rows = [
            row
            for group in groups
            for row in _segment_series(group, switch_cost, max_refits)
        ]
        return pa.table(list(zip(*rows)), schema=schema)

    hour = epoch_hour("hour_start").alias("hour")
    returns = hourly_returns(ticks).select("currency", hour, "log_return")
    segments = scan_groups(
        returns, ["currency"], ["hour"], segment_groups, _SEGMENT_COLUMNS
    )
    return segments.withColumns(
        {
            name: F.timestamp_micros(F.col(name) * HOUR)
            for name in ("start_hour", "end_hour")
        }
    )


def _segment_series(
    series: pa.Table, switch_cost: float, max_refits: int
) -> Iterator[tuple]:
    """Yield one currency's regime segments. Input size is bounded at one row per hour."""
    hours = series["hour"].to_numpy()
    returns = series["log_return"].to_numpy()
    currency = series["currency"][0].as_py()
    is_turbulent = _fit_regimes(np.abs(returns), switch_cost, max_refits)
    starts = [0, *np.flatnonzero(np.diff(is_turbulent)) + 1]
    for regime_no, (start, end) in enumerate(
        zip(starts, [*starts[1:], len(hours)]), start=1
    ):
        regime = "turbulent" if is_turbulent[start] else "calm"
        volatility = math.sqrt(np.mean(returns[start:end] ** 2))
        yield currency, regime_no, regime, hours[start], hours[
            end - 1
        ], end - start, volatility


def _fit_regimes(
    abs_returns: np.ndarray, switch_cost: float, max_refits: int
) -> np.ndarray:
    all_calm = np.zeros(len(abs_returns), dtype=bool)
    overall_scale = abs_returns.mean()
    if overall_scale == 0:
        return all_calm
    is_turbulent = all_calm
    low_scale = overall_scale / 1.5
    high_scale = overall_scale * 1.5
    for _ in range(max_refits):
        log_ratios = abs_returns * (1 / low_scale - 1 / high_scale) - math.log(
            high_scale / low_scale
        )
        was_turbulent = is_turbulent
        is_turbulent = _viterbi_path(log_ratios, switch_cost)
        if is_turbulent.all() or not is_turbulent.any():
            return all_calm
        if np.array_equal(was_turbulent, is_turbulent):
            break
        low_scale = max(abs_returns[~is_turbulent].mean(), _MIN_WIDTH * overall_scale)
        high_scale = abs_returns[is_turbulent].mean()
    else:
        warnings.warn(
            f"regimes have not settled after {max_refits} refits", stacklevel=1
        )

    scales = np.where(is_turbulent, high_scale, low_scale)
    cost = (
        np.sum(np.log(scales) + abs_returns / scales)
        + switch_cost * np.diff(is_turbulent).sum()
    )
    # Penalize the second scale parameter as in the Bayesian information criterion (BIC).
    improves_bic = cost + math.log(len(abs_returns)) / 2 < len(abs_returns) * (
        math.log(overall_scale) + 1
    )
    return is_turbulent if improves_bic else all_calm


def _viterbi_path(log_ratios: np.ndarray, switch_cost: float) -> np.ndarray:
    """Return the two-state Viterbi path, given hourly log-likelihood ratios for the second state.

    Only the score difference between the states matters, and the amount carried to the next step
    is capped at `switch_cost` in either direction.
    """
    score_diffs, score_diff = [], 0.0
    for log_ratio in log_ratios.tolist():
        score_diff = min(max(score_diff, -switch_cost), switch_cost) + log_ratio
        score_diffs.append(score_diff)
    path, state = [], score_diff > 0
    for score_diff in reversed(score_diffs):
        state = score_diff > 0 if abs(score_diff) > switch_cost else state
        path.append(state)
    return np.array(path[::-1])

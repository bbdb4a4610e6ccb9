"""Feature engineering for the next-hour models, using only data available before each hour."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_hour, instant_literal
from tickloom.market.bars import hour_before, hourly_closes
from tickloom.scratch import store

# Momentum features: recent mean returns, normalized by the currency's `usual_move`.
TREND_FEATURES = ["trend_1", "trend_3", "trend_12"]

# Recent and all-time mean absolute returns, normalized by `usual_move`.
_ACTIVITY_LEVEL_FEATURES = ["activity_3", "activity_12", "activity_all"]

# Activity levels plus the cyclically encoded hour of day, the inverse history length (`novelty`),
# and a term that shrinks `usual_move` towards the market level when history is short (`pull`).
ACTIVITY_FEATURES = [*_ACTIVITY_LEVEL_FEATURES, "day_sin", "day_cos", "novelty", "pull"]

_USUAL_MOVE_HOURS = 48
_MAX_TREND = 3.0


def build_examples(ticks: DataFrame, test_from: datetime) -> DataFrame:
    """Return one row per currency and hour that has a `log_return`, with lagged features.

    `is_training` marks the hours before the UTC time `test_from`. `usual_move` is the currency's
    rolling mean absolute return; for its first return, it is imputed with the geometric mean of
    the training moves. Features are normalized by it, so one model generalizes across volatility
    levels and to unseen currencies.
    """
    currency_window = Window.partitionBy("currency").orderBy("hour_start")
    expanding_window = currency_window.rowsBetween(Window.unboundedPreceding, -1)
    log_return = F.col("log_return")
    abs_return = F.abs("log_return")

    def trailing_mean(value: Column, periods: int) -> Column:
        return F.avg(value).over(currency_window.rowsBetween(-periods, -1))

    raw_features = store(
        hourly_closes(ticks)
        .withColumn("previous_close", hour_before("close_rate"))
        .where(log_return.isNotNull())
        .withColumns(
            {
                "is_training": F.col("hour_start") < instant_literal(test_from),
                "usual_move": trailing_mean(abs_return, _USUAL_MOVE_HOURS),
                "novelty": 1 / F.row_number().over(currency_window),
                "activity_all": F.avg(abs_return).over(expanding_window),
                **{f"activity_{n}": trailing_mean(abs_return, n) for n in (3, 12)},
                **{f"trend_{n}": trailing_mean(log_return, n) for n in (1, 3, 12)},
            }
        ),
        typical_move=F.exp(
            F.round(F.avg(F.when(F.col("is_training"), F.ln(abs_return))), 6)
        ),
    )

    def normalize(name: str, default: float) -> Column:
        return F.coalesce(F.try_divide(name, "usual_move"), F.lit(default))

    typical_move = F.lit(raw_features.metrics["typical_move"] or 0.0)
    log_move_ratio = F.ln(typical_move) - F.ln("usual_move")
    hour_angle = F.pmod(epoch_hour("hour_start"), F.lit(24)) * (2 * math.pi / 24)
    return raw_features.frame.withColumns(
        {
            **{name: _soft_clip(normalize(name, 0)) for name in TREND_FEATURES},
            **{
                name: F.ln((1 + normalize(name, 1)) / 2)
                for name in _ACTIVITY_LEVEL_FEATURES
            },
            "day_sin": F.sin(hour_angle),
            "day_cos": F.cos(hour_angle),
            "pull": F.col("novelty") * F.coalesce(log_move_ratio, F.lit(0.0)),
            "usual_move": F.coalesce("usual_move", typical_move),
        }
    )


def _soft_clip(trend: Column) -> Column:
    return _MAX_TREND * F.tanh(trend / _MAX_TREND)

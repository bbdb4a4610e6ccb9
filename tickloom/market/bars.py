"""OHLC candles, closing rates, returns and derived daily metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    utc_date,
    utc_hour,
)
from tickloom.operators.statistics import earliest_rate, latest_rate, tick_count
from tickloom.operators.ticks import usable_ticks

# Maximum absolute close-to-close log return. Larger values are attributed to bad ticks.
MAX_MOVE = 0.2

# Minimum hours of history required to analyse a currency or a pair.
MIN_HOURS = 24


def hour_before(column: str) -> Column:
    """Return the previous hour's `column` for the same currency, or null if that row is missing."""
    window = Window.partitionBy("currency").orderBy("hour_start")
    is_adjacent = micros_between(F.lag("hour_start").over(window), "hour_start") == HOUR
    return F.when(is_adjacent, F.lag(column).over(window))


def _aggregate_ohlc(ticks: DataFrame) -> DataFrame:
    return (
        usable_ticks(ticks)
        .groupBy(utc_hour("ts").alias("hour_start"), "currency")
        .agg(
            earliest_rate(HOUR).alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            latest_rate(HOUR).alias("close_rate"),
            tick_count(),
        )
    )


def build_candles(ticks: DataFrame) -> DataFrame:
    """Build OHLC candles per UTC hour and currency, with the hour-over-hour close ratio."""
    change_ratio = F.col("close_rate") / hour_before("close_rate")
    return _aggregate_ohlc(ticks).withColumn("change_ratio", change_ratio)


def hourly_closes(ticks: DataFrame) -> DataFrame:
    """Return (hour_start, currency, close_rate, log_return) rows.

    `log_return` is null if it is unknown or its absolute value exceeds `MAX_MOVE`.
    """
    raw_return = F.ln("change_ratio")
    log_return = F.when(F.abs(raw_return) <= MAX_MOVE, raw_return).alias("log_return")
    return build_candles(ticks).select(
        "hour_start", "currency", "close_rate", log_return
    )


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """Return (hour_start, currency, log_return) rows, excluding null returns."""
    return (
        hourly_closes(ticks).where(F.col("log_return").isNotNull()).drop("close_rate")
    )


def top_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` gainers and losers for each UTC day, ranked by open-to-close change."""
    daily_change = F.max_by("close_rate", "hour_start") / F.min_by(
        "open_rate", "hour_start"
    )
    ratio = F.col("change_ratio")
    rank_window = Window.partitionBy("rate_date", "direction").orderBy(
        F.when(ratio > 1, -ratio).otherwise(ratio), "currency"
    )
    return (
        _aggregate_ohlc(ticks)
        .groupBy(utc_date("hour_start").alias("rate_date"), "currency")
        .agg(daily_change.alias("change_ratio"))
        .where(ratio != 1)
        .withColumn("direction", F.when(ratio > 1, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("rate_date", "direction", "place", "currency", "change_ratio")
    )


def realized_volatility(ticks: DataFrame, interval: int = 5 * MINUTE) -> DataFrame:
    """Compute realized volatility per UTC day and currency.

    This is the square root of the sum of squared log returns between `interval` closes.
    """
    daily_window = Window.partitionBy("rate_date", "currency").orderBy("slot")
    log_return = F.col("move")
    return (
        usable_ticks(ticks)
        .groupBy(floor_time("ts", interval).alias("slot"), "currency")
        .agg(latest_rate(interval).alias("close_rate"))
        .withColumn("rate_date", utc_date("slot"))
        .withColumn(
            "move", F.ln(F.col("close_rate") / F.lag("close_rate").over(daily_window))
        )
        .where(F.abs(log_return) <= MAX_MOVE)
        .groupBy("rate_date", "currency")
        .agg(
            F.count("*").alias("move_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
        )
    )

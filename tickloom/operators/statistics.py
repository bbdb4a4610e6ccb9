"""Final and partial aggregates for the average, minimum and maximum of a float `rate` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.binding import ColumnOrName
from tickloom.functions.times import HOUR, micros_into_period

# Output schema of `partial_statistics` and `merged_statistics`.
PARTIAL_COLUMNS = "rate_count bigint, rate_sum double, average_rate double, min_rate float, max_rate float"

# Logarithms of adjacent 32-bit floats differ by more than 5.9e-8 and all lie between -104 and 89,
# so this scale maps every positive float to a unique rank in a range smaller than `_RATE_RANKS`.
_RANKS_PER_LOG_UNIT = 20_000_000
_RATE_RANKS = 4_000_000_000


def tick_count() -> Column:
    return F.count("*").alias("tick_count")


def rate_statistics(rate: ColumnOrName = "rate") -> list[Column]:
    """Return mean, min and max aggregates. Nulls are ignored; NaN propagates to mean and max."""
    return [
        F.avg(rate).alias("average_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    ]


def partial_statistics(rate: ColumnOrName = "rate") -> list[Column]:
    """Return `rate_statistics` plus the count and sum needed to merge groups later."""
    return [
        F.count(rate).alias("rate_count"),
        F.sum(rate).alias("rate_sum"),
        *rate_statistics(rate),
    ]


def merged_statistics() -> list[Column]:
    """Merge `partial_statistics` rows, equivalent to aggregating their ticks in a single pass."""
    return [
        F.sum("rate_count").alias("rate_count"),
        F.sum("rate_sum").alias("rate_sum"),
        F.try_divide(F.sum("rate_sum"), F.sum("rate_count")).alias("average_rate"),
        F.min("min_rate").alias("min_rate"),
        F.max("max_rate").alias("max_rate"),
    ]


def tick_sort_key(elapsed: Column, period: int, rate: ColumnOrName = "rate") -> Column:
    """Build a `min_by`/`max_by` key that orders a period's ticks by time, then by positive rate.

    `elapsed` ranges from 0 to `period` microseconds. A struct key forces Spark to use sort-based
    aggregation. For periods up to an hour, both parts are packed into one 64-bit integer instead,
    which allows hash aggregation.
    """
    if period > HOUR:
        return F.struct(elapsed, rate)
    return (elapsed - HOUR // 2) * _RATE_RANKS + F.floor(
        F.ln(rate) * _RANKS_PER_LOG_UNIT
    )


def earliest_rate(period: int) -> Column:
    """Aggregate a UTC period to the rate at its earliest `ts`, taking the lowest rate on ties."""
    return F.min_by("rate", tick_sort_key(micros_into_period("ts", period), period))


def latest_rate(period: int) -> Column:
    """Aggregate a UTC period to the rate at its latest `ts`, taking the highest rate on ties."""
    return F.max_by("rate", tick_sort_key(micros_into_period("ts", period), period))

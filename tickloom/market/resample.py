"""Resampling and as-of conversion, treating each rate as valid until the next tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros_into_period,
    floor_time,
    micros_between,
    add_micros,
    utc_hour,
)
from tickloom.operators.asof import with_rate_asof
from tickloom.operators.ordered import RangeBlocks, later, with_running
from tickloom.operators.statistics import tick_sort_key
from tickloom.operators.ticks import max_rate_per_timestamp, usable_ticks


def time_weighted_rates(ticks: DataFrame) -> DataFrame:
    """Compute the time-weighted average rate per UTC hour and currency.

    A rate is valid until the next tick, capped at one hour, so it overlaps at most two hours.
    """
    rates = max_rate_per_timestamp(usable_ticks(ticks))
    intervals = with_running(
        rates, ["currency"], RangeBlocks.fit(ticks, "ts"), next_ts=later(F.min, "ts")
    )
    valid_until = F.least("next_ts", add_micros("ts", HOUR))
    next_hour = add_micros(utc_hour("ts"), HOUR)
    durations = F.stack(
        F.lit(2),
        *(utc_hour("ts"), micros_between("ts", F.least(valid_until, next_hour))),
        *(next_hour, micros_between(next_hour, valid_until)),
    )
    return (
        intervals.select(
            "currency",
            F.col("rate").cast("double"),
            durations.alias("hour_start", "micros"),
        )
        .where(F.col("micros") > 0)
        .groupBy("hour_start", "currency")
        .agg(
            (F.sum("micros") / SECOND).alias("covered_seconds"),
            (F.sum(F.col("rate") * F.col("micros")) / F.sum("micros")).alias(
                "weighted_rate"
            ),
        )
    )


def fill_grid(
    ticks: DataFrame, step: int = 15 * MINUTE, max_age: int = 2 * HOUR
) -> DataFrame:
    """Resample each currency to a `step` grid, forward-filling rates less than `max_age` old."""
    shifted_ts = add_micros("ts", step - 1)
    sort_key = tick_sort_key(micros_into_period(shifted_ts, step), step)
    grid_window = Window.partitionBy("currency").orderBy("first_grid_ts")
    fill_micros = micros_between(
        "first_grid_ts", F.least("replaced_at", add_micros("source_ts", max_age))
    )
    return (
        usable_ticks(ticks)
        .groupBy(floor_time(shifted_ts, step).alias("first_grid_ts"), "currency")
        .agg(F.max("ts").alias("source_ts"), F.max_by("rate", sort_key).alias("rate"))
        .withColumn("replaced_at", F.lead("first_grid_ts").over(grid_window))
        .where(fill_micros > 0)
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), fill_micros - 1, F.lit(step)))
        )
        .withColumn("grid_ts", add_micros("first_grid_ts", F.col("ahead")))
        .withColumn("is_filled", micros_between("source_ts", "grid_ts") >= step)
        .select("currency", "grid_ts", "rate", "source_ts", "is_filled")
    )


def convert_amounts(
    amounts: DataFrame, ticks: DataFrame, target_currency: str
) -> DataFrame:
    """Convert each base-currency `amount` to `target_currency` using an as-of join on `ts`.

    Adds the `rate_ts`, `rate` and `converted_amount` columns.
    """
    rates = usable_ticks(ticks.where(F.col("currency") == target_currency))
    return (
        with_rate_asof(amounts.withColumn("currency", F.lit(target_currency)), rates)
        .withColumnsRenamed({"tick_ts": "rate_ts", "tick_rate": "rate"})
        .withColumn("converted_amount", F.col("amount") * F.col("rate"))
        .drop("currency")
    )

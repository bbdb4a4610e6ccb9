"""Rate statistics over the full history, aggregated by event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LOCAL_ZONE
from tickloom.functions.times import (
    from_local_epoch_hour,
    offset_minutes,
    local_epoch_hour,
)
from tickloom.operators.statistics import (
    merged_statistics,
    partial_statistics,
    rate_statistics,
    tick_count,
)
from tickloom.operators.ticks import usable_ticks, with_float_rate


def summarize_hours(ticks: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute count, mean, min and max per local hour and currency from string-typed rates."""
    return (
        with_float_rate(ticks)
        .groupBy(local_epoch_hour("ts", zone).alias("hour_start"), "currency")
        .agg(tick_count(), *rate_statistics())
        .withColumn("hour_start", from_local_epoch_hour("hour_start"))
    )


def summarize_zoned_hours(ticks: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Compute hourly statistics for multiple time zones in a single scan.

    The grouping key includes the UTC offset to disambiguate the repeated hour when DST ends.
    """
    zone_keys = (
        F.struct(
            F.lit(zone).alias("zone_name"),
            local_epoch_hour("ts", zone).alias("hour_start"),
            offset_minutes("ts", zone).alias("offset_minutes"),
        )
        for zone in dict.fromkeys(zones)
    )
    return (
        with_float_rate(ticks)
        .select(F.inline(F.array(*zone_keys)), "currency", "rate")
        .groupBy("zone_name", "hour_start", "offset_minutes", "currency")
        .agg(tick_count(), *rate_statistics())
        .withColumn("hour_start", from_local_epoch_hour("hour_start"))
    )


def roll_up_periods(ticks: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate usable ticks per currency at local day, month and all-time grains.

    Rollups are built from hourly sums and counts, so their means weight every tick equally.
    """
    day = from_local_epoch_hour("hour_start").cast("date").cast("string")
    grain = (
        F.when(F.isnotnull("day"), "day")
        .when(F.isnotnull("month"), "month")
        .otherwise("all")
    )
    return (
        usable_ticks(ticks)
        .groupBy("currency", local_epoch_hour("ts", zone).alias("hour_start"))
        .agg(*partial_statistics())
        .withColumns({"day": day, "month": F.substring_index(day, "-", 2)})
        .groupingSets(
            [("currency", "day"), ("currency", "month"), ("currency",)],
            "currency",
            "month",
            "day",
        )
        .agg(F.count("*").alias("hour_count"), *merged_statistics())
        .select(
            "currency",
            grain.alias("grain"),
            F.coalesce("day", "month", F.lit("all")).alias("period_label"),
            F.col("rate_count").alias("tick_count"),
            "hour_count",
            "average_rate",
            "min_rate",
            "max_rate",
        )
    )

"""Completeness checks for the hourly job's coverage of the landing zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LOCAL_ZONE
from tickloom.functions.binding import array_literal
from tickloom.functions.times import (
    MINUTE,
    add_local_hours,
    floor_time,
    parse_partition_hour,
    hour_partition_path,
    is_in_dst_gap,
    start_of_hour,
    to_utc_ntz,
    local_hours_between,
    wall_literal,
)
from tickloom.operators.statistics import tick_count
from tickloom.plans.catch_up import read_cursor
from tickloom.scratch import materialize

WAIT_MINUTES = (0, 1, 10, 60, 6 * 60, 24 * 60, 48 * 60)


def hour_calendar(
    ticks: DataFrame, log: DataFrame, now: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return (hour_start, tick_count, hour_status) per local hour from first partition to `now`.

    The status is "open" (in progress), "nonexistent" (DST gap), "missing" (no partition),
    "pending" (not yet processed), "logged", or "unlogged" (before the cursor, with no log entry).
    """
    hour = F.col("hour_start")
    current_hour = wall_literal(start_of_hour(now))
    cursor = wall_literal(read_cursor(log) or datetime.min)
    counts = ticks.groupBy("hour_dir").agg(tick_count())
    partitions = materialize(
        counts.select(
            parse_partition_hour("hour_dir").alias("hour_start"), "tick_count"
        )
    )
    calendar = (
        partitions.agg(local_hours_between(F.min(hour), current_hour).alias("hours"))
        .where(F.col("hours") >= 0)
        .select(F.explode(F.sequence(-F.col("hours"), F.lit(0))).alias("offset"))
        .select(add_local_hours(current_hour, F.col("offset")).alias("hour_start"))
    )
    log_entry_hour = parse_partition_hour(hour_partition_path("insert_timestamp"))
    logged_hours = (
        log.dropna()
        .select(
            add_local_hours(log_entry_hour, -1).alias("hour_start"),
            F.lit(True).alias("is_logged"),
        )
        .distinct()
    )
    status = (
        F.when(hour == current_hour, "open")
        .when(is_in_dst_gap(hour, zone), "nonexistent")
        .when(F.isnull("tick_count"), "missing")
        .when(hour >= cursor, "pending")
        .when(F.col("is_logged"), "logged")
        .otherwise("unlogged")
    )
    return (
        calendar.join(partitions, "hour_start", "left")
        .join(logged_hours, "hour_start", "left")
        .select("hour_start", "tick_count", status.alias("hour_status"))
        .fillna(0, "tick_count")
    )


def evaluate_wait_times(
    ticks: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count ticks the hourly job would miss if run `wait_minutes` (wall clock) after an hour ends.

    The job never reprocesses an hour, so use this to choose its schedule. The output
    columns are wait_minutes, missed_ticks, missed_share and incomplete_hours.
    """
    landed_minute = floor_time(F.from_utc_timestamp("landed_at", zone), MINUTE).alias(
        "landed"
    )
    lateness = to_utc_ntz("landed") - add_local_hours(
        parse_partition_hour("hour_dir"), 1
    )
    is_missed = lateness.cast("interval minute").cast("long") >= F.col("wait_minutes")
    missed_count = F.sum(F.when(is_missed, F.col("tick_count")).otherwise(0))
    return (
        ticks.groupBy("hour_dir", landed_minute)
        .agg(tick_count())
        .withColumn("wait_minutes", F.explode(array_literal(wait_minutes, "int")))
        .groupBy("wait_minutes")
        .agg(
            missed_count.alias("missed_ticks"),
            (missed_count / F.sum("tick_count")).alias("missed_share"),
            F.count_distinct(F.when(is_missed, F.col("hour_dir"))).alias(
                "incomplete_hours"
            ),
        )
    )

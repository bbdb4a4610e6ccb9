"""Incremental hourly job: summarize closed hour partitions from the progress log's cursor on."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.binding import array_literal
from tickloom.functions.times import (
    add_local_hours,
    parse_partition_hour,
    start_of_hour,
)
from tickloom.operators.statistics import rate_statistics
from tickloom.operators.ticks import parse_json_lines, with_float_rate
from tickloom.scratch import materialize, scratch_scope
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import DayPartitioning, TimeRange, Table, TableSpec

logger = logging.getLogger(__name__)

HOURS_PER_STEP = 31 * 24

SUMMARY = TableSpec(
    "hourly_summary",
    "hour_start timestamp_ntz NOT NULL, currency string NOT NULL,"
    " average_rate double, min_rate float, max_rate float",
    key=("hour_start", "currency"),
    partitioning=DayPartitioning("hour_start"),
)

# Append-only. Each entry is the next local hour to process.
PROGRESS_LOG = TableSpec("process_log", "insert_timestamp timestamp_ntz")

MALFORMED_LINES = TableSpec(
    "broken_lines",
    "hour_start timestamp_ntz, line_text string, line_count bigint",
    key=("hour_start", "line_text"),
    partitioning=DayPartitioning("hour_start"),
)


def read_cursor(log: Table | DataFrame) -> datetime | None:
    """Return the next hour to summarize, or None if the progress log is empty."""
    column = "insert_timestamp"
    latest = (
        log.greatest(column)
        if isinstance(log, Table)
        else log.agg(F.max(column)).first()[0]
    )
    return start_of_hour(latest) if latest else None


def catch_up(
    landing: LandingZone,
    summary: Table,
    log: Table,
    quarantine: Table,
    now: datetime,
    hours_per_step: int = HOURS_PER_STEP,
) -> list[datetime]:
    """Summarize partitions from the cursor up to, but excluding, the hour of `now` (local time).

    Pending hours are processed in batches of `hours_per_step`, each with one scan and one shuffle,
    so a long backlog commits progress incrementally. Hours without a partition are skipped and not
    logged. The log is written last and summary inserts are idempotent by key, so the next run
    completes an interrupted one. Processing stops before any hour with a partially written ingest
    batch. Returns the processed hours.
    """
    summary.recover()
    end = start_of_hour(now)
    if (incomplete_hour := landing.first_unfinished()) and incomplete_hour < end:
        logger.warning(
            "waiting for a feed to finish its batch from %s on", incomplete_hour
        )
        end = incomplete_hour
    folders = landing.folders(start=read_cursor(log), end=end)
    pending_hours = sorted({folder.hour for folder in folders})
    for offset in range(0, len(pending_hours), hours_per_step):
        hours = pending_hours[offset : offset + hours_per_step]
        time_range = TimeRange("hour_start", hours[0], hours[-1])
        batch = [
            folder
            for folder in folders
            if time_range.first <= folder.hour <= time_range.last
        ]
        with scratch_scope(landing.spark):
            aggregates = materialize(_aggregate_lines(landing.read_lines(batch)))
            quarantine.append_new(
                aggregates.where(F.col("line_text").isNotNull()), time_range
            )
            summary.append_new(
                aggregates.where(F.col("currency").isNotNull()), time_range
            )
        log.append(_log_entries(landing.spark, hours))
        logger.info(
            "summarized %d hours from %s through %s",
            len(hours),
            time_range.first,
            time_range.last,
        )
    return pending_hours


def progress_report(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Add `summary_rows` to each log entry: the row count for the hour it marks as complete."""
    join_key = add_local_hours("hour_start", 1).alias("insert_timestamp")
    row_counts = summary.groupBy(join_key).agg(F.count("*").alias("summary_rows"))
    return log.join(row_counts, "insert_timestamp", "left").fillna(0, "summary_rows")


def _aggregate_lines(lines: DataFrame) -> DataFrame:
    """Compute hourly per-currency statistics and malformed line counts in a single pass."""
    malformed_text = F.when(F.col("line_kind") == "broken", F.col("line_text"))
    return (
        with_float_rate(parse_json_lines(lines))
        .groupBy("hour_dir", "currency", malformed_text.alias("line_text"))
        .agg(F.count("*").alias("line_count"), *rate_statistics())
        .withColumn("hour_start", parse_partition_hour("hour_dir"))
    )


def _log_entries(spark: SparkSession, hours: Sequence[datetime]) -> DataFrame:
    """Return the hour after each of `hours`, in a single partition so the append is atomic."""
    next_hours = [(hour + timedelta(hours=1)).isoformat() for hour in hours]
    entries = array_literal(next_hours, "timestamp_ntz")
    return spark.range(0, 1, 1, 1).select(F.explode(entries).alias("insert_timestamp"))

"""Hourly event-time aggregation of the text feed, with late lines routed to a separate table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.binding import evaluate_once
from tickloom.functions.rates import parse_float
from tickloom.functions.times import HOUR, MINUTE, micros_between, utc_hour
from tickloom.operators.statistics import (
    PARTIAL_COLUMNS,
    merged_statistics,
    partial_statistics,
)
from tickloom.operators.ticks import text_ticks
from tickloom.scratch import cached
from tickloom.sources.folders import BatchTable, FolderTable
from tickloom.sources.landing import TICK_COLUMNS
from tickloom.sources.tables import HourPartitioning, TableSpec
from tickloom.streaming.runner import (
    MicroBatch,
    Schedule,
    merge_batch_aggregates,
    start_batches,
)

LINE_SUMMARY = TableSpec(
    "line_summary",
    "hour_start timestamp, currency string, on_time_count bigint, late_count bigint,"
    f" {PARTIAL_COLUMNS}, last_batch string",
    key=("hour_start", "currency"),
    partitioning=HourPartitioning("hour_start"),
)

LATE_LINES = TableSpec("late_lines", f"{TICK_COLUMNS}, arrived_at timestamp")


def start_line_summary(
    lines: DataFrame,
    summary: FolderTable,
    late_lines: BatchTable,
    schedule: Schedule,
    grace: int = 10 * MINUTE,
) -> StreamingQuery:
    """Aggregate (line_text, arrived_at) rows by event hour and currency.

    A line is late if it arrives more than `grace` microseconds after its hour ends.

    A watermark is unsuitable: one future-dated line would make valid lines late, and lines that
    are months old must still be counted. Instead, lateness is derived from each line's arrival
    time, and the running aggregates are stored in the summary table.
    """
    is_late = F.col("is_late")
    merge_aggs = [
        F.sum("on_time_count").alias("on_time_count"),
        F.sum("late_count").alias("late_count"),
        *merged_statistics(),
    ]

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df) as ticks:
            late_lines.write(ticks.where(is_late), batch.name)
            batch_stats = (
                ticks.withColumn(
                    "rate", evaluate_once(F.when(~is_late, parse_float("rate")))
                )
                .groupBy("hour_start", "currency")
                .agg(
                    F.count_if(~is_late).alias("on_time_count"),
                    F.count_if(is_late).alias("late_count"),
                    *partial_statistics(),
                )
            )
            merge_batch_aggregates(summary, batch_stats, batch, merge_aggs)

    ticks = (
        text_ticks(lines.select("line_text", "arrived_at"))
        .withColumn("hour_start", utc_hour("ts"))
        .withColumn(
            "is_late", micros_between("hour_start", "arrived_at") > HOUR + grace
        )
    )
    return start_batches(ticks, process_batch, schedule)

"""Maintain the latest rate for each currency across the snapshot and text feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.ticks import snapshot_ticks, text_ticks, usable_ticks
from tickloom.sources.folders import FolderTable
from tickloom.sources.tables import HashPartitioning, TableSpec
from tickloom.streaming.runner import MicroBatch, Schedule, start_batches

CURRENT_RATES = TableSpec(
    "current_rates",
    "currency string, ts timestamp, rate float, feed string",
    key=("currency",),
    partitioning=HashPartitioning("currency", 4),
)


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest (ts, rate, feed) for each currency.

    Ties are broken by highest rate, then in favor of the snapshot feed.
    """
    latest = F.max(
        F.struct("ts", "rate", (F.col("feed") == "snapshot").alias("preferred"), "feed")
    )
    return (
        ticks.groupBy("currency")
        .agg(latest.alias("newest"))
        .select("currency", "newest.ts", "newest.rate", "newest.feed")
    )


def start_current_rates(
    snapshots: DataFrame, lines: DataFrame, table: FolderTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert the latest valid tick for each currency into `table`.

    Incoming ticks are compared with the stored row, so late ticks and batch retries have no effect.
    """

    def process_batch(ticks: DataFrame, _: MicroBatch) -> None:
        table.merge(
            get_latest_ticks(ticks),
            lambda old, new: get_latest_ticks(old.unionByName(new)),
        )

    snapshot_df = snapshot_ticks(snapshots).withColumn("feed", F.lit("snapshot"))
    text_df = text_ticks(lines.select("line_text")).withColumn("feed", F.lit("text"))
    return start_batches(
        usable_ticks(snapshot_df.unionByName(text_df)), process_batch, schedule
    )

"""Helpers for starting streaming queries and writing micro-batches to tables exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.defaults import BATCH_INTERVAL
from tickloom.scratch import scratch_scope
from tickloom.session import session_settings, get_shuffle_partitions
from tickloom.sources.files import batched_listing
from tickloom.sources.folders import FolderTable

_STREAM_SETTINGS = {
    # With multiple feeds, the slowest watermark determines when window state is evicted.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Also merge sessions before the shuffle, so the busiest currency does not cause task skew.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A query copies the session config on startup, so queries must start one at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    `partitions` overrides the session's shuffle partition count. Spark cannot adapt this count
    for a stateful query and keeps the value from its first run.
    """

    checkpoint: str
    interval: str | None = BATCH_INTERVAL
    partitions: int | None = None

    @classmethod
    def drain(cls, checkpoint: str, partitions: int | None = None) -> Schedule:
        """Return a config that processes all available data and then stops (`availableNow`)."""
        return cls(checkpoint, None, partitions)

    def start(
        self, stream: DataFrame, writer: DataStreamWriter, mode: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option("checkpointLocation", self.checkpoint)
        spark = stream.sparkSession
        settings = _STREAM_SETTINGS | {
            "spark.sql.shuffle.partitions": str(
                self.partitions or get_shuffle_partitions(spark)
            ),
            # Append mode needs no-data micro-batches to emit closed windows. In update mode they
            # change no groups, and state eviction can wait for the next batch with data.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(mode == "append"),
        }
        with _start_lock, session_settings(spark, settings):
            return writer.outputMode(mode).start()


class MicroBatch(NamedTuple):
    """Identifies a micro-batch. A batch retried after a restart has the same identifier."""

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}-{self.number}"


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, MicroBatch], None],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handle` for each micro-batch. It must be idempotent: the last batch may be retried."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handle(batch_df, MicroBatch(stream_id, batch_id))

    return schedule.start(
        stream, stream.writeStream.foreachBatch(process_batch), output_mode
    )


def merge_batch_aggregates(
    table: FolderTable,
    partial_aggs_df: DataFrame,
    batch: MicroBatch,
    agg_exprs: Sequence[Column],
) -> None:
    """Idempotently merge a batch's per-key partial aggregates into `table` using `agg_exprs`.

    `last_batch` records the last batch merged into each row, so a retry skips rows it has updated.
    """
    key_cols = list(table.spec.key)
    is_current_batch = F.col("last_batch") == batch.name

    def combine_aggregates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        pending_df = updates_df.join(
            existing_df.where(is_current_batch), key_cols, "left_anti"
        )
        last_batch = F.max_by("last_batch", is_current_batch).alias("last_batch")
        return (
            existing_df.unionByName(pending_df)
            .groupBy(*key_cols)
            .agg(*agg_exprs, last_batch)
        )

    table.merge(
        partial_aggs_df.withColumn("last_batch", F.lit(batch.name)), combine_aggregates
    )


def run_concurrently(
    spark: SparkSession, *start_fns: Callable[[], StreamingQuery]
) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others."""
    queries: list[StreamingQuery] = []
    try:
        with batched_listing(spark):
            for start_fn in start_fns:
                queries.append(start_fn())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
    finally:
        for query in queries:
            query.stop()

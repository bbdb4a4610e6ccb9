"""Re-ingest the snapshot topic from a given position, counting each message exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import LOCAL_ZONE
from tickloom.functions.times import instant_literal
from tickloom.operators.lookup import join_lookup
from tickloom.operators.ticks import MESSAGE_KEY, deduplicate_messages
from tickloom.scratch import store
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.folders import Warehouse
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import (
    HashPartitioning,
    HourPartitioning,
    TimeRange,
    TableSpec,
    hour_label,
)
from tickloom.sources.topics import StartPosition, Topic
from tickloom.streaming.ingest import (
    TICKLESS_MESSAGES,
    Clock,
    landed_snapshots,
    stamped,
)
from tickloom.streaming.runner import (
    MicroBatch,
    Schedule,
    merge_batch_aggregates,
    start_batches,
)

POSITIONS = TableSpec(
    "topic_positions",
    "msg_partition bigint, start_offset bigint, next_offset bigint, message_count bigint,"
    " tick_count bigint, last_batch string",
    key=("msg_partition",),
    partitioning=HashPartitioning("msg_partition", 1),
)

READ_MESSAGES = TableSpec(
    "read_messages",
    "msg_partition bigint, msg_offset bigint, sent_at timestamp, batch_name string",
    key=tuple(MESSAGE_KEY),
    partitioning=HourPartitioning("sent_at"),
)


def start_offsets(messages: DataFrame, start: StartPosition) -> DataFrame:
    """Return (msg_partition, start_offset) for partitions where `start` resolves to an offset."""
    if isinstance(start, datetime):
        messages = messages.where(F.col("sent_at") >= instant_literal(start))
    elif start not in ("earliest", "latest"):
        raise ValueError(f"start must be earliest, latest or a time, not {start!r}")
    offset = F.max("msg_offset") + 1 if start == "latest" else F.min("msg_offset")
    return messages.groupBy("msg_partition").agg(offset.alias("start_offset"))


class DeduplicatingSnapshotWriter:
    """Writes each snapshot to the landing zone exactly once, ignoring redeliveries.

    `on_landed` is called with each batch's new messages and their `tick_count`. It is called again
    if the batch is retried.
    """

    def __init__(
        self,
        landing: LandingZone,
        warehouse: Warehouse,
        zone: str = LOCAL_ZONE,
        on_landed: Callable[[DataFrame, MicroBatch], None] | None = None,
    ):
        self._landing = landing
        self._zone = zone
        self._on_landed = on_landed
        self._read = warehouse.table(READ_MESSAGES)
        self._tickless = warehouse.batch_table(TICKLESS_MESSAGES)

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Deduplicate and write a batch of messages. `rows` must have a `ts` column."""
        hours = F.collect_set(hour_label(rows, "sent_at"))
        deduped = store(deduplicate_messages(rows, "ts"), hours=hours)
        time_range = TimeRange.of_hours("sent_at", deduped.metrics["hours"])
        if time_range is None:
            return
        processed_df = self._read.read(time_range).where(
            F.col("batch_name") != batch.name
        )
        unprocessed_df = deduped.frame.join(processed_df, MESSAGE_KEY, "left_anti")
        with landed_snapshots(
            unprocessed_df, self._landing, batch, self._zone
        ) as messages:
            self._tickless.write(messages.where("tick_count = 0"), batch.name)
            if self._on_landed:
                self._on_landed(messages, batch)
            self._read.append_new(
                messages.withColumn("batch_name", F.lit(batch.name)), time_range
            )


class OffsetIngest:
    """Ingests a topic's snapshots from `start` and tracks the consumed offsets in a table."""

    def __init__(
        self,
        topic: Topic,
        start: StartPosition,
        landing: LandingZone,
        warehouse: Warehouse,
        zone: str = LOCAL_ZONE,
        clock: Clock = "message",
    ):
        self._topic = topic
        self._start = start
        self._clock = clock
        self._snapshots = DeduplicatingSnapshotWriter(
            landing, warehouse, zone, self._advance
        )
        self._positions = warehouse.table(POSITIONS)

    def positions(self) -> DataFrame:
        """Return each partition's start offset, next offset, and message and tick counts."""
        return self._positions.read().drop("last_batch")

    def start(self, schedule: Schedule) -> StreamingQuery:
        # Resolve the starting offsets only once, so "latest" does not advance on every restart.
        if not FileSystem(self._topic.spark, schedule.checkpoint).names(
            schedule.checkpoint
        ):
            since = self._start if isinstance(self._start, datetime) else None
            self._positions.append_new(
                start_offsets(self._topic.read(since), self._start).selectExpr(
                    "*",
                    "start_offset AS next_offset",
                    "0 AS message_count",
                    "0 AS tick_count",
                    "'' AS last_batch",
                )
            )
        messages = stamped(
            self._topic.follow(self._start, schedule.checkpoint), self._clock
        )
        return start_batches(messages, self._handle, schedule)

    def _handle(self, rows: DataFrame, batch: MicroBatch) -> None:
        self._positions.recover()
        self._snapshots.store(self._from_start(rows), batch)

    def _from_start(self, rows: DataFrame) -> DataFrame:
        """Filter out messages before their partition's starting offset.

        For partitions with no stored starting offset, it is resolved from this batch.
        """
        stored_offsets = self._positions.read().select("msg_partition", "start_offset")
        batch_offsets = start_offsets(
            rows, "earliest" if self._start == "latest" else self._start
        )
        offsets = batch_offsets.join(
            stored_offsets, "msg_partition", "left_anti"
        ).unionByName(stored_offsets)
        return join_lookup(rows, offsets, ["msg_partition"]).where(
            "msg_offset >= start_offset"
        )

    def _advance(self, messages: DataFrame, batch: MicroBatch) -> None:
        batch_progress = messages.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("start_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.count("*").alias("message_count"),
            F.sum("tick_count").alias("tick_count"),
        )
        merge_aggs = [
            F.min("start_offset").alias("start_offset"),
            F.max("next_offset").alias("next_offset"),
            F.sum("message_count").alias("message_count"),
            F.sum("tick_count").alias("tick_count"),
        ]
        merge_batch_aggregates(self._positions, batch_progress, batch, merge_aggs)

"""Consume a topic live while backfilling its history, without gaps or overlap."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.topics import StartPosition, Topic, is_at_or_after_offsets
from tickloom.streaming.ingest import Clock, stamped
from tickloom.streaming.runner import MicroBatch, Schedule, start_batches


class BackfillHandover:
    """Splits a topic at `start` into live and backfill streams that write to the same `sink`.

    The cutover offsets are fixed when the checkpoint is first used and are stable across restarts.
    Backfilled messages keep their send time; live messages are timestamped according to `clock`.
    The streams may run concurrently, but a lock serializes their batches because the tables support
    only one writer.
    """

    def __init__(
        self,
        topic: Topic,
        sink: Callable[[DataFrame, MicroBatch], None],
        schedule: Schedule,
        start: StartPosition = "latest",
        clock: Clock = "batch",
    ):
        self._topic = topic
        self._store = sink
        self._schedule = schedule
        self._clock = clock
        self._turn = threading.Lock()
        self.offsets = topic.pin(start, schedule.checkpoint)

    def start_live(self) -> StreamingQuery:
        schedule = replace(
            self._schedule, checkpoint=f"{self._schedule.checkpoint}/live"
        )
        messages = stamped(self._topic.stream(self.offsets), self._clock)
        return start_batches(messages, self._take_turn, schedule)

    def start_backfill(self) -> StreamingQuery:
        """Start the backfill query, which terminates once the backlog is processed."""
        backlog = self._topic.stream().where(~is_at_or_after_offsets(self.offsets))
        schedule = Schedule.drain(f"{self._schedule.checkpoint}/backfill")
        return start_batches(stamped(backlog, "message"), self._take_turn, schedule)

    def _take_turn(self, rows: DataFrame, batch: MicroBatch) -> None:
        with self._turn:
            self._store(rows, batch)

"""Replay recorded feeds through a streaming job, for backfills and test runs.

Rows are delivered unchanged and in time order, in chunks of bounded size ("deliveries"), so that
watermarks advance and state is evicted incrementally. The job is restarted for each delivery, so
only its checkpoint and tables persist between deliveries.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import LOCAL_ZONE
from tickloom.operators.ordered import with_slice
from tickloom.scratch import scratch_path
from tickloom.session import get_shuffle_partitions
from tickloom.sources.files import Intake, input_bytes, write_partitioned
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.text_feed import TextFolder, with_arrival_hour
from tickloom.streaming.runner import Schedule, run_concurrently

# Deliveries are already bounded in size, and splitting one by file would break time ordering.
_UNLIMITED_INTAKE = Intake(batch_bytes=None)

_MIN_DELIVERIES = 2
_DELIVERY_BYTES_PER_CORE = 128 * 1024 * 1024
_BYTES_PER_STATE_PARTITION = 16 * 1024 * 1024


class ReplayFeed:
    """Replays recorded rows, such as a topic's messages, as a file-based `stream`."""

    def __init__(self, rows: DataFrame, time_col: str = "sent_at"):
        self.rows = rows
        self._time = time_col
        root = scratch_path(rows.sparkSession, "feed")
        self._waiting = f"{root}/waiting"
        self._watched = f"{root}/watched"
        self._files = FileSystem(rows.sparkSession, root)
        self._files.make_folder(self._watched)

    @property
    def stream(self) -> DataFrame:
        reader = _UNLIMITED_INTAKE.file_reader(self.rows.sparkSession)
        return reader.schema(self.rows.schema).parquet(self._watched)

    def prepare(self, deliveries: int) -> None:
        """Stage all rows in a single pass, partitioned by delivery."""
        sliced_df = with_slice(self.rows, self._time, deliveries)
        sliced_df.write.partitionBy("slice").parquet(self._waiting)

    def deliver(self, delivery_index: int) -> None:
        slice_dir = f"{self._waiting}/slice={delivery_index}"
        if self._files.exists(slice_dir):
            self._files.move(slice_dir, f"{self._watched}/{delivery_index}")


class TextFileReplayFeed(ReplayFeed):
    """Replays (line_text, arrived_at) rows as text files partitioned by arrival hour in `zone`."""

    def __init__(self, lines: DataFrame, zone: str = LOCAL_ZONE):
        super().__init__(with_arrival_hour(lines, zone), "arrived")

    @property
    def stream(self) -> DataFrame:
        source = TextFolder(
            self.rows.sparkSession, self._watched, "folder", _UNLIMITED_INTAKE
        )
        return source.stream()

    def prepare(self, deliveries: int) -> None:
        sliced_df = with_slice(self.rows, self._time, deliveries)
        write_partitioned(sliced_df, self._waiting, ["slice", "arrived"], "text")


def replay(
    start_fn: Callable[[Schedule], StreamingQuery],
    *feeds: ReplayFeed,
    deliveries: int | None = None,
) -> None:
    """Replay `feeds`, running the query from `start_fn` to completion after each delivery."""
    spark = feeds[0].rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(input_bytes(feed.rows) or 0 for feed in feeds)
    if deliveries is None:
        required_deliveries = math.ceil(
            total_bytes / (num_cores * _DELIVERY_BYTES_PER_CORE)
        )
        deliveries = max(required_deliveries, _MIN_DELIVERIES)
    num_partitions = max(
        total_bytes // (deliveries * _BYTES_PER_STATE_PARTITION), num_cores
    )
    checkpoint = scratch_path(spark, "checkpoint")
    schedule = Schedule.drain(
        checkpoint, min(num_partitions, get_shuffle_partitions(spark))
    )

    for feed in feeds:
        feed.prepare(deliveries)
    for delivery_index in range(deliveries):
        for feed in feeds:
            feed.deliver(delivery_index)
        run_concurrently(spark, lambda: start_fn(schedule))

"""Ingest the snapshot topic and text feed as JSON ticks, partitioned by local hour."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import LOCAL_ZONE
from tickloom.functions.binding import evaluate_once
from tickloom.functions.times import local_hour
from tickloom.operators.ticks import message_members, parse_text_lines
from tickloom.scratch import cached, materialize
from tickloom.sources.folders import BatchTable
from tickloom.sources.landing import LandingZone
from tickloom.sources.recording import MESSAGE_COLUMNS
from tickloom.sources.tables import TableSpec
from tickloom.streaming.runner import MicroBatch, Schedule, start_batches

TICKLESS_MESSAGES = TableSpec("tickless_messages", MESSAGE_COLUMNS)
INVALID_LINES = TableSpec("invalid_lines", "line_text string, arrived_at timestamp")

# Tick timestamp source: processing time ("batch") or producer event time ("message"). With event
# time, a late message may land in an hour that is already summarized, which then needs a repair.
Clock = Literal["batch", "message"]


def stamped(messages: DataFrame, clock: Clock) -> DataFrame:
    """Add a `ts` column. The batch timestamp is checkpointed, so it is stable across retries."""
    ts_by_clock = {"batch": F.current_timestamp(), "message": F.col("sent_at")}
    return messages.withColumn("ts", ts_by_clock[clock])


@contextmanager
def landed_snapshots(
    messages: DataFrame, landing: LandingZone, batch: MicroBatch, zone: str
) -> Iterator[DataFrame]:
    """Explode each message into ticks at its `ts` and write them to that hour's partition.

    Yields the messages with a `tick_count` column. Only messages with no ticks keep their payload.
    """
    hourly_df = messages.withColumn("hour_start", local_hour("ts", zone))
    with ExitStack() as stack:
        with landing.receive(hourly_df, F.octet_length("msg_value"), *batch) as writer:
            parsed_df = (
                writer.rows.withColumn("members", evaluate_once(message_members()))
                .withColumn("tick_count", F.coalesce(F.array_size("members"), F.lit(0)))
                .withColumn(
                    "msg_value", F.when(F.col("tick_count") == 0, F.col("msg_value"))
                )
            )
            stack.enter_context(cached(parsed_df))
            # Counting first also populates the cache, so each message is parsed only once.
            line_count = F.sum("tick_count").alias("line_count")
            line_counts = materialize(parsed_df.groupBy("file").agg(line_count))
            writer.write_ticks(
                parsed_df.select("file", F.inline("members"), "ts"), line_counts
            )
        yield parsed_df.drop("members")


def start_snapshot_ingest(
    messages: DataFrame,
    landing: LandingZone,
    tickless: BatchTable,
    schedule: Schedule,
    zone: str = LOCAL_ZONE,
    clock: Clock = "batch",
) -> StreamingQuery:
    """Write snapshot ticks to the landing zone and quarantine messages that produce no ticks."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with landed_snapshots(batch_df, landing, batch, zone) as ingested_df:
            tickless.write(ingested_df.where("tick_count = 0"), batch.name)

    return start_batches(stamped(messages, clock), process_batch, schedule)


def start_text_ingest(
    lines: DataFrame,
    landing: LandingZone,
    invalid: BatchTable,
    schedule: Schedule,
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Ingest valid (line_text, arrived_at) rows by arrival hour and quarantine invalid ones."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_valid = F.col("ts").isNotNull()
        hourly_df = batch_df.withColumn("hour_start", local_hour("arrived_at", zone))
        with (
            landing.receive(hourly_df, F.octet_length("line_text"), *batch) as writer,
            cached(parse_text_lines(writer.rows)) as parsed_df,
        ):
            writer.write_ticks(parsed_df.where(is_valid))
            invalid.write(parsed_df.where(~is_valid), batch.name)

    return start_batches(lines, process_batch, schedule)

"""Ingest spot quotes into the raw table exactly once, assigning each a new id."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import MAX_CODE_LENGTH
from tickloom.functions.binding import evaluate_once
from tickloom.functions.rates import validate_quote, parse_float
from tickloom.operators.ticks import (
    MESSAGE_KEY,
    deduplicate_messages,
    parse_spot_messages,
)
from tickloom.scratch import store
from tickloom.sources.folders import Warehouse
from tickloom.sources.recording import MESSAGE_COLUMNS
from tickloom.sources.tables import (
    DayPartitioning,
    HourPartitioning,
    TimeRange,
    Table,
    TableSpec,
    hour_label,
)
from tickloom.streaming.ingest import Clock, stamped
from tickloom.streaming.runner import MicroBatch, Schedule, start_batches

RAW_QUOTES = TableSpec(
    "raw_rates",
    f"id bigint NOT NULL, currency varchar({MAX_CODE_LENGTH}) NOT NULL, rate float NOT NULL,"
    " ts timestamp",
    key=("id",),
    partitioning=DayPartitioning("ts"),
    identity="id",
    stamped="ts",
)

# Maps every consumed message to its quote id. Rejected messages have a null id.
QUOTE_IDS = TableSpec(
    "spot_quote_ids",
    "msg_partition bigint, msg_offset bigint, sent_at timestamp, id bigint, batch_name string",
    key=tuple(MESSAGE_KEY),
    partitioning=HourPartitioning("sent_at"),
    identity="id",
)

REJECTED_QUOTES = TableSpec(
    "rejected_spot_messages", f"{MESSAGE_COLUMNS}, verdict string"
)

_MESSAGES_PER_BUCKET = 1000


def validate_quotes(messages: DataFrame) -> DataFrame:
    """Parse the raw table's `currency` and `rate` columns and add a validation `verdict`."""
    return (
        parse_spot_messages(messages)
        .withColumn("rate", evaluate_once(parse_float("amount")))
        .withColumn("verdict", validate_quote("base", "amount", "rate"))
        .withColumnRenamed("base", "currency")
        .drop("counter", "amount")
    )


def with_new_ids(messages: DataFrame, above: int, lanes: int) -> DataFrame:
    """Add unique, nearly contiguous ids greater than `above`.

    Messages are hashed into `lanes` buckets, each numbered independently with a stride of `lanes`.
    """
    bucket = F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(lanes))
    row_num = F.row_number().over(
        Window.partitionBy(bucket).orderBy("sent_at", *MESSAGE_KEY)
    )
    return messages.withColumn(
        "id", (row_num.cast("long") - 1) * lanes + bucket + above + 1
    )


class SpotIngest:
    """Appends spot quotes to `raw_table`. Must be the table's only writer while running.

    Each message's id and batch are saved to a mapping table in the warehouse before its quote is
    written. The mapping deduplicates redelivered messages and lets a retried batch reuse its ids.
    A batch reads the mapping only for its own messages' hours, and scans `raw_table` only on retry.
    """

    def __init__(self, raw_table: Table, warehouse: Warehouse):
        self._raw = raw_table
        self._ids = warehouse.table(QUOTE_IDS)
        self._rejected = warehouse.batch_table(REJECTED_QUOTES)
        raw_table.create()

    def appended(self) -> DataFrame:
        """Return the rows written by this job, each with its message's partition and offset."""
        joined_df = self._ids.read().join(self._raw.read(), "id")
        return joined_df.select(*MESSAGE_KEY, "id", "currency", "rate", "ts")

    def start(
        self, messages: DataFrame, schedule: Schedule, clock: Clock = "batch"
    ) -> StreamingQuery:
        return start_batches(stamped(messages, clock), self.store, schedule)

    def store(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Deduplicate, validate and write a micro-batch of messages. Requires a `ts` column."""
        is_valid = F.col("verdict") == "valid"
        is_new = F.isnull("batch_name")
        rejected_payload = F.when(~is_valid, F.col("msg_value"))
        validated = store(
            validate_quotes(deduplicate_messages(rows, "ts")).withColumn(
                "msg_value", rejected_payload
            ),
            **{
                time_col: F.collect_set(hour_label(rows, time_col))
                for time_col in ("sent_at", "ts")
            },
        )
        if not validated.row_count:
            return
        sent_at_range, ts_range = (
            TimeRange.of_hours(time_col, validated.metrics[time_col])
            for time_col in ("sent_at", "ts")
        )

        recorded_ids_df = (
            self._ids.read(sent_at_range)
            .drop("sent_at")
            .withColumnRenamed("id", "recorded_id")
        )
        joined_df = validated.frame.join(recorded_ids_df, MESSAGE_KEY, "left")
        current_batch_df = joined_df.where(is_new | (F.col("batch_name") == batch.name))
        max_id = max(
            0, *(table.greatest("id") or 0 for table in (self._raw, self._ids))
        )
        num_buckets = math.ceil(validated.row_count / _MESSAGES_PER_BUCKET)
        quote_id = F.when(is_valid, F.coalesce("recorded_id", "id"))
        with_ids = store(
            with_new_ids(current_batch_df, max_id, num_buckets).withColumn(
                "id", quote_id
            ),
            repeated=F.count_if(~is_new),
            rejected=F.count_if(~is_valid),
        )

        self._ids.append(
            with_ids.frame.where(is_new).withColumn("batch_name", F.lit(batch.name))
        )
        append_fn = (
            self._raw.append_new
            if with_ids.metrics["repeated"]
            else self._raw.append_unseen
        )
        append_fn(with_ids.frame.where(is_valid), ts_range)
        if with_ids.metrics["rejected"]:
            self._rejected.write(with_ids.frame.where(~is_valid), batch.name)

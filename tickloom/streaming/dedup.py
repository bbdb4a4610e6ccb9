"""Streaming deduplication of resent and redelivered snapshot messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR
from tickloom.sources.folders import FolderTable
from tickloom.sources.tables import TableSpec
from tickloom.streaming.runner import Schedule
from tickloom.streaming.watermarked import start_append_stream

CLEAN_MESSAGES = TableSpec(
    "clean_messages",
    "sent_at timestamp, payload_sha256 string, msg_partition bigint, msg_offset bigint,"
    " msg_value binary",
    key=("sent_at", "payload_sha256"),
)


def start_message_dedup(
    messages: DataFrame, clean: FolderTable, schedule: Schedule, delay: int = 48 * HOUR
) -> StreamingQuery:
    """Append the first occurrence of each (sent_at, payload) to `clean`, dropping null payloads.

    `delay` is the watermark delay in microseconds. State behind the watermark is evicted, so older
    messages cannot be checked for duplicates and are routed to the late-message table.

    Messages are first deduplicated within each input partition to avoid skew from a producer stuck
    in a retry loop: at most one copy per partition reaches the global deduplication.
    """
    dedup_keys = list(CLEAN_MESSAGES.key)
    deduped_df = (
        messages.where(F.col("msg_value").isNotNull())
        .withColumns(
            {"payload_sha256": F.sha2("msg_value", 256), "lane": F.spark_partition_id()}
        )
        .withWatermark("sent_at", f"{delay} microseconds")
        .dropDuplicates([*dedup_keys, "lane"])
        .dropDuplicates(dedup_keys)
    )
    return start_append_stream(deduped_df, messages, F.col("sent_at"), clean, schedule)

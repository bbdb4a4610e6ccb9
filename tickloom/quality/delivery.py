"""Delivery checks for the rate API, message topics and text feed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.binding import evaluate_once
from tickloom.functions.payloads import envelope_members, snapshot_fault
from tickloom.functions.times import SECOND, micros_between, utc_date, utc_hour
from tickloom.operators.ordered import RangeBlocks, aggregate_preceding, with_running
from tickloom.operators.ticks import MESSAGE_KEY, parse_text_lines
from tickloom.sources.recording import MESSAGE_COLUMNS
from tickloom.sources.tables import Table, TableSpec

DEAD_LETTERS = TableSpec(
    "dead_letters",
    f"{MESSAGE_COLUMNS}, reason string, payload_bytes int",
    key=tuple(MESSAGE_KEY),
)


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union messages from multiple topics, adding the topic name as a `topic` column."""
    topic_dfs = (
        df.select(F.lit(name).alias("topic"), "*") for name, df in topics.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def hourly_poll_health(responses: DataFrame) -> DataFrame:
    """Report polls, failures, successes without rates, and the max polling gap per UTC hour."""
    succeeded = F.col("http_status").eqNullSafe(200)
    has_rates = F.coalesce(
        F.array_size(envelope_members("response_body")) > 0, F.lit(False)
    )
    blocks = RangeBlocks.fit(responses, "polled_at", "poll_id")
    return (
        responses.select(
            "poll_id",
            "polled_at",
            (~succeeded).alias("failed"),
            (succeeded & ~has_rates).alias("unusable"),
        )
        .transform(
            with_running, [], blocks, previous=aggregate_preceding(F.max, "polled_at")
        )
        .groupBy(utc_hour("polled_at").alias("hour_start"))
        .agg(
            F.count("*").alias("poll_count"),
            F.count_if("failed").alias("failed_count"),
            F.count_if("unusable").alias("unusable_count"),
            (F.max(micros_between("previous", "polled_at")) / SECOND).alias(
                "max_gap_seconds"
            ),
        )
    )


def audit_offsets(deliveries: DataFrame) -> DataFrame:
    """Count missing, redelivered and out-of-order messages per `topic` and partition."""
    partition_keys = ["topic", "msg_partition"]
    messages = deliveries.groupBy(*partition_keys, "msg_offset", "sent_at").agg(
        F.count("*").alias("deliveries")
    )
    offset_gap = F.coalesce(
        F.col("msg_offset") - F.col("previous_offset") - 1, F.lit(0)
    )
    return (
        with_running(
            messages,
            partition_keys,
            RangeBlocks.fit(deliveries, "msg_offset"),
            previous_offset=aggregate_preceding(F.max, "msg_offset"),
            newest_before=aggregate_preceding(F.max, "sent_at"),
        )
        .groupBy(*partition_keys)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("message_count"),
            F.sum(F.col("deliveries") - 1).alias("redelivered_count"),
            F.sum(offset_gap).alias("missing_count"),
            F.count_if(offset_gap > 0).alias("gap_count"),
            F.count_if(F.col("sent_at") < F.col("newest_before")).alias(
                "out_of_order_count"
            ),
        )
    )


def find_invalid_snapshots(deliveries: DataFrame) -> DataFrame:
    """Return distinct messages that are not flat rate maps, with `reason` and `payload_bytes`."""
    return (
        deliveries.select(*MESSAGE_KEY, "sent_at", "msg_value")
        .withColumn("reason", evaluate_once(snapshot_fault("msg_value")))
        .where(F.col("reason").isNotNull())
        .distinct()
        .withColumn("payload_bytes", F.length("msg_value"))
    )


def collect_dead_letters(deliveries: DataFrame, dead_letters: Table) -> None:
    """Append invalid snapshots with their raw payloads to `dead_letters` for repair and replay."""
    dead_letters.append_new(find_invalid_snapshots(deliveries))


def count_invalid_lines(lines: DataFrame) -> DataFrame:
    """Count unparseable text lines and affected files per UTC arrival date and `reason`."""
    text = F.col("line_text")
    comma_count = F.regexp_count(text, F.lit(","))
    reason = (
        F.when(F.trim(text) == "", "blank")
        .when(text == "currency,rate,ts", "header")
        .when((comma_count < 2) & text.contains(";"), "wrong_separator")
        .when(comma_count < 2, "too_few_fields")
        .when(comma_count > 2, "too_many_fields")
        .otherwise("bad_time")
    )
    return (
        parse_text_lines(lines)
        .where(F.col("ts").isNull())
        .groupBy(utc_date("arrived_at").alias("arrival_date"), reason.alias("reason"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )

"""Publish rate snapshots to the topic from polled API responses or the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.binding import evaluate_once
from tickloom.functions.encoding import deduplicate_currencies, encode_snapshot_json
from tickloom.functions.payloads import envelope_members
from tickloom.scratch import materialize
from tickloom.sources.recording import SCHEMAS
from tickloom.sources.tables import Table, TableSpec
from tickloom.sources.topics import Topic

UNUSABLE_RESPONSES = TableSpec(
    "unusable_responses", SCHEMAS["api_responses"], key=("poll_id",)
)


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Add each response's rate map as `message`, plus `rate_count`; both null if it is missing."""
    members = deduplicate_currencies(envelope_members("response_body"))
    return _with_message(responses.withColumn("members", evaluate_once(members)))


def publish_snapshots(
    responses: DataFrame, topic: Topic, quarantine: Table
) -> DataFrame:
    """Publish each poll's rate map once and quarantine the responses without one.

    Returns (poll_id, polled_at, message, rate_count) for the polls that have a message.
    """
    has_message = F.col("message").isNotNull()
    invalid_body = F.when(~has_message, F.col("response_body"))
    polls = materialize(
        unwrap_responses(responses).withColumn("response_body", invalid_body)
    )
    snapshots = polls.where(has_message).select(
        "poll_id", "polled_at", "message", "rate_count"
    )
    quarantine.append_new(polls.where(~has_message))
    topic.publish(_as_messages(snapshots, "polled_at", "poll", F.col("poll_id")))
    return snapshots


def rebuild_snapshots(ticks: DataFrame) -> DataFrame:
    """Build one (ts, message, rate_count) per timestamp, using each currency's max rate string.

    Ticks are deduplicated before `collect_list`, so no group is larger than its output message.
    """
    members = F.sort_array(F.collect_list(F.struct("currency", "rate")))
    return _with_message(
        ticks.groupBy("ts", "currency")
        .agg(F.max("rate").alias("rate"))
        .groupBy("ts")
        .agg(members.alias("members"))
    )


def republish_snapshots(ticks: DataFrame, topic: Topic) -> DataFrame:
    """Backfill `topic` with snapshots rebuilt from landed ticks and return the snapshots."""
    snapshots = materialize(rebuild_snapshots(ticks))
    topic.publish(_as_messages(snapshots, "ts", "archive", F.unix_micros("ts")))
    return snapshots


def _with_message(rows: DataFrame) -> DataFrame:
    columns = {
        "message": encode_snapshot_json("members"),
        "rate_count": F.array_size("members"),
    }
    return rows.withColumns(columns).drop("members")


def _as_messages(
    snapshots: DataFrame, ts_column: str, source: str, record_id: Column
) -> DataFrame:
    return snapshots.select(
        F.col(ts_column).alias("sent_at"),
        F.col("message").cast("binary").alias("msg_value"),
        F.concat(F.lit(f"{source}-"), record_id.cast("string")).alias("origin"),
    )

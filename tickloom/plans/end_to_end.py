"""End-to-end pipeline: publish snapshots, ingest both feeds and summarize the closed hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.defaults import LOCAL_ZONE
from tickloom.plans.catch_up import MALFORMED_LINES, PROGRESS_LOG, SUMMARY, catch_up
from tickloom.plans.publish import UNUSABLE_RESPONSES, publish_snapshots
from tickloom.sources.folders import Warehouse
from tickloom.sources.jdbc import Database
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import Table
from tickloom.sources.text_feed import TextFolder
from tickloom.sources.topics import FolderTopic, Topic
from tickloom.streaming.ingest import (
    INVALID_LINES,
    TICKLESS_MESSAGES,
    Clock,
    start_snapshot_ingest,
    start_text_ingest,
)
from tickloom.streaming.runner import Schedule, run_concurrently


def run_end_to_end(
    responses: DataFrame,
    text_folder: TextFolder,
    warehouse: Warehouse,
    now: datetime,
    zone: str = LOCAL_ZONE,
    topic: Topic | None = None,
    database: Database | None = None,
    clock: Clock = "batch",
) -> Table:
    """Process all available input and return the summary table.

    The landing zone, checkpoints and quarantine tables are stored in `warehouse`, as are the topic
    and the summary and log tables unless `topic` and `database` are given. Every stage tracks its
    progress, so reruns with the same input are idempotent. `clock` selects the timestamp source for
    snapshots.
    """
    topic = topic or FolderTopic(warehouse.spark, warehouse.path("snapshot_topic"))
    landing = LandingZone(warehouse.spark, warehouse.path("landing"))
    publish_snapshots(responses, topic, warehouse.table(UNUSABLE_RESPONSES))
    run_concurrently(
        warehouse.spark,
        lambda: start_snapshot_ingest(
            topic.stream(),
            landing,
            warehouse.batch_table(TICKLESS_MESSAGES),
            Schedule.drain(warehouse.path("checkpoints/snapshots")),
            zone,
            clock,
        ),
        lambda: start_text_ingest(
            text_folder.stream(),
            landing,
            warehouse.batch_table(INVALID_LINES),
            Schedule.drain(warehouse.path("checkpoints/text")),
            zone,
        ),
    )
    backend = database or warehouse
    summary = backend.table(SUMMARY)
    catch_up(
        landing,
        summary,
        backend.table(PROGRESS_LOG),
        warehouse.table(MALFORMED_LINES),
        now,
    )
    return summary

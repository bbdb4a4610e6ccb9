"""CLI commands that run a batch job and exit."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from tickloom.catalog import get_named_queries
from tickloom.cli import options
from tickloom.cli.options import (
    ARRIVAL_CLOCK,
    DATABASE,
    LANDING,
    NOW,
    RESPONSES,
    TEXT_FOLDER,
    TICKS,
    TOPIC,
    WAREHOUSE,
    ZONE,
    command,
    message_clock_option,
    option,
    table_name_option,
    wall_time,
)
from tickloom.plans import catch_up as hourly_job
from tickloom.plans.compaction import COMPACTED_TICKS, compact_landing
from tickloom.plans.drift import repair_summary
from tickloom.plans.end_to_end import run_end_to_end
from tickloom.plans.history import RateHistory
from tickloom.plans.publish import (
    UNUSABLE_RESPONSES,
    publish_snapshots,
    republish_snapshots,
)
from tickloom.plans.retention import KEEP_DAYS, LandingCopy, RetentionPolicy
from tickloom.plans.revisable_summary import RevisableSummary
from tickloom.plans.wide_table import WIDE_QUOTES, load_wide_table
from tickloom.quality.landed import preview_parquet
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import TimeRange, Table
from tickloom.sources.text_feed import TextFolder
from tickloom.sources.topics import open_topic
from tickloom.streaming.spot_ingest import RAW_QUOTES

_TABLE_OPTIONS = (WAREHOUSE, *DATABASE)
_SUMMARY_TABLE_OPTION = table_name_option("--summary-table", hourly_job.SUMMARY)
_LOG_TABLE_OPTION = table_name_option("--log-table", hourly_job.PROGRESS_LOG)
_SUMMARY_OPTIONS = (_SUMMARY_TABLE_OPTION, _LOG_TABLE_OPTION, *_TABLE_OPTIONS)
_KEEP_DAYS_OPTION = option(
    "--keep-days", "age from which folders expire", type=int, default=KEEP_DAYS
)
_RETENTION_OPTIONS = (_KEEP_DAYS_OPTION, _LOG_TABLE_OPTION, ZONE, NOW, *_TABLE_OPTIONS)


def _get_summary_and_log_tables(
    spark: SparkSession, settings: Namespace
) -> tuple[Table, Table]:
    table_store = options.tables(spark, settings)
    summary_table = table_store.table(hourly_job.SUMMARY, settings.summary_table)
    return summary_table, table_store.table(hourly_job.PROGRESS_LOG, settings.log_table)


@command(RESPONSES, TOPIC, WAREHOUSE)
def publish(spark: SparkSession, settings: Namespace) -> None:
    """Publish the rate map of each polled API response."""
    quarantine_table = options.warehouse(spark, settings).table(UNUSABLE_RESPONSES)
    topic = open_topic(spark, settings.topic)
    publish_snapshots(options.responses(spark, settings), topic, quarantine_table)


@command(*TICKS, TOPIC)
def republish(spark: SparkSession, settings: Namespace) -> None:
    """Rebuild snapshots from landed ticks and republish them to a topic."""
    republish_snapshots(
        options.ticks(spark, settings), open_topic(spark, settings.topic)
    )


@command(LANDING, ZONE, NOW, *_SUMMARY_OPTIONS)
def catch_up(spark: SparkSession, settings: Namespace) -> None:
    """Summarize every closed hour after the progress log's high-water mark."""
    hourly_job.catch_up(
        LandingZone(spark, settings.landing),
        *_get_summary_and_log_tables(spark, settings),
        options.warehouse(spark, settings).table(hourly_job.MALFORMED_LINES),
        options.now(settings),
    )


@command(
    LANDING, option("--start", "first local hour", type=wall_time), *_SUMMARY_OPTIONS
)
def repair(spark: SparkSession, settings: Namespace) -> None:
    """Rebuild hourly summaries that no longer match their landing partitions."""
    landing = LandingZone(spark, settings.landing)
    repaired_count = repair_summary(
        landing, *_get_summary_and_log_tables(spark, settings), settings.start
    )
    print(f"{repaired_count} hours repaired")


@command(
    RESPONSES,
    TEXT_FOLDER,
    option("--topic", "kafka://SERVERS/NAME, if not a folder in the warehouse"),
    ARRIVAL_CLOCK,
    message_clock_option("batch", "--snapshot-clock"),
    ZONE,
    NOW,
    *_TABLE_OPTIONS,
)
def run_all(spark: SparkSession, settings: Namespace) -> None:
    """Publish snapshots, ingest both feeds and summarize the closed hours."""
    run_end_to_end(
        options.responses(spark, settings),
        TextFolder(spark, settings.folder, settings.clock),
        options.warehouse(spark, settings),
        options.now(settings),
        settings.zone,
        open_topic(spark, settings.topic) if settings.topic else None,
        options.database(spark, settings),
        settings.snapshot_clock,
    )


@command(
    table_name_option("--raw-table", RAW_QUOTES),
    table_name_option("--wide-table", WIDE_QUOTES),
    option(
        "--since",
        "look only at quotes from this UTC time on",
        type=datetime.fromisoformat,
    ),
    ZONE,
    *_TABLE_OPTIONS,
)
def load_wide(spark: SparkSession, settings: Namespace) -> None:
    """Load new raw quotes into the wide table, enriched with hourly statistics."""
    table_store = options.tables(spark, settings)
    raw_table = table_store.table(RAW_QUOTES, settings.raw_table)
    quotes_df = raw_table.read(
        TimeRange("ts", settings.since) if settings.since else None
    )
    load_wide_table(
        quotes_df, table_store.table(WIDE_QUOTES, settings.wide_table), settings.zone
    )


@command(
    LANDING,
    WAREHOUSE,
    option("--start", "first local hour", type=wall_time),
    option("--end", "local hour to stop before", type=wall_time),
)
def compact(spark: SparkSession, settings: Namespace) -> None:
    """Compact landed JSON files into a Parquet table partitioned by hour."""
    warehouse = options.warehouse(spark, settings)
    compact_landing(
        LandingZone(spark, settings.landing),
        warehouse.table(COMPACTED_TICKS),
        warehouse.table(hourly_job.MALFORMED_LINES),
        settings.start,
        settings.end,
    )


@command(*TICKS, ZONE, *_SUMMARY_OPTIONS)
def merge_files(spark: SparkSession, settings: Namespace) -> None:
    """Merge unprocessed landed files, including late arrivals, into the hourly summary."""
    summary = RevisableSummary(options.warehouse(spark, settings), settings.zone)
    summary.merge_files(options.ticks(spark, settings))
    summary.publish(*_get_summary_and_log_tables(spark, settings))


@command(
    *TICKS,
    *_SUMMARY_OPTIONS,
    ZONE,
    option("--start", "first local hour", type=wall_time, required=True),
    option("--end", "local hour to stop before", type=wall_time, required=True),
)
def recompute(spark: SparkSession, settings: Namespace) -> None:
    """Recompute the summary for a range of hours, excluding replayed ticks."""
    summary = RevisableSummary(options.warehouse(spark, settings), settings.zone)
    hour_range = (settings.start, settings.end)
    summary.recompute(options.ticks(spark, settings, *hour_range), *hour_range)
    summary.publish(*_get_summary_and_log_tables(spark, settings), *hour_range)


@command(
    option("--quotes", "Parquet with (id, currency, rate, ts)", required=True),
    WAREHOUSE,
)
def merge_history(spark: SparkSession, settings: Namespace) -> None:
    """Merge a batch of quotes into the rate history's validity intervals."""
    RateHistory(options.warehouse(spark, settings)).merge(
        spark.read.parquet(settings.quotes)
    )


def _build_retention_policy(
    spark: SparkSession, settings: Namespace
) -> RetentionPolicy:
    log_table = options.tables(spark, settings).table(
        hourly_job.PROGRESS_LOG, settings.log_table
    )
    return RetentionPolicy.at(options.now(settings), log_table, settings.keep_days)


@command(*TICKS, *_RETENTION_OPTIONS)
def retain(spark: SparkSession, settings: Namespace) -> None:
    """Copy the landed ticks, excluding expired partitions, and print the output path."""
    landing_copy = LandingCopy(options.ticks(spark, settings), settings.warehouse)
    landing_copy.drop_expired(_build_retention_policy(spark, settings))
    print(landing_copy.zone.root)


@command(LANDING, *_RETENTION_OPTIONS)
def list_expired(spark: SparkSession, settings: Namespace) -> None:
    """Print the landing partitions that are summarized and past the retention period."""
    landing = LandingZone(spark, settings.landing)
    for partition in landing.folders(
        end=_build_retention_policy(spark, settings).drop_before
    ):
        print(f"{landing.root}/{partition.name}")


@command(option("path", "a landed Parquet file, or a folder of them"))
def preview(spark: SparkSession, settings: Namespace) -> None:
    """Show the schema and latest ticks of landed Parquet files."""
    preview_parquet(spark, settings.path).show(truncate=40)


@command(
    option(
        "name",
        "one of %(choices)s",
        choices=sorted(get_named_queries()),
        metavar="NAME",
    ),
    option("--data", "folder of the recording's tables", required=True),
    option(
        "--output",
        "new folder to write the result to as Parquet, instead of showing it",
    ),
)
def query(spark: SparkSession, settings: Namespace) -> None:
    """Run a named query against a recorded dataset."""
    result_df = get_named_queries()[settings.name](spark, settings.data)
    if settings.output:
        result_df.write.parquet(settings.output)
    else:
        result_df.show(truncate=40)


COMMANDS = (
    publish,
    republish,
    catch_up,
    repair,
    run_all,
    load_wide,
    compact,
    merge_files,
    recompute,
    merge_history,
    retain,
    list_expired,
    preview,
    query,
)

"""CLI commands that run a streaming query until it is drained or stopped."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickloom.cli import options
from tickloom.cli.options import (
    ARRIVAL_CLOCK,
    DATABASE,
    DELAY,
    HOME,
    KEYED,
    LANDING,
    START,
    TEXT_FOLDER,
    TOPIC,
    WAREHOUSE,
    ZONE,
    command,
    message_clock_option,
    option,
    schedule_options,
    start_position,
    table_name_option,
)
from tickloom.defaults import BATCH_INTERVAL
from tickloom.sources.landing import LandingZone
from tickloom.sources.text_feed import TextFolder
from tickloom.sources.topics import open_topic
from tickloom.streaming import alerts, dedup, ingest, late_lines, latest, windows
from tickloom.streaming.handover import BackfillHandover
from tickloom.streaming.offsets import DeduplicatingSnapshotWriter, OffsetIngest
from tickloom.streaming.runner import run_concurrently
from tickloom.streaming.spot_ingest import RAW_QUOTES, SpotIngest

_LANDING_SINK_OPTIONS = (
    LANDING,
    KEYED,
    ZONE,
    WAREHOUSE,
    *schedule_options(BATCH_INTERVAL),
)

# Use a longer trigger interval: each micro-batch adds files to a table that later ones may read.
_TABLE_SINK_OPTIONS = (WAREHOUSE, *schedule_options("1 minute"))

_RAW_TABLE_OPTION = table_name_option("--raw-table", RAW_QUOTES)
_SPOT_TOPIC_OPTION = option(
    "--spot-topic", "like --topic, for spot quotes", required=True
)


def _messages(
    spark: SparkSession,
    settings: Namespace,
    job_name: str | None = None,
    source: str = "topic",
) -> DataFrame:
    topic = open_topic(
        spark, getattr(settings, source), options.build_source_limits(settings)
    )
    return topic.follow(
        settings.start,
        f"{options.build_schedule(settings, job_name).checkpoint}/{source}",
    )


def _read_text_stream(spark: SparkSession, settings: Namespace) -> DataFrame:
    return TextFolder(
        spark, settings.folder, settings.clock, options.build_source_limits(settings)
    ).stream()


@command(TOPIC, START, message_clock_option("batch"), *_LANDING_SINK_OPTIONS)
def ingest_snapshots(spark: SparkSession, settings: Namespace) -> None:
    """Ingest the snapshot topic into the landing zone as JSON ticks partitioned by local hour."""
    ingest.start_snapshot_ingest(
        _messages(spark, settings),
        LandingZone(spark, settings.landing, settings.keyed),
        options.warehouse(spark, settings).batch_table(ingest.TICKLESS_MESSAGES),
        options.build_schedule(settings),
        settings.zone,
        settings.clock,
    ).awaitTermination()


@command(TOPIC, START, message_clock_option("message"), *_LANDING_SINK_OPTIONS)
def reingest(spark: SparkSession, settings: Namespace) -> None:
    """Reingest the snapshot topic from a given start position, deduplicating messages."""
    job = OffsetIngest(
        open_topic(spark, settings.topic, options.build_source_limits(settings)),
        settings.start,
        LandingZone(spark, settings.landing, settings.keyed),
        options.warehouse(spark, settings),
        settings.zone,
        settings.clock,
    )
    job.start(options.build_schedule(settings)).awaitTermination()


@command(TEXT_FOLDER, ARRIVAL_CLOCK, *_LANDING_SINK_OPTIONS)
def ingest_text(spark: SparkSession, settings: Namespace) -> None:
    """Ingest incoming text files into the landing zone as JSON ticks partitioned by local hour."""
    ingest.start_text_ingest(
        _read_text_stream(spark, settings),
        LandingZone(spark, settings.landing, settings.keyed),
        options.warehouse(spark, settings).batch_table(ingest.INVALID_LINES),
        options.build_schedule(settings),
        settings.zone,
    ).awaitTermination()


@command(
    TOPIC,
    START,
    message_clock_option("batch"),
    _RAW_TABLE_OPTION,
    *DATABASE,
    *_TABLE_SINK_OPTIONS,
)
def ingest_spot(spark: SparkSession, settings: Namespace) -> None:
    """Ingest quotes from the spot topic into the raw table."""
    raw_table = options.tables(spark, settings).table(RAW_QUOTES, settings.raw_table)
    job = SpotIngest(raw_table, options.warehouse(spark, settings))
    stream_config = options.build_schedule(settings)
    job.start(
        _messages(spark, settings), stream_config, settings.clock
    ).awaitTermination()


@command(
    TOPIC,
    _SPOT_TOPIC_OPTION,
    option(
        "--start", "where live snapshots begin", type=start_position, default="latest"
    ),
    option(
        "--spot-start", "where live quotes begin", type=start_position, default="latest"
    ),
    message_clock_option("batch"),
    message_clock_option("batch", "--spot-clock"),
    _RAW_TABLE_OPTION,
    *DATABASE,
    *_LANDING_SINK_OPTIONS,
)
def go_live(spark: SparkSession, settings: Namespace) -> None:
    """Ingest both topics from their latest offsets and backfill earlier messages."""
    warehouse = options.warehouse(spark, settings)
    landing = LandingZone(spark, settings.landing, settings.keyed)
    raw_table = options.tables(spark, settings).table(RAW_QUOTES, settings.raw_table)
    jobs_by_prefix = {
        "": DeduplicatingSnapshotWriter(landing, warehouse, settings.zone),
        "spot_": SpotIngest(raw_table, warehouse),
    }
    stream_config = options.build_schedule(settings)
    start_fns = []
    for prefix, job in jobs_by_prefix.items():
        topic_uri, start, clock = (
            getattr(settings, prefix + name) for name in ("topic", "start", "clock")
        )
        topic = open_topic(spark, topic_uri, options.build_source_limits(settings))
        job_config = replace(
            stream_config, checkpoint=f"{stream_config.checkpoint}/{prefix}topic"
        )
        handover = BackfillHandover(topic, job.store, job_config, start, clock)
        start_fns += [handover.start_live, handover.start_backfill]
    run_concurrently(spark, *start_fns)


# Streaming tables sourced from a single topic, as (table spec, function that starts the query).
_LIVE_TABLES = {
    "hours": (windows.CLOSED_HOURS, windows.start_hourly_summary),
    "sliding": (windows.SLIDING_STATISTICS, windows.start_sliding_statistics),
    "sessions": (windows.QUOTE_SESSIONS, windows.start_quote_sessions),
    "distinct": (dedup.CLEAN_MESSAGES, dedup.start_message_dedup),
}


@command(
    option("table", "sessions needs the spot topic", choices=_LIVE_TABLES),
    TOPIC,
    START,
    DELAY,
    *_TABLE_SINK_OPTIONS,
)
def watch(spark: SparkSession, settings: Namespace) -> None:
    """Stream hourly, sliding or session window aggregates, or deduplicated messages, to a table."""
    spec, start_query = _LIVE_TABLES[settings.table]
    table = options.warehouse(spark, settings).table(spec)
    messages_df = _messages(spark, settings, spec.name)
    stream_config = options.build_schedule(settings, spec.name)
    start_query(
        messages_df, table, stream_config, **options.delay(settings)
    ).awaitTermination()


@command(TEXT_FOLDER, ARRIVAL_CLOCK, *_TABLE_SINK_OPTIONS)
def watch_lines(spark: SparkSession, settings: Namespace) -> None:
    """Maintain an hourly summary of the text feed and route late lines to a separate table."""
    warehouse = options.warehouse(spark, settings)
    late_lines.start_line_summary(
        _read_text_stream(spark, settings),
        warehouse.table(late_lines.LINE_SUMMARY),
        warehouse.batch_table(late_lines.LATE_LINES),
        options.build_schedule(settings),
    ).awaitTermination()


@command(TOPIC, START, TEXT_FOLDER, *_TABLE_SINK_OPTIONS)
def watch_rates(spark: SparkSession, settings: Namespace) -> None:
    """Maintain the latest rate for each currency from the snapshot topic and the text feed."""
    latest.start_current_rates(
        _messages(spark, settings),
        TextFolder(
            spark, settings.folder, intake=options.build_source_limits(settings)
        ).stream(),
        options.warehouse(spark, settings).table(latest.CURRENT_RATES),
        options.build_schedule(settings),
    ).awaitTermination()


@command(TOPIC, _SPOT_TOPIC_OPTION, START, DELAY, HOME, *_TABLE_SINK_OPTIONS)
def watch_spreads(spark: SparkSession, settings: Namespace) -> None:
    """Compare spot prices with snapshot rates in 15-minute windows."""
    windows.start_feed_spreads(
        _messages(spark, settings, source="spot_topic"),
        _messages(spark, settings),
        options.warehouse(spark, settings).table(windows.FEED_SPREADS),
        options.build_schedule(settings),
        home=settings.home,
        **options.delay(settings),
    ).awaitTermination()


@command(
    TOPIC,
    START,
    option("--threshold", "relative move", type=float, default=0.05),
    *_TABLE_SINK_OPTIONS,
)
def watch_jumps(spark: SparkSession, settings: Namespace) -> None:
    """Raise an alert when a rate jumps from one snapshot to the next."""
    warehouse = options.warehouse(spark, settings)
    alerts.start_jump_alerts(
        _messages(spark, settings),
        warehouse.table(alerts.JUMP_ALERTS),
        warehouse.table(alerts.LAST_RATES),
        warehouse.batch_table(alerts.LATE_RATES),
        options.build_schedule(settings),
        settings.threshold,
    ).awaitTermination()


@command(TOPIC, START, _RAW_TABLE_OPTION, HOME, *DATABASE, *_TABLE_SINK_OPTIONS)
def watch_ranges(spark: SparkSession, settings: Namespace) -> None:
    """Raise an alert when a spot price breaks out of the previous day's range in the raw table."""
    raw_table = options.tables(spark, settings).table(RAW_QUOTES, settings.raw_table)
    alerts.start_range_breakouts(
        _messages(spark, settings),
        raw_table.read,
        options.warehouse(spark, settings).table(alerts.BREAKOUTS),
        options.build_schedule(settings),
        settings.home,
    ).awaitTermination()


COMMANDS = (
    ingest_snapshots,
    reingest,
    ingest_text,
    ingest_spot,
    go_live,
    watch,
    watch_lines,
    watch_rates,
    watch_spreads,
    watch_jumps,
    watch_ranges,
)

"""Named queries that run the streaming jobs on recorded data, each with reference SQL.

Each query replays the recorded feed through its job, restarting the job between deliveries, and
returns the job's output table.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import sql
from tickloom.functions.times import instant_literal
from tickloom.sources.folders import Warehouse
from tickloom.sources.landing import LandingZone
from tickloom.sources.recording import read_table
from tickloom.sources.tables import TimeRange
from tickloom.sources.topics import (
    FolderTopic,
    StartPosition,
    get_starting_offsets,
    is_at_or_after_offsets,
)
from tickloom.streaming import alerts, dedup, ingest, late_lines, latest, windows
from tickloom.streaming.handover import BackfillHandover
from tickloom.streaming.offsets import DeduplicatingSnapshotWriter, OffsetIngest
from tickloom.streaming.replay import ReplayFeed, TextFileReplayFeed, replay
from tickloom.streaming.runner import Schedule, run_concurrently
from tickloom.streaming.spot_ingest import RAW_QUOTES, SpotIngest

_USABLE_SNAPSHOT_TICKS = (
    f"{sql.SNAPSHOT_TICKS}, ticks AS {sql.select_valid_rates('snapshot_ticks')}"
)


def _snapshots(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(read_table(spark, data_dir, "snapshot_messages"))


def _create_spot_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(read_table(spark, data_dir, "spot_messages"))


def _create_line_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    return ReplayFeed(read_table(spark, data_dir, "tick_lines"), "arrived_at")


SNAPSHOT_INGEST_SQL = f"""
WITH {sql.SNAPSHOT_TICKS} SELECT *, {sql.hour_partition_path("ts")} AS hour_dir FROM snapshot_ticks
"""


def snapshot_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the snapshot stream into the landing zone as JSON ticks, partitioned by local hour."""
    feed = _snapshots(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, warehouse.path("landing"))
    tickless_table = warehouse.batch_table(ingest.TICKLESS_MESSAGES)
    job = partial(
        ingest.start_snapshot_ingest,
        feed.stream,
        landing,
        tickless_table,
        clock="message",
    )
    replay(job, feed)
    return landing.read_ticks()


TEXT_INGEST_SQL = f"""
WITH {sql.TEXT_TICKS}
SELECT currency, rate, ts, {sql.hour_partition_path("arrived_at")} AS hour_dir FROM text_ticks
"""


def text_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid text file lines into the landing zone, partitioned by arrival hour."""
    feed = TextFileReplayFeed(read_table(spark, data_dir, "tick_lines"))
    warehouse = Warehouse.scratch(spark)
    landing = LandingZone(spark, warehouse.path("landing"))
    invalid_table = warehouse.batch_table(ingest.INVALID_LINES)
    replay(partial(ingest.start_text_ingest, feed.stream, landing, invalid_table), feed)
    return landing.read_ticks()


SPOT_INGEST_SQL = f"""
WITH {sql.SPOTS}
SELECT DISTINCT msg_partition, msg_offset, base AS currency, {sql.number("amount_text")} AS rate,
       sent_at AS ts
FROM spots WHERE length(base) <= 10 AND isfinite(rate)
"""


def spot_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid spot quote to the raw table with a new id."""
    feed = _create_spot_feed(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_table = warehouse.table(RAW_QUOTES)
    raw_table.append(read_table(spark, data_dir, "raw_rates"))
    job = SpotIngest(raw_table, warehouse)
    replay(partial(job.start, feed.stream, clock="message"), feed)
    return job.appended()


TOPIC_POSITIONS_SQL = f"""
WITH starts AS (
    SELECT msg_partition, min(msg_offset) AS start_offset FROM snapshot_messages
    WHERE sent_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY ALL)
SELECT msg_partition, start_offset, max(msg_offset) + 1 AS next_offset, count(*) AS message_count,
       coalesce(sum(len(json_keys({sql.PAYLOAD}))), 0)::BIGINT AS tick_count
FROM (SELECT DISTINCT * FROM snapshot_messages) JOIN starts USING (msg_partition)
WHERE msg_offset >= start_offset GROUP BY ALL
"""


def snapshot_ingest_from_offsets(
    spark: SparkSession, data_dir: str, start: StartPosition = datetime(2024, 1, 1)
) -> DataFrame:
    """Re-ingest the snapshot topic from `start` and report each partition's next offset."""
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic(spark, warehouse.path("topic"))
    topic.deliver(read_table(spark, data_dir, "snapshot_messages"))
    job = OffsetIngest(
        topic, start, LandingZone(spark, warehouse.path("landing")), warehouse
    )
    run_concurrently(
        spark, partial(job.start, Schedule.drain(warehouse.path("checkpoint")))
    )
    return job.positions()


HANDOVER_COUNTS_SQL = f"""
WITH messages AS (
    SELECT *, {sql.PAYLOAD} AS body,
           coalesce(msg_offset >= min(msg_offset)
                        FILTER (sent_at >= TIMESTAMPTZ '2024-01-04 14:00:00+00')
                        OVER (PARTITION BY topic, msg_partition), false) AS is_live
    FROM (SELECT 'snapshot' AS topic, * FROM snapshot_messages
          UNION SELECT 'spot', * FROM spot_messages)),
ticks AS (
    SELECT topic, unnest(json_keys(body)) AS currency, sent_at, is_live FROM messages
    WHERE topic = 'snapshot'
    UNION ALL
    SELECT topic, body ->> '$.data.base' AS currency, sent_at, is_live FROM messages
    WHERE topic = 'spot' AND length(currency) <= 10
      AND isfinite({sql.number("(body ->> '$.data.amount')")}))
SELECT topic, currency, count(*) FILTER (NOT is_live) AS backfill_count,
       count(*) FILTER (is_live) AS live_count,
       max(sent_at) FILTER (NOT is_live) AS last_backfill_ts
FROM ticks GROUP BY ALL
"""


def backfill_live_handover(
    spark: SparkSession, data_dir: str, launch: datetime = datetime(2024, 1, 4, 14)
) -> DataFrame:
    """Stream both topics from `launch`, backfill earlier messages, and count the ticks."""
    warehouse = Warehouse.scratch(spark)
    started_at = datetime.now(timezone.utc)
    landing = LandingZone(spark, warehouse.path("landing"))
    raw_table = warehouse.table(RAW_QUOTES)
    sinks = {
        "snapshot": DeduplicatingSnapshotWriter(landing, warehouse),
        "spot": SpotIngest(raw_table, warehouse),
    }
    topics = {
        name: FolderTopic(spark, warehouse.path(f"{name}_topic")) for name in sinks
    }
    messages = {name: read_table(spark, data_dir, f"{name}_messages") for name in sinks}
    start_offsets = {
        name: dict(get_starting_offsets(df, launch).collect())
        for name, df in messages.items()
    }

    # Start the jobs with only the backlog, then restart them once the remaining messages arrive.
    for is_live_phase in (False, True):
        start_fns = []
        for name, topic in topics.items():
            topic.deliver(
                messages[name].where(
                    is_at_or_after_offsets(start_offsets[name]) == is_live_phase
                )
            )
            schedule = Schedule.drain(warehouse.path(f"checkpoints/{name}"))
            handover = BackfillHandover(
                topic, sinks[name].store, schedule, "latest", "batch"
            )
            start_fns += [handover.start_live, handover.start_backfill]
        run_concurrently(spark, *start_fns)

    ticks = landing.read_ticks().selectExpr("'snapshot' AS topic", "currency", "ts")
    ticks = ticks.unionByName(
        raw_table.read().selectExpr("'spot' AS topic", "currency", "ts")
    )
    is_live = F.col("ts").between(instant_literal(started_at), F.current_timestamp())
    return ticks.groupBy("topic", "currency").agg(
        F.count_if(~is_live).alias("backfill_count"),
        F.count_if(is_live).alias("live_count"),
        F.max(F.when(~is_live, F.col("ts"))).alias("last_backfill_ts"),
        F.min(F.when(is_live, F.col("ts"))).alias("first_live_ts"),
    )


CLOSED_HOURS_SQL = f"""
WITH {sql.SNAPSHOT_TICKS}
SELECT {sql.utc_floor("ts")} AS hour_start, currency, count(*) AS tick_count,
       {sql.statistics(sql.number("rate"))}
FROM snapshot_ticks WHERE hour_start + INTERVAL 70 MINUTE <= (SELECT max(ts) FROM snapshot_ticks)
GROUP BY ALL
"""


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot stream by UTC hour, emitting each window once it has closed."""
    feed = _snapshots(spark, data_dir)
    table = Warehouse.scratch(spark).table(windows.CLOSED_HOURS)
    replay(partial(windows.start_hourly_summary, feed.stream, table), feed)
    return table.read()


LATE_LINE_SUMMARY_SQL = f"""
WITH {sql.TEXT_TICKS}
SELECT hour_start, currency, count(*) FILTER (NOT is_late) AS on_time_count,
       count(*) FILTER (is_late) AS late_count, {sql.statistics("if(is_late, NULL, value)")}
FROM (SELECT currency, {sql.number("rate")} AS value, {sql.utc_floor("ts")} AS hour_start,
             arrived_at > hour_start + INTERVAL 70 MINUTE AS is_late
      FROM text_ticks)
GROUP BY ALL
"""


def stream_late_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the text feed by event-time hour, routing late lines to a side table."""
    feed = _create_line_feed(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    summary_table = warehouse.table(late_lines.LINE_SUMMARY)
    late_table = warehouse.batch_table(late_lines.LATE_LINES)
    replay(
        partial(late_lines.start_line_summary, feed.stream, summary_table, late_table),
        feed,
    )
    return summary_table.read().drop("rate_count", "rate_sum", "last_batch")


SLIDING_STATS_SQL = f"""
WITH {_USABLE_SNAPSHOT_TICKS}
SELECT {sql.utc_floor("ts", 900)} - to_minutes(back) AS window_start, currency,
       count(*) AS tick_count, {sql.statistics()}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ticks) GROUP BY ALL
"""


def stream_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-currency statistics over one-hour windows that slide every 15 minutes."""
    feed = _snapshots(spark, data_dir)
    table = Warehouse.scratch(spark).table(windows.SLIDING_STATISTICS)
    replay(partial(windows.start_sliding_statistics, feed.stream, table), feed)
    return table.read()


DISTINCT_PAYLOADS_SQL = """
SELECT DISTINCT sent_at, sha256(msg_value) AS payload_sha256
FROM snapshot_messages WHERE msg_value IS NOT NULL
"""


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots, keeping the partition and offset of one copy of each."""
    feed = _snapshots(spark, data_dir)
    table = Warehouse.scratch(spark).table(dedup.CLEAN_MESSAGES)
    replay(partial(dedup.start_message_dedup, feed.stream, table), feed)
    return table.read().drop("msg_value")


LATEST_RATES_SQL = f"""
WITH {sql.SNAPSHOT_TICKS}, {sql.TEXT_TICKS},
feeds AS (SELECT currency, ts, rate, 'snapshot' AS feed FROM snapshot_ticks
          UNION ALL SELECT currency, ts, rate, 'text' FROM text_ticks)
SELECT * FROM {sql.select_valid_rates("feeds")}
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY ts DESC, rate DESC, feed) = 1
"""


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a current-rate table from both feeds. Late ticks never overwrite newer rates."""
    snapshots = _snapshots(spark, data_dir)
    lines = _create_line_feed(spark, data_dir)
    table = Warehouse.scratch(spark).table(latest.CURRENT_RATES)
    job = partial(latest.start_current_rates, snapshots.stream, lines.stream, table)
    replay(job, snapshots, lines)
    return table.read()


JUMP_ALERTS_SQL = f"""
WITH {_USABLE_SNAPSHOT_TICKS}
SELECT *, lag(ts) OVER series AS previous_ts, lag(rate) OVER series AS previous_rate,
       rate::DOUBLE / previous_rate AS change_ratio
FROM (SELECT currency, ts, max(rate) AS rate FROM ticks GROUP BY ALL)
WINDOW series AS (PARTITION BY currency ORDER BY ts)
QUALIFY change_ratio NOT BETWEEN 0.95 AND 1.05
"""


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a rate moves more than five percent from one snapshot to the next."""
    feed = _snapshots(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    jump_alerts = warehouse.table(alerts.JUMP_ALERTS)
    last_rates = warehouse.table(alerts.LAST_RATES)
    late_rates = warehouse.batch_table(alerts.LATE_RATES)
    replay(
        partial(
            alerts.start_jump_alerts, feed.stream, jump_alerts, last_rates, late_rates
        ),
        feed,
    )
    return jump_alerts.read()


QUOTE_SESSIONS_SQL = f"""
WITH {sql.SPOTS},
marked AS (
    SELECT base AS currency, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY base ORDER BY sent_at) + INTERVAL 30 MINUTE
               AS opens
    FROM spots WHERE base IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY currency ORDER BY sent_at) AS session_no
    FROM marked)
SELECT currency, min(sent_at) AS first_ts, max(sent_at) AS last_ts, count(*) AS quote_count
FROM numbered GROUP BY currency, session_no
HAVING last_ts + INTERVAL 40 MINUTE <= (SELECT max(sent_at) FROM marked)
"""


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spot stream's quotes into session windows per currency."""
    feed = _create_spot_feed(spark, data_dir)
    table = Warehouse.scratch(spark).table(windows.QUOTE_SESSIONS)
    replay(partial(windows.start_quote_sessions, feed.stream, table), feed)
    return table.read()


SPOT_SNAPSHOT_MATCH_SQL = f"""
WITH {_USABLE_SNAPSHOT_TICKS}, {sql.SPOT_PRICES}
SELECT *, spot_average * snapshot_average AS price_ratio
FROM (SELECT {sql.utc_floor("sent_at", 900)} AS window_start, currency, avg(amount) AS spot_average
      FROM prices GROUP BY ALL)
JOIN (SELECT {sql.utc_floor("ts", 900)} AS window_start, currency, avg(rate) AS snapshot_average
      FROM ticks GROUP BY ALL) USING (window_start, currency)
"""


def stream_spot_snapshot_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average spot prices and snapshot rates in 15-minute windows."""
    spots = _create_spot_feed(spark, data_dir)
    snapshots = _snapshots(spark, data_dir)
    table = Warehouse.scratch(spark).table(windows.FEED_SPREADS)
    job = partial(windows.start_feed_spreads, spots.stream, snapshots.stream, table)
    replay(job, spots, snapshots)
    return table.read()


RANGE_BREAKOUTS_SQL = f"""
WITH {sql.SPOT_PRICES}, {sql.QUOTES},
ranges AS (
    SELECT currency, {sql.utc_date("ts")} AS rate_date,
           min(rate) AS low_rate, max(rate) AS high_rate
    FROM quotes GROUP BY ALL)
SELECT DISTINCT msg_partition, msg_offset, currency, amount, low_rate, high_rate,
       if(amount > high_rate, 'above', 'below') AS direction
FROM prices JOIN ranges USING (currency)
WHERE rate_date = {sql.utc_date("sent_at")} - 1 AND amount NOT BETWEEN low_rate AND high_rate
"""


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spot prices outside the previous day's range in the stored history."""
    feed = _create_spot_feed(spark, data_dir)
    table = Warehouse.scratch(spark).table(alerts.BREAKOUTS)
    read_history = partial(
        TimeRange.select, rows=read_table(spark, data_dir, "raw_rates")
    )
    replay(
        partial(alerts.start_range_breakouts, feed.stream, read_history, table), feed
    )
    return table.read().drop("sent_at")

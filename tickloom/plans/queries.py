"""Batch jobs exposed as named queries over a recorded dataset, each with its reference SQL.

Jobs that write use a new scratch warehouse and return the data they wrote to it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import LOCAL_ZONE
from tickloom.functions import sql
from tickloom.functions.times import parse_partition_hour, wall_literal
from tickloom.operators.ordered import with_slice
from tickloom.plans import drift, publish, summaries
from tickloom.plans.catch_up import (
    MALFORMED_LINES,
    PROGRESS_LOG,
    SUMMARY,
    catch_up,
    read_cursor,
)
from tickloom.plans.compaction import COMPACTED_TICKS, compact_landing
from tickloom.plans.end_to_end import run_end_to_end
from tickloom.plans.history import RateHistory
from tickloom.plans.landing_repair import (
    DISTINCT_TICKS,
    repartition_by_tick_time,
    remove_replays,
)
from tickloom.plans.retention import LandingCopy, RetentionPolicy
from tickloom.plans.revisable_summary import RevisableSummary, with_lateness
from tickloom.plans.wide_table import WIDE_QUOTES, load_wide_table
from tickloom.sources.folders import FolderTable, Warehouse
from tickloom.sources.landing import LandingZone
from tickloom.sources.recording import RECORDING_END, read_table
from tickloom.sources.text_feed import TextFolder
from tickloom.sources.topics import FolderTopic

_TEXT_STATISTICS = sql.statistics(sql.number("rate"))
_MEMBER = (
    f"{sql.ascii_json_string('currency')} || ': ' || {sql.ascii_json_string('rate')}"
)

_POLLED_RATES = f"""polls AS (
    SELECT poll_id, polled_at, {sql.json_object("response_body")} -> '$.data.rates' AS rates
    FROM api_responses WHERE json_type(rates) = 'OBJECT'),
polled_rates AS (
    SELECT poll_id, polled_at, member.key AS currency, min(member.id) AS place,
           last(member.value ->> '$' ORDER BY member.id) AS rate
    FROM polls, json_each(rates) member GROUP BY ALL)"""


def restore_landing_zone(lines: DataFrame, root: str) -> LandingZone:
    """Write recorded (hour_dir, line_text) rows back to hour-partitioned JSON files."""
    landing = LandingZone(lines.sparkSession, root)
    landing.land_lines(
        lines.withColumn("hour_start", parse_partition_hour("hour_dir")), "restore", 0
    )
    return landing


def _load_recorded_log(spark: SparkSession, data_dir: str) -> FolderTable:
    log = Warehouse.scratch(spark).table(PROGRESS_LOG)
    log.append(read_table(spark, data_dir, "process_log"))
    return log


SNAPSHOT_PUBLISH_SQL = f"""
WITH {_POLLED_RATES},
members AS (SELECT poll_id, place, {_MEMBER} AS member FROM polled_rates)
SELECT poll_id, polled_at,
       '{{' || coalesce(string_agg(member, ', ' ORDER BY place), '') || '}}' AS message,
       count(member)::INT AS rate_count
FROM polls LEFT JOIN members USING (poll_id) GROUP BY ALL
"""


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rate map of each polled API response as one unkeyed JSON message."""
    warehouse = Warehouse.scratch(spark)
    return publish.publish_snapshots(
        read_table(spark, data_dir, "api_responses"),
        FolderTopic(spark, warehouse.path("topic")),
        warehouse.table(publish.UNUSABLE_RESPONSES),
    )


SNAPSHOT_REPLAY_PUBLISH_SQL = f"""
SELECT ts, '{{' || string_agg({_MEMBER}, ', ' ORDER BY currency) || '}}' AS message,
       count(*)::INT AS rate_count
FROM (SELECT ts, currency, max(rate) AS rate FROM landed_ticks GROUP BY ALL) GROUP BY ts
"""


def snapshot_replay_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild snapshot messages from landed ticks and backfill a topic with them."""
    topic = FolderTopic(spark, Warehouse.scratch(spark).path("topic"))
    return publish.republish_snapshots(
        read_table(spark, data_dir, "landed_ticks"), topic
    )


HOURLY_CATCH_UP_SQL = f"""
WITH {sql.LANDED_LINES}
SELECT hour_start, currency, {_TEXT_STATISTICS} FROM landed_lines
WHERE currency IS NOT NULL AND hour_start < {sql.OPEN_HOUR}
  AND coalesce(hour_start >= {sql.CURSOR}, true)
GROUP BY ALL
"""


def hourly_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every closed hour partition, starting at the progress log's cursor."""
    warehouse = Warehouse.scratch(spark)
    landing = restore_landing_zone(
        read_table(spark, data_dir, "landed_json"), warehouse.path("landing")
    )
    summary = warehouse.table(SUMMARY)
    log = _load_recorded_log(spark, data_dir)
    catch_up(landing, summary, log, warehouse.table(MALFORMED_LINES), RECORDING_END)
    return summary.read()


WIDE_TABLE_LOAD_SQL = f"""
SELECT *, (avg(rate) OVER hour)::FLOAT AS average_rate,
       min(rate) OVER hour AS min_rate, max(rate) OVER hour AS max_rate
FROM raw_rates WINDOW hour AS (PARTITION BY currency, {sql.local_hour("ts")})
"""


def wide_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every stored quote, enriched with its hourly statistics and the load timestamp."""
    wide_table = Warehouse.scratch(spark).table(WIDE_QUOTES)
    load_wide_table(read_table(spark, data_dir, "raw_rates"), wide_table)
    return wide_table.read()


RATES_END_TO_END_SQL = f"""
WITH {_POLLED_RATES}, {sql.TEXT_TICKS}
SELECT {sql.local_hour("clock")} AS hour_start, currency, {_TEXT_STATISTICS}
FROM (SELECT polled_at AS clock, currency, rate FROM polled_rates
      UNION ALL SELECT arrived_at, currency, rate FROM text_ticks)
WHERE hour_start < {sql.OPEN_HOUR} GROUP BY ALL
"""


def rates_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish snapshots, ingest both feeds and summarize every closed hour."""
    warehouse = Warehouse.scratch(spark)
    text_folder = TextFolder(spark, warehouse.path("incoming"), clock="folder")
    text_folder.deliver(read_table(spark, data_dir, "tick_lines"), LOCAL_ZONE)
    responses = read_table(spark, data_dir, "api_responses")
    return run_end_to_end(
        responses, text_folder, warehouse, RECORDING_END, clock="message"
    ).read()


HOURLY_RATE_SUMMARY_SQL = f"""
SELECT {sql.local_hour("ts")} AS hour_start, currency, count(*) AS tick_count, {_TEXT_STATISTICS}
FROM landed_ticks GROUP BY ALL
"""


def hourly_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, minimum and maximum rate per currency and local event-time hour."""
    return summaries.summarize_hours(read_table(spark, data_dir, "landed_ticks"))


ZONED_HOURLY_SUMMARY_SQL = f"""
SELECT zone_name, date_trunc('hour', timezone(zone_name, ts)) AS hour_start,
       ((epoch_us(timezone(zone_name, ts)) - epoch_us(ts)) // 60000000)::INT AS offset_minutes,
       currency, count(*) AS tick_count, {_TEXT_STATISTICS}
FROM (SELECT *, unnest(['Asia/Jerusalem', 'Asia/Kolkata']) AS zone_name FROM landed_ticks)
GROUP BY ALL
"""


def zoned_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics in Jerusalem and Kolkata time; repeated DST hours stay separate."""
    ticks = read_table(spark, data_dir, "landed_ticks")
    return summaries.summarize_zoned_hours(ticks, [LOCAL_ZONE, "Asia/Kolkata"])


SUMMARY_PERIOD_ROLLUP_SQL = f"""
WITH {sql.TICKS}
SELECT currency, grain, period_label, count(*) AS tick_count,
       count(DISTINCT wall) AS hour_count, {sql.statistics()}
FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
             unnest([strftime(wall, '%Y-%m-%d'), strftime(wall, '%Y-%m'), 'all']) AS period_label
      FROM (SELECT *, {sql.local_hour("ts")} AS wall FROM ticks))
GROUP BY ALL
"""


def summary_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly summary to daily, monthly and all-time grains."""
    return summaries.roll_up_periods(read_table(spark, data_dir, "landed_ticks"))


LANDING_COMPACTION_SQL = rf"""
WITH {sql.LANDED_LINES}
SELECT hour_start, currency, rate,
       if(regexp_matches(body ->> 'ts', 'T.*(Z|[-+]\d\d:\d\d)$'),
          try_cast(body ->> 'ts' AS TIMESTAMPTZ), NULL) AS ts
FROM landed_lines WHERE currency IS NOT NULL
"""


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing zone's JSON files into one Parquet table partitioned by hour."""
    warehouse = Warehouse.scratch(spark)
    landing = restore_landing_zone(
        read_table(spark, data_dir, "landed_json"), warehouse.path("landing")
    )
    compacted = warehouse.table(COMPACTED_TICKS)
    compact_landing(landing, compacted, warehouse.table(MALFORMED_LINES))
    return compacted.read()


LANDING_REPLAY_DEDUP_SQL = """
SELECT currency, rate, ts, hour_dir, file_id, count(*) OVER copies AS copy_count
FROM landed_ticks WINDOW copies AS (PARTITION BY currency, rate, ts)
QUALIFY row_number() OVER (copies ORDER BY landed_at, file_id, hour_dir) = 1
"""


def landing_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed ticks, keeping the first occurrence of each."""
    target = Warehouse.scratch(spark).table(DISTINCT_TICKS)
    remove_replays(read_table(spark, data_dir, "landed_ticks"), target)
    return target.read().drop("hour_start")


LANDING_REFILE_BY_TICK_TIME_SQL = f"""
SELECT hour_dir AS from_dir, {sql.hour_partition_path("ts")} AS to_dir, count(*) AS tick_count,
       date_diff('hour', {sql.PARTITION_HOUR}, {sql.local_hour("ts")}) AS shift_hours
FROM landed_ticks GROUP BY ALL
"""


def landing_refile_by_tick_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition ticks by event time and report the moves between partitions."""
    target = LandingZone(spark, Warehouse.scratch(spark).path("landing"))
    return repartition_by_tick_time(read_table(spark, data_dir, "landed_ticks"), target)


LANDING_RETENTION_SQL = f"""
SELECT hour_dir,
       CASE WHEN {sql.PARTITION_HOUR} >= {sql.OPEN_HOUR} - INTERVAL 30 DAY THEN 'recent'
            WHEN {sql.PARTITION_HOUR} < reached THEN 'dropped' ELSE 'unsummarized' END AS outcome,
       ticks_before, if(outcome = 'dropped', 0, ticks_before) AS ticks_after
FROM (SELECT hour_dir, count(*) AS ticks_before, {sql.CURSOR} AS reached
      FROM landed_ticks GROUP BY hour_dir)
"""


def landing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop summarized partitions older than 30 days from a copy of the landing zone."""
    policy = RetentionPolicy.at(
        RECORDING_END, read_table(spark, data_dir, "process_log")
    )
    landing_copy = LandingCopy(
        read_table(spark, data_dir, "landed_ticks"), Warehouse.scratch(spark).root
    )
    landing_copy.drop_expired(policy)
    return landing_copy.report(policy)


SUMMARY_LATE_FILE_UPSERT_SQL = f"""
SELECT {sql.PARTITION_HOUR} AS hour_start, currency, count(*) AS tick_count, {_TEXT_STATISTICS},
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (SELECT *, {sql.local_hour("landed_at")} > {sql.PARTITION_HOUR} AS is_late FROM landed_ticks)
GROUP BY ALL
"""


def summary_late_file_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary of on-time files, then merge in the late-arriving files."""
    recorded_ticks = read_table(spark, data_dir, "landed_ticks")
    # A recorded `file_id` with multiple `landed_at` values represents multiple files.
    ticks = with_lateness(
        recorded_ticks.withColumn("file_id", F.xxhash64("file_id", "landed_at"))
    )
    summary = RevisableSummary(Warehouse.scratch(spark))
    summary.merge_files(ticks.where(~F.col("is_late")))
    summary.merge_files(ticks.where("is_late"))
    return summary.read().drop("recomputed")


SUMMARY_RANGE_RECOMPUTE_SQL = f"""
WITH ticks AS (
    SELECT {sql.PARTITION_HOUR} AS hour_start, currency, rate, ts,
           hour_start >= TIMESTAMP '2023-12-31 12:00:00' AND hour_start < TIMESTAMP '2024-01-03'
               AS recomputed
    FROM landed_ticks)
SELECT hour_start, currency, count(*) AS tick_count, {_TEXT_STATISTICS}, recomputed
FROM (SELECT * FROM ticks WHERE NOT recomputed
      UNION ALL SELECT DISTINCT * FROM ticks WHERE recomputed)
GROUP BY ALL
"""


def summary_range_recompute(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 12, 31, 12),
    end: datetime = datetime(2024, 1, 3),
) -> DataFrame:
    """Write the summary of all hours, then recompute [start, end) from deduplicated ticks."""
    ticks = read_table(spark, data_dir, "landed_ticks")
    summary = RevisableSummary(Warehouse.scratch(spark))
    summary.merge_files(ticks)
    summary.recompute(ticks, start, end)
    return summary.read().drop("merge_action")


RATE_HISTORY_MERGE_SQL = """
WITH winners AS (
    SELECT currency, ts, arg_max(rate, id) AS rate FROM raw_rates
    WHERE ts IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT * FROM winners
    QUALIFY rate IS DISTINCT FROM lag(rate) OVER (PARTITION BY currency ORDER BY ts))
SELECT currency, ts AS valid_from, lead(ts) OVER (PARTITION BY currency ORDER BY ts) AS valid_to,
       rate, valid_to IS NULL AS is_current
FROM changes
"""


def rate_history_merge(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Build each currency's validity intervals from stored quotes, in `loads` batches by id."""
    history = RateHistory(Warehouse.scratch(spark))
    quotes = with_slice(read_table(spark, data_dir, "raw_rates"), "id", loads)
    for load_index in range(loads):
        history.merge(quotes.where(F.col("slice") == load_index))
    return history.read()


_ARCHIVE = f"""{sql.LANDED_LINES.replace("landed_json", "archived_json")},
folders AS (SELECT DISTINCT hour_start FROM landed_lines WHERE hour_start < {sql.CURSOR}),
expected AS (
    SELECT hour_start, currency, {_TEXT_STATISTICS} FROM landed_lines
    WHERE currency IS NOT NULL AND hour_start < {sql.CURSOR} GROUP BY ALL),
logged AS (SELECT * FROM stored_summary WHERE hour_start < {sql.CURSOR})"""

_ROWS_MATCH = " AND ".join(
    f"""(s.{name} IS NOT DISTINCT FROM e.{name} OR coalesce(
        isfinite(s.{name}) AND isfinite(e.{name}) AND abs(s.{name}::DOUBLE - e.{name})
            <= 1e-9 * greatest(abs(s.{name}), abs(e.{name})), false))"""
    for name in ("average_rate", "min_rate", "max_rate")
)

SUMMARY_DRIFT_SQL = f"""
WITH {_ARCHIVE},
currencies AS (
    SELECT hour_start, count(s.currency) AS copies,
           bool_and(e.currency IS NOT NULL AND {_ROWS_MATCH}) AS is_right
    FROM logged s FULL JOIN expected e USING (hour_start, currency) GROUP BY hour_start, currency)
SELECT hour_start, count(*) FILTER (copies = 0) AS missing_count,
       count(*) FILTER (copies > 1) AS doubled_count,
       count(*) FILTER (copies > 0 AND NOT is_right AND hour_start IN (FROM folders)) AS stale_count
FROM currencies GROUP BY hour_start HAVING missing_count + doubled_count + stale_count > 0
"""


def summary_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged hours with missing, duplicated or stale rows in the stored summary."""
    cursor = read_cursor(read_table(spark, data_dir, "process_log"))
    is_logged = F.col("hour_start") < wall_literal(cursor or datetime.min)
    stored = read_table(spark, data_dir, "stored_summary").where(is_logged)
    expected = drift.summarize_lines(read_table(spark, data_dir, "archived_json"))
    return drift.find_drift(stored, expected.where(is_logged)).drop("has_folder")


REPAIRED_SUMMARY_SQL = f"""
WITH {_ARCHIVE}
FROM expected
UNION ALL SELECT DISTINCT * FROM logged WHERE hour_start NOT IN (FROM folders)
UNION ALL FROM stored_summary WHERE coalesce(hour_start >= {sql.CURSOR}, true)
"""


def summary_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the stored summary so every logged hour matches its source partition."""
    warehouse = Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, "archived_json")
    landing = restore_landing_zone(lines, warehouse.path("landing"))
    summary = warehouse.table(SUMMARY)
    summary.append(read_table(spark, data_dir, "stored_summary"))
    drift.repair_summary(landing, summary, _load_recorded_log(spark, data_dir))
    return summary.read()

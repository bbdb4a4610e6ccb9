"""Data quality checks as named queries over a recording, each with equivalent reference SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import sql
from tickloom.operators.ticks import MESSAGE_KEY, parse_mixed_payloads
from tickloom.quality import delivery, feeds, landed, repeats, series
from tickloom.quality.calendar import evaluate_wait_times, hour_calendar
from tickloom.sources.folders import Warehouse
from tickloom.sources.recording import RECORDING_END, read_table, table_path

_BOTH_TOPICS = """deliveries AS (
    SELECT 'snapshot' AS topic, * FROM snapshot_messages
    UNION ALL SELECT 'spot', * FROM spot_messages)"""


def _read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_table(spark, data_dir, "snapshot_messages")
    spots = read_table(spark, data_dir, "spot_messages")
    return delivery.union_topics({"snapshot": snapshots, "spot": spots})


LANDED_FILE_PREVIEW_SQL = """
SELECT (row_number() OVER (
            ORDER BY landed_at DESC, file_id DESC, ts, currency, rate, hour_dir))::INT AS row_no,
       currency, rate, ts, hour_dir, file_id
FROM landed_ticks QUALIFY row_no <= 20
"""


def landed_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the schema of the landed Parquet and show the 20 most recently landed ticks."""
    return landed.preview_parquet(spark, table_path(data_dir, "landed_ticks"))


MIXED_PAYLOAD_TICKS_SQL = f"""
WITH {_BOTH_TOPICS},
shaped AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, sent_at, {sql.PAYLOAD} AS body,
           CASE WHEN json_type(body, '$.data.rates') = 'OBJECT' THEN 'envelope'
                WHEN json_type(body, '$.data.base') = 'VARCHAR' THEN 'spot'
                WHEN json_type(body, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'map' END AS shape
    FROM deliveries)
SELECT topic, msg_partition, msg_offset, shape, member.key AS currency,
       member.value ->> '$' AS rate, sent_at AS ts
FROM shaped, json_each(if(shape = 'map', body, body ->> '$.data.rates')) member
WHERE shape IN ('map', 'envelope')
UNION ALL
SELECT topic, msg_partition, msg_offset, shape, body ->> '$.data.base', body ->> '$.data.amount',
       sent_at
FROM shaped WHERE shape = 'spot'
"""


def mixed_payload_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rate maps, API envelopes and spot quotes from both topics into one table of ticks."""
    ticks = parse_mixed_payloads(_read_both_topics(spark, data_dir).distinct())
    return ticks.selectExpr(
        "topic", *MESSAGE_KEY, "shape", "currency", "rate", "sent_at AS ts"
    )


SNAPSHOT_DEAD_LETTERS_SQL = f"""
SELECT DISTINCT msg_partition, msg_offset, sent_at,
       CASE WHEN msg_value IS NULL THEN 'null_payload'
            WHEN kind IS NULL THEN 'malformed'
            WHEN kind != 'OBJECT' THEN 'not_object'
            WHEN len(json_keys(body)) = 0 THEN 'empty_object'
            WHEN list_has_any(json_type(body, '$.*'), ['OBJECT', 'ARRAY']) THEN 'nested'
       END AS reason,
       octet_length(msg_value)::INT AS payload_bytes
FROM (SELECT *, try(json_type(try(decode(msg_value)))) AS kind, {sql.PAYLOAD} AS body
      FROM snapshot_messages)
WHERE reason IS NOT NULL
"""


def snapshot_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter snapshot messages that are not flat rate maps, with the rejection reason."""
    table = Warehouse.scratch(spark).table(delivery.DEAD_LETTERS)
    delivery.collect_dead_letters(
        read_table(spark, data_dir, "snapshot_messages"), table
    )
    return table.read().select(*MESSAGE_KEY, "sent_at", "reason", "payload_bytes")


TICK_VALIDATION_SQL = f"""
SELECT file_id, currency, rate, ts,
       CASE WHEN length(currency) > 10 THEN 'long_code' WHEN rate IS NULL THEN 'missing_rate'
            WHEN value IS NULL THEN 'unreadable_rate'
            WHEN NOT isfinite(value) THEN 'non_finite_rate' ELSE 'valid' END AS verdict,
       if(verdict = 'valid', value, NULL) AS rate_value
FROM (SELECT *, {sql.number("rate")} AS value FROM landed_ticks)
"""


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify landed ticks as valid or rejected according to the database constraints."""
    warehouse = Warehouse.scratch(spark)
    valid_table = warehouse.batch_table(landed.VALID_TICKS)
    rejected_table = warehouse.batch_table(landed.REJECTED_TICKS)
    landed.validate_ticks(
        read_table(spark, data_dir, "landed_ticks"),
        valid_table,
        rejected_table,
        "recording",
    )
    valid_df = valid_table.read().withColumn("verdict", F.lit("valid"))
    return rejected_table.read().unionByName(valid_df, allowMissingColumns=True)


HOUR_STATUS_CALENDAR_SQL = f"""
WITH folders AS (
    SELECT {sql.PARTITION_HOUR} AS hour_start, count(*) AS n FROM landed_ticks GROUP BY ALL),
hours AS (
    SELECT unnest(generate_series(min(hour_start), {sql.OPEN_HOUR}, INTERVAL 1 HOUR)) AS hour_start
    FROM folders)
SELECT hour_start, coalesce(n, 0) AS tick_count,
       CASE WHEN hour_start = {sql.OPEN_HOUR} THEN 'open'
            WHEN {sql.local_hour("timezone('Asia/Jerusalem', hour_start)")} != hour_start
                THEN 'nonexistent'
            WHEN n IS NULL THEN 'missing'
            WHEN coalesce(hour_start >= {sql.CURSOR}, true) THEN 'pending'
            WHEN hour_start + INTERVAL 1 HOUR
                IN (SELECT date_trunc('hour', insert_timestamp) FROM process_log) THEN 'logged'
            ELSE 'unlogged' END AS hour_status
FROM hours LEFT JOIN folders USING (hour_start)
"""


def hour_status_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the processing status of each local hour, such as logged, pending, open or missing."""
    ticks = read_table(spark, data_dir, "landed_ticks")
    return hour_calendar(
        ticks, read_table(spark, data_dir, "process_log"), RECORDING_END
    )


RATE_PRECISION_AUDIT_SQL = f"""
SELECT currency, count(*) AS rate_count, count(*) FILTER (isinf(stored)) AS overflow_count,
       count(*) FILTER (stored = 0) AS underflow_count, count(DISTINCT exact) AS distinct_doubles,
       count(DISTINCT stored) AS distinct_floats,
       max(abs(stored - exact) / abs(exact)) FILTER (isfinite(stored)) AS max_relative_error
FROM (SELECT currency, {sql.number("rate", "DOUBLE")} AS exact,
             coalesce(try_cast(exact AS FLOAT), sign(exact) * 'inf'::FLOAT) AS stored
      FROM landed_ticks)
WHERE isfinite(exact) AND exact != 0 GROUP BY ALL
"""


def rate_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision loss per currency from storing rates as 32-bit floats."""
    return landed.audit_precision(read_table(spark, data_dir, "landed_ticks"))


LANDING_PROFILE_SQL = f"""
SELECT hour_dir, count(DISTINCT file_id) AS file_count, count(DISTINCT currency) AS currency_count,
       count(*) AS tick_count, count(*) - count(rate) AS null_rate_count,
       min(ts) AS min_ts, max(ts) AS max_ts,
       count(*) FILTER ({sql.local_hour("ts")} != {sql.PARTITION_HOUR}) AS misfiled_count,
       count(*) FILTER ({sql.local_hour("landed_at")} > {sql.PARTITION_HOUR}) AS late_count
FROM landed_ticks GROUP BY hour_dir
"""


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each landing partition: files, ticks, currencies, and misfiled or late ticks."""
    return landed.profile_folders(read_table(spark, data_dir, "landed_ticks"))


POLL_HEALTH_SQL = f"""
SELECT {sql.utc_floor("polled_at")} AS hour_start, count(*) AS poll_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
       count(*) FILTER (http_status = 200 AND coalesce(rate_count, 0) = 0) AS unusable_count,
       max(gap) / 1e6 AS max_gap_seconds
FROM (SELECT *, len(json_keys({sql.json_object("response_body")}, '$.data.rates')) AS rate_count,
             epoch_us(polled_at)
             - lag(epoch_us(polled_at)) OVER (ORDER BY polled_at, poll_id) AS gap
      FROM api_responses)
GROUP BY ALL
"""


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly API poll counts, failure counts and the longest gap between polls."""
    return delivery.hourly_poll_health(read_table(spark, data_dir, "api_responses"))


TOPIC_OFFSET_AUDIT_SQL = f"""
WITH {_BOTH_TOPICS},
messages AS (
    SELECT *, msg_offset - max(msg_offset) OVER before - 1 AS skipped,
           sent_at < max(sent_at) OVER before AS is_behind
    FROM (SELECT topic, msg_partition, msg_offset, sent_at, count(*) AS n
          FROM deliveries GROUP BY ALL)
    WINDOW before AS (PARTITION BY topic, msg_partition ORDER BY msg_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_count, sum(n - 1)::BIGINT AS redelivered_count,
       last_offset - first_offset + 1 - message_count AS missing_count,
       count(*) FILTER (skipped > 0) AS gap_count, count(*) FILTER (is_behind) AS out_of_order_count
FROM messages GROUP BY topic, msg_partition
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, redelivered and out-of-order messages in each partition of both topics."""
    return delivery.audit_offsets(_read_both_topics(spark, data_dir))


FEED_RECONCILIATION_SQL = f"""
WITH {sql.SNAPSHOT_TICKS}, {sql.TEXT_TICKS}
SELECT hour_start, currency, s.mean AS snapshot_average, t.mean AS text_average,
       CASE WHEN t.mean IS NULL THEN 'snapshot_only' WHEN s.mean IS NULL THEN 'text_only'
            WHEN greatest(s.mean, t.mean) > 1.01 * least(s.mean, t.mean) THEN 'differ'
            ELSE 'agree' END AS finding
FROM (SELECT {sql.utc_floor("ts")} AS hour_start, currency, avg(rate) AS mean
      FROM {sql.select_valid_rates("snapshot_ticks")} GROUP BY ALL) s
FULL JOIN (SELECT {sql.utc_floor("ts")} AS hour_start, currency, avg(rate) AS mean
           FROM {sql.select_valid_rates("text_ticks")} GROUP BY ALL) t USING (hour_start, currency)
"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot feed with the text feed per currency and hour."""
    snapshots = read_table(spark, data_dir, "snapshot_messages")
    return feeds.reconcile_feeds(snapshots, read_table(spark, data_dir, "tick_lines"))


LISTING_CHANGES_SQL = f"""
WITH listed AS (
    SELECT DISTINCT {sql.utc_floor("sent_at")} AS listed_hour, member.key AS currency
    FROM snapshot_messages, json_each({sql.PAYLOAD}) member
    WHERE member.type IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')),
hours AS (
    SELECT listed_hour AS hour_start, lag(listed_hour) OVER (ORDER BY listed_hour) AS previous_hour
    FROM listed GROUP BY listed_hour)
SELECT hour_start, currency, previous_hour,
       if(max(listed_hour) = hour_start, 'added', 'removed') AS listing_change
FROM hours JOIN listed ON listed_hour BETWEEN previous_hour AND hour_start
GROUP BY hour_start, currency, previous_hour HAVING count(*) = 1
"""


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect currencies added to or removed from the snapshot feed from one hour to the next."""
    return feeds.detect_listing_changes(
        read_table(spark, data_dir, "snapshot_messages")
    )


CURRENCY_QUOTE_GAPS_SQL = f"""
WITH {sql.TICKS}
SELECT currency, lag(ts) OVER series AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       lag(rate) OVER series AS rate_before, rate AS rate_after
FROM (SELECT currency, ts, max(rate) AS rate FROM ticks GROUP BY ALL)
WINDOW series AS (PARTITION BY currency ORDER BY ts) QUALIFY gap_seconds > 3600
"""


def currency_quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps longer than an hour in which a currency had no valid rate."""
    return series.find_quote_gaps(read_table(spark, data_dir, "landed_ticks"))


FROZEN_RATE_RUNS_SQL = f"""
WITH {sql.QUOTES}
SELECT first(id ORDER BY ts, id) AS first_id, currency, rate, min(ts) AS run_start,
       max(ts) AS run_end, count(*) AS quote_count
FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY ts, id)
                - row_number() OVER (PARTITION BY currency, rate ORDER BY ts, id) AS run
      FROM quotes)
GROUP BY currency, rate, run HAVING quote_count >= 5 AND run_end >= run_start + INTERVAL 30 MINUTE
"""


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale rates: long runs of consecutive quotes with the same rate for a currency."""
    return series.find_frozen_runs(read_table(spark, data_dir, "raw_rates"))


SPIKE_FILTERED_SUMMARY_SQL = f"""
WITH {sql.TICKS}
SELECT {sql.utc_floor("ts")} AS hour_start, currency, count(*) FILTER (NOT is_spike) AS kept_count,
       count(*) FILTER (is_spike) AS spike_count, {sql.statistics("if(is_spike, NULL, rate)")}
FROM (SELECT *, {sql.utc_date("ts")} AS rate_date,
             quantile_disc(rate, 0.5) OVER (PARTITION BY currency, rate_date) AS middle,
             greatest(rate, middle) > 1.25 * least(rate, middle)::DOUBLE AS is_spike
      FROM ticks)
GROUP BY ALL
"""


def spike_filtered_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics after quarantining outliers relative to the daily median rate."""
    ticks = read_table(spark, data_dir, "landed_ticks")
    quarantine = Warehouse.scratch(spark).batch_table(series.SPIKES)
    return series.summarize_without_spikes(ticks, quarantine, "recording")


CODE_SPELLING_VARIANTS_SQL = f"""
SELECT *, row_number() OVER (spellings ORDER BY tick_count DESC, currency) = 1 AS is_main
FROM (SELECT currency,
             translate(trim(currency, ' '), '{ascii_lowercase}', '{ascii_uppercase}')
                 AS canonical_code,
             count(*) AS tick_count
      FROM landed_ticks GROUP BY currency)
WHERE canonical_code != ''
WINDOW spellings AS (PARTITION BY canonical_code) QUALIFY count(*) OVER spellings > 1
"""


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currency codes that differ only in case or surrounding spaces."""
    return landed.find_spelling_variants(read_table(spark, data_dir, "landed_ticks"))


SPOT_TICK_DEVIATION_SQL = f"""
WITH {sql.TICKS}, {sql.SPOT_PRICES}
SELECT msg_partition, msg_offset, p.currency, amount,
       if(ts >= sent_at - INTERVAL 60 MINUTE, ts, NULL) AS tick_ts,
       if(tick_ts IS NULL, NULL, rate) AS tick_rate, amount * tick_rate AS price_ratio
FROM (SELECT DISTINCT * FROM prices) p
ASOF LEFT JOIN (SELECT currency, ts, max(rate) AS rate FROM ticks GROUP BY ALL) t
  ON p.currency = t.currency AND p.sent_at >= t.ts
"""


def spot_tick_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each spot price with its currency's latest landed rate as of the message time."""
    spots = read_table(spark, data_dir, "spot_messages")
    return feeds.check_spot_prices(spots, read_table(spark, data_dir, "landed_ticks"))


TEXT_LINE_REJECTS_SQL = f"""
SELECT {sql.utc_date("arrived_at")} AS arrival_date,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = 'currency,rate,ts' THEN 'header'
            WHEN len(fields) < 3 AND contains(line_text, ';') THEN 'wrong_separator'
            WHEN len(fields) < 3 THEN 'too_few_fields'
            WHEN len(fields) > 3 THEN 'too_many_fields' ELSE 'bad_time' END AS reason,
       count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM (SELECT *, string_split(line_text, ',') AS fields,
             try_strptime(fields[3], '%Y-%m-%d %H:%M:%S')::VARCHAR AS rewritten
      FROM tick_lines)
WHERE len(fields) != 3 OR rewritten IS DISTINCT FROM fields[3] GROUP BY ALL
"""


def text_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected text feed lines by day and reason, so producers know what to fix."""
    return delivery.count_invalid_lines(read_table(spark, data_dir, "tick_lines"))


CATCH_UP_WAIT_COSTS_SQL = f"""
SELECT wait_minutes, count(*) FILTER (is_missed) AS missed_ticks,
       missed_ticks / count(*) AS missed_share,
       count(DISTINCT hour_dir) FILTER (is_missed) AS incomplete_hours
FROM (SELECT *, timezone('Asia/Jerusalem', landed_at)
                >= {sql.PARTITION_HOUR} + to_minutes(60 + wait_minutes) AS is_missed
      FROM (SELECT *, unnest([0, 1, 10, 60, 360, 1440, 2880]) AS wait_minutes FROM landed_ticks))
GROUP BY wait_minutes
"""


def catch_up_wait_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving ticks the hourly job would miss for each candidate grace period."""
    return evaluate_wait_times(read_table(spark, data_dir, "landed_ticks"))


REPLAYED_FILES_SQL = """
SELECT file_id,
       first(file_id) OVER (PARTITION BY ticks ORDER BY landed_at, file_id) AS original_file_id,
       len(ticks) AS tick_count
FROM (SELECT file_id, min(landed_at) AS landed_at, list_sort(list((currency, rate, ts))) AS ticks
      FROM landed_ticks GROUP BY file_id)
QUALIFY file_id != original_file_id
"""


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files whose ticks exactly duplicate those of an earlier file."""
    return repeats.find_replayed_files(read_table(spark, data_dir, "landed_ticks"))


REPEATED_QUOTES_SQL = """
SELECT currency, ts, count(*) AS quote_count, min(id) AS first_id, min(rate) AS min_rate,
       max(rate) AS max_rate, if(count(DISTINCT rate) = 1, 'duplicate', 'conflict') AS finding
FROM raw_rates WHERE ts IS NOT NULL GROUP BY currency, ts HAVING quote_count > 1
"""


def repeated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or conflicting quotes for the same currency and timestamp in the raw table."""
    return repeats.find_repeated_quotes(read_table(spark, data_dir, "raw_rates"))

"""Shared fragments of the DuckDB reference SQL for the named queries.

Each statement expresses its query's result as simply as possible, without regard for scale; the
tests compare the two. The constants here are common table expressions for a WITH clause.
"""

from tickloom.defaults import HOME_CURRENCY, LOCAL_ZONE
from tickloom.sources.recording import RECORDING_END


def utc_floor(timestamp: str, seconds: int = 3600) -> str:
    return f"to_timestamp(floor(epoch({timestamp}) / {seconds}) * {seconds})"


def utc_date(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def local_hour(timestamp: str) -> str:
    return f"date_trunc('hour', timezone('{LOCAL_ZONE}', {timestamp}))"


def hour_partition_path(timestamp: str) -> str:
    return f"strftime({local_hour(timestamp)}, '%Y/%-m/%-d/%-H')"


def number(text: str, data_type: str = "FLOAT") -> str:
    pattern = r" *([-+]?((\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|Infinity)|NaN) *"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast(trim({text}) AS {data_type}), NULL)"


def json_object(text: str) -> str:
    return f"if(try(json_type({text})) = 'OBJECT', {text}, NULL)"


def ascii_json_string(text: str) -> str:
    surrogate_pair = (
        r"'\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024"
    )
    escaped = rf"""CASE WHEN unicode(c) < 127 THEN c
                        WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                        ELSE printf({surrogate_pair}) END"""
    characters = f"string_split(to_json({text})::VARCHAR, '')"
    return f"coalesce(array_to_string([{escaped} FOR c IN {characters}], ''), 'null')"


def select_valid_rates(source: str) -> str:
    """Build a subquery that casts `rate` in `source` to float and keeps finite, positive rates."""
    typed = f"SELECT * REPLACE ({number('rate')} AS rate) FROM {source}"
    return f"(SELECT * FROM ({typed}) WHERE rate > 0 AND isfinite(rate))"


def statistics(rate: str = "rate") -> str:
    return (
        f"avg({rate}) AS average_rate, min({rate}) AS min_rate, max({rate}) AS max_rate"
    )


PARTITION_HOUR = "strptime(hour_dir, '%Y/%m/%d/%H')"
OPEN_HOUR = f"date_trunc('hour', TIMESTAMP '{RECORDING_END}')"
CURSOR = "(SELECT date_trunc('hour', max(insert_timestamp)) FROM process_log)"
PAYLOAD = json_object("try(decode(msg_value))")

TICKS = f"ticks AS {select_valid_rates('landed_ticks')}"

QUOTES = "quotes AS (SELECT * FROM raw_rates WHERE ts IS NOT NULL AND rate > 0 AND isfinite(rate))"

CLOSES = f"""{TICKS},
closes AS (
    SELECT {utc_floor("ts")} AS hour_start, currency,
           first(rate ORDER BY ts DESC, rate DESC) AS close_rate
    FROM ticks GROUP BY ALL)"""

RETURNS = f"""{CLOSES},
returns AS (
    SELECT a.*, ln(a.close_rate::DOUBLE / b.close_rate) AS log_return
    FROM closes a JOIN closes b
      ON a.currency = b.currency AND epoch(a.hour_start) = epoch(b.hour_start) + 3600
    WHERE abs(log_return) <= 0.2)"""

CORRELATIONS = f"""{RETURNS},
correlations AS (
    SELECT a.currency AS currency_a, b.currency AS currency_b, count(*) AS hour_count,
           if(min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return),
              corr(a.log_return, b.log_return), NULL) AS correlation
    FROM returns a JOIN returns b ON a.hour_start = b.hour_start AND a.currency < b.currency
    GROUP BY ALL HAVING count(*) >= 24)"""

SNAPSHOT_TICKS = f"""snapshot_ticks AS (
    SELECT member.key AS currency, member.value ->> '$' AS rate, sent_at AS ts
    FROM snapshot_messages, json_each({PAYLOAD}) member)"""

TEXT_TICKS = r"""text_ticks AS (
    SELECT fields[1] AS currency, fields[2] AS rate, timezone('UTC', parsed) AS ts, arrived_at
    FROM (SELECT arrived_at, string_split(line_text, ',') AS fields,
                 try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS parsed
          FROM tick_lines)
    WHERE len(fields) = 3 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = fields[3])"""

LANDED_LINES = f"""landed_lines AS (
    SELECT {PARTITION_HOUR} AS hour_start, {json_object("line_text")} AS body,
           body ->> 'currency' AS currency, body ->> 'rate' AS rate
    FROM landed_json)"""

SPOTS = f"""spots AS (
    SELECT msg_partition, msg_offset, sent_at, {PAYLOAD} AS body, body ->> '$.data.base' AS base,
           body ->> '$.data.currency' AS counter, body ->> '$.data.amount' AS amount_text,
           {number("amount_text", "DOUBLE")} AS amount
    FROM spot_messages)"""

SPOT_PRICES = f"""{SPOTS},
prices AS (
    SELECT msg_partition, msg_offset, sent_at, base AS currency, amount FROM spots
    WHERE base IS NOT NULL AND counter = '{HOME_CURRENCY}' AND amount > 0 AND isfinite(amount))"""

"""Windowed aggregations, kept in Spark's state store until the watermark closes them.

Durations are in microseconds. A message more than `delay` behind the latest event time may arrive
after its window has closed; it is then written to the `watermarked.late_messages` side table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import HOME_CURRENCY
from tickloom.functions.times import HOUR, MINUTE, floor_time, add_micros
from tickloom.operators.statistics import rate_statistics, tick_count
from tickloom.operators.ticks import (
    parse_spot_messages,
    snapshot_ticks,
    spot_prices,
    usable_ticks,
    with_float_rate,
)
from tickloom.sources.folders import FolderTable
from tickloom.sources.tables import HourPartitioning, TableSpec
from tickloom.streaming.runner import Schedule
from tickloom.streaming.watermarked import start_append_stream, start_upsert_stream

# Append-mode watermark delay: how long a window accepts late data before its result is finalized.
CLOSING_DELAY = 10 * MINUTE

# Update-mode watermark delay: how long a window accepts corrections. Adds no output latency.
CORRECTION_PERIOD = 48 * HOUR

# Watermarks have millisecond precision. Scaling event time by this gives microsecond precision.
_SESSION_CLOCK_RATE = 1000

_STATISTICS = "tick_count bigint, average_rate double, min_rate float, max_rate float"

CLOSED_HOURS = TableSpec(
    "closed_hours",
    f"hour_start timestamp, currency string, {_STATISTICS}",
    key=("hour_start", "currency"),
)

SLIDING_STATISTICS = TableSpec(
    "sliding_statistics",
    f"window_start timestamp, currency string, {_STATISTICS}",
    key=("window_start", "currency"),
    partitioning=HourPartitioning("window_start"),
)

FEED_SPREADS = TableSpec(
    "feed_spreads",
    "window_start timestamp, currency string, spot_average double, snapshot_average double,"
    " price_ratio double",
    key=("window_start", "currency"),
    partitioning=HourPartitioning("window_start"),
)

QUOTE_SESSIONS = TableSpec(
    "quote_sessions",
    "currency string, first_ts timestamp, last_ts timestamp, quote_count bigint",
    key=("currency", "first_ts"),
)


def start_hourly_summary(
    snapshots: DataFrame,
    table: FolderTable,
    schedule: Schedule,
    delay: int = CLOSING_DELAY,
) -> StreamingQuery:
    """Append each UTC hour's statistics once event time is `delay` past the end of the hour."""
    hourly_stats = (
        with_float_rate(snapshot_ticks(snapshots))
        .withWatermark("ts", _interval(delay))
        .groupBy(F.window("ts", "1 hour"), "currency")
        .agg(tick_count(), *rate_statistics())
        .withColumn("hour_start", F.col("window.start"))
    )
    return start_append_stream(
        hourly_stats, snapshots, _first_window_end(HOUR, HOUR), table, schedule
    )


def start_sliding_statistics(
    snapshots: DataFrame,
    table: FolderTable,
    schedule: Schedule,
    length: int = HOUR,
    slide: int = 15 * MINUTE,
    delay: int = CORRECTION_PERIOD,
) -> StreamingQuery:
    """Upsert sliding-window statistics for valid rates, including windows that are still open."""
    sliding_stats = (
        usable_ticks(snapshot_ticks(snapshots))
        .withWatermark("ts", _interval(delay))
        .groupBy(F.window("ts", _interval(length), _interval(slide)), "currency")
        .agg(tick_count(), *rate_statistics())
        .withColumn("window_start", F.col("window.start"))
    )
    return start_upsert_stream(
        sliding_stats, snapshots, _first_window_end(length, slide), table, schedule
    )


def start_feed_spreads(
    spots: DataFrame,
    snapshots: DataFrame,
    table: FolderTable,
    schedule: Schedule,
    length: int = 15 * MINUTE,
    delay: int = CORRECTION_PERIOD,
    home: str = HOME_CURRENCY,
) -> StreamingQuery:
    """Upsert the average spot price and snapshot rate per window; their product should be near 1.

    The feeds are unioned and aggregated instead of joined, so state is one row per window and
    currency. Each feed has its own watermark, and the slower one determines when state is evicted.
    """
    prices = spot_prices(spots, home).select(
        "currency", "amount", F.col("sent_at").alias("ts")
    )
    rates = usable_ticks(snapshot_ticks(snapshots))
    spreads = (
        prices.withWatermark("ts", _interval(delay))
        .unionByName(
            rates.withWatermark("ts", _interval(delay)), allowMissingColumns=True
        )
        .groupBy(F.window("ts", _interval(length)), "currency")
        .agg(
            F.avg("amount").alias("spot_average"),
            F.avg("rate").alias("snapshot_average"),
        )
        .withColumn("window_start", F.col("window.start"))
        .withColumn("price_ratio", F.col("spot_average") * F.col("snapshot_average"))
        .where(F.col("price_ratio").isNotNull())
    )
    messages = spots.unionByName(snapshots, allowMissingColumns=True)
    return start_upsert_stream(
        spreads, messages, _first_window_end(length, length), table, schedule
    )


def start_quote_sessions(
    spots: DataFrame,
    table: FolderTable,
    schedule: Schedule,
    pause: int = 30 * MINUTE,
    delay: int = CLOSING_DELAY,
) -> StreamingQuery:
    """Append closed quote sessions per currency, using `pause` as the session gap duration."""
    scaled_time = F.timestamp_micros(F.unix_micros("sent_at") * _SESSION_CLOCK_RATE)
    scaled_gap = pause * _SESSION_CLOCK_RATE
    scaled_delay = delay * _SESSION_CLOCK_RATE
    sessions = (
        parse_spot_messages(spots)
        .select(
            F.col("base").alias("currency"), "sent_at", scaled_time.alias("fast_time")
        )
        .where(F.col("currency").isNotNull())
        .withWatermark("fast_time", _interval(scaled_delay))
        .groupBy("currency", F.session_window("fast_time", _interval(scaled_gap)))
        .agg(
            F.min("sent_at").alias("first_ts"),
            F.max("sent_at").alias("last_ts"),
            F.count("*").alias("quote_count"),
        )
    )
    return start_append_stream(
        sessions, spots, add_micros(scaled_time, scaled_gap), table, schedule
    )


def _interval(micros: int) -> str:
    return f"{micros} microseconds"


def _first_window_end(length: int, slide: int) -> Column:
    """Return the end time of the earliest window that contains the message."""
    return add_micros(floor_time(add_micros("sent_at", -length), slide), slide + length)

"""Streaming alerts for rate jumps and breakouts from the previous day's price range."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import HOME_CURRENCY
from tickloom.functions.times import utc_date
from tickloom.operators.lookup import join_lookup
from tickloom.operators.ordered import RangeBlocks, previous, with_running
from tickloom.operators.ticks import (
    MESSAGE_KEY,
    max_rate_per_timestamp,
    snapshot_ticks,
    spot_prices,
    usable_quotes,
    usable_ticks,
)
from tickloom.scratch import MaterializedResult, materialize, outside_scope, store
from tickloom.sources.folders import BatchTable, FolderTable
from tickloom.sources.tables import (
    DayPartitioning,
    HashPartitioning,
    TimeRange,
    Table,
    TableSpec,
)
from tickloom.streaming.runner import MicroBatch, Schedule, start_batches

JUMP_ALERTS = TableSpec(
    "jump_alerts",
    "currency string, ts timestamp, rate float, previous_ts timestamp, previous_rate float,"
    " change_ratio double",
    key=("currency", "ts"),
    partitioning=DayPartitioning("ts"),
)

LAST_RATES = TableSpec(
    "last_snapshot_rates",
    "currency string, ts timestamp, rate float",
    key=("currency",),
    partitioning=HashPartitioning("currency", 4),
)

LATE_RATES = TableSpec("late_snapshot_rates", LAST_RATES.columns)

BREAKOUTS = TableSpec(
    "range_breakouts",
    "msg_partition bigint, msg_offset bigint, currency string, amount double, low_rate float,"
    " high_rate float, direction string, sent_at timestamp",
    key=tuple(MESSAGE_KEY),
    partitioning=DayPartitioning("sent_at"),
)


def detect_rate_jumps(rates: DataFrame, threshold: float) -> DataFrame:
    """Return (currency, ts, rate) rows whose change from the previous rate exceeds `threshold`.

    The threshold is relative. Each currency's first row is compared with the stored (ts, rate) in
    the `remembered` column, unless that is null.
    """
    lag_columns = {f"previous_{name}": previous(name) for name in ("ts", "rate")}
    return (
        with_running(rates, ["currency"], RangeBlocks.fit(rates, "ts"), **lag_columns)
        .withColumn("previous_ts", F.coalesce("previous_ts", "remembered.ts"))
        .withColumn("previous_rate", F.coalesce("previous_rate", "remembered.rate"))
        .withColumn("change_ratio", F.col("rate") / F.col("previous_rate"))
        .where(~F.col("change_ratio").between(1 - threshold, 1 + threshold))
        .drop("remembered")
    )


def start_jump_alerts(
    snapshots: DataFrame,
    alerts: Table,
    last_rates: FolderTable,
    late_rates: BatchTable,
    schedule: Schedule,
    threshold: float = 0.05,
) -> StreamingQuery:
    """Append an alert whenever a rate moves by more than `threshold` between two snapshots.

    The last rates are stored in a table because keyed state would send a currency's entire backlog
    to one task. Ticks at or before the stored timestamp have no baseline for comparison and are
    written to `late_rates`, unless they duplicate the stored tick.
    """

    def process_batch(ticks: DataFrame, batch: MicroBatch) -> None:
        last_rates.recover()
        state_df = last_rates.read().selectExpr(
            "currency", "struct(ts, rate) AS remembered"
        )
        joined_df = join_lookup(
            max_rate_per_timestamp(ticks), state_df, ["currency"], "left"
        )
        is_newer = F.expr("remembered IS NULL OR ts > remembered.ts")
        is_late = ~is_newer & F.expr("struct(ts, rate) != remembered")
        ticks_with_state = materialize(joined_df)
        # Write only once: after `last_rates` is updated, a retry would treat all its ticks as late.
        if not late_rates.has(batch.name):
            late_rates.write(ticks_with_state.where(is_late), batch.name)
        new_rates = ticks_with_state.where(is_newer)
        time_range = TimeRange.of(new_rates, "ts")
        if time_range is None:
            return
        alerts.append_new(detect_rate_jumps(new_rates, threshold), time_range)
        latest_aggs = [F.max("ts").alias("ts"), F.max_by("rate", "ts").alias("rate")]
        last_rates.upsert(new_rates.groupBy("currency").agg(*latest_aggs))

    return start_batches(
        usable_ticks(snapshot_ticks(snapshots)), process_batch, schedule
    )


def previous_day_ranges(quotes: DataFrame) -> DataFrame:
    """Return the previous day's low and high rate for each currency and UTC `rate_date`."""
    return (
        usable_quotes(quotes)
        .groupBy("currency", F.date_add(utc_date("ts"), 1).alias("rate_date"))
        .agg(F.min("rate").alias("low_rate"), F.max("rate").alias("high_rate"))
    )


def start_range_breakouts(
    spots: DataFrame,
    history: Callable[[TimeRange], DataFrame],
    alerts: Table,
    schedule: Schedule,
    home: str = HOME_CURRENCY,
) -> StreamingQuery:
    """Append one alert per spot message whose price is outside the previous day's range.

    `history` returns the stored quotes for a time range, like `Table.read`. The daily ranges are
    cached, so it is called only when the batch's date range changes. Redeliveries are deduplicated
    against the alert table, so messages may arrive out of order.
    """
    amount = F.col("amount")
    low = F.col("low_rate")
    high = F.col("high_rate")
    direction = F.when(amount > high, "above").when(amount < low, "below")

    range_cache: dict[tuple[date, date], MaterializedResult] = {}

    def get_daily_ranges(start_date: date, end_date: date) -> MaterializedResult:
        if (start_date, end_date) not in range_cache:
            while range_cache:
                range_cache.popitem()[1].discard()
            bounds = (
                datetime.combine(start_date, time.min),
                datetime.combine(end_date, time.max),
            )
            lookback = TimeRange("ts", *(bound - timedelta(days=1) for bound in bounds))
            with outside_scope():
                range_cache[start_date, end_date] = store(
                    previous_day_ranges(history(lookback))
                )
        return range_cache[start_date, end_date]

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        prices = materialize(batch_df)
        if time_range := TimeRange.of(prices, "sent_at"):
            daily_ranges = get_daily_ranges(
                time_range.first.date(), time_range.last.date()
            )
            joined_df = join_lookup(prices, daily_ranges, ["currency", "rate_date"])
            breakouts = joined_df.withColumn("direction", direction).dropna(
                subset="direction"
            )
            alerts.append_new(breakouts.distinct(), time_range)

    prices = spot_prices(spots, home).withColumn("rate_date", utc_date("sent_at"))
    return start_batches(prices, process_batch, schedule)

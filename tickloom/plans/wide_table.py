"""Denormalized table of quotes enriched with statistics for their currency and local hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LOCAL_ZONE, MAX_CODE_LENGTH
from tickloom.functions.times import local_epoch_hour
from tickloom.operators.lookup import join_lookup
from tickloom.operators.statistics import rate_statistics, tick_count
from tickloom.scratch import materialize, scratch_scope, store
from tickloom.sources.tables import DayPartitioning, TimeRange, Table, TableSpec

WIDE_QUOTES = TableSpec(
    "wide_rates",
    f"id bigint NOT NULL, currency varchar({MAX_CODE_LENGTH}) NOT NULL, rate float NOT NULL,"
    " ts timestamp, average_rate float NOT NULL, min_rate float NOT NULL,"
    " max_rate float NOT NULL, insert_date timestamp NOT NULL",
    key=("id",),
    partitioning=DayPartitioning("ts"),
    stamped="insert_date",
)

_GROUP_KEYS = ["currency", "hour"]

# Quotes in the same local hour are less than this far apart, even when DST repeats the hour.
_MAX_HOUR_DURATION = timedelta(hours=2)


def with_hour_statistics(quotes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the mean, min and max rate for each quote's currency and local hour.

    Quotes with a null timestamp form one group per currency. The statistics are aggregated and
    joined back to avoid skew: a window would shuffle all quotes in a high-volume hour to one task.
    """
    quotes = quotes.withColumn("hour", local_epoch_hour("ts", zone))
    hourly_stats = quotes.groupBy(*_GROUP_KEYS).agg(tick_count(), *rate_statistics())
    return join_lookup(quotes, hourly_stats, _GROUP_KEYS, key_rows="tick_count").drop(
        "hour", "tick_count"
    )


def load_wide_table(quotes: DataFrame, target: Table, zone: str = LOCAL_ZONE) -> None:
    """Add the (id, currency, rate, ts) quotes that `wide` does not hold yet.

    Stored rows of a currency and hour that gets a new quote have their statistics renewed, so it
    does not matter how the quotes are divided into loads. Only the load's span of time is read.
    """
    duplicate = quotes.groupBy("id").count().where(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(
            f"quote id {duplicate['id']} occurs {duplicate['count']} times"
        )
    target.create()
    target.recover()
    quotes = quotes.select(
        "id", "currency", "rate", "ts", F.current_timestamp().alias("insert_date")
    )
    if target.read().isEmpty():
        target.append_unseen(with_hour_statistics(quotes, zone))
        return

    with scratch_scope(target.spark):
        hour = local_epoch_hour("ts", zone).alias("hour")
        existing_quotes = _read_overlapping_rows(quotes, target).select(
            *quotes.columns, hour
        )
        new_quotes = store(
            quotes.select("*", hour).join(existing_quotes, "id", "left_anti")
        )
        if new_quotes.row_count:
            affected_keys = new_quotes.frame.select(*_GROUP_KEYS).distinct()
            affected_quotes = join_lookup(
                existing_quotes, affected_keys, _GROUP_KEYS, "left_semi"
            )
            upserts = materialize(
                with_hour_statistics(
                    affected_quotes.unionByName(new_quotes.frame), zone
                )
            )
            target.replace_groups(upserts.select("id", "ts"), upserts, "id")


def _read_overlapping_rows(quotes: DataFrame, target: Table) -> DataFrame:
    """Read existing rows that may share a local hour or a null timestamp with any of `quotes`."""
    has_null_ts = not quotes.where("ts IS NULL").isEmpty()
    null_ts_rows = target.read().where(F.isnull("ts") & F.lit(has_null_ts))
    if time_range := TimeRange.of(quotes, "ts"):
        padded_range = TimeRange(
            "ts",
            time_range.first - _MAX_HOUR_DURATION,
            time_range.last + _MAX_HOUR_DURATION,
        )
        return null_ts_rows.unionByName(target.read(padded_range))
    return null_ts_rows

"""Time series quality checks per currency: gaps, stale rates and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros_into_period,
    floor_time,
    micros_between,
    utc_date,
    utc_hour,
)
from tickloom.operators.lookup import join_lookup
from tickloom.operators.median import median_rates
from tickloom.operators.ordered import RangeBlocks
from tickloom.operators.runs import equal_rate_runs
from tickloom.operators.statistics import (
    latest_rate,
    merged_statistics,
    partial_statistics,
    tick_count,
    tick_sort_key,
)
from tickloom.operators.ticks import usable_quotes, usable_ticks
from tickloom.scratch import materialize
from tickloom.sources.folders import BatchTable
from tickloom.sources.tables import TableSpec

SPIKES = TableSpec(
    "spikes", "currency string, rate float, ts timestamp, median_rate float"
)


def find_quote_gaps(ticks: DataFrame, threshold_micros: int = HOUR) -> DataFrame:
    """Find gaps longer than `threshold_micros` between consecutive valid ticks of a currency.

    Ticks are bucketed into periods no longer than the threshold. Such a gap always crosses a
    period boundary, so only the first and last tick of each period need to be sorted.
    """
    period = min(threshold_micros, HOUR)
    reverse_time_key = tick_sort_key(period - micros_into_period("ts", period), period)
    window = Window.partitionBy("currency").orderBy("period")
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        usable_ticks(ticks)
        .groupBy(floor_time("ts", period).alias("period"), "currency")
        .agg(
            F.min("ts").alias("gap_end"),
            F.max_by("rate", reverse_time_key).alias("rate_after"),
            F.max("ts").alias("last_ts"),
            latest_rate(period).alias("last_rate"),
        )
        .withColumn("gap_start", F.lag("last_ts").over(window))
        .withColumn("rate_before", F.lag("last_rate").over(window))
        .where(gap_micros > threshold_micros)
        .withColumn("gap_seconds", gap_micros / SECOND)
        .select(
            "currency",
            "gap_start",
            "gap_end",
            "gap_seconds",
            "rate_before",
            "rate_after",
        )
    )


def find_frozen_runs(
    quotes: DataFrame, min_quotes: int = 5, min_duration_micros: int = 30 * MINUTE
) -> DataFrame:
    """Find long runs of consecutive quotes with the same rate, which indicate a stale source."""
    quotes = usable_quotes(quotes)
    meets_min_duration = micros_between("run_start", "run_end") >= min_duration_micros
    is_stale = meets_min_duration & (F.col("quote_count") >= min_quotes)
    runs = equal_rate_runs(quotes, RangeBlocks.fit(quotes, "ts", "id"), is_stale)
    return runs.select(
        "first_id", "currency", "rate", "run_start", "run_end", "quote_count"
    )


def flag_spikes(ticks: DataFrame, max_ratio: float = 1.25) -> DataFrame:
    """Return valid ticks with their currency's daily (UTC) `median_rate` and an `is_spike` flag.

    A spike differs from the median by more than a factor of `max_ratio` in either direction.
    """
    join_keys = ["currency", "rate_date"]
    ticks = usable_ticks(ticks).withColumn("rate_date", utc_date("ts"))
    rate_columns = ("rate", "median_rate")
    joined_df = join_lookup(
        ticks, median_rates(ticks, join_keys), join_keys, key_rows="tick_count"
    )
    return joined_df.withColumn(
        "is_spike", F.greatest(*rate_columns) > max_ratio * F.least(*rate_columns)
    )


def summarize_without_spikes(
    ticks: DataFrame, quarantine: BatchTable, batch_id: str
) -> DataFrame:
    """Quarantine spikes under `batch_id` and return hourly statistics for the remaining ticks."""
    is_spike = F.col("is_spike")
    spike = F.col("spike")
    spike_key = F.when(is_spike, F.struct(*SPIKES.schema.names)).alias("spike")
    # Group each distinct spike separately from the other ticks to compute both outputs in one pass.
    partial_stats = materialize(
        flag_spikes(ticks)
        .groupBy(utc_hour("ts").alias("hour_start"), "currency", spike_key)
        .agg(tick_count(), *partial_statistics(F.when(~is_spike, F.col("rate"))))
    )
    copy_index = F.explode(F.sequence(F.lit(1), "tick_count"))
    quarantine.write(
        partial_stats.where(spike.isNotNull()).select("spike.*", copy_index), batch_id
    )
    return (
        partial_stats.groupBy("hour_start", "currency")
        .agg(
            F.sum(F.nvl2(spike, F.lit(0), "tick_count")).alias("kept_count"),
            F.sum(F.nvl2(spike, "tick_count", F.lit(0))).alias("spike_count"),
            *merged_statistics(),
        )
        .drop("rate_count", "rate_sum")
    )

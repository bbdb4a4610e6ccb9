"""Trailing time-window statistics for each stored quote."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, floor_time, add_micros
from tickloom.operators.lookup import join_lookup
from tickloom.operators.ordered import (
    RangeBlocks,
    combine_aggregates,
    aggregate_preceding,
    later,
    with_running,
)
from tickloom.operators.ticks import usable_quotes

_AGGREGATES = {
    "quote_count": F.sum,
    "rate_sum": F.sum,
    "min_rate": F.min,
    "max_rate": F.max,
}


def trailing_statistics(quotes: DataFrame, duration: int = HOUR) -> DataFrame:
    """Compute the per-currency count, mean, min and max over (ts - duration, ts] for each quote.

    Quotes with the same timestamp share a window, so aggregates are computed once per currency
    and timestamp and then joined back.
    """
    quotes = usable_quotes(quotes)
    totals_by_ts = quotes.groupBy("currency", "ts").agg(
        F.count("*").alias("quote_count"),
        F.sum("rate").alias("rate_sum"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    window_totals = _trailing_window_totals(
        totals_by_ts, RangeBlocks.fit(quotes, "ts"), duration
    )
    return (
        join_lookup(quotes, window_totals, ["currency", "ts"])
        .withColumn("average_rate", F.col("rate_sum") / F.col("quote_count"))
        .select(
            "id",
            "currency",
            "ts",
            "quote_count",
            "average_rate",
            "min_rate",
            "max_rate",
        )
    )


def _trailing_window_totals(
    totals_by_ts: DataFrame, blocks: RangeBlocks, duration: int
) -> DataFrame:
    """Replace each timestamp's totals with the totals over its trailing window.

    A sliding frame would re-aggregate the whole window for every row, which is quadratic in quote
    density. With time bucketed into periods of `duration`, a window is always a prefix of the
    current period plus a suffix of the previous one. Each row is therefore emitted twice, at its
    own timestamp and shifted one period later, so that a forward and a backward running aggregate
    produce the two parts.
    """
    # A shifted copy sorts before an original row with the same timestamp, which excludes it from
    # that row's window.
    is_shifted = F.col("offset") < 0
    timeline = (
        totals_by_ts.withColumn(
            "offset", F.explode(F.array(F.lit(-duration), F.lit(0)))
        )
        .withColumn("ts", add_micros("ts", -F.col("offset")))
        .withColumn("period", floor_time("ts", duration))
    )
    partial_aggs, window_aggs = {}, {}
    for name, aggregate in _AGGREGATES.items():
        partial_aggs[f"new_{name}"] = aggregate_preceding(
            aggregate, F.when(~is_shifted, F.col(name))
        )
        partial_aggs[f"old_{name}"] = later(aggregate, F.when(is_shifted, F.col(name)))
        preceding_agg = combine_aggregates(
            aggregate, F.col(f"new_{name}"), F.col(f"old_{name}")
        )
        window_aggs[name] = combine_aggregates(aggregate, F.col(name), preceding_agg)
    return (
        with_running(
            timeline,
            ["currency", "period"],
            replace(blocks, tiebreak="offset"),
            **partial_aggs,
        )
        .where(~is_shifted)
        .withColumns(window_aggs)
        .select(*totals_by_ts.columns)
    )

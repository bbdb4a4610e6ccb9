"""Estimates from fixed-size summaries: quantiles, distinct counts, heavy hitters and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.statistics import tick_count
from tickloom.operators.ticks import usable_ticks
from tickloom.scratch import store
from tickloom.sources.tables import DayPartitioning, TableSpec

DAY_SKETCHES = TableSpec(
    "day_sketches",
    "day_start timestamp_ntz, tick_count bigint, currencies binary, quotes binary",
    key=("day_start",),
    partitioning=DayPartitioning("day_start"),
)

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_quantiles(ticks: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the p05, p50 and p95 rates per currency and UTC day, to within `rank_error`."""
    estimates = F.percentile_approx(
        "rate", [0.05, 0.5, 0.95], math.ceil(1 / rank_error)
    )
    column_names = ("p05_rate", "p50_rate", "p95_rate")
    return (
        usable_ticks(ticks)
        .groupBy(utc_date("ts").alias("rate_date"), "currency")
        .agg(
            tick_count(),
            *(estimates[i].alias(name) for i, name in enumerate(column_names)),
        )
    )


def build_daily_sketches(ticks: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of currencies and (currency, rate string) pairs per UTC day."""
    # Hash first so that empty currency codes are counted; the sketch ignores empty strings.
    return (
        ticks.where(F.col("rate").isNotNull())
        .groupBy(utc_date("ts").alias("day_start"))
        .agg(
            tick_count(),
            F.hll_sketch_agg(F.xxhash64("currency"), _SKETCH_BITS).alias("currencies"),
            F.hll_sketch_agg(F.xxhash64("currency", "rate"), _SKETCH_BITS).alias(
                "quotes"
            ),
        )
        .withColumn("day_start", F.col("day_start").cast("timestamp_ntz"))
    )


def estimate_distinct_counts(day_sketches: DataFrame) -> DataFrame:
    """Estimate distinct currencies and quotes per day, per month and overall.

    Requires only the output of `build_daily_sketches`.
    """
    day = F.col("day_start").cast("date").cast("string")
    labels = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        day_sketches.withColumn("period_label", F.explode(labels))
        .groupBy("period_label")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.hll_sketch_estimate(F.hll_union_agg("currencies")).alias(
                "currency_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("quotes")).alias("quote_estimate"),
        )
    )


def find_frequent_currencies(ticks: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find the currencies that account for at least `min_share` of all ticks.

    Returns (currency, tick_estimate, total_ticks). The counts are exact: currency cardinality is
    so low relative to the tick count that partial aggregation shuffles less data than a
    sufficiently accurate sketch would.
    """
    counts = store(
        ticks.groupBy("currency").agg(F.count("*").alias("tick_estimate")),
        total=F.sum("tick_estimate"),
    )
    with_total = counts.frame.withColumn(
        "total_ticks", F.lit(counts.metrics["total"]).cast("long")
    )
    return with_total.where(F.col("tick_estimate") / F.col("total_ticks") >= min_share)


def sample_strata(quotes: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to `size` quotes per currency and UTC day.

    `sample_weight` is the number of input rows each sampled quote represents. Rows are ranked by
    a hash of the id, so the sample is deterministic. Each task emits only its top `size` rows per
    stratum, which keeps the shuffle small regardless of stratum size.
    """
    stratum_keys = ["currency", "rate_date"]
    dated_quotes = quotes.where(F.col("ts").isNotNull()).withColumn(
        "rate_date", utc_date("ts")
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    weight = F.col("count") / F.least("count", F.lit(size))
    return (
        dated_quotes.withColumn("draw", F.row_number().over(sample_window))
        .where(F.col("draw") <= size)
        .join(dated_quotes.groupBy(*stratum_keys).count(), stratum_keys)
        .select("id", "currency", "rate", "ts", weight.alias("sample_weight"))
    )

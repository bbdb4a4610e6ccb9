"""Exact medians of 32-bit rates for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.scratch import materialize

_BINS_PER_DOUBLING = 1024


def median_rates(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `median_rate` (the lower median) and `tick_count` per group of positive floats."""
    return weighted_medians(count_rates(ticks, keys), keys)


def count_rates(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize each group's distinct rates, with their tick counts as `weight`."""
    return materialize(ticks.groupBy(*keys, "rate").agg(F.count("*").alias("weight")))


def weighted_medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `median_rates` from the output of `count_rates`.

    Spark's built-in exact percentile holds a whole group in memory. This narrows the search in two
    steps instead: a log-scale histogram locates the bin containing the median, then only that
    bin's distinct values are sorted. The float format bounds both steps: there are under 300,000
    bins with under 12,000 values each, regardless of group size.
    """
    counts = counts.withColumn("bin", F.floor(F.log2("rate") * _BINS_PER_DOUBLING))
    group_window = Window.partitionBy(*keys)
    bins = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("tick_count", F.sum("weight").over(group_window))
        .withColumn("rank", F.shiftright(F.col("tick_count") + 1, 1))
    )
    median_bin = _select_row_at_rank(bins, keys, "bin").drop("weight")
    medians = _select_row_at_rank(
        counts.join(median_bin, [*keys, "bin"]), [*keys, "bin"], "rate"
    )
    return medians.select(*keys, F.col("rate").alias("median_rate"), "tick_count")


def _select_row_at_rank(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Select each group's first row whose cumulative `weight` reaches `rank`.

    The returned `rank` is relative to the selected row.
    """
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(*keys).orderBy(order_by)
    ) - F.col("weight")
    return rows.withColumn("rank", F.col("rank") - preceding_weight).where(
        F.col("rank").between(1, F.col("weight"))
    )

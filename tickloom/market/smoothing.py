"""Exponential smoothing over each currency's full history, computed in parallel."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.ordered import BLOCK, RangeBlocks
from tickloom.operators.ticks import usable_quotes

# Weights within a segment span a factor of e**300. This is well below double overflow, but large
# enough that terms more than a full segment back are negligible at double precision.
_SEGMENT_LOG_RANGE = 300


def smooth_exponentially(quotes: DataFrame, weight: float = 0.1) -> DataFrame:
    """Compute each currency's exponential moving average with smoothing factor `weight`.

    Returns (id, currency, ts, smoothed_rate). The recurrence is linear: a row's level is the
    decayed running sum of the rates in its block, plus the block's decayed initial level. Initial
    levels are in turn a decayed running sum of the block totals.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - weight
    quotes = usable_quotes(quotes)
    block_keys = ["currency", BLOCK]
    position = F.col("position")
    rows = (
        RangeBlocks.fit(quotes, "ts", "id")
        .assign(quotes)
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*block_keys).orderBy("ts", "id")),
        )
        .withColumn("term", weight * F.col("rate"))
    )
    smoothed = F.col("decayed_sum") + F.col("entry_level") * F.pow(
        F.lit(decay), position
    )
    return (
        _with_decayed_sum(rows, block_keys, decay)
        .join(_initial_block_levels(rows, decay).hint("merge"), block_keys)
        .select("id", "currency", "ts", smoothed.alias("smoothed_rate"))
    )


def _initial_block_levels(rows: DataFrame, decay: float) -> DataFrame:
    """Compute the smoothed level before each block, seeding each currency with its first rate."""
    size, position = F.col("size"), F.col("position")
    block_window = Window.partitionBy("currency").orderBy(BLOCK)
    seed_term = F.when(
        position == size, F.col("first_rate") * F.pow(F.lit(decay), size)
    ).otherwise(0)
    totals = (
        rows.withColumn(
            "size", F.count("*").over(Window.partitionBy("currency", BLOCK))
        )
        .groupBy("currency", BLOCK, "size")
        .agg(
            F.sum(F.col("term") * F.pow(F.lit(decay), size - position)).alias("term"),
            F.min_by("rate", position).alias("first_rate"),
        )
        .withColumn("position", F.sum(size).over(block_window))
        .withColumn("term", F.col("term") + seed_term)
    )
    initial_level = F.coalesce(
        F.lag("decayed_sum").over(block_window), "first_rate"
    ).alias("entry_level")
    return _with_decayed_sum(totals, ["currency"], decay).select(
        "currency", BLOCK, initial_level
    )


def _with_decayed_sum(rows: DataFrame, keys: Sequence[str], decay: float) -> DataFrame:
    """Add `decayed_sum`, the running sum of `term` weighted by decay ** (distance in `position`).

    Terms must be positive. Dividing them by decay ** position reduces this to a plain running sum.
    The exponent resets in each segment to avoid overflow, and the previous segment's total is
    carried over.
    """
    segment_size = max(1, int(_SEGMENT_LOG_RANGE / -math.log(decay)))
    factor = F.pow(F.lit(decay), F.col("position") % segment_size)
    segment_window = Window.partitionBy(*keys, "stretch").orderBy("position")
    prev_segment_window = (
        Window.partitionBy(*keys).orderBy("stretch").rangeBetween(-1, -1)
    )
    carryover = (
        F.coalesce(F.max("scaled").over(prev_segment_window), F.lit(0.0))
        * decay**segment_size
    )
    return (
        rows.withColumn("stretch", F.floor(F.col("position") / segment_size))
        .withColumn("scaled", F.sum(F.col("term") / factor).over(segment_window))
        .withColumn("decayed_sum", (F.col("scaled") + carryover) * factor)
    )

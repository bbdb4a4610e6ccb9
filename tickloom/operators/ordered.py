"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by currency would sort a third of the table in a single task. Instead, rows
are range-partitioned into blocks of roughly equal size. Windows run within each key and block,
and a second window over one row per block carries the totals across block boundaries.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tickloom.functions.binding import ColumnOrName, array_literal
from tickloom.session import get_shuffle_partitions

BLOCK = "block"

_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 100_000
_SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class RangeBlocks:
    """Boundaries that range-partition rows by (`order`, `tiebreak`) into similar-sized blocks.

    `order` is a non-null timestamp or integer column. A frequent value becomes a boundary, and its
    rows are split further by the integer column `tiebreak`, nulls first. The choice of boundaries
    affects only load balancing, never the results.
    """

    order: str
    cuts: Sequence[float]
    tiebreak: str | None = None
    tie_cuts: Sequence[float] = ()

    @classmethod
    def fit(
        cls, rows: DataFrame, order: str, tiebreak: str | None = None
    ) -> RangeBlocks:
        """Estimate boundaries from a sample of bounded size, reading only the sort columns."""
        num_blocks = min(
            _BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_BLOCKS
        )
        sort_cols = [order, tiebreak] if tiebreak else [order]
        sort_keys = rows.select(
            *(_numeric_sort_key(rows, name).alias(name) for name in sort_cols)
        )
        fraction = min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(sort_keys.count(), 1))
        sample = sort_keys.sample(fraction, seed=0).collect()
        boundaries = {
            name: _quantiles([row[name] for row in sample], num_blocks)
            for name in sort_cols
        }
        return cls(order, boundaries[order], tiebreak, boundaries.get(tiebreak, ()))

    @property
    def columns(self) -> list[str]:
        return [self.order, self.tiebreak] if self.tiebreak else [self.order]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a `block` ID that is non-decreasing in sort order."""
        # Each boundary value gets its own bucket, so odd-numbered buckets hold exactly one value.
        splits = [
            split
            for bound in self.cuts
            for split in (bound, math.nextafter(bound, math.inf))
        ]
        bucketed = _with_range_bucket(
            rows, _numeric_sort_key(rows, self.order), splits, "order_range"
        )
        block_id = F.col("order_range") * (len(self.tie_cuts) + 1)
        if self.tiebreak:
            bucketed = _with_range_bucket(
                bucketed,
                _numeric_sort_key(rows, self.tiebreak),
                self.tie_cuts,
                "tie_range",
            )
            block_id += F.col("order_range") % 2 * F.col("tie_range")
        return bucketed.select(
            *rows.columns, F.coalesce(block_id.cast("long"), F.lit(0)).alias(BLOCK)
        )


def with_slice(rows: DataFrame, order: str, num_slices: int) -> DataFrame:
    """Add a zero-based `slice` ID that splits `order` into up to `num_slices` similar-sized ranges.

    Unlike blocks, slices keep equal values together. Use them to feed a job in batches.
    """
    percentiles = array_literal(
        [n / num_slices for n in range(1, num_slices)], "double"
    )
    [splits] = rows.agg(
        F.percentile_approx(
            _numeric_sort_key(rows, order), percentiles, 50 * num_slices
        )
    ).first()
    bucketed = _with_range_bucket(
        rows, _numeric_sort_key(rows, order), sorted(set(splits or [])), "slice"
    )
    return bucketed.select(*rows.columns, F.col("slice").cast("int"))


def _numeric_sort_key(rows: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
    return (F.unix_micros(name) if is_timestamp else F.col(name)).cast("double")


def _quantiles(values: list[float | None], num_buckets: int) -> list[float]:
    # From 2**52 on, a double cannot represent a split point between adjacent integers.
    valid_values = [
        value for value in values if value is not None and abs(value) < 2**52
    ]
    if not valid_values:
        return []
    return np.unique(
        np.quantile(
            valid_values, np.arange(1, num_buckets) / num_buckets, method="lower"
        )
    ).tolist()


def _with_range_bucket(
    rows: DataFrame, sort_key: Column, splits: Sequence[float], output_col: str
) -> DataFrame:
    # With no splits the bucket would be a constant, and a join on it would become a cross join.
    splits = splits or [sys.float_info.max]
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="searched", outputCol=output_col
    )
    return bucketizer.transform(
        rows.withColumn("searched", F.coalesce(sort_key, F.lit(-math.inf)))
    )


Aggregate = Callable[[ColumnOrName], Column]


def _last_non_null(value: ColumnOrName) -> Column:
    return F.last(value, ignorenulls=True)


def combine_aggregates(aggregate: Aggregate, left: Column, right: Column) -> Column:
    """Merge two partial results of `aggregate`, treating null as an empty set of rows."""
    if aggregate is F.sum:
        return F.coalesce(left + right, left, right)
    return {F.max: F.greatest, F.min: F.least, _last_non_null: F.coalesce}[aggregate](
        left, right
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    aggregate: Aggregate
    value: ColumnOrName
    backwards: bool

    def block_total(self, order: str) -> Column:
        if self.aggregate is _last_non_null:
            return F.max_by(self.value, F.when(F.isnotnull(self.value), F.col(order)))
        return self.aggregate(self.value)

    def window(self, keys: Sequence[str], sort_cols: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.backwards else F.asc
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, sort_cols))
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def aggregate_preceding(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Define a running `F.min`, `F.max` or `F.sum` over the preceding rows."""
    return RunningAggregate(aggregate, value, backwards=False)


def later(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Define a running `F.min`, `F.max` or `F.sum` over the following rows.

    For example, `later(F.min, "ts")` acts as a lead.
    """
    return RunningAggregate(aggregate, value, backwards=True)


def previous(value: ColumnOrName) -> RunningAggregate:
    """Define a running aggregate for the last non-null value before each row.

    Rows with a non-null value must not tie in the sort order.
    """
    return RunningAggregate(_last_non_null, value, backwards=False)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: RangeBlocks,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per non-null key, using the sort order of `blocks`.

    An aggregate is null if its window frame has no non-null value. `rows` is evaluated twice.
    """
    bucketed = blocks.assign(rows)
    block_keys = [*keys, BLOCK]
    block_totals = []
    across_blocks = []
    within_block = {}
    combined = {}
    for name, spec in columns.items():
        aggregate = spec.aggregate
        carry_col = f"carried_{name}"
        block_totals.append(spec.block_total(blocks.order).alias(name))
        across_blocks.append(
            aggregate(name).over(spec.window(keys, [BLOCK])).alias(carry_col)
        )
        within_block[name] = aggregate(spec.value).over(
            spec.window(block_keys, blocks.columns)
        )
        combined[name] = combine_aggregates(aggregate, F.col(name), F.col(carry_col))
    carried_totals = (
        bucketed.groupBy(*block_keys)
        .agg(*block_totals)
        .select(*block_keys, *across_blocks)
    )
    # The windows already partition and sort rows by key and block, so a sort-merge join does not
    # reshuffle them.
    joined = bucketed.withColumns(within_block).join(
        carried_totals.hint("merge"), block_keys
    )
    return joined.withColumns(combined).select(*rows.columns, *columns)

"""Detect and repair drift between the stored hourly summary and the landing zone."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.binding import evaluate_once
from tickloom.functions.rates import is_finite
from tickloom.functions.times import parse_partition_hour
from tickloom.operators.lookup import join_lookup
from tickloom.operators.statistics import rate_statistics
from tickloom.operators.ticks import parse_json_lines, with_float_rate
from tickloom.plans.catch_up import SUMMARY, read_cursor
from tickloom.scratch import materialize, scratch_scope, store
from tickloom.sources.landing import LandingZone
from tickloom.sources.tables import TimeRange, Table

# Relative tolerance: stored averages may be rounded, and floating-point sums are order-dependent.
TOLERANCE = 1e-9

_STATISTICS = ("average_rate", "min_rate", "max_rate")
_DRIFT_COUNT_COLUMNS = ("missing_count", "doubled_count", "stale_count")


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Compute the expected summary from (hour_dir, line_text) rows.

    Non-tick lines produce a row with a null currency, which indicates that the partition exists.
    """
    return (
        with_float_rate(parse_json_lines(lines))
        .groupBy("hour_dir", "currency")
        .agg(*rate_statistics())
        .select(
            evaluate_once(parse_partition_hour("hour_dir")).alias("hour_start"),
            "currency",
            *_STATISTICS,
        )
    )


def find_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return missing, duplicated and stale currency counts, plus `has_folder`, per drifted hour.

    A currency is stale if any of its rows is unexpected or has mismatched values. An hour absent
    from `expected` no longer has a source partition, so it is only checked for duplicates.
    """
    join_keys = list(SUMMARY.key)
    stored_counts = stored.groupBy(*join_keys, *_STATISTICS).agg(
        F.count("*").alias("copies")
    )
    expected_stats = expected.select(*join_keys, F.struct(*_STATISTICS).alias("wanted"))
    stats_match = reduce(
        and_,
        (_values_match(F.col(name), F.col("wanted")[name]) for name in _STATISTICS),
    )
    currency_checks = (
        stored_counts.join(expected_stats, join_keys, "full")
        .groupBy(*join_keys)
        .agg(
            F.sum("copies").alias("copies"),
            F.bool_or(F.isnotnull("wanted")).alias("is_wanted"),
            F.bool_and(F.isnotnull("wanted") & stats_match).alias("is_right"),
        )
    )
    has_folder = F.bool_or("is_wanted")
    drift_counts = (
        F.count_if(F.isnull("copies") & F.isnotnull("currency")),
        F.count_if(F.col("copies") > 1),
        F.count_if(F.isnotnull("copies") & ~F.col("is_right"))
        * has_folder.cast("long"),
    )
    return (
        currency_checks.groupBy("hour_start")
        .agg(*drift_counts, has_folder)
        .toDF("hour_start", *_DRIFT_COUNT_COLUMNS, "has_folder")
        .where(F.greatest(*_DRIFT_COUNT_COLUMNS) > 0)
    )


def reconcile_summary(
    summary: Table, expected: DataFrame, time_range: TimeRange
) -> int:
    """Overwrite the hours in `time_range` that differ from `expected` and return their count.

    Hours absent from `expected` are only deduplicated.
    """
    summary.recover()
    with scratch_scope(summary.spark):
        stored, expected = summary.read(time_range), materialize(
            time_range.select(expected)
        )
        drift = store(find_drift(stored, expected))
        if drift.row_count:
            join_keys = ["hour_start"]
            columns = stored.columns
            rebuilt = join_lookup(
                expected.dropna(subset="currency"), drift, join_keys, "left_semi"
            )
            orphaned = join_lookup(
                stored, drift.where("NOT has_folder"), join_keys, "left_semi"
            )
            replacement_rows = rebuilt.select(*columns).unionByName(orphaned.distinct())
            summary.replace_groups(drift.frame, replacement_rows, "hour_start")
        return drift.row_count


def repair_summary(
    landing: LandingZone, summary: Table, log: Table, start: datetime | None = None
) -> int:
    """Reconcile logged hours from `start` on with the landing zone; return the number repaired.

    Also picks up late-arriving files. The progress log is not modified, and the next run completes
    an interrupted repair.
    """
    cursor = read_cursor(log)
    if cursor is None:
        return 0
    expected = summarize_lines(landing.read_lines(landing.folders(start, cursor)))
    return reconcile_summary(summary, expected, logged_hours(cursor, start))


def logged_hours(cursor: datetime, start: datetime | None = None) -> TimeRange:
    return TimeRange(
        "hour_start", start or datetime.min, cursor - timedelta(microseconds=1)
    )


def _values_match(a: Column, b: Column) -> Column:
    a, b = a.cast("double"), b.cast("double")
    max_abs = F.greatest(F.abs(a), F.abs(b))
    is_close = is_finite(max_abs) & (F.abs(a - b) <= TOLERANCE * max_abs)
    return a.eqNullSafe(b) | F.coalesce(is_close, F.lit(False))

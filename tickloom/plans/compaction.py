"""Compact the landing zone's small JSON files into a single typed Parquet table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import parse_partition_hour
from tickloom.operators.ticks import parse_json_lines
from tickloom.scratch import materialize, scratch_scope
from tickloom.sources.folders import FolderTable
from tickloom.sources.landing import TICK_COLUMNS, LandingZone
from tickloom.sources.tables import HourPartitioning, TimeRange, Table, TableSpec

COMPACTED_TICKS = TableSpec(
    "compacted_ticks",
    f"hour_start timestamp_ntz, {TICK_COLUMNS}",
    partitioning=HourPartitioning("hour_start"),
)


class RowCountMismatch(RuntimeError):
    """Raised when a compacted hour's tick count differs from that of its source partition."""


def compact_landing(
    landing: LandingZone,
    compacted: FolderTable,
    quarantine: Table,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Overwrite the hour partitions of `compacted` in [start, end) with landing zone ticks.

    Blank lines are dropped and malformed lines are quarantined. The landing zone is not modified.
    """
    folders = landing.folders(start, end)
    if not folders:
        return
    line_kind = F.col("line_kind")
    with scratch_scope(landing.spark):
        lines = materialize(
            parse_json_lines(landing.read_lines(folders))
            .withColumn("hour_start", parse_partition_hour("hour_dir"))
            .withColumn("line_text", F.when(line_kind == "broken", F.col("line_text")))
        )
        time_range = TimeRange("hour_start", folders[0].hour, folders[-1].hour)
        malformed = lines.where(line_kind == "broken").groupBy(
            "hour_start", "line_text"
        )
        quarantine.append_new(
            malformed.agg(F.count("*").alias("line_count")), time_range
        )
        ticks = lines.where(line_kind == "tick")
        compacted.replace(ticks)
        check_hour_counts(ticks, compacted.read(time_range))


def check_hour_counts(source: DataFrame, target: DataFrame) -> None:
    """Raise `RowCountMismatch` if `target` has a different row count for any hour in `source`."""
    expected = source.groupBy("hour_start").agg(F.count("*").alias("expected"))
    actual = target.groupBy("hour_start").agg(F.count("*").alias("found"))
    mismatch = (
        expected.join(actual, "hour_start", "left")
        .where("NOT expected <=> found")
        .first()
    )
    if mismatch:
        raise RowCountMismatch(
            f"{mismatch['hour_start']}: {mismatch['found'] or 0} rows instead of {mismatch['expected']}"
        )

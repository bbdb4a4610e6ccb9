"""An hourly summary that supports merging late-arriving files and recomputing hour ranges."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LOCAL_ZONE
from tickloom.functions.times import (
    parse_partition_hour,
    from_local_epoch_hour,
    start_of_hour,
    local_epoch_hour,
)
from tickloom.operators.lookup import join_lookup
from tickloom.operators.statistics import (
    PARTIAL_COLUMNS,
    merged_statistics,
    partial_statistics,
    tick_count,
)
from tickloom.operators.ticks import with_float_rate
from tickloom.plans.catch_up import read_cursor
from tickloom.plans.drift import reconcile_summary, logged_hours
from tickloom.scratch import materialize, scratch_scope
from tickloom.sources.folders import Warehouse
from tickloom.sources.landing import format_hour_folder
from tickloom.sources.tables import (
    DayPartitioning,
    HourPartitioning,
    TimeRange,
    Table,
    TableSpec,
)

REVISABLE_SUMMARY = TableSpec(
    "revisable_summary",
    "hour_start timestamp_ntz, currency string, tick_count bigint, late_count bigint,"
    f" {PARTIAL_COLUMNS}, recomputed boolean, revisions array<string>",
    key=("hour_start", "currency"),
    partitioning=HourPartitioning("hour_start"),
)

SUMMARIZED_FILES = TableSpec(
    "summarized_files",
    "hour_start timestamp_ntz, hour_dir string, file_id bigint, revision string",
    partitioning=DayPartitioning("hour_start"),
)

_FILE_KEYS = ["hour_dir", "file_id"]


def with_lateness(ticks: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `is_late`, which is true if the tick's file landed after its partition hour ended.

    Parsing partition names is slow, so it runs once per partition and landing hour, not per tick.
    """
    ticks = ticks.withColumn("landed", local_epoch_hour("landed_at", zone))
    late_flags = (
        ticks.select("hour_dir", "landed").distinct().withColumn("is_late", _is_late())
    )
    return join_lookup(ticks, late_flags, ["hour_dir", "landed"]).drop("landed")


def _is_late() -> Column:
    return from_local_epoch_hour("landed") > parse_partition_hour("hour_dir")


class RevisableSummary:
    """Statistics per hourly partition and currency, with a manifest of the source files.

    Each change creates a revision. Its files are appended to the manifest first, then its ID is
    written to the affected summary rows. A file is considered merged only if the summary for its
    hour contains that ID, so the tables stay consistent if the job fails between the two writes.
    """

    def __init__(self, warehouse: Warehouse, zone: str = LOCAL_ZONE):
        self._spark = warehouse.spark
        self._summary = warehouse.table(REVISABLE_SUMMARY)
        self._files = warehouse.table(SUMMARIZED_FILES)
        self._zone = zone

    def read(self) -> DataFrame:
        """Return the summary, with `merge_action` showing how late files affected each row."""
        merge_action = (
            F.when(F.col("late_count") == 0, "unchanged")
            .when(F.col("late_count") == F.col("tick_count"), "inserted")
            .otherwise("updated")
        )
        summary_df = self._summary.read().withColumn("merge_action", merge_action)
        return summary_df.drop("late_count", "rate_count", "rate_sum", "revisions")

    def merge_files(self, ticks: DataFrame) -> None:
        """Merge ticks from unprocessed files into the summary, updating only the affected hours."""
        self._summary.recover()
        with scratch_scope(self._spark):
            files = materialize(_distinct_files(ticks))
            if (merged_files := self._counted(files)) is not None:
                files = files.join(merged_files, _FILE_KEYS, "left_anti")
                ticks = join_lookup(ticks, merged_files, _FILE_KEYS, "left_anti")
            updates = self._revise(files, ticks, recomputed=False)
            self._summary.merge(
                updates, lambda old, new: _merge_summaries(old.unionByName(new))
            )

    def recompute(self, ticks: DataFrame, start: datetime, end: datetime) -> None:
        """Recompute the hours in [`start`, `end`), deduplicating replayed ticks.

        Hours with no data in `ticks` (e.g. after retention cleanup) keep their existing rows.
        """
        self._summary.recover()
        ticks = ticks.where(F.col("hour_dir").isin(_folder_names(start, end)))
        deduplicated = ticks.groupBy("hour_dir", "currency", "rate", "ts").agg(
            F.min("landed_at").alias("landed_at")
        )
        with scratch_scope(self._spark):
            updates = self._revise(
                _distinct_files(ticks), deduplicated, recomputed=True
            )
            self._summary.merge(updates, lambda old, new: _merge_summaries(new))

    def publish(
        self,
        summary: Table,
        log: Table,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> None:
        """Sync the hours in [`start`, `end`) that differ to the hourly job's `summary` table.

        Only logged hours are copied, since the hourly job will process the rest. All files for an
        hour, not just the late ones, must already be merged into this revisable summary.
        """
        if cursor := read_cursor(log):
            time_range = logged_hours(min(cursor, end or cursor), start)
            reconcile_summary(summary, self._summary.read(time_range), time_range)

    def _counted(self, files: DataFrame) -> DataFrame | None:
        """Return the already merged subset of `files`, or None if all are new (the common case)."""
        manifest = self._files.read(TimeRange.of(files, "hour_start")).join(
            files, _FILE_KEYS, "left_semi"
        )
        time_range = TimeRange.of(manifest, "hour_start")
        if time_range is None:
            return None
        summary_df = self._summary.read(time_range)
        applied_revisions = summary_df.select(
            "hour_start", F.explode("revisions").alias("revision")
        ).distinct()
        merged_files = manifest.join(applied_revisions, ["hour_start", "revision"])
        return materialize(merged_files.select(*_FILE_KEYS).distinct())

    def _revise(
        self, files: DataFrame, ticks: DataFrame, recomputed: bool
    ) -> DataFrame:
        """Record `files` under a new revision and return partial aggregates of their ticks."""
        revision_id = uuid.uuid4().hex
        self._files.append(files.withColumn("revision", F.lit(revision_id)))
        return (
            with_float_rate(ticks)
            .withColumn("landed", local_epoch_hour("landed_at", self._zone))
            .groupBy("hour_dir", "currency", "landed")
            .agg(tick_count(), *partial_statistics())
            .withColumns(
                {
                    "late_count": F.when(_is_late(), F.col("tick_count")).otherwise(0),
                    "hour_start": parse_partition_hour("hour_dir"),
                    "recomputed": F.lit(recomputed),
                    "revisions": F.array(F.lit(revision_id)),
                }
            )
        )


def _distinct_files(ticks: DataFrame) -> DataFrame:
    return (
        ticks.select(*_FILE_KEYS)
        .distinct()
        .withColumn("hour_start", parse_partition_hour("hour_dir"))
    )


def _folder_names(start: datetime, end: datetime) -> list[str]:
    """List partition names in the range. Unlike parsed hours, names allow predicate pushdown."""
    step = timedelta(hours=1)
    hours = (start_of_hour(start) + n * step for n in range((end - start) // step + 2))
    return [format_hour_folder(hour) for hour in hours if start <= hour < end]


def _merge_summaries(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*REVISABLE_SUMMARY.key).agg(
        F.sum("tick_count").alias("tick_count"),
        F.sum("late_count").alias("late_count"),
        *merged_statistics(),
        F.bool_or("recomputed").alias("recomputed"),
        F.array_distinct(F.flatten(F.collect_list("revisions"))).alias("revisions"),
    )

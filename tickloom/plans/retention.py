"""Retention for landing partitions. Partitions not yet aggregated by the hourly job are kept."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import parse_partition_hour, start_of_hour, wall_literal
from tickloom.plans.catch_up import read_cursor
from tickloom.sources.filesystem import ManagedFolder
from tickloom.sources.landing import HourFolder, LandingZone
from tickloom.sources.tables import Table

KEEP_DAYS = 30


@dataclass(frozen=True)
class RetentionPolicy:
    """Retains partitions at or after either `recent_from` or the hourly job's `cursor`."""

    recent_from: datetime
    cursor: datetime | None

    @classmethod
    def at(
        cls, now: datetime, log: Table | DataFrame, retention_days: int = KEEP_DAYS
    ) -> RetentionPolicy:
        return cls(
            start_of_hour(now) - timedelta(days=retention_days), read_cursor(log)
        )

    @property
    def drop_before(self) -> datetime:
        return min(self.recent_from, self.cursor or datetime.min)

    def outcome(self, hour: Column) -> Column:
        return (
            F.when(hour >= wall_literal(self.recent_from), "recent")
            .when(hour >= wall_literal(self.drop_before), "unsummarized")
            .otherwise("dropped")
        )


class LandingCopy:
    """A job-owned copy of the landed ticks, written to a new directory under `parent_dir`.

    Partitions are deleted from this copy only. The owner of the source data is responsible for
    pointing readers to `zone.root` and deleting the original.
    """

    def __init__(self, ticks: DataFrame, parent_dir: str):
        self._ticks = ticks
        self._folder = ManagedFolder(ticks.sparkSession, parent_dir, "landing")
        self.zone = LandingZone(ticks.sparkSession, self._folder.path)
        ticks_with_hour = ticks.withColumn(
            "hour_start", parse_partition_hour("hour_dir")
        )
        self.zone.replace_with_parquet(ticks_with_hour.drop("hour_dir"))

    def drop_expired(self, policy: RetentionPolicy) -> list[HourFolder]:
        """Delete and return the expired partition directories, leaving the rest unchanged."""
        expired_partitions = self.zone.folders(end=policy.drop_before)
        for partition in expired_partitions:
            self._folder.remove(partition.name)
        return expired_partitions

    def report(self, policy: RetentionPolicy) -> DataFrame:
        """Return (hour_dir, outcome, ticks_before, ticks_after) for each source partition."""
        before_df = self._ticks.groupBy("hour_dir").agg(
            F.count("*").alias("ticks_before")
        )
        after_df = (
            self.zone.read_parquet()
            .groupBy("hour_dir")
            .agg(F.count("*").alias("ticks_after"))
        )
        return before_df.join(after_df, "hour_dir", "left").select(
            "hour_dir",
            policy.outcome(parse_partition_hour("hour_dir")).alias("outcome"),
            "ticks_before",
            F.coalesce("ticks_after", F.lit(0)).alias("ticks_after"),
        )

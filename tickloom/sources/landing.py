"""The landing zone: tick files partitioned by local wall-clock hour.

Partition paths are unpadded `year/month/day/hour`, either plain (`2024/1/5/7`) or Hive-style
(`year=2024/month=1/day=5/hour=7`). Readers support both layouts, even under the same root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import (
    parse_partition_hour,
    hour_partition_path,
    hour_parts,
)
from tickloom.operators.ticks import parse_json_lines
from tickloom.sources.delivery import Delivery
from tickloom.sources.files import empty_frame, load, write_partitioned
from tickloom.sources.filesystem import FileSystem, MarkerFile
from tickloom.sources.recording import SCHEMAS

TICK_COLUMNS = "currency string, rate string, ts timestamp"

_PARTITION_LEVELS = ("year", "month", "day", "hour")
_TICK_BYTES = 80


class HourFolder(NamedTuple):
    hour: datetime
    name: str


def format_hour_folder(hour: datetime, keyed: bool = False) -> str:
    parts = ((level, getattr(hour, level)) for level in _PARTITION_LEVELS)
    return "/".join(
        f"{level}={value}" if keyed else str(value) for level, value in parts
    )


class LandingZone:
    """A landing zone at `root`. JSON writes use Hive-style paths if `keyed`, else plain paths."""

    def __init__(self, spark: SparkSession, root: str, keyed: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._keyed = keyed
        self._files = FileSystem(spark, root)

    def folders(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[HourFolder]:
        """List the hourly partitions in `[start, end)` in chronological order.

        Year, month and day directories outside the range are pruned without being listed.
        """
        lower = (start or datetime.min).timetuple()[:4]
        upper = (end or datetime.max).timetuple()[:4]
        partitions = [((), "")]
        for depth, level in enumerate(_PARTITION_LEVELS, start=1):
            children = (
                ((*parts, int(match[1])), f"{parent}/{name}")
                for parts, parent in partitions
                for name in self._files.names(self.root + parent)
                if (match := re.fullmatch(rf"(?:{level}=)?(0|[1-9][0-9]*)", name))
            )
            partitions = [
                child for child in children if lower[:depth] <= child[0] < upper
            ]
        return sorted(
            HourFolder(datetime(*parts), path[1:]) for parts, path in partitions
        )

    def read_lines(self, partitions: Sequence[HourFolder] | None = None) -> DataFrame:
        """Read raw JSON lines as (line_text, hour_dir), for jobs that account for every line."""
        return self._read("text", "line_text string", partitions)

    def read_landed(self, partitions: Sequence[HourFolder] | None = None) -> DataFrame:
        """(currency, rate, ts, hour_dir, file_id, landed_at), as the checks and repairs take them.

        A tick whose time is unreadable has a null `ts`. Lines that are no ticks are left to
        `read_broken`. A file's id is a hash of its folder and name, and it landed when it was last
        modified.
        """
        partitions = self.folders() if partitions is None else partitions
        if not partitions:
            return empty_frame(self.spark, SCHEMAS["landed_ticks"])
        lines = self.read_lines(partitions).withColumns(
            {
                "file_id": F.xxhash64("hour_dir", "_metadata.file_name"),
                "landed_at": F.col("_metadata.file_modification_time"),
            }
        )
        ticks = parse_json_lines(lines).dropna(subset="currency")
        return ticks.select(
            "currency", "rate", "ts", "hour_dir", "file_id", "landed_at"
        )

    def read_broken(self, partitions: Sequence[HourFolder] | None = None) -> DataFrame:
        """Return (hour_start, line_text, line_count) for malformed, non-blank lines."""
        invalid = parse_json_lines(self.read_lines(partitions)).where(
            "line_kind = 'broken'"
        )
        by_line = invalid.groupBy(
            parse_partition_hour("hour_dir").alias("hour_start"), "line_text"
        )
        return by_line.agg(F.count("*").alias("line_count"))

    def read_ticks(self, partitions: Sequence[HourFolder] | None = None) -> DataFrame:
        """(currency, rate, ts, hour_dir) of JSON files known to be whole; a torn line fails."""
        return self._read("json", TICK_COLUMNS, partitions, mode="FAILFAST")

    def read_parquet(
        self, schema: str = TICK_COLUMNS, partitions: Sequence[HourFolder] | None = None
    ) -> DataFrame:
        """Read the columns in `schema`, plus `hour_dir`, from a Parquet landing zone."""
        return self._read("parquet", schema, partitions)

    @contextmanager
    def receive(
        self, rows: DataFrame, row_bytes: Column, feed: str, batch_id: int
    ) -> Iterator[Delivery]:
        """Yield a `Delivery` for a batch of `rows`, each with an `hour_start` and size `row_bytes`.

        `first_unfinished` reports the batch until the block succeeds, on this attempt or a retry.
        """
        root = self._files.qualified(self.root)
        batch_name = f"{feed}-{batch_id}"
        delivery = Delivery(rows, row_bytes, root, self._folder_of, batch_name)
        marker = MarkerFile(self._files, f"{self.root}/_unfinished", feed)
        marker.set(
            delivery.first_hour and delivery.first_hour.isoformat(timespec="hours")
        )
        yield delivery
        marker.set(None)

    def first_unfinished(self) -> datetime | None:
        """Return the earliest hour that may be missing files from an incomplete batch."""
        hours = MarkerFile.values(self._files, f"{self.root}/_unfinished").values()
        return min(map(datetime.fromisoformat, filter(None, hours)), default=None)

    def land(self, ticks: DataFrame, feed: str, batch_id: int) -> None:
        """Append (currency, rate, ts) as JSON lines, each in the folder of its `hour_start`."""
        df = ticks.select("currency", "rate", "ts", "hour_start")
        with self.receive(df, F.lit(_TICK_BYTES), feed, batch_id) as delivery:
            delivery.write_ticks(delivery.rows)

    def land_lines(self, lines: DataFrame, feed: str, batch_id: int) -> None:
        """Like `land`, but for serialized (line_text, hour_start) rows. Used to restore backups."""
        df = lines.select("line_text", "hour_start")
        with self.receive(df, F.octet_length("line_text"), feed, batch_id) as delivery:
            delivery.write_lines(delivery.rows)

    def replace_with_parquet(self, ticks: DataFrame) -> None:
        """Write `ticks` as Parquet, overwriting the Hive-style partition of each `hour_start`."""
        df = ticks.withColumns(hour_parts("hour_start")).drop("hour_start")
        write_partitioned(df, self.root, _PARTITION_LEVELS, replace=True)

    def _read(
        self,
        file_format: str,
        schema: str,
        partitions: Sequence[HourFolder] | None,
        **options: str,
    ) -> DataFrame:
        partitions = self.folders() if partitions is None else partitions
        if not partitions:
            return empty_frame(self.spark, f"{schema}, hour_dir string")
        reader = self.spark.read.format(file_format).schema(schema)
        reader = reader.options(
            ignoreCorruptFiles="false", ignoreMissingFiles="false", **options
        )
        df = load(
            self.spark,
            reader,
            [f"{self.root}/{partition.name}" for partition in partitions],
        )
        hour_dir = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -5), "/", 4
        )
        if any("=" in partition.name for partition in partitions):
            for level in _PARTITION_LEVELS:
                hour_dir = F.replace(hour_dir, F.lit(f"{level}="), F.lit(""))
        return df.withColumn("hour_dir", hour_dir)

    def _folder_of(self, hour_col: str) -> Column:
        if not self._keyed:
            return hour_partition_path(hour_col)
        pattern = "/".join(f"{level}=%d" for level in _PARTITION_LEVELS)
        return F.format_string(pattern, *hour_parts(hour_col).values())

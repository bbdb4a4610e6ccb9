"""The text feed: a streaming source of `currency,rate,time` text files in a watched directory."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, micros_into_period
from tickloom.sources.files import Intake, write_partitioned
from tickloom.sources.filesystem import FileSystem

# Source of a file's arrival time: the micro-batch timestamp, the file's modification time, or
# its `arrived=MICROSECONDS` partition directory, as written by `TextFolder.deliver`.
ArrivalClock = Literal["batch", "file", "folder"]


class TextFolder:
    """A watched directory. Producers must move complete files into it, not write them in place."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        clock: ArrivalClock = "batch",
        intake: Intake = Intake(),
    ):
        self.spark = spark
        self.path = path
        self.clock = clock
        self._intake = intake
        FileSystem(spark, path).make_folder(path)

    def stream(self) -> DataFrame:
        """Stream the lines of each new file as (line_text, arrived_at)."""
        lines = self._intake.file_reader(self.spark).text(self.path)
        return lines.select(
            F.col("value").alias("line_text"), self._arrival().alias("arrived_at")
        )

    def deliver(self, lines: DataFrame, zone: str) -> None:
        """Write recorded (line_text, arrived_at) rows as text files, partitioned by local hour."""
        write_partitioned(
            with_arrival_hour(lines, zone), self.path, ["arrived"], "text"
        )

    def _arrival(self) -> Column:
        path_suffix = F.substring_index(F.col("_metadata.file_path"), "/arrived=", -1)
        return {
            "batch": F.current_timestamp(),
            "file": F.col("_metadata.file_modification_time"),
            "folder": F.timestamp_micros(
                F.substring_index(path_suffix, "/", 1).cast("long")
            ),
        }[self.clock]


def with_arrival_hour(lines: DataFrame, zone: str) -> DataFrame:
    """Return (line_text, arrived), with `arrived` the local hour's start in epoch microseconds."""
    offset_micros = micros_into_period(F.from_utc_timestamp("arrived_at", zone), HOUR)
    return lines.select(
        "line_text", (F.unix_micros("arrived_at") - offset_micros).alias("arrived")
    )

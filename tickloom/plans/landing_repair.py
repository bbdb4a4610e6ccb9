"""Landing zone repairs: deduplicate replayed ticks and repartition from ingest to event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LOCAL_ZONE
from tickloom.functions.times import (
    parse_partition_hour,
    local_hour,
    local_hours_between,
)
from tickloom.operators.statistics import tick_count
from tickloom.sources.files import limit_task_bytes
from tickloom.sources.folders import FolderTable
from tickloom.sources.landing import TICK_COLUMNS, LandingZone
from tickloom.sources.tables import HourPartitioning, TableSpec

DISTINCT_TICKS = TableSpec(
    "distinct_ticks",
    f"{TICK_COLUMNS}, hour_dir string, file_id bigint, copy_count bigint, hour_start timestamp_ntz",
    key=("currency", "rate", "ts"),
    partitioning=HourPartitioning("hour_start"),
)

# Sorting holds ticks uncompressed, at tens of times their Parquet size and several times their
# shuffle size. Scans get the lowest limit because a single file may compress better than average.
_INPUT_BYTES_PER_SCAN = 4 * 1024 * 1024
_INPUT_BYTES_PER_SHUFFLE = 8 * 1024 * 1024
_SHUFFLED_BYTES_PER_WRITE = 32 * 1024 * 1024


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """One row per (currency, rate, ts), placed where its earliest copy landed."""
    first_arrival = F.min(F.struct("landed_at", "file_id", "hour_dir"))
    return (
        ticks.groupBy("ts", "currency", "rate")
        .agg(first_arrival.alias("first"), F.count("*").alias("copy_count"))
        .select(
            "currency", "rate", "ts", "first.hour_dir", "first.file_id", "copy_count"
        )
    )


def remove_replays(ticks: DataFrame, target: FolderTable) -> None:
    """Write the first occurrence of each tick to `target`, partitioned by hour.

    Every stage sorts each task's entire input, so task size is capped: more input produces more
    tasks rather than larger ones.
    """
    deduplicated = deduplicate_ticks(ticks).withColumn(
        "hour_start", parse_partition_hour("hour_dir")
    )
    with limit_task_bytes(ticks, _INPUT_BYTES_PER_SCAN, _INPUT_BYTES_PER_SHUFFLE):
        target.replace(deduplicated, max_task_bytes=_SHUFFLED_BYTES_PER_WRITE)


def repartition_by_tick_time(
    ticks: DataFrame, target: LandingZone, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Write each tick to its event-time partition in `target` and return a report of the moves.

    The original partition is preserved in `from_dir`. The report is computed from the written data:
    (from_dir, to_dir, tick_count, shift_hours).
    """
    source_ticks = ticks.withColumnRenamed("hour_dir", "from_dir")
    target.replace_with_parquet(
        source_ticks.withColumn("hour_start", local_hour("ts", zone))
    )
    shift = local_hours_between(
        parse_partition_hour("from_dir"), parse_partition_hour("to_dir")
    )
    return (
        target.read_parquet("from_dir string")
        .groupBy("from_dir", F.col("hour_dir").alias("to_dir"))
        .agg(tick_count())
        .withColumn("shift_hours", shift)
    )

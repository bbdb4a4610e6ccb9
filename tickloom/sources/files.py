"""Helpers for reading and writing partition directories in bulk."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickloom.session import session_settings

# Makes an overwrite replace only the partitions that it writes to.
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}

# Unlike Spark's default (INT96), this type has statistics that let timestamp filters skip data.
_TIMESTAMP_MICROS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_MIN_TASK_BYTES = 2 * 1024 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024

# Spark estimates several exabytes for a source with no size statistics.
_UNKNOWN_SIZE = 2**58

_SALT = "_write_salt"


@dataclass(frozen=True)
class Intake:
    """Input limits per micro-batch. Excess input is deferred to the next batch.

    `batch_messages` limits Kafka sources and `batch_bytes` limits file sources. A file stream
    tracks each file name for `max_file_days` and skips files that are already older than that
    when discovered. By default, no files are skipped.
    """

    batch_messages: int = 2_000_000
    batch_bytes: int | None = 2**30
    max_file_days: int = 365_000

    def file_reader(self, spark: SparkSession) -> DataStreamReader:
        max_age = f"{self.max_file_days}d"
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=max_age)
        return (
            reader.option("maxBytesPerTrigger", self.batch_bytes)
            if self.batch_bytes
            else reader
        )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily run partition discovery with one task per core instead of one per directory."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_settings(
        spark, {conf_key: str(spark.sparkContext.defaultParallelism)}
    )


def limit_task_bytes(
    rows: DataFrame, max_scan_bytes: int, max_shuffle_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit how many input bytes of `rows` each scan or shuffle task processes.

    Stricter session settings are preserved, as is the number of small files packed into a task.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    scale = min(max_scan_bytes / sql_conf.filesMaxPartitionBytes(), 1)
    num_partitions = max(
        math.ceil((input_bytes(rows) or 0) / max_shuffle_bytes),
        sql_conf.numShufflePartitions(),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(
            round(sql_conf.filesMaxPartitionBytes() * scale)
        ),
        "spark.sql.files.openCostInBytes": str(
            round(sql_conf.filesOpenCostInBytes() * scale)
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return session_settings(rows.sparkSession, settings)


def load(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    with batched_listing(spark):
        return reader.load(list(paths))


def write_parquet(rows: DataFrame, path: str) -> None:
    """Append `rows` to an unpartitioned Parquet directory."""
    with session_settings(rows.sparkSession, _TIMESTAMP_MICROS_SETTINGS):
        rows.write.parquet(path, "append")


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    file_format: str = "parquet",
    replace: bool = False,
    max_task_bytes: int | None = None,
    **options: str,
) -> None:
    """Append `rows` to their partitions, or overwrite only those partitions if `replace` is set.

    Small partitions produce few files, while skewed partitions are split across tasks.
    `max_task_bytes` caps the target shuffle partition size.
    """
    writer = _rebalance_by_columns(rows, partition_columns).write.options(
        **_DYNAMIC_OVERWRITE_OPTIONS, **options
    )
    # File creation has a fixed overhead, so even a small write should use all cores.
    task_bytes = min(_bytes_per_task(rows), max_task_bytes or _MAX_TASK_BYTES)
    aqe_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(rows.sparkSession, aqe_settings | _TIMESTAMP_MICROS_SETTINGS):
        writer.save(
            path,
            file_format,
            "overwrite" if replace else "append",
            list(partition_columns),
        )


def input_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the sources of `rows`, or None if any is unknown (e.g. JDBC)."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_SIZE else None


def _rebalance_by_columns(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Rebalance by `partition_columns`, salting if the average input file is too big for one task.

    Spark splits a skewed partition only at map task boundaries. That is not enough for a large
    unsplittable input, such as a gzip file or a single row group.
    """
    total_bytes = input_bytes(rows)
    file_count = len(rows._jdf.inputFiles())
    num_buckets = (
        math.ceil(total_bytes / file_count / _MAX_TASK_BYTES)
        if total_bytes and file_count
        else 1
    )
    if num_buckets <= 1:
        return rows.hint("rebalance", *partition_columns)
    salted_df = rows.withColumn(_SALT, F.pmod(F.xxhash64("*"), F.lit(num_buckets)))
    return salted_df.hint("rebalance", *partition_columns, _SALT).drop(_SALT)


def _bytes_per_task(rows: DataFrame) -> int:
    """Return the input bytes per core, clamped to a reasonable file size range."""
    total_bytes = input_bytes(rows)
    if total_bytes is None:
        return _MAX_TASK_BYTES
    bytes_per_core = total_bytes // rows.sparkSession.sparkContext.defaultParallelism
    return min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)

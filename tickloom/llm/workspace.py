"""Scratch space for operators whose intermediate results are as large as the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.scratch import materialize, outside_scope, scratch_scope
from tickloom.session import session_settings

_BULK_SETTINGS = {
    # Shuffle files are no longer needed once a step's output is materialized to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A row can be several megabytes, and readers and writers buffer a whole row group in memory.
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 * 1024 * 1024),
}


def bulk_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to compress materialized results and clean up shuffle files."""
    return session_settings(spark, _BULK_SETTINGS)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Apply `bulk_writes` and, on exit, delete this scope's results unless saved with `keep`."""
    with bulk_writes(spark), scratch_scope(spark):
        yield


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it outlives the enclosing `workspace`."""
    with outside_scope():
        return materialize(rows)

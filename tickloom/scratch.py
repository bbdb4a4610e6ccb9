"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized as Parquet. This truncates lineage in a way that survives
executor loss, and provides a measured size for deciding whether to broadcast a result.
"""

from __future__ import annotations

import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tickloom.sources.filesystem import ManagedFolder

_OBSERVATION_SECONDS = 2

_run_folders: dict[str, ManagedFolder] = {}
_run_folders_lock = threading.Lock()
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _current_folder(spark: SparkSession) -> ManagedFolder:
    if scope_folder := _scope.get():
        return scope_folder
    with _run_folders_lock:
        app_id = spark.sparkContext.applicationId
        if app_id not in _run_folders:
            _run_folders[app_id] = ManagedFolder(
                spark, shared_folder(spark), "tickloom"
            )
            _run_folders[app_id].remove_at_exit()
        return _run_folders[app_id]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or application ends."""
    return f"{_current_folder(spark).path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams do not leak storage."""
    folder = ManagedFolder(spark, _current_folder(spark).path, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@contextmanager
def outside_scope() -> Iterator[None]:
    """Retain the block's scratch data until the application ends, even within a `scratch_scope`."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame in scratch storage, with the metrics collected while writing it."""

    path: str
    frame: DataFrame
    row_count: int
    byte_count: int
    metrics: dict[str, Any]
    home: ManagedFolder

    def discard(self) -> None:
        """Delete the backing files now. The DataFrame must not be read afterwards."""
        self.home.remove(self.path.removeprefix(f"{self.home.path}/"))

    def where(self, condition: Column | str) -> MaterializedResult:
        """Filter the rows. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: str) -> MaterializedResult:
        """Select a subset of columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def renamed(self, **new_names: str) -> MaterializedResult:
        return replace(self, frame=self.frame.withColumnsRenamed(new_names))


def store(
    rows: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> MaterializedResult:
    """Materialize `rows`, collecting their size and any aggregate `metrics` in the same pass.

    If `spark` is given, the result is read back in that session, which detaches it from a
    streaming query's own session.
    """
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
    )
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.sum(F.lit(row_bytes)).alias("byte_count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "rows")
    metric_values = observe(
        rows, lambda observed_df: observed_df.write.parquet(path), *agg_exprs
    )
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    metric_values = metric_values or materialized_df.agg(*agg_exprs).first().asDict()
    sizes = metric_values.pop("row_count"), metric_values.pop("byte_count") or 0
    return MaterializedResult(
        path, materialized_df, *sizes, metric_values, _current_folder(spark)
    )


def observe(
    rows: DataFrame, action: Callable[[DataFrame], None], *metrics: Column
) -> dict[str, Any] | None:
    """Run `action` on `rows` and return the aggregate `metrics` observed in the same pass.

    Metrics arrive through a listener event that a busy cluster may drop. Return None in that case.
    """
    observation = Observation()
    action(rows.observe(observation, *metrics))
    future = observation._jo.future()
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    return (
        observation.get
        if future.isCompleted() and observation._jo.getRow().size()
        else None
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once."""
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_materialized_results(results: Sequence[MaterializedResult]) -> DataFrame:
    """Read results that share a schema in a single scan, avoiding a large union."""
    first_df = results[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(result.path for result in results)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size, which compressed file sizes would understate."""
    if isinstance(data_type, StructType):
        return (
            sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + 16
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.coalesce(F.array_size(value), F.lit(0)).cast("long") * 8 + 16
    if isinstance(data_type, (ArrayType, MapType)):
        return _estimate_bytes(value.cast("string"), StringType())
    return 8

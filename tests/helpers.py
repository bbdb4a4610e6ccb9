"""Helpers for building test inputs, collecting results and injecting failures."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.recording import MESSAGE_COLUMNS

# 12:00 in Jerusalem.
START = datetime(2024, 1, 5, 10, tzinfo=timezone.utc)


def at(minutes: float = 0, **kwargs: float) -> datetime:
    return START + timedelta(minutes=minutes, **kwargs)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    return SparkSession.active().createDataFrame(
        arrow_table(rows, schema_ddl), schema_ddl
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in order, converting timezone-aware timestamps to UTC."""
    return list(
        zip(
            *(
                _normalize_timestamps(column).to_pylist()
                for column in df.toArrow().columns
            )
        )
    )


def _normalize_timestamps(column: pa.ChunkedArray) -> pa.ChunkedArray:
    is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
    return column.cast(pa.timestamp("us", "UTC")) if is_tz_aware else column


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(collect_rows(df)) == Counter(expected)


def make_messages_df(*messages: tuple, partition: int = 0) -> DataFrame:
    """Build a DataFrame from (offset, time, payload), JSON-encoding payloads except bytes or None."""

    def encode_payload(payload: object) -> bytes | None:
        is_raw = payload is None or isinstance(payload, bytes)
        return payload if is_raw else json.dumps(payload).encode()

    rows = [
        (offset, partition, time, encode_payload(payload))
        for offset, time, payload in messages
    ]
    return frame(rows, MESSAGE_COLUMNS)


def spot(base: object, amount: object, quote_currency: object = "ORU") -> dict:
    return {"data": {"base": base, "currency": quote_currency, "amount": amount}}


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def data_files(root: str | Path) -> set[Path]:
    part_files = (path.relative_to(root) for path in Path(root).rglob("part-*"))
    return {path for path in part_files if not path.parts[0].startswith(("_", "."))}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list filled on exit with the physical plan of every query and write in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    plans, baseline_id = [], get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans += (
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    )


@contextmanager
def recorded_task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list filled on exit with the task count of every stage that ran in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, sorted({stage for job in jobs for stage in job.stageIds})
    )
    task_counts += (
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    )


@contextmanager
def stop_after(target: object, method: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure once `target.method` completes `calls` times; expect the block to raise."""
    original, results = getattr(target, method), []

    def failing_wrapper(*args, **kwargs):
        if len(results) < calls:
            results.append(original(*args, **kwargs))
        if len(results) >= calls:
            raise RuntimeError("staged stop")
        return results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged stop"
    ):
        patch.setattr(target, method, failing_wrapper)
        yield

"""Helpers for building a Spark session and reading or temporarily overriding its configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Micro-batches and iterative jobs run many small queries. These settings reduce per-query overhead
# from capturing Python call sites, rendering the plan and recompiling the same generated code.
LEAN_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Maps (session, config key) to the original value followed by the active overrides.
_conf_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_stacks_lock = threading.Lock()


def build_session(app_name: str = "tickloom") -> SparkSession:
    """Return the active session, or create one with the master and resources from spark-submit."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name).config(map=LEAN_SETTINGS).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the block, restoring each once no thread is overriding it."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _conf_stacks_lock:
        conf_stack = _conf_stacks.setdefault((spark, key), [spark.conf.get(key, None)])
        spark.conf.set(key, value)
        conf_stack.append(value)
    try:
        yield
    finally:
        with _conf_stacks_lock:
            del conf_stack[conf_stack.index(value, 1)]
            if conf_stack[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, conf_stack[-1])
            if len(conf_stack) == 1:
                del _conf_stacks[spark, key]

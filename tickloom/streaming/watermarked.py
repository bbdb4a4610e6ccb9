"""Run watermarked streams without silently dropping late data.

Spark drops rows whose state has already been evicted. These helpers also route the input messages
around the stateful operator, and write any that it fully or partially drops to a side table.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.scratch import cached
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.folders import BatchTable, FolderTable
from tickloom.sources.recording import MESSAGE_COLUMNS
from tickloom.sources.tables import TableSpec
from tickloom.streaming.runner import MicroBatch, Schedule, start_batches

LATE_MESSAGES = TableSpec("late_messages", MESSAGE_COLUMNS)


def late_messages(table: FolderTable) -> BatchTable:
    """Return the side table of late messages for `table`, stored in a sibling directory."""
    return BatchTable(table.spark, LATE_MESSAGES, f"{table.path}_late")


def start_append_stream(
    results: DataFrame,
    messages: DataFrame,
    expiry: Column,
    table: FolderTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Append final `results` exactly once. A message is late if the watermark has reached `expiry`."""
    batch_table = BatchTable(table.spark, table.spec, table.path)
    return _start(
        results, messages, expiry, batch_table.write, table, schedule, "append"
    )


def start_upsert_stream(
    results: DataFrame,
    messages: DataFrame,
    expiry: Column,
    table: FolderTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Like `start_append_stream`, but upsert the groups updated by each micro-batch."""
    return _start(
        results,
        messages,
        expiry,
        lambda df, _: table.upsert(df),
        table,
        schedule,
        "update",
    )


def _start(
    results: DataFrame,
    messages: DataFrame,
    expiry: Column,
    write_fn: Callable[[DataFrame, str], None],
    table: FolderTable,
    schedule: Schedule,
    output_mode: str,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_late = F.col("expiry") <= _get_late_event_watermark(
            table.spark, schedule, batch
        )
        with cached(batch_df.where(F.isnotnull("result") | is_late)) as output_df:
            result_count, late_count = output_df.agg(
                F.count("result"), F.count("message")
            ).first()
            if late_count:
                late_df = output_df.where("message IS NOT NULL").select("message.*")
                late_messages(table).write(late_df, batch.name)
            if result_count:
                write_fn(
                    output_df.where("result IS NOT NULL").select("result.*"), batch.name
                )

    message_struct = F.struct(*LATE_MESSAGES.schema.names).alias("message")
    combined_df = results.select(
        F.struct(*table.spec.schema.names).alias("result")
    ).unionByName(
        messages.select(message_struct, F.unix_micros(expiry).alias("expiry")),
        allowMissingColumns=True,
    )
    return start_batches(combined_df, process_batch, schedule, output_mode)


def _get_late_event_watermark(
    spark: SparkSession, schedule: Schedule, batch: MicroBatch
) -> int:
    """Return the previous batch's watermark in microseconds, which Spark uses to drop late rows."""
    if not batch.number:
        return 0
    offset_log_path = f"{schedule.checkpoint}/offsets/{batch.number - 1}"
    _, metadata, *_ = (
        FileSystem(spark, offset_log_path).read_text(offset_log_path).splitlines()
    )
    return json.loads(metadata)["batchWatermarkMs"] * 1000

"""Recordings: snapshots of a deployment's feeds and data stores, each saved as `NAME.parquet`.

The named queries run against a recording, so every job is reproducible without a broker, a
database or the system clock.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Local wall-clock time at which the recording ended, used in place of the current time.
RECORDING_END = datetime(2024, 3, 30, 19, 20)

MESSAGE_COLUMNS = (
    "msg_offset bigint, msg_partition bigint, sent_at timestamp, msg_value binary"
)

SCHEMAS = {
    "api_responses": "poll_id bigint, polled_at timestamp, http_status int, response_body string",
    "snapshot_messages": MESSAGE_COLUMNS,
    "spot_messages": MESSAGE_COLUMNS,
    "tick_lines": "file_id bigint, line_no bigint, arrived_at timestamp, line_text string",
    "landed_json": "file_id bigint, line_no bigint, hour_dir string, line_text string",
    "landed_ticks": (
        "currency string, rate string, ts timestamp, hour_dir string, file_id bigint,"
        " landed_at timestamp"
    ),
    "raw_rates": "id bigint, currency string, rate float, ts timestamp",
    "process_log": "insert_timestamp timestamp_ntz",
    "archived_json": "file_id bigint, line_no bigint, hour_dir string, line_text string",
    "stored_summary": (
        "hour_start timestamp_ntz, currency string, average_rate double, min_rate float,"
        " max_rate float"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the recording in `data_dir`, inferring the schema if not in `SCHEMAS`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))

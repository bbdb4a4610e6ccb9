"""Preview, profile and validate ticks in the landing zone."""

from __future__ import annotations

import logging
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.defaults import LOCAL_ZONE
from tickloom.functions.binding import evaluate_once
from tickloom.functions.rates import (
    is_finite,
    validate_quote,
    parse_double,
    parse_float,
)
from tickloom.functions.times import (
    parse_partition_hour,
    from_local_epoch_hour,
    local_epoch_hour,
)
from tickloom.operators.statistics import tick_count
from tickloom.sources.folders import BatchTable
from tickloom.sources.landing import TICK_COLUMNS
from tickloom.sources.tables import TableSpec

logger = logging.getLogger(__name__)

VALID_TICKS = TableSpec(
    "valid_ticks", f"file_id bigint, {TICK_COLUMNS}, rate_value float NOT NULL"
)
REJECTED_TICKS = TableSpec(
    "rejected_ticks", f"file_id bigint, {TICK_COLUMNS}, verdict string"
)


def preview_parquet(spark: SparkSession, path: str, num_rows: int = 20) -> DataFrame:
    """Log the schema of the Parquet data at `path` and return the latest ticks with row numbers.

    If the files have no `landed_at` column, rows are sorted by the remaining columns.
    """
    ticks = spark.read.option("recursiveFileLookup", "true").parquet(path)
    logger.info("schema of %s: %s", path, ticks.schema.simpleString())

    def get_existing_columns(*names: str) -> list[str]:
        return [name for name in names if name in ticks.columns]

    sort_cols = [
        *map(F.desc_nulls_last, get_existing_columns("landed_at", "file_id")),
        *map(
            F.asc_nulls_last, get_existing_columns("ts", "currency", "rate", "hour_dir")
        ),
    ]
    row_no = F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no")
    output_cols = get_existing_columns("currency", "rate", "ts", "hour_dir", "file_id")
    return ticks.orderBy(*sort_cols).limit(num_rows).select(row_no, *output_cols)


def profile_folders(ticks: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Count files, currencies, ticks, null rates, and misfiled and late ticks per partition."""
    file_keys = ("hour_dir", "file_id", "tick_hour", "landed_hour")
    partition_hour = parse_partition_hour("hour_dir")

    def count_ticks_if(condition: Column, count_col: str = "ticks") -> Column:
        return F.sum(
            F.when(F.col("is_file") & condition, F.col(count_col)).otherwise(0)
        )

    return (
        ticks.withColumn("tick_hour", local_epoch_hour("ts", zone))
        .withColumn("landed_hour", local_epoch_hour("landed_at", zone))
        .groupingSets([file_keys, ("hour_dir", "currency")], *file_keys, "currency")
        .agg(
            (F.grouping("currency") == 1).alias("is_file"),
            F.count("*").alias("ticks"),
            F.count_if(F.isnull("rate")).alias("null_rates"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
        .groupBy("hour_dir")
        .agg(
            F.count_distinct("file_id").alias("file_count"),
            F.count("currency").alias("currency_count"),
            count_ticks_if(F.lit(True)).alias("tick_count"),
            count_ticks_if(F.lit(True), "null_rates").alias("null_rate_count"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
            count_ticks_if(from_local_epoch_hour("tick_hour") != partition_hour).alias(
                "misfiled_count"
            ),
            count_ticks_if(from_local_epoch_hour("landed_hour") > partition_hour).alias(
                "late_count"
            ),
        )
    )


def with_validation_result(ticks: DataFrame) -> DataFrame:
    """Add `rate_value` (the rate as a float) and `verdict` (database constraint check result)."""
    parsed_df = ticks.withColumn("rate_value", evaluate_once(parse_float("rate")))
    return parsed_df.withColumn(
        "verdict", validate_quote("currency", "rate", "rate_value")
    )


def validate_ticks(
    ticks: DataFrame, valid: BatchTable, rejected: BatchTable, batch_id: str
) -> None:
    """Split `ticks` into typed and quarantine tables. Rerunning a batch overwrites its output."""
    validated_df = with_validation_result(ticks)
    valid.write(validated_df.where(F.col("verdict") == "valid"), batch_id)
    rejected.write(validated_df.where(F.col("verdict") != "valid"), batch_id)


def audit_precision(ticks: DataFrame) -> DataFrame:
    """Measure precision loss per currency from storing finite, non-zero rates as 32-bit floats."""
    double_rate = F.col("exact")
    float_rate = F.col("stored")
    row_count = F.col("rows")
    relative_error = F.when(
        is_finite(float_rate), F.abs(float_rate - double_rate) / F.abs(double_rate)
    )
    return (
        ticks.select("currency", evaluate_once(parse_double("rate")).alias("exact"))
        .where(is_finite(double_rate) & (double_rate != 0))
        .groupBy("currency", "exact")
        .agg(F.count("*").alias("rows"))
        .withColumn("stored", double_rate.cast("float"))
        .groupBy("currency")
        .agg(
            F.sum(row_count).alias("rate_count"),
            F.sum(F.when(is_finite(float_rate), 0).otherwise(row_count)).alias(
                "overflow_count"
            ),
            F.sum(F.when(float_rate == 0, row_count).otherwise(0)).alias(
                "underflow_count"
            ),
            F.count("*").alias("distinct_doubles"),
            F.count_distinct(float_rate).alias("distinct_floats"),
            F.max(relative_error).alias("max_relative_error"),
        )
    )


def find_spelling_variants(ticks: DataFrame) -> DataFrame:
    """Find currency code variants that differ only in surrounding spaces or ASCII case."""
    canonical_code = F.translate(F.trim("currency"), ascii_lowercase, ascii_uppercase)
    code_window = Window.partitionBy("canonical_code")
    frequency_rank = F.row_number().over(
        code_window.orderBy(F.desc("tick_count"), "currency")
    )
    return (
        ticks.groupBy("currency")
        .agg(tick_count())
        .select(
            "currency",
            evaluate_once(canonical_code).alias("canonical_code"),
            "tick_count",
        )
        .where(F.col("canonical_code") != "")
        .withColumns(
            {
                "is_main": frequency_rank == 1,
                "spellings": F.count("*").over(code_window),
            }
        )
        .where(F.col("spellings") > 1)
        .drop("spellings")
    )

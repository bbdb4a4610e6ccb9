"""Duplicate detection for files in the landing zone and quotes in the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_lookup
from tickloom.operators.statistics import tick_count
from tickloom.scratch import materialize


def find_replayed_files(ticks: DataFrame) -> DataFrame:
    """Return (file_id, original_file_id, tick_count) for each file that duplicates an earlier one.

    These are batches that an ingest job replayed after a restart. Files are compared by tick count
    and two independent sums of 64-bit tick hashes, which avoids collecting each file's ticks.
    """
    hash_columns = ("currency", F.isnull("rate"), "rate", "ts")
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_columns).cast("decimal(20, 0)"))
        for seed in range(2)
    )
    join_keys = ["tick_count", "fingerprint"]
    files = materialize(
        ticks.groupBy("file_id").agg(
            tick_count(),
            F.concat_ws(":", *(total.cast("string") for total in hash_sums)).alias(
                "fingerprint"
            ),
            F.min("landed_at").alias("landed_at"),
        )
    )
    original_file_id = F.min(F.struct("landed_at", "file_id"))["file_id"].alias(
        "original_file_id"
    )
    originals = (
        files.groupBy(*join_keys)
        .agg(original_file_id, F.count("*").alias("files"))
        .where("files > 1")
    )
    return (
        join_lookup(files, originals, join_keys, key_rows="files")
        .where("file_id != original_file_id")
        .select("file_id", "original_file_id", "tick_count")
    )


def find_repeated_quotes(quotes: DataFrame) -> DataFrame:
    """Label each non-unique (currency, ts) key a "duplicate", or a "conflict" if rates differ."""
    finding = F.when(F.col("min_rate") == F.col("max_rate"), "duplicate").otherwise(
        "conflict"
    )
    return (
        quotes.where(F.col("ts").isNotNull())
        .groupBy("currency", "ts")
        .agg(
            F.count("*").alias("quote_count"),
            F.min("id").alias("first_id"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .where(F.col("quote_count") > 1)
        .withColumn("finding", finding)
    )

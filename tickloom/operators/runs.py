"""Detection of consecutive rows with the same rate per currency (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.ordered import BLOCK, RangeBlocks

_BOUNDARY_BUCKET = -1


def equal_rate_runs(
    rows: DataFrame, blocks: RangeBlocks, keep: Column | None = None
) -> DataFrame:
    """One row per longest run of equal `rate` among a currency's (id, currency, rate, ts) rows.

    The columns are currency, rate, first_id, run_start, run_end, quote_count and next_start, the
    start of the run that follows. `keep` is a condition on the first six that selects runs.

    Runs are first formed within each block. Only those that touch a block's edge can go on in
    the next block, so only they, two per block, meet in one window per currency.
    """
    keep = F.lit(True) if keep is None else keep
    block_window = Window.partitionBy("currency", BLOCK).orderBy(*blocks.columns)
    is_run_start = ~F.col("rate").eqNullSafe(F.lag("rate").over(block_window))
    is_run_end = F.col("rate") != F.lead("rate").over(block_window)
    partial_runs = (
        blocks.assign(rows)
        .withColumns(
            {
                "piece": F.count_if(is_run_start).over(block_window),
                "first_id": F.when(is_run_start, F.col("id")),
                "next_start": F.when(is_run_end, F.lead("ts").over(block_window)),
            }
        )
        .groupBy("currency", BLOCK, "piece")
        .agg(*_run_aggregates("ts", "ts", F.lit(1)))
    )

    is_boundary_run = (F.col("piece") == 1) | F.col("next_start").isNull()
    bucket_window = Window.partitionBy("currency", "lane")
    merge_window = bucket_window.orderBy(BLOCK, "piece")
    is_continuation = (F.col("piece") == 1) & F.col("rate").eqNullSafe(
        F.lag("rate").over(merge_window)
    )
    next_run_start = F.lead("run_start").over(bucket_window.orderBy("run"))
    return (
        partial_runs.where(is_boundary_run | keep)
        .withColumn(
            "lane", F.when(is_boundary_run, _BOUNDARY_BUCKET).otherwise(F.col(BLOCK))
        )
        .withColumns(
            {
                "run": F.count_if(~is_continuation).over(merge_window),
                "first_id": F.when(~is_continuation, F.col("first_id")),
            }
        )
        .groupBy("currency", "lane", "run")
        .agg(*_run_aggregates("run_start", "run_end", F.col("quote_count")))
        .withColumn("next_start", F.coalesce("next_start", next_run_start))
        .where(keep)
        .drop("lane", "run")
    )


def _run_aggregates(start_col: str, end_col: str, quote_count: Column) -> list[Column]:
    return [
        F.max("rate").alias("rate"),
        F.max("first_id").alias("first_id"),
        F.min(start_col).alias("run_start"),
        F.max(end_col).alias("run_end"),
        F.sum(quote_count).alias("quote_count"),
        F.max("next_start").alias("next_start"),
    ]

"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue of documents in random order, reshuffled every epoch. A document's virtual
finish time is the cumulative word count of its queue, including that document, divided by the
source's target. Merging the queues by finish time keeps every prefix of the stream close to the
target proportions. The stream is then truncated at the total budget.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.selection import text_hash
from tickloom.llm.words import word_count
from tickloom.operators.lookup import join_lookup
from tickloom.operators.ordered import RangeBlocks, aggregate_preceding, with_running
from tickloom.scratch import materialize, store

_RANDOM_RANGE = 2**40


@dataclass(frozen=True)
class MixPlan:
    """A planned training stream. `row_id` is the join key between the two tables.

    `documents` has one row per input row: row_id, doc_id, text_hash, source, size, source_size
    and target.
    `stream` has one row per document occurrence: row_id, doc_id, source, size, epoch and position
    (the word offset in the stream).
    """

    documents: DataFrame
    stream: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with each row's occurrence count (`copies`) and words used (`taken`)."""
        copies_df = self.stream.groupBy("row_id").agg(F.count("*").alias("copies"))
        usage_df = self.documents.join(copies_df, "row_id", "left").fillna(
            {"copies": 0}
        )
        return usage_df.withColumn("taken", F.col("copies") * F.col("size"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Mix (doc_id, text, source) rows by `weights`, which has one (source, weight) row per source.

    The budget is `budget_share` of the total word count. It is allocated by weight, with each
    target capped at `max_epochs` times the source's size and the excess redistributed to the other
    sources. Documents are never split, so each source deviates from its target by less than its
    longest document. The budget is never exceeded, and the result is independent of partitioning.

    A null source is treated as a regular source. Sources without a positive weight and null or
    blank texts are never sampled. Duplicate rows and rows with null IDs count as separate
    documents. Other columns are ignored, and empty input returns no rows.
    """
    word_counts_df = docs.select(
        "doc_id", text_hash(), "source", word_count("text").alias("size")
    )
    doc_sizes = store(
        word_counts_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    targets_df = _compute_source_targets(
        doc_sizes.frame, weights, budget_share, max_epochs
    )
    documents_df = join_lookup(
        doc_sizes.frame, targets_df, ["source"], key_rows="rows"
    ).drop("rows")

    scheduled = store(_with_finish_times(documents_df, max_epochs, seed))
    finish_blocks = RangeBlocks.fit(scheduled.frame, "finish", "draw")
    stream_df = materialize(
        with_running(
            scheduled.frame,
            [],
            finish_blocks,
            position=aggregate_preceding(F.sum, "size"),
        )
        .fillna({"position": 0})
        .where("position + size <= budget")
        .select("row_id", "doc_id", "source", "size", "epoch", "position")
    )
    scheduled.discard()
    return MixPlan(documents_df.drop("queue", "budget"), stream_df)


def _compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit weight, up to each source's cap.

    Assuming that the first k sources to saturate are capped gives one candidate level per k. An
    incorrect k underestimates the level, so the maximum is the solution. The unpartitioned windows
    process only one row per source.
    """
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    positive_weights_df = weights.where("weight > 0").select(
        F.col("source").alias("weighted"), "weight"
    )
    sources_df = totals_df.join(
        positive_weights_df, F.col("source").eqNullSafe(F.col("weighted")), "left"
    )

    word_cap = F.col("source_size") * max_epochs
    window = Window.orderBy((word_cap / F.col("weight")).asc_nulls_last(), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = (
        F.sum(word_cap).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - word_cap
    )
    capped_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("weight")
    level = F.try_divide(
        F.col("budget") - capped_words,
        F.sum("weight").over(full_window) - capped_weight,
    )
    uncapped_target = F.coalesce(
        F.max("level").over(full_window) * F.col("weight"), F.lit(0)
    )
    return (
        sources_df.withColumn("queue", F.row_number().over(window))
        .withColumn("budget", F.sum("source_size").over(full_window) * budget_share)
        .withColumn("level", level)
        .withColumn("target", F.least(word_cap, uncapped_target).cast("double"))
        .select("source", "queue", "rows", "source_size", "target", "budget")
    )


def _with_finish_times(
    documents_df: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return one row per document occurrence, with its virtual finish time.

    Only occurrences that start before their source reaches its target are included.
    """
    num_epochs = F.least(
        F.ceil(F.col("target") / F.col("source_size")), F.lit(max_epochs)
    )
    random_key = F.pmod(
        F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash"), F.lit(_RANDOM_RANGE)
    )
    occurrences_df = (
        documents_df.where("size > 0 AND target > 0")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), num_epochs.cast("int") - 1))
        )
        .withColumn("draw", F.col("epoch") * _RANDOM_RANGE + random_key)
    )
    draw_blocks = RangeBlocks.fit(occurrences_df, "draw", "row_id")
    finish_time = (F.col("served") + F.col("size")) / F.col("target")
    return (
        with_running(
            occurrences_df,
            ["queue"],
            draw_blocks,
            served=aggregate_preceding(F.sum, "size"),
        )
        .fillna({"served": 0})
        .where("served < target")
        .withColumn("finish", finish_time)
        .select(
            "row_id", "doc_id", "source", "size", "epoch", "draw", "finish", "budget"
        )
    )

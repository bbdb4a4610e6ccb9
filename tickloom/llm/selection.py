"""Apply per-document decisions, computed on a narrow projection, to the full documents.

The decisions table has one row per document, with its key columns and `text_hash`. Rows that match
on all of these are treated as duplicates, and any one of them may represent the group. Only
decisions that change the row count are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_lookup
from tickloom.scratch import store


def text_hash() -> Column:
    """Hash the text to distinguish documents with a null or duplicate `doc_id`."""
    return F.xxhash64("text").alias("text_hash")


def keep_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of `docs` marked as `kept`, preserving all columns."""
    return _apply(docs, decisions, F.max("kept").cast("long"), ["doc_id"])


def repeat_documents(
    docs: DataFrame, decisions: DataFrame, identity: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Repeat each row of `docs` `copies` times, preserving all columns; 0 drops the row."""
    return _apply(docs, decisions, F.sum("copies"), identity)


def _apply(
    docs: DataFrame, decisions: DataFrame, target_count: Column, identity: Sequence[str]
) -> DataFrame:
    join_keys = [*identity, "text_hash"]
    counts = decisions.groupBy(*join_keys).agg(
        target_count.alias("times"), F.count("*").alias("rows")
    )
    changes = store(
        counts.where("times != rows"), repeats=F.count_if(F.col("rows") > 1)
    )

    keyed_docs = docs.select(*identity, text_hash(), F.struct("*").alias("doc"))
    joined = join_lookup(keyed_docs, changes, join_keys, "left", key_rows="rows")
    selected = joined.where("rows IS NULL OR rows = 1")
    if changes.metrics["repeats"]:
        selected = selected.unionByName(
            joined.where("rows > 1").dropDuplicates(join_keys)
        )
    num_copies = F.coalesce("times", F.lit(1))
    repeated = selected.where(num_copies > 0).select(
        "doc", F.explode(F.sequence(F.lit(1), num_copies))
    )
    return repeated.select("doc.*")

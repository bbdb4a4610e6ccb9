"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the
last return rows of `docs` with every column preserved, regardless of its name. Null texts are
treated as empty, null ids and sources as regular values, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.near_dedup import find_near_duplicates
from tickloom.llm.queries import (
    MIN_QUALITY,
    mix_for_training,
    pack_for_training,
    train_quality_model,
)
from tickloom.llm.selection import keep_documents, repeat_documents
from tickloom.scratch import store
from tickloom.sources.recording import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Keep all of them if none is labelled."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") >= MIN_QUALITY)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return keep_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (five-word shingles, Jaccard >= 80%)."""
    return keep_documents(docs, find_near_duplicates(docs, shingle_words=5, percent=80))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, returning each document zero to three times."""
    return repeat_documents(
        docs, mix_for_training(docs).usage(), identity=("doc_id", "source")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token ids."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = store(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.frame, output
    return docs

"""Queries that run each corpus operator on its full input table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.chat import expand_assistant_turns, parse_turns, trainable_text
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.katz import fit_and_score
from tickloom.llm.mixing import MixPlan, mix_sources
from tickloom.llm.near_dedup import find_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.quality_classifier import QualityModel, fit_quality_model
from tickloom.llm.top_k import exact_top_k, is_finite_vector
from tickloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tickloom.llm.warc import RESPONSE, read_records, write_archives
from tickloom.operators.lookup import join_lookup
from tickloom.scratch import materialize, scratch_path
from tickloom.sources.recording import read_table

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
MIN_QUALITY = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
END_ID = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its path template."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantized inner product."""
    quantized = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .where(is_finite_vector(F.col("embedding")))
        .select("vec_id", quantized.alias("vector"))
    )
    return exact_top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=4, percent=80).drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    index = write_archives(
        read_table(spark, data_dir, "pages"), scratch_path(spark, "archives")
    )
    payload_size = F.octet_length("payload").cast("long")
    records = materialize(
        read_records(index).withColumn("size", payload_size).drop("payload", "url")
    )

    revisit_counts = (
        records.groupBy(F.col("refers_to_record").alias("record_id")).count().dropna()
    )
    originals = (
        join_lookup(
            records.where(F.col("record_type") == RESPONSE),
            revisit_counts,
            ["record_id"],
        )
        .select("record_id", "page_id", "size", "count")
        .toDF("refers_to_record", "refers_to", "original_size", "count")
        .distinct()
    )
    non_revisits = records.where("refers_to_record IS NULL")
    revisits = records.where("refers_to_record IS NOT NULL")
    resolved_revisits = join_lookup(
        revisits, originals, ["refers_to_record"], "left", key_rows="count"
    )
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id",
        F.coalesce("size", "original_size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id",
        (_assign_fold(4) == 2).alias("held_out"),
        model.score("text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on 90% of documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model, scores = fit_and_score(docs, is_training=~held_out, order=2)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn in the conversations."""
    return expand_assistant_turns(read_table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = pack_for_training(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and select one per group to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    usage = mix_for_training(read_table(spark, data_dir, "documents")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def summarize_chat_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations into examples and compute counts and hashes per conversation.

    Turns are parsed from the example that contains the full conversation. Trainable text is
    extracted from all examples using their loss masks. formatted_chars is the total length of
    those examples.
    """
    examples = expand_assistant_turns(conversations, keep_unanswered=True)
    formatted_turns = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    parsed_examples = examples.withColumn(
        "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
    )
    replies = F.sort_array(
        F.collect_list(F.struct("n_turns", trainable_text().alias("reply")))
    )
    return (
        parsed_examples.groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("long").alias("n_turns"),
            F.max(F.sha2(F.array_join(formatted_turns, ""), 256)).alias("turns_sha256"),
            F.array_join(replies["reply"], "").alias("loss"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier, holding out a fixed 25% of the labels for evaluation."""
    return fit_quality_model(docs, labels.where(_assign_fold(4) != 2))


def mix_for_training(docs: DataFrame) -> MixPlan:
    """Mix sources with weights 1, 2, 3, 1, ... in name order; the budget is their total words."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().withColumn("weight", (rank - 1) % 3 + 1)
    return mix_sources(docs, weights, budget_share=1.0, max_epochs=3)


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production tokenizer, loaded from $TOKENIZER_DIR by default."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, SEQUENCE_LENGTH, END_ID)


def _assign_fold(count: int) -> Column:
    """Assign folds by CRC32 of doc_id so other tools can reproduce them. Null ids go to fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % count

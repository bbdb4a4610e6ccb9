"""Pack documents into training sequences, ordered along a space-filling curve.

Documents are tokenized once, range-sorted by Hilbert key and concatenated. Splitting the token
stream at every multiple of the sequence length fills all sequences except the last, and places
related documents in the same context window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tickloom.llm.arrays import (
    lengths_to_bounds,
    bounds_to_run_ids,
    pack,
    concat_ranges,
    iter_bounded_batches,
    unpack,
)
from tickloom.llm.hilbert import KEY_COUNT, compute_document_keys
from tickloom.llm.tokenizing import BroadcastTokenizer
from tickloom.llm.workspace import bulk_writes
from tickloom.operators.lookup import join_lookup
from tickloom.operators.ordered import RangeBlocks, aggregate_preceding, with_running
from tickloom.scratch import materialize, store

_NUM_PASSES = 16

_PIECE_COLUMNS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int, eos_id: int
) -> DataFrame:
    """Tokenize (doc_id, text) rows, append `eos_id` and split them into packed sequence pieces.

    Returns one row per piece with doc_id, start (token offset within the document), length,
    doc_tokens, sequence_id, offset (within the sequence) and ids (little-endian uint32).

    Null or empty text produces only the EOS token. Ties on the key are ordered by doc_id, nulls
    first. Duplicate rows are all packed, spread across different passes over the curve. Other
    columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    id_dtype = np.min_scalar_type(max(tokenizer.id_count - 1, eos_id))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text"):
            ids, bounds = tokenizer.encoder(id_dtype).encode(batch["text"])
            bounds_with_eos = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": compute_document_keys(ids, bounds),
                    "doc_tokens": np.diff(bounds_with_eos),
                    "ids": pack(np.insert(ids, bounds[1:], eos_id), bounds_with_eos),
                }
            )

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, id_dtype, sequence_length)
            for batch in iter_bounded_batches(batches, "ids")
        )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tokens = texts.mapInArrow(
        tokenize, "doc_id long, key long, doc_tokens long, ids binary"
    )
    with bulk_writes(spark):
        tokens = _spread_repeats_across_passes(
            materialize(tokens.withColumn("row_id", F.monotonically_increasing_id()))
        )
    range_blocks = RangeBlocks.fit(tokens, "key", "doc_id")
    with_positions = with_running(
        tokens, [], range_blocks, position=aggregate_preceding(F.sum, "doc_tokens")
    )
    return with_positions.fillna({"position": 0}).mapInArrow(
        split_documents, f"doc_id long, {_PIECE_COLUMNS}"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate pieces into rows of sequence_id, n_tokens, piece_offsets, doc_ids and input_ids.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """

    def unpack_token_ids(packed_ids: pa.Array) -> pa.Array:
        ids, bounds = unpack(packed_ids.flatten(), "<i4")
        offsets = packed_ids.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            bounds[offsets - offsets[0]].astype(np.int32), ids
        )

    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    ids = F.arrow_udf(unpack_token_ids, ArrayType(IntegerType()))("pieces.ids")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.concat(ids, F.array_repeat(F.lit(pad_id), pad_length.cast("int"))).alias(
            "input_ids"
        ),
    )


def _spread_repeats_across_passes(tokens: DataFrame) -> DataFrame:
    """Move duplicate rows to later passes over the curve so that copies are not adjacent.

    Up to `_NUM_PASSES` copies are numbered in one window partition. Larger duplicate groups are
    first salted into subgroups of about that size, since they cannot be fully separated anyway.
    """
    duplicate_keys = ["doc_id", "key"]
    duplicate_counts = store(tokens.groupBy(*duplicate_keys).count().where("count > 1"))
    if not duplicate_counts.row_count:
        return tokens
    salt = F.pmod(F.xxhash64("row_id"), F.ceil(F.col("count") / _NUM_PASSES))
    copy_number = F.row_number().over(
        Window.partitionBy(*duplicate_keys, salt).orderBy("row_id")
    )
    duplicates = join_lookup(
        tokens.select(*duplicate_keys, "row_id"),
        duplicate_counts,
        duplicate_keys,
        key_rows="count",
    )
    pass_numbers = duplicates.select(
        "row_id", ((copy_number - 1) % _NUM_PASSES).alias("lap")
    ).where("lap > 0")
    shifted_key = F.col("key") + F.coalesce("lap", F.lit(0)) * KEY_COUNT
    return join_lookup(tokens, pass_numbers, ["row_id"], "left", key_rows=1).withColumn(
        "key", shifted_key
    )


def _split_into_pieces(
    docs: pa.RecordBatch, id_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    doc_starts = docs["position"].to_numpy()
    doc_tokens = docs["doc_tokens"].to_numpy()
    doc_ends = doc_starts + doc_tokens
    first_sequence_ids = doc_starts // sequence_length
    piece_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1
    doc_indices = bounds_to_run_ids(lengths_to_bounds(piece_counts))
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": pack(
                unpack(docs["ids"], id_dtype)[0].astype("<u4"),
                lengths_to_bounds(piece_lengths),
            ),
        }
    )

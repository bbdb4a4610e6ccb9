"""Build a corpus vocabulary and encode texts as compact blocks of token ids."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    lengths_to_bounds,
    uint64_rows_to_bytes,
    pack,
    concat_ranges,
    bytes_to_uint64_rows,
    run_sums,
    iter_bounded_slices,
    unpack,
)
from tickloom.llm.sharded import (
    ENTRY_COLUMNS,
    LookupRequest,
    Block,
    TableLayout,
    ShardedTable,
    look_up,
    map_blocks,
    shard_count,
    merge_partial_sums,
)
from tickloom.llm.words import Words
from tickloom.scratch import MaterializedResult, store

# Id 0 is reserved for out-of-vocabulary words, since a lookup returns 0 for a missing key.
_START_ID, _FIRST_WORD_ID = 1, 2

DOCUMENT_COLUMNS = (
    "block long, doc_id array<long>, n_tokens array<long>, n_known array<long>,"
    " base_score array<double>"
)
RUN_COLUMNS = "ids binary, run_lengths binary, run_docs binary"

_FLAG_COLUMNS = "is_training array<boolean>"
_END_HASH = 0
_BLOCK_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class TokenRuns:
    """Runs of consecutive tokens, each from one document and prefixed by `history` context tokens.

    `ids` are opaque values with the minimum byte width needed for the vocabulary.
    """

    ids: np.ndarray
    lengths: np.ndarray
    docs: np.ndarray
    history: int

    @classmethod
    def read(cls, block: Block, id_bytes: int, history: int) -> TokenRuns:
        lengths, docs = (
            unpack(block[name], np.int64)[0] for name in ("run_lengths", "run_docs")
        )
        return cls(unpack(block["ids"], f"V{id_bytes}")[0], lengths, docs, history)

    def columns(self) -> dict[str, pa.Array]:
        return {
            "ids": pack(self.ids),
            "run_lengths": pack(self.lengths),
            "run_docs": pack(self.docs),
        }

    def grams(self, n: int, skip: int = 0) -> np.ndarray:
        """Return the key of the n-gram ending `skip` positions before each token."""
        id_bytes = self.ids.itemsize
        starts = (self._positions() - (skip + n - 1)) * id_bytes
        return bytes_to_uint64_rows(self.ids.view(np.uint8), starts, n * id_bytes)

    def doc_sums(self, values: np.ndarray, doc_count: int) -> np.ndarray:
        """Sum per-token values by document."""
        run_totals = run_sums(values, lengths_to_bounds(self.lengths), float)
        return np.bincount(self.docs, run_totals, doc_count).astype(float)

    def only(self, selection: np.ndarray) -> TokenRuns:
        """Return each selected token as a separate run, with its context."""
        ids = self.ids.take(
            self._positions()[selection][:, None] + np.arange(-self.history, 1)
        )
        docs = np.repeat(self.docs, self.lengths)[selection]
        return TokenRuns(ids.ravel(), np.ones_like(docs), docs, self.history)

    def _positions(self) -> np.ndarray:
        return concat_ranges(
            lengths_to_bounds(self.lengths + self.history)[:-1] + self.history,
            self.lengths,
        )


def tokenize_into_blocks(
    docs: DataFrame, is_training: Column | bool
) -> MaterializedResult:
    """Tokenize (doc_id, text) rows into blocks of about a million tokens and record token counts.

    A document's tokens are its ASCII-lowercased words followed by an end token. Blocks are
    dictionary-encoded: each stores the 64-bit hashes of its distinct tokens and, for every token,
    an index into that dictionary.
    """

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"], _BLOCK_BYTES):
                words = Words.of(batch["text"][row_slice], lower=True)
                hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH)
                encoded = pa.array(hashes).dictionary_encode()
                yield pa.record_batch(
                    {
                        "doc_id": to_list_array(batch["doc_id"][row_slice]),
                        "n_tokens": to_list_array(words.counts + 1),
                        "is_training": to_list_array(batch["is_training"][row_slice]),
                        "keys": pack(encoded.dictionary.to_numpy()),
                        "places": pack(encoded.indices.to_numpy()),
                    }
                )

    training_flag = F.coalesce(F.lit(is_training), F.lit(False)).alias("is_training")
    blocks = docs.select(
        F.col("doc_id").cast("long"), "text", training_flag
    ).mapInArrow(
        tokenize_partition,
        f"doc_id array<long>, n_tokens array<long>, {_FLAG_COLUMNS}, keys binary, places binary",
    )
    training_counts = F.zip_with(
        "n_tokens", "is_training", lambda count, flag: count * flag.cast("int")
    )
    return store(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        tokens=_sum_array_counts(F.col("n_tokens")),
        training_tokens=_sum_array_counts(training_counts),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Frequencies and ids of `size` distinct tokens, counted over `tokens` total occurrences."""

    table: ShardedTable
    tokens: int
    size: int
    id_bytes: int

    @classmethod
    def count(cls, blocks: MaterializedResult) -> Vocabulary:
        """Build the vocabulary from the training documents in `tokenize_into_blocks` output."""
        token_count = blocks.metrics["training_tokens"]
        layout = TableLayout(
            shard_count(blocks.frame.sparkSession, token_count), key_bytes=8
        )

        def count_words(block: Block) -> pa.Table:
            counts = np.bincount(
                unpack(block["places"], np.uint32)[0][training_tokens(block)]
            )
            seen = np.flatnonzero(counts)
            return layout.partial_sums(layout.keys(block)[seen], counts[seen, None])

        def assign_ids(shard: Block) -> pa.Table:
            counts = layout.values(shard)
            first_id = _FIRST_WORD_ID + shard["shard"][0].as_py()
            ids = first_id + np.arange(len(counts)) * layout.shards
            values = pack(np.column_stack([counts, ids]))
            return pa.table(
                {"shard": shard["shard"], "keys": shard["keys"], "values": values}
            )

        shard_size = F.shiftright(F.octet_length("keys"), 3)
        counts = store(
            merge_partial_sums(
                map_blocks(blocks.frame, count_words, ENTRY_COLUMNS), layout
            ),
            size=F.sum(shard_size),
            fullest=F.max(shard_size),
        )
        counts_with_ids = store(map_blocks(counts.frame, assign_ids, ENTRY_COLUMNS))
        counts.discard()
        id_count = (counts.metrics["fullest"] or 0) * layout.shards + _FIRST_WORD_ID
        table = ShardedTable(
            counts_with_ids.frame, TableLayout(layout.shards, key_bytes=8, columns=2)
        )
        return cls(
            table,
            token_count,
            counts.metrics["size"] or 0,
            math.ceil(id_count.bit_length() / 8),
        )

    def counts_by_id(self, layout: TableLayout) -> DataFrame:
        """Return the token counts as partial sums keyed by token id."""
        vocab_layout = self.table.layout

        def rekey(shard: Block) -> pa.Table:
            values = vocab_layout.values(shard)
            return layout.partial_sums(values[:, 1:].astype(np.uint64), values[:, :1])

        return map_blocks(self.table.rows, rekey, ENTRY_COLUMNS)

    def encode(
        self, blocks: MaterializedResult, history: int, smoothing: float = 0.1
    ) -> MaterializedResult:
        """Encode `tokenize_into_blocks` output as `TokenRuns`, with one run per document.

        Each run is left-padded with `history` start tokens. Each document also gets n_known, its
        number of in-vocabulary tokens, and base_score, its log10 probability under a unigram model
        with additive `smoothing`.
        """
        id_bytes = self.id_bytes
        layout = self.table.layout
        smoothed_total = self.tokens + smoothing * (self.size + 1)

        def encode_block(block: Block, entries: np.ndarray) -> pa.Table:
            (counts, ids), indices = entries.T, unpack(block["places"], np.uint32)[0]
            lengths = block["n_tokens"][0].values.to_numpy()
            bounds = lengths_to_bounds(lengths)
            log_probs = np.log10((counts + smoothing) / smoothed_total)
            padded_indices = np.insert(
                indices, np.repeat(bounds[:-1], history), len(ids)
            )
            token_ids = uint64_rows_to_bytes(
                np.append(ids, _START_ID).astype("<u8"), id_bytes
            ).take(padded_indices)
            return pa.table(
                {
                    **{name: block[name] for name in ("block", "doc_id", "n_tokens")},
                    "n_known": to_list_array(run_sums((counts > 0)[indices], bounds)),
                    "base_score": to_list_array(
                        run_sums(log_probs[indices], bounds, float)
                    ),
                    **TokenRuns(
                        token_ids, lengths, np.arange(len(lengths)), history
                    ).columns(),
                    "is_training": block["is_training"],
                }
            )

        requests = [LookupRequest(self.table, slice(None), layout.keys)]
        schema = f"{DOCUMENT_COLUMNS}, {RUN_COLUMNS}, {_FLAG_COLUMNS}"
        return look_up(
            blocks.frame, blocks.metrics["tokens"], requests, encode_block, schema
        )


def training_tokens(block: Block) -> np.ndarray:
    """Return a boolean mask of the block's tokens that belong to training documents."""
    flags, lengths = (
        np.asarray(block[name][0].values) for name in ("is_training", "n_tokens")
    )
    return np.repeat(flags, lengths)


def to_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    """Wrap `values` in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def _sum_array_counts(counts: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.sum(F.aggregate(counts, zero, lambda total, count: total + count)), zero
    )

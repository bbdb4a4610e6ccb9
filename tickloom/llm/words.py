"""Vectorized whitespace tokenization and word hashing.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. These delimiters are single bytes in UTF-8, so texts never need to be decoded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickloom.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    splitmix64_mix,
    iter_bounded_slices,
    unpack,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as ranges into a shared byte buffer.

    Text `n` starts at byte offset `text_bounds[n]` and ends with an appended space. Its words
    start at word index `bounds[n]`.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Tokenize `texts`, optionally lowercasing ASCII letters. Nulls are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", " "
        )
        data, text_bounds = unpack(padded, np.uint8)
        is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = edges[::2].copy()
        lengths = edges[1::2] - edges[::2]
        return cls(data, text_bounds, starts, lengths, starts.searchsorted(text_bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processed in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return splitmix64_mix(
                windows[starts] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
            )

        hashes = (
            hash_chunks(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        positional_hashes = splitmix64_mix(
            tail_hashes + offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            positional_hashes, lengths_to_bounds(tail_counts)[:-1]
        )
        return hashes


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""

    def count(texts: pa.Array) -> pa.Array:
        chunks = [
            Words.of(texts[row_slice]).counts
            for row_slice in iter_bounded_slices(texts)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return F.arrow_udf(count, LongType())(text)

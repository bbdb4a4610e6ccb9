"""Shingle sets, b-bit MinHash signatures, and the bucket keys used to find candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_start_mask,
    run_sums,
    splitmix64_mix,
    unpack,
)
from tickloom.llm.words import GOLDEN_RATIO_64, Words

# The remaining high bits hold the text index, so a single sort orders every set in a batch.
_SHINGLE_BITS = 52
_PAIR_BATCH_SIZE = 8192
_MAX_CHUNK_SYMBOLS = 16


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word-shingle hashes of each text, and the bounds of each set.

    Supports up to 4096 texts. ASCII letters are lowercased. A text shorter than `shingle_words`
    words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(texts, lower=True)
    text_indices = np.arange(len(texts))
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], shingle_words - 1), 0
    )
    hashes = padded[: len(padded) - shingle_words + 1].copy()
    for shift in range(1, shingle_words):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]

    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = splitmix64_mix(
        hashes[
            concat_ranges(
                words.bounds[:-1] + text_indices * (shingle_words - 1), counts
            )
        ]
    )
    prefixes = text_indices.astype(np.uint64) << _SHINGLE_BITS
    sorted_keys = np.sort(
        np.repeat(prefixes, counts) | (shingles >> (64 - _SHINGLE_BITS))
    )
    distinct_keys = sorted_keys[run_start_mask(sorted_keys)]
    bounds = np.append(distinct_keys.searchsorted(prefixes), len(distinct_keys))
    return distinct_keys & (2**_SHINGLE_BITS - 1), bounds


def compute_set_digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest per set that identifies its contents, barring hash collisions."""
    hashes = splitmix64_mix(shingles + GOLDEN_RATIO_64)
    return np.column_stack(
        [
            run_sums(values, bounds, np.uint64)
            for values in (hashes, splitmix64_mix(hashes))
        ]
    )


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) of b-bit MinHash signatures.

    A signature has `chunks * chunk_symbols` symbols, each holding `bits` bits (up to 16) of one
    MinHash value. By the pigeonhole principle, two signatures within Hamming distance
    `max_distance` have a chunk with at most `errors` mismatches. Masking every combination of
    `errors` positions in every chunk therefore guarantees that they share a key.

    The defaults target a Jaccard threshold of 0.8 and allow 47 mismatches in 144 symbols. The miss
    rate is about 1 in 8,000 for pairs exactly at the threshold, and negligible at 0.85.
    """

    chunks: int = 24
    chunk_symbols: int = 6
    errors: int = 1
    bits: int = 12
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, similarity: float, max_miss_rate: float = 1 / 8000, max_symbols: int = 144
    ) -> HammingIndex:
        """Return the most selective index that stays within `max_miss_rate` at `similarity`.

        The index uses at most `max_symbols` symbols. Longer chunks produce fewer false-positive
        candidates, but tolerate a smaller Hamming distance.
        """
        for chunk_symbols in range(_MAX_CHUNK_SYMBOLS, 1, -1):
            index = cls(max_symbols // chunk_symbols, chunk_symbols)
            if index.miss_rate(similarity) <= max_miss_rate:
                return index
        raise ValueError(
            f"{max_symbols} symbols are too few for a similarity of {similarity}"
        )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.errors)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard `similarity` exceeds `max_distance`."""
        mismatch_prob = (1 - similarity) * (1 - 2**-self.bits)
        return 1 - sum(
            math.comb(self.symbols, n)
            * mismatch_prob**n
            * (1 - mismatch_prob) ** (self.symbols - n)
            for n in range(min(self.max_distance, self.symbols) + 1)
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one signature row per set. Each odd multiplier permutes the 32-bit integers."""
        multipliers = (
            np.random.default_rng(self.seed).integers(2**32, size=self.symbols) | 1
        )
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(bounds))
        min_hashes = np.zeros((self.symbols, len(bounds) - 1), np.uint64)
        permuted = np.empty_like(values)
        starts = bounds[non_empty]
        for row, multiplier in zip(min_hashes, multipliers.astype(np.uint32)):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return (splitmix64_mix(min_hashes.T) >> (64 - self.bits)).astype(
            np.uint16, order="C"
        )

    def read(self, column: pa.Array) -> np.ndarray:
        return unpack(column, np.uint16)[0].reshape(-1, self.symbols)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per signature, with a 64-bit key per chunk and set of masked positions."""
        position_prefixes = np.arange(1, self.symbols + 1, dtype=np.uint64) << 16
        symbol_hashes = splitmix64_mix(signatures + position_prefixes).reshape(
            -1, self.chunks, self.chunk_symbols
        )
        chunk_hashes = symbol_hashes.sum(axis=2)
        masked_positions = combinations(range(self.chunk_symbols), self.errors)
        keys = [
            chunk_hashes - symbol_hashes[:, :, positions].sum(axis=2)
            for positions in masked_positions
        ]
        return np.hstack(keys)

    def close_pairs(
        self,
        left: np.ndarray,
        right: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of signature pairs within `max_distance`, in bounded batches.

        Row n of `left` is compared with the `counts[n]` rows of `right` starting at `starts[n]`.
        """
        batch_ids = lengths_to_bounds(counts)[:-1] // _PAIR_BATCH_SIZE
        for rows in np.split(
            np.arange(len(left)), np.flatnonzero(run_start_mask(batch_ids))[1:]
        ):
            left_idx = np.repeat(rows, counts[rows])
            right_idx = concat_ranges(starts[rows], counts[rows])
            is_close = (
                np.count_nonzero(left[left_idx] != right[right_idx], axis=1)
                <= self.max_distance
            )
            yield left_idx[is_close], right_idx[is_close]

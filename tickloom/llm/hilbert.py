"""Map documents onto a Hilbert curve so that documents with similar words get nearby keys."""

from __future__ import annotations

import numpy as np

from tickloom.llm.arrays import splitmix64_mix

DIMENSIONS, BITS = 4, 11
KEY_COUNT = 2 ** (DIMENSIONS * BITS)

_HASH_BUCKETS = 512


def compute_document_keys(
    token_ids: np.ndarray, bounds: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the Hilbert key of each document's token IDs, as delimited by `bounds`.

    Each document becomes a vector of hashed token counts. The square roots of its relative
    frequencies form a unit vector, so a random projection is approximately normal on each axis.
    A sigmoid then spreads the projected values over the grid.
    """
    num_docs = len(bounds) - 1
    lengths = np.diff(bounds)
    token_buckets = (
        splitmix64_mix(np.arange(int(token_ids.max(initial=0)) + 1, dtype=np.uint64))
        % _HASH_BUCKETS
    )
    flat_indices = np.repeat(np.arange(num_docs) * _HASH_BUCKETS, lengths)
    flat_indices += token_buckets.astype(np.int16)[token_ids]
    vectors = np.bincount(flat_indices, minlength=num_docs * _HASH_BUCKETS).reshape(
        num_docs, _HASH_BUCKETS
    )

    projection = np.random.default_rng(seed).standard_normal(
        (DIMENSIONS, _HASH_BUCKETS)
    )
    projection -= projection.mean(axis=1, keepdims=True)
    points = np.einsum(
        "nb,db->nd", np.sqrt(vectors / np.maximum(lengths, 1)[:, None]), projection
    )
    grid_coords = (2**BITS / (1 + np.exp(-1.7 * points))).astype(np.int64)
    return compute_hilbert_keys(np.minimum(grid_coords, 2**BITS - 1), BITS)


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - is_set))
            axes[0] ^= swap_mask | (low_mask * is_set)
            axis ^= swap_mask

    keys = np.zeros(len(points), np.int64)
    parity = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = (keys << 1) | parity
    return keys

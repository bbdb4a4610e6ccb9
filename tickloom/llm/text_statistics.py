"""Document-level text statistics for quality filtering in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    bounds_to_run_ids,
    run_start_mask,
    run_sums,
    splitmix64_mix,
    iter_bounded_slices,
)
from tickloom.llm.words import WHITE_SPACE, Words

_BYTE_CLASSES = {
    "letters": (string.ascii_lowercase.encode() + bytes(range(128, 256))),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "spaces": WHITE_SPACE.replace("\n", "").encode(),
    "line_breaks": b"\n",
}

STATISTICS = (
    *_BYTE_CLASSES,
    "symbols",
    "log_words",
    "log_word_length",
    "log_word_length_deviation",
    "short_words",
    "words_without_initial_letter",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text: byte and word ratios, and three log-scaled values."""
    batch_stats = [
        _compute_batch_statistics(Words.of(texts[batch]))
        for batch in iter_bounded_slices(texts)
    ]
    return np.concatenate([np.empty((0, len(STATISTICS))), *batch_stats])


def _compute_batch_statistics(words: Words) -> np.ndarray:
    class_lookup = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        class_lookup[list(class_bytes)] = class_id
    class_ids = np.frombuffer(
        words.data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )
    byte_ratios = [
        run_sums(class_ids == class_id, words.text_bounds, np.int32)
        / np.diff(words.text_bounds)
        for class_id in range(len(_BYTE_CLASSES) + 1)
    ]

    word_counts = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return run_sums(values, words.bounds) / word_counts

    text_ids = bounds_to_run_ids(words.bounds)
    hashes = words.hashes()
    prev_hashes = np.where(run_start_mask(text_ids), 0, np.roll(hashes, 1))
    distinct_words, max_frequency = _count_distinct_and_max_frequency(
        hashes, text_ids, words.bounds
    )
    distinct_bigrams, _ = _count_distinct_and_max_frequency(
        splitmix64_mix(prev_hashes) + hashes, text_ids, words.bounds
    )
    mean_length = mean_per_text(words.lengths)
    return np.column_stack(
        [
            *byte_ratios,
            np.log1p(words.counts),
            np.log1p(mean_length),
            np.log1p(
                np.sqrt(np.maximum(mean_per_text(words.lengths**2) - mean_length**2, 0))
            ),
            mean_per_text(words.lengths <= 3),
            mean_per_text(class_ids[words.starts] > STATISTICS.index("capitals")),
            distinct_words / word_counts,
            np.maximum(max_frequency - 1, 0) / word_counts,
            mean_per_text(prev_hashes == hashes),
            distinct_bigrams / word_counts,
        ]
    )


def _count_distinct_and_max_frequency(
    hashes: np.ndarray, text_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the frequency of its most common hash."""
    sorted_keys = np.sort(text_ids << 40 | (hashes >> 24).view(np.int64))
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    max_frequency = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(
        max_frequency,
        text_ids[run_starts],
        np.diff(run_starts, append=len(sorted_keys)),
    )
    return np.diff(run_starts.searchsorted(bounds)), max_frequency

"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm.arrays import lengths_to_bounds, factorize, concat_ranges
from tickloom.llm.words import Words

_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 64
_PUNCTUATION = b".,;:!?"
_SEPARATOR = "\x01"
_PROBE_TEXT = "The  cat's Hat,\tand\n\nTHE end. A; Is: no! Élan? 12,5 x.y"


class BroadcastTokenizer:
    """A tokenizer definition, loaded once on the driver and broadcast to the workers."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.id_count = max(tokenizer.get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encoder(self, id_dtype: np.dtype) -> Encoder:
        """Return this worker's encoder, cached on the broadcast value for reuse across tasks."""
        worker_cache = self._shared.value
        if id_dtype not in worker_cache:
            worker_cache[id_dtype] = build_encoder(worker_cache["definition"], id_dtype)
        return worker_cache[id_dtype]


def build_encoder(definition: str, id_dtype: np.dtype) -> Encoder:
    """Build a `WordEncoder` if the tokenizer supports it, otherwise a plain `Encoder`.

    `WordEncoder` requires an end-of-word suffix and must match `Encoder` on the probe text.
    """
    tokenizer = Tokenizer.from_str(definition)
    base_encoder = Encoder(tokenizer, id_dtype)
    if json.loads(definition)["model"].get("end_of_word_suffix"):
        word_encoder = WordEncoder(tokenizer, id_dtype)
        probe = pa.array([_PROBE_TEXT])
        if np.array_equal(word_encoder.encode(probe)[0], base_encoder.encode(probe)[0]):
            return word_encoder
    return base_encoder


class Encoder:
    """An encoder that calls the tokenizer once per text."""

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype):
        self._tokenizer = tokenizer
        self._id_type = id_dtype

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        ids_per_text = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids_per_text), lengths_to_bounds(
            [len(ids) for ids in ids_per_text]
        )

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self._id_type)


class WordEncoder(Encoder):
    """An encoder that tokenizes each distinct word only once, which is several times faster.

    Only valid for tokenizers that ignore case, drop whitespace and split letters from punctuation.
    Token ids are cached by each word's 64-bit hash; the cache is cleared when it is full.
    """

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype):
        super().__init__(tokenizer, id_dtype)
        self._mark_ids = np.zeros(256, id_dtype)
        self._mark_ids[list(_PUNCTUATION)] = [
            self._ids(chr(byte))[0] for byte in _PUNCTUATION
        ]
        self._separator_ids = self._ids(_SEPARATOR)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, has_trailing_punct = _normalize_words(Words.of(texts))
        hashes, inverse_indices = factorize(words.hashes())
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse_indices] = np.arange(len(inverse_indices))
        self._learn(hashes, words, word_indices)

        cache_indices = self._hashes.searchsorted(hashes)
        token_counts = self._counts[cache_indices][inverse_indices] + has_trailing_punct
        ids = self._pool.take(
            concat_ranges(self._starts[cache_indices][inverse_indices], token_counts),
            mode="clip",
        )
        bounds = lengths_to_bounds(token_counts)
        punct_bytes = words.data[(words.starts + words.lengths)[has_trailing_punct]]
        ids[bounds[1:][has_trailing_punct] - 1] = self._mark_ids[punct_bytes]
        return ids, bounds[words.bounds]

    def _forget(self) -> None:
        self._hashes, self._pool = np.empty(0, np.uint64), np.zeros(1, self._id_type)
        self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)

    def _learn(
        self, hashes: np.ndarray, words: Words, word_indices: np.ndarray
    ) -> None:
        if (
            len(self._hashes) > _REMEMBERED_WORDS
            or len(self._pool) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        cache_indices = self._hashes.searchsorted(hashes)
        is_miss = cache_indices == len(self._hashes)
        is_miss[~is_miss] = self._hashes[cache_indices[~is_miss]] != hashes[~is_miss]

        data = words.data.tobytes()
        starts = words.starts[word_indices[is_miss]]
        spans = zip(
            starts.tolist(), (starts + words.lengths[word_indices[is_miss]]).tolist()
        )
        ids, token_counts = self._spell([data[start:end] for start, end in spans])
        pool_starts = lengths_to_bounds(token_counts)[:-1] + len(self._pool)
        self._hashes = np.insert(self._hashes, cache_indices[is_miss], hashes[is_miss])
        self._starts = np.insert(self._starts, cache_indices[is_miss], pool_starts)
        self._counts = np.insert(self._counts, cache_indices[is_miss], token_counts)
        self._pool = np.concatenate([self._pool, *ids])

    def _spell(self, words: list[bytes]) -> tuple[list[np.ndarray], list[int]]:
        """Tokenize words in batches, using a separator to find where each word's ids end."""
        ids = []
        token_counts = []
        separator = f" {_SEPARATOR} ".encode()
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            batch_ids = self._ids(
                separator.join([*batch, b""]).decode(errors="replace")
            )
            is_separator = np.isin(batch_ids, self._separator_ids)
            word_ends = np.flatnonzero(is_separator)
            if len(word_ends) == len(batch):
                ids.append(batch_ids[~is_separator])
                token_counts += (np.diff(word_ends, prepend=-1) - 1).tolist()
            else:
                ids_per_word = [
                    self._ids(word.decode(errors="replace")) for word in batch
                ]
                ids += ids_per_word
                token_counts += map(len, ids_per_word)
        return ids, token_counts


def _normalize_words(words: Words) -> tuple[Words, np.ndarray]:
    """Lowercase each word's first letter and strip a trailing punctuation mark after a letter.

    This gives `Word,` and `word` the same cache key. Also returns a mask of the words whose
    punctuation was stripped. An uppercase letter before a non-ASCII byte is left unchanged, since
    a combining accent may behave differently for the two cases.
    """
    data = words.data.copy()
    last_offsets = words.starts + words.lengths - 1
    should_lowercase = (data[words.starts] - np.uint8(ord("A")) < 26) & (
        data[words.starts + 1] < 128
    )
    data[words.starts[should_lowercase]] |= 32
    is_punct = np.isin(np.arange(256), list(_PUNCTUATION))
    has_trailing_punct = is_punct[data[last_offsets]] & (
        data[last_offsets - 1] - np.uint8(ord("a")) < 26
    )
    return (
        replace(words, data=data, lengths=words.lengths - has_trailing_punct),
        has_trailing_punct,
    )

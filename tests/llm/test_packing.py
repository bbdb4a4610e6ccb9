from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_file
from tickloom.llm import tokenizing
from tickloom.llm.hilbert import compute_hilbert_keys
from tickloom.llm.packing import assemble_sequences, pack_documents

EOS_TOKEN_ID = 2

FRAGMENTS = [
    *"aZJé.,;!?'1 \n\t\x00\x01\x1c\x85\u00a0\u0301\u030cΣİ😀",
    *("'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "The", "word"),
]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_file()).read_text()
    return tokenizing.build_encoder(
        tokenizer_json, np.dtype(np.uint16)
    ), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_word_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    assert isinstance(encoder, tokenizing.WordEncoder)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_WORDS", 300)
        ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_segments_fill_sequences_and_reconstruct_every_document(spark, name):
    rng = random.Random(13)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [
        *(generate_text(rng, rng.randrange(200)) for _ in range(60)),
        *["same"] * 40,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (None, "no id")]
    segments = pack_documents(documents(rows), tokenizer_file(name), 96, EOS_TOKEN_ID)

    position, rebuilt = 0, []
    for segment in segments.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(position, 96)
        assert 0 < segment.length == len(segment.ids) // 4 <= 96 - segment.offset
        if not segment.start:
            rebuilt.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
        rebuilt[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
        position += segment.length
    encoded = (
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    )
    expected = Counter((n, len(ids) + 1, (*ids, EOS_TOKEN_ID)) for n, ids in encoded)
    assert Counter((n, count, tuple(ids)) for n, count, ids in rebuilt) == expected


def test_documents_are_grouped_by_topic_regardless_of_partitioning(spark):
    rng = random.Random(14)
    topics = [
        "cat dog horse cow sheep goat",
        "red green blue pink grey black",
        "one two six ten",
    ]
    rows = [
        (n, " ".join(rng.choices(topics[n % 3].split(), k=200))) for n in range(150)
    ]
    packed_dfs = (
        pack_documents(documents(rows, n), tokenizer_file(), 201, EOS_TOKEN_ID)
        for n in (1, 5)
    )
    first, second = (
        collect_rows(df.orderBy("sequence_id").select("doc_id")) for df in packed_dfs
    )
    assert first == second
    assert len(list(groupby(doc_id % 3 for (doc_id,) in first))) <= 8


def test_repeated_documents_start_in_different_sequences(spark):
    rng = random.Random(15)
    rows = [(n, generate_text(rng, 20)) for n in range(100)]
    segments = pack_documents(
        documents(rows + rows + rows[:50]), tokenizer_file(), 256, EOS_TOKEN_ID
    )
    doc_starts = collect_rows(
        segments.where("start = 0").select("doc_id", "sequence_id")
    )
    assert len(doc_starts) == len(set(doc_starts)) == 250


@pytest.mark.parametrize(("words", "last"), [(10, [3, 8]), (11, [4, 4]), (15, [8, 8])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, words, last):
    segments = pack_documents(
        documents([(1, "a " * words)]), tokenizer_file(), 8, EOS_TOKEN_ID
    )
    first_seq, last_seq = (
        assemble_sequences(segments, 8, pad_id=0).orderBy("sequence_id").collect()
    )
    assert [last_seq.n_tokens, len(last_seq.input_ids)] == last
    padding = [0] * (last[1] - last[0])
    assert (
        first_seq.input_ids + last_seq.input_ids
        == [first_seq.input_ids[0]] * words + [EOS_TOKEN_ID] + padding
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(pack_documents(documents([]), tokenizer_file(), 8, EOS_TOKEN_ID), [])


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()

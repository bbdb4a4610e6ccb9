from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tickloom.llm.arrays import pack, run_sums, iter_bounded_slices, unpack
from tickloom.llm.words import Words


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé \t\n\x0b\x00\x1c\u00a0", max_size=60), max_size=8
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    texts = [
        *texts,
        "abcdefgh12345678ABCDEFGH abcdefghABCDEFGH12345678",
        *EDGE_CASE_TEXTS,
    ]
    words = Words.of(pa.array(texts, pa.string()), lower=True)
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_unpack_handles_sliced_arrays():
    column = pack(np.arange(6), np.array([0, 2, 2, 5, 6]))
    values, offsets = unpack(column[1:3], np.int64)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4], [0, 0, 3])


def test_empty_runs_sum_to_zero():
    assert run_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_slices_cover_all_rows_and_split_after_oversized_row():
    column = pa.array(["a", None, "b" * 9000, "c"])
    assert list(iter_bounded_slices(column, 4096)) == [slice(0, 3), slice(3, 4)]
    assert list(iter_bounded_slices(column[:0])) == []

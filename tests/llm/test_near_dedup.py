from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tickloom.llm import near_links
from tickloom.llm.minhash import HammingIndex
from tickloom.llm.near_dedup import find_near_duplicates
from tickloom.scratch import materialize


def brute_force_near_dedup(rows, shingle_words, percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b):
            low, high = sorted((clusters[id_a], clusters[id_b]))
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in clusters.items()
    ]


def sample_rows():
    """Build borderline variants, an edit chain, overlapping, duplicate and unrelated texts."""
    rng = random.Random(3)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, original, rng.randrange(8)) for _ in range(120)),
        *chain,
        *(f"{passage} {generate_text(rng, rng.randrange(3, 30))}" for _ in range(60)),
        *(generate_text(rng, num_words) for num_words in (2, 3, 4, 50, 8000)),
        original.upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark):
    rows = sample_rows()
    assert_rows(
        find_near_duplicates(documents(rows)).drop("text_hash"),
        brute_force_near_dedup(rows, 5),
    )


def test_small_cell_and_tile_sizes_preserve_recall(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(near_links, "_CELL_SETS", 16)
    monkeypatch.setattr(near_links, "_TILE_SIGNATURES", 8)
    monkeypatch.setattr(near_links, "_HOME_PERCENT", 70)
    rows = sample_rows()
    result = find_near_duplicates(documents(rows), shingle_words=4)
    assert_rows(result.drop("text_hash"), brute_force_near_dedup(rows, 4))


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def materialize_spy(rows):
        materialized_df = materialize(rows)
        if rows.columns == ["left", "right"]:
            cell_pair_counts.append(materialized_df.count())
        return materialized_df

    def make_page(*sections):
        return " ".join(f"{name}.{n}" for name, count in sections for n in range(count))

    cell_pair_counts = []
    monkeypatch.setattr(near_links, "materialize", materialize_spy)
    monkeypatch.setattr(near_links, "_CELL_SETS", 8)
    # Jaccard similarity is 70/110 for unique pages, 80/100 for "twin" and 79/101 for "near" pairs.
    texts = [make_page(("form", 70), (f"own{n}", 20)) for n in range(400)]
    texts += [
        make_page(("form", 70), (f"twin{n // 2}", 10), (f"rest{n}", 10))
        for n in range(12)
    ]
    texts += [
        make_page(("form", 70), (f"near{n // 2}", 9), (f"tail{n}", 11))
        for n in range(12)
    ]
    rows = list(enumerate(texts))
    expected = brute_force_near_dedup(rows, 1)
    assert sum(not is_kept for *_, is_kept in expected) == 6
    assert_rows(
        find_near_duplicates(documents(rows), shingle_words=1).drop("text_hash"),
        expected,
    )
    # The pages fill 53 cells, so an all-pairs comparison would produce 1431 cell pairs.
    assert 0 < sum(cell_pair_counts) < 53


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (3, "a b c"),
        (None, "A b c"),
    ]
    result = find_near_duplicates(documents([*rows, (None, "z")]), shingle_words=1)
    threshold_matches = [(1, 5, 1, True), (2, 4, 1, False), (2, 4, 1, False)]
    other_rows = [(3, 3, 3, True), (None, 3, 3, False), (None, 1, None, True)]
    assert_rows(result.drop("text_hash"), threshold_matches + other_rows)


def test_lower_threshold_preserves_recall(spark):
    rng = random.Random(5)
    originals = [generate_text(rng, 200) for _ in range(30)]
    rows = list(
        enumerate(
            [*originals, *(apply_random_edits(rng, text, 29) for text in originals)]
        )
    )
    expected = brute_force_near_dedup(rows, 5, percent=30)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 50
    assert_rows(
        find_near_duplicates(documents(rows), percent=30).drop("text_hash"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicates(documents([])), [])


def test_index_parameters_are_derived_from_threshold():
    assert HammingIndex.for_threshold(0.8) == HammingIndex()
    indexes = [
        HammingIndex.for_threshold(similarity)
        for similarity in (0.3, 0.5, 0.7, 0.9, 1.0)
    ]
    assert [index.chunk_symbols for index in indexes] == [2, 3, 4, 9, 16]
    with pytest.raises(ValueError, match="too few"):
        HammingIndex.for_threshold(0.01)


def test_predicted_miss_rate_matches_empirical_rate():
    index, num_pairs = HammingIndex(), 4000
    # Each pair has 140 of its 200 shingles in common.
    shingles = np.random.default_rng(6).integers(
        2**52, size=(num_pairs, 200), dtype=np.uint64
    )
    offsets = np.arange(num_pairs + 1) * 170
    left, right = (
        index.signatures(shingles[:, n : n + 170].ravel(), offsets) for n in (0, 30)
    )
    missed = (left != right).sum(axis=1) > index.max_distance
    assert missed.mean() == pytest.approx(index.miss_rate(0.7), abs=0.02)


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_always_share_a_key(errors):
    index = HammingIndex(errors=errors)
    rng = np.random.default_rng(4)
    signatures = rng.integers(2**index.bits, size=(200, index.symbols), dtype=np.uint16)
    # Worst case: give every chunk one mismatch more than allowed, then revert a single mismatch.
    ranks = rng.random((200, index.chunks, index.chunk_symbols)).argsort(axis=2)
    error_mask = (ranks <= errors).reshape(signatures.shape)
    assert not (index.keys(signatures) == index.keys(signatures ^ error_mask)).any()
    error_mask[
        np.arange(200), (error_mask * rng.random(error_mask.shape)).argmax(axis=1)
    ] = False
    assert (error_mask.sum(axis=1) == index.max_distance).all()
    assert (
        (index.keys(signatures) == index.keys(signatures ^ error_mask))
        .any(axis=1)
        .all()
    )

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.helpers import assert_rows, frame
from tests.llm.corpus import with_conflicting_columns
from tickloom.llm.top_k import (
    EUCLIDEAN,
    INNER_PRODUCT,
    SegmentSearch,
    exact_top_k,
    summarize_segments,
)


def make_vectors_df(rows, element_type="long"):
    return with_conflicting_columns(
        frame(rows, f"vec_id long, vector array<{element_type}>")
    )


def generate_random_walks(count, seed=7):
    """Generate vectors with correlated adjacent components, which keeps segment bounds tight."""
    return np.random.default_rng(seed).integers(-1, 2, (count, 37)).cumsum(axis=1)


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
def test_results_match_brute_force_across_blocks_and_ties(spark, metric):
    points = np.vstack(
        [
            generate_random_walks(600),
            np.tile(generate_random_walks(1, seed=8), (300, 1)),
        ]
    )
    rows = list(enumerate(points.tolist()))
    expected = []
    for query_id, query in rows[::20]:
        scores = (
            points @ query
            if metric == INNER_PRODUCT
            else -((points - query) ** 2).sum(axis=1)
        )
        top_k = sorted(
            (-score, n) for n, score in enumerate(scores.tolist()) if n != query_id
        )[:7]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_k, start=1)
        ]
    result = exact_top_k(
        make_vectors_df(rows[::20]),
        make_vectors_df(rows),
        7,
        metric,
        block_rows=(16, 400),
    )
    assert_rows(result, expected)


def test_finer_summaries_give_tighter_lower_bounds():
    a = generate_random_walks(100).astype(float)
    b = generate_random_walks(100, seed=9).astype(float)
    bounds = [
        np.linalg.norm(summarize_segments(a, n) - summarize_segments(b, n), axis=1)
        for n in (16, 4, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    np.testing.assert_allclose(bounds[-1], np.linalg.norm(a - b, axis=1))


def test_most_pairs_are_pruned_before_exact_scoring():
    exact_score_counts = []

    class CountingSegmentSearch(SegmentSearch):
        def _scores(self, left, right, candidate_mask):
            exact_score_counts.append(candidate_mask.sum() * (left.shape[1] == 37))
            return super()._scores(left, right, candidate_mask)

    points = generate_random_walks(5000).astype(float)
    CountingSegmentSearch(5, EUCLIDEAN, (16, 4)).run(
        points[:50], points, np.arange(50), np.arange(5000)
    )
    assert sum(exact_score_counts) < 0.05 * 50 * 5000


def test_invalid_vectors_are_excluded_and_short_vectors_are_padded(spark):
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = make_vectors_df(
        [(1, [1.0, 2.0]), (2, [0.5]), (2, [0.5]), (3, []), *invalid], "double"
    )
    result = exact_top_k(vectors.where("vec_id NOT IN (2, 3)"), vectors, k=5)
    assert_rows(result, [(1, 1, 2, 0.5), (1, 2, 2, 0.5), (1, 3, 3, 0.0)])


def test_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [(1, [2**30 + 1]), (2, [2**30 + 3]), (3, [2**62])]
    result = exact_top_k(make_vectors_df(rows[:1]), make_vectors_df(rows), k=2)
    assert_rows(result, [(1, 1, 3, 2**63 - 1), (1, 2, 2, (2**30 + 1) * (2**30 + 3))])


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty = make_vectors_df([(1, [1])])
    empty = make_vectors_df([])
    assert_rows(exact_top_k(non_empty, empty, k=1), [])
    assert_rows(exact_top_k(empty, non_empty, k=1), [])

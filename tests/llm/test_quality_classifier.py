from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tickloom.llm.quality_classifier import (
    FourierFeatureMap,
    fit_quality_model,
    isotonic_fit,
)
from tickloom.llm.text_statistics import STATISTICS, compute_text_statistics

LABEL_COLUMNS = "doc_id long, quality int"


def example(rng, is_clean):
    """Generate synthetic text, corrupted in one of three ways unless `is_clean` is true."""
    words = generate_text(rng, rng.randrange(30, 300)).split()
    corrupted = [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 60)]
    return " ".join(words) if is_clean else rng.choice(corrupted)


def test_holdout_scores_are_accurate_and_calibrated_despite_label_noise(spark):
    rng = random.Random(10)
    true_labels = np.array([rng.random() < 0.7 for _ in range(1500)])
    texts = [*(example(rng, is_clean) for is_clean in true_labels), *EDGE_CASE_TEXTS]
    labels = [
        (n, int(is_clean != (rng.random() < 0.1)))
        for n, is_clean in enumerate(true_labels[:1200])
    ]
    docs = documents([*enumerate(texts), (None, texts[0])])
    model = fit_quality_model(
        docs, frame([*labels, labels[0], (None, 0), (1, None)], LABEL_COLUMNS)
    )

    scored_df = docs.select("doc_id", model.score("text")).orderBy("doc_id")
    null_id_score, *scores = np.array([score for _, score in collect_rows(scored_df)])
    holdout_scores = np.array(scores[1200:1500])
    is_clean = true_labels[1200:]
    assert ((holdout_scores >= 0.7) == is_clean).mean() > 0.98
    assert holdout_scores[is_clean].mean() == pytest.approx(0.9, abs=0.04)
    assert holdout_scores[~is_clean].mean() == pytest.approx(0.1, abs=0.05)
    assert null_id_score == pytest.approx(scores[0]) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, no_broadcasts, labels, score
):
    docs = documents([(1, "a b"), (1, "a b"), (2, None)])
    model = fit_quality_model(docs, frame(labels, LABEL_COLUMNS))
    assert_rows(docs.select(model.score("text")), [(score,)] * 3)
    assert_rows(documents([]).select(model.score("text")), [])


def test_statistics_cover_full_text_and_ignore_adjacent_rows():
    text = "a a B 7 ## a"
    [_, values, _] = compute_text_statistics(pa.array(["z a", text, None]))
    np.testing.assert_array_equal(values, compute_text_statistics(pa.array([text]))[0])
    stats = dict(zip(STATISTICS, values))
    assert (stats["capitals"], stats["digits"], stats["symbols"]) == (
        1 / 13,
        1 / 13,
        2 / 13,
    )
    assert (stats["distinct_words"], stats["doubled_words"]) == (4 / 6, 1 / 6)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(11).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatureMap.draw(np.zeros(3), scales, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_fit_pools_violators_by_weight():
    fitted = isotonic_fit(np.array([0.0, 1, 1, 0, 2]), np.array([1.0, 1, 2, 2, 2]))
    assert fitted.tolist() == [0, 0.4, 0.4, 0.4, 1]

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tickloom.llm import sharded
from tickloom.llm.katz import Discounts, fit_and_score, fit_katz
from tickloom.llm.katz_files import load_model, save_model

START, END = " start", " end"


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for *history, token in self.grams(text):
                for start in range(order):
                    self.after[tuple(history[start:])][token] += 1
        self.freed = []
        for length in range(order):
            next_token_counts = (
                counts
                for history, counts in self.after.items()
                if len(history) == length
            )
            count_of_counts = np.bincount(
                [n for counts in next_token_counts for n in counts.values()],
                minlength=7,
            )
            self.freed.append(Discounts.good_turing(count_of_counts[:7]).freed)
        self.shares = cache(self.shares)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def shares(self, history):
        counts = self.after[history]
        discounted_counts = {
            token: n - self.freed[len(history)].take(n, mode="clip")
            for token, n in counts.items()
        }
        total = counts.total() + (sum(discounted_counts.values()) == counts.total())
        lower_order_mass = (
            sum(self.probability(history[1:], token) for token in counts)
            if history
            else 0
        )
        backoff_weight = (1 - sum(discounted_counts.values()) / total) / (
            1 - lower_order_mass
        )
        return {
            token: n / total for token, n in discounted_counts.items()
        }, backoff_weight

    def probability(self, history, token):
        probabilities, backoff_weight = self.shares(history)
        if token in probabilities:
            return probabilities[token]
        return (
            backoff_weight * self.probability(history[1:], token)
            if history
            else backoff_weight
        )

    def row(self, text):
        ngrams, counts = self.grams(text), self.after[()]
        total = counts.total() + 0.1 * (len(counts) + 1)
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            sum(math.log10((counts[ngram[-1]] + 0.1) / total) for ngram in ngrams),
            sum(
                math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
            ),
        )


def generate_bigram_text(rng, num_words):
    """Generate text in which each word is followed by a fixed successor with probability 0.5."""
    words = generate_text(rng, num_words, vocabulary=20_000).split()
    return " ".join(f"{word} {word}s" if rng.random() < 0.5 else word for word in words)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(sharded, "KEYS_PER_SHARD", 500)
    rng = random.Random(5)
    train_texts = [
        *(generate_bigram_text(rng, 100) for _ in range(120)),
        *EDGE_CASE_TEXTS,
        *["always this"] * 9,
    ]
    texts = [
        *(generate_bigram_text(rng, 100) for _ in range(20)),
        "always other",
        "never seen",
        *train_texts,
    ]
    model = fit_katz(documents(enumerate(train_texts)), order)
    reference = ReferenceKatzModel(train_texts, order)

    scores = np.array(
        collect_rows(model.score(documents(enumerate(texts))).orderBy("doc_id"))
    )
    np.testing.assert_allclose(
        scores[:, 1:], [reference.row(text) for text in texts], rtol=1e-9
    )
    assert model.vocabulary.tokens == reference.after[()].total()
    baseline_log_prob, katz_log_prob = scores[:20, -2:].sum(axis=0)
    assert katz_log_prob > baseline_log_prob


def test_scores_are_unchanged_by_model_reload_and_shard_relays(
    spark, tmp_path, monkeypatch
):
    docs = documents((n, generate_bigram_text(random.Random(n), 50)) for n in range(30))
    model, scores = fit_and_score(docs, is_training=F.col("doc_id") < 20)
    save_model(model, str(tmp_path))
    assert_rows(load_model(spark, str(tmp_path)).score(docs), collect_rows(scores))

    monkeypatch.setattr(sharded, "_DIRECT_SHARDS", 1)
    _, relayed_scores = fit_and_score(docs, is_training=F.col("doc_id") < 20)
    np.testing.assert_allclose(
        sorted(collect_rows(relayed_scores)), sorted(collect_rows(scores)), rtol=1e-12
    )


def test_conditional_probabilities_sum_to_one():
    rng = random.Random(6)
    reference = ReferenceKatzModel(
        [*(generate_bigram_text(rng, 60) for _ in range(40)), *["always this"] * 9],
        order=3,
    )
    for history in [*list(reference.after)[:60], ("always",), ("never", "seen")]:
        total = sum(
            reference.probability(history, token)
            for token in [*reference.after[()], " unknown"]
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_discounted_mass_matches_good_turing_unseen_mass():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35])
    discounts = Discounts.good_turing(count_of_counts).of(np.arange(7))
    assert discounts[1] == pytest.approx((1 - 2 * 300 / 1000) / (1 - 6 * 35 / 1000))
    assert count_of_counts @ discounts == pytest.approx(count_of_counts[1])
    assert discounts[6] == 0


def test_uses_fallback_discount_when_counts_are_too_sparse_for_good_turing():
    discounts = Discounts.good_turing(np.array([0, 2, 0, 0, 1, 0, 0]))
    assert discounts.of(np.array([0, 1, 5, 6])).tolist() == [0, 0.5, 0.5, 0]


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    model = fit_katz(documents([]))
    rows = [(None, "a b"), (1, None), (1, None)]
    assert_rows(
        model.score(documents(rows)),
        [(None, 3, 0, 0, 0), (1, 1, 0, 0, 0), (1, 1, 0, 0, 0)],
    )
    assert_rows(model.score(documents([])), [])

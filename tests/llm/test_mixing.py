from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tickloom.llm.mixing import mix_sources
from tickloom.llm.queries import mix_for_training

MAX_DOC_WORDS = 20


def documents(rows, partitions=3):
    df = frame(rows, "doc_id long, text string, source string")
    return with_conflicting_columns(df.repartition(partitions))


def weights(*rows):
    return frame(rows, "source string, weight double")


def sample_rows():
    rng = random.Random(16)
    sources = (
        ["a"] * 500 + ["b"] * 70 + ["c"] * 10 + ["Z"] * 200 + ["é"] * 150 + [None] * 90
    )
    return [
        (n, "w " * rng.randint(1, MAX_DOC_WORDS), source)
        for n, source in enumerate(sources)
    ]


def compute_expected_targets(sizes, source_weights):
    targets, budget = {}, sum(sizes.values())
    while True:
        remaining = {
            source: weight
            for source, weight in source_weights.items()
            if source not in targets
        }
        scale = (budget - sum(targets.values())) / sum(remaining.values())
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if scale * remaining[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in remaining.items()
            }
        targets |= capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_for_training(documents(sample_rows()))


def test_each_source_is_within_one_document_of_target(mix):
    sizes = Counter()
    sampled_sizes = Counter()
    usage = mix.usage().collect()
    for row in usage:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(
        sizes, {"Z": 1, "a": 2, "b": 3, "c": 1, "é": 2, None: 3}
    )
    assert targets["c"] == 3 * sizes["c"] and sampled_sizes.total() <= sizes.total()
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) < MAX_DOC_WORDS
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3


def test_stream_is_contiguous_and_ordered_by_virtual_finish_time(mix):
    targets = dict(collect_rows(mix.documents.select("source", "target").distinct()))
    cumulative_sizes, finish_times = Counter(), []
    for row in mix.stream.orderBy("position").collect():
        assert row.position == cumulative_sizes.total()
        cumulative_sizes[row.source] += row.size
        finish_times.append(cumulative_sizes[row.source] / targets[row.source])
    assert finish_times == sorted(finish_times)


def test_mix_is_deterministic_regardless_of_input_order(mix):
    rerun = mix_for_training(documents(sample_rows()[::-1], partitions=7))
    assert_rows(rerun.stream.drop("row_id"), collect_rows(mix.stream.drop("row_id")))


def test_handles_edge_case_rows_and_budget_exceeding_epoch_caps(spark):
    long_text = "w " * 100_000
    rows = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (None, "w", None),
        (2, None, "a"),
        (3, " ", "blank"),
    ]
    docs = documents([*rows, (4, "w", "zero"), (5, "w", "unlisted")])
    source_weights = weights(
        ("a", 1.0), (None, 0.5), ("blank", 1.0), ("zero", 0.0), ("absent", 9.0)
    )
    usage = mix_sources(docs, source_weights, budget_share=5, max_epochs=2).usage()
    unsampled = [(doc_id, 0) for doc_id in (2, 3, 4, 5)]
    assert_rows(
        usage.select("doc_id", "taken"),
        [(1, 200_000), (1, 200_000), (None, 2), *unsampled],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(mix_for_training(documents([])).usage(), [])

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, frame, collect_rows, recorded_plans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tickloom.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    content_defined_chunks,
    find_exact_duplicates,
)


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text, lower=False))].append(
            (-len(text or ""), doc_id)
        )
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized_text),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sample_rows():
    rng = random.Random(1)
    texts = [generate_text(rng, num_words) for num_words in (3, 40, 900, 900, 5000)]
    whitespace_variants = [
        text.replace(" ", rng.choice(["", " ", "\n\t"])) for text in texts * 3
    ]
    near_duplicates = [
        texts[4] + "!",
        "!" + texts[4],
        texts[2] + texts[3],
        texts[3] + texts[2],
    ]
    return list(
        enumerate(
            [
                *texts,
                *whitespace_variants,
                *near_duplicates,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda chunk: F.crc32(chunk) % 2])
def test_groups_match_brute_force_despite_fingerprint_collisions(spark, fingerprint):
    rows = sample_rows()
    result = find_exact_duplicates(documents(rows), fingerprint=fingerprint)
    assert_rows(result.drop("text_hash"), brute_force_exact_dedup(rows))


def test_large_duplicate_group_needs_no_broadcast_or_python_udf(spark, no_broadcasts):
    rows = sample_rows() + [(100 + n, "the same" + " " * (n == 70)) for n in range(300)]
    with recorded_plans(spark) as plans:
        assert_rows(
            find_exact_duplicates(documents(rows)).drop("text_hash"),
            brute_force_exact_dedup(rows),
        )
    assert plans and not any(
        name in plan for plan in plans for name in ("Python", "InArrow")
    )


def test_null_ids_lose_ties_and_duplicate_rows_are_kept_once(spark):
    rows = [(None, "a"), (5, "a"), (7, "b"), (7, "b"), (None, "c "), (9, "c")]
    result = find_exact_duplicates(documents(rows)).select("doc_id", "keep_id", "kept")
    retained_rows = [(5, 5, True), (7, 7, True), (None, None, True)]
    assert_rows(
        result, [*retained_rows, (None, 5, False), (7, 7, False), (9, None, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(documents([])), [])


@pytest.mark.parametrize(
    "letters", ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуф日本語漢字"]
)
def test_content_defined_chunks_are_lossless_and_shift_resistant(spark, letters):
    text = "".join(random.Random(2).choices(letters, k=200_000))
    df = frame([(text,), ("an insertion" + text,)], "text string")
    [(chunks,), (shifted_chunks,)] = collect_rows(
        df.select(content_defined_chunks(F.col("text")))
    )
    assert "".join(chunks).encode("latin-1") == text.encode()
    assert max(map(len, chunks)) <= MAX_CHUNK_BYTES
    assert len(set(chunks) & set(shifted_chunks)) > 0.7 * len(chunks)

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import arrow_table, assert_rows, frame, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.selection import repeat_documents, text_hash
from tickloom.scratch import materialize

COLUMNS = "doc_id long, text string, source string"


def write_tables(data_dir, rows, labels):
    pq.write_table(arrow_table(rows, COLUMNS), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table(labels, "doc_id long, quality int"), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    # Synthetic clean texts, deliberately corrupted texts, and duplicates of the clean ones.
    rng = random.Random(17)
    clean = [generate_text(rng, 200) for _ in range(120)]
    corrupted = [generate_text(rng, 200).replace(" ", "$$$ ") for _ in range(40)]
    duplicates = [
        *clean[:10],
        *(apply_random_edits(rng, text, 1) for text in clean[10:20]),
    ]
    rows = [
        (n, text, "ab"[n % 3 == 0])
        for n, text in enumerate(clean + corrupted + duplicates)
    ]
    data_dir = write_tables(
        tmp_path, rows, [(n, int(n < 120)) for n in range(0, 160, 2)]
    )

    segments = corpus_pipeline.run(spark, data_dir)
    doc_counts = Counter(
        doc_id
        for (doc_id,) in collect_rows(segments.where("start = 0").select("doc_id"))
    )
    assert max(doc_counts) < 120 and doc_counts.total() == 120
    assert all(doc_counts[n] == 2 for n in range(0, 120, 3))


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "no id", None)
    ] * 2
    data_dir, docs = write_tables(tmp_path, [], []), with_conflicting_columns(
        frame(rows, COLUMNS)
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert set(collect_rows(docs)) <= {
            (*row, *CONFLICTING_COLUMN_NAMES) for row in rows
        }
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_rows(docs.select("doc_id").orderBy("doc_id"))
            ]
        )
    assert len(ids_by_stage[0]) == len(rows)
    assert ids_by_stage[1:] == [
        [None, 2, 3, 4, 5, 6, 7],
        [None, 2, 3, 5, 6, 7],
        [None, 3, 5, 6, 7],
    ]
    assert (
        corpus_pipeline.pack_sequences(spark, docs, data_dir).where("start = 0").count()
        == 5
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_tables(tmp_path, [], [])), [])


@pytest.mark.usefixtures("no_broadcasts")
def test_repeat_documents_handles_duplicate_ids(spark):
    rows = [(1, "a", 0), (1, "b", 2), (2, "c", 1), (2, "c", 2), (None, None, 1)]
    docs = frame(rows, "doc_id long, text string, copies long")
    repeated = repeat_documents(docs.drop("copies"), docs.select("*", text_hash()))
    assert_rows(repeated, [(1, "b")] * 2 + [(2, "c")] * 3 + [(None, None)])

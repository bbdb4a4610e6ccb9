"""Tests for the named corpus queries against full tables."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, run_sql
from tests.helpers import assert_rows
from tests.llm.corpus import tokenizer_file, split_words
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_warc import sha1
from tickloom.llm import queries, statements
from tickloom.llm.__main__ import main

SQL_BY_QUERY = {
    queries.exact_duplicate_groups: statements.EXACT_DUPLICATE_GROUPS_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    queries.nearest_embeddings: statements.NEAREST_EMBEDDINGS_SQL,
}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


def test_quality_scores_predict_held_out_labels(spark, data_dir):
    labels = column_by_id(data_dir, "labels", "quality")
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) > 0.93 * len(is_correct)


def test_language_model_trains_on_nine_folds_and_scores_all_documents(spark, data_dir):
    texts = column_by_id(data_dir, "documents", "text")
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if fold(doc_id, 10)], order=2
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (fold(row.doc_id, 10) == 0)
        assert row.train_tokens == reference.after[()].total()
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_packed_piece_checksums_match_tokenizer_output(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = column_by_id(data_dir, "documents", "text")
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], False, False
    )
    ids_by_doc = {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in zip(texts, encodings)
    }
    token_counts = Counter()
    for piece in queries.packed_pieces(spark, data_dir).collect():
        ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in ids)
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_every_page_is_archived_and_classified(spark, data_dir):
    pages = column_by_id(data_dir, "pages", "html")
    archived = queries.archived_pages(spark, data_dir).drop("record_type", "refers_to")
    assert_rows(
        archived,
        [
            (n, len((html or "").encode()), sha1(html or ""))
            for n, html in pages.items()
        ],
    )
    assert_rows(queries.url_verdicts(spark, data_dir).select("page_id"), zip(pages))


def test_source_mix_reports_word_count_for_every_document(spark, data_dir, tmp_path):
    texts = column_by_id(data_dir, "documents", "text")
    main(["source_mix", "--data", data_dir, "--output", str(tmp_path / "mix")])
    sizes = spark.read.parquet(str(tmp_path / "mix")).select("doc_id", "size")
    assert_rows(
        sizes, [(doc_id, len(split_words(text))) for doc_id, text in texts.items()]
    )


def test_chat_examples_returns_one_row_per_assistant_message(spark, data_dir):
    roles = pq.read_table(f"{data_dir}/conversations.parquet")["role"].to_pylist()
    assert queries.chat_examples(spark, data_dir).count() == roles.count("assistant")

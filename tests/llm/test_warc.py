from __future__ import annotations

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import arrow_table, assert_rows, frame, collect_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tickloom.llm.queries import archived_pages
from tickloom.llm.warc import (
    coalesce_ranges,
    index_archives,
    read_records,
    write_archives,
)

PAGE_COLUMNS = "page_id long, url string, html string"

# Synthetic pages, including a URL and a payload that mimic WARC record framing.
PAGES = [
    *(
        (n, f"http://a.org/{n}", generate_text(random.Random(n), 300))
        for n in range(40)
    ),
    (40, "http://a.org/é x\r\nWARC-Type: forged", "<p>é😀</p>\r\n\r\nWARC/1.1\r\n\r\n"),
    (41, None, "long " * 400_000),
    (None, "http://a.org/anonymous", "\x00"),
]


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    pages = with_conflicting_columns(frame(PAGES, PAGE_COLUMNS)).repartition(2)
    return write_archives(
        pages, str(tmp_path_factory.mktemp("web archive")), archive_bytes=5000
    )


def test_round_trip_preserves_payloads(index):
    expected = [
        (page_id, html.encode(), sha1(html), "response") for page_id, _, html in PAGES
    ]
    records = read_records(index).select(
        "page_id", "payload", "payload_digest", "record_type"
    )
    assert_rows(records, expected)


def test_index_entries_point_to_valid_warc_records(index):
    entries = collect_rows(index.select("file", "offset", "length", "url"))
    assert len({entry[0] for entry in entries}) > 2
    for file, offset, length, url in entries:
        archive = Path(file.removeprefix("file:")).read_bytes()
        record = gzip.decompress(archive[offset : offset + length])
        header, _, block = record.partition(b"\r\n\r\n")
        lines = header.decode("ascii").split("\r\n")
        assert lines[0] == "WARC/1.1" and block.endswith(b"\r\n\r\n")
        assert {f"WARC-Target-URI: {url}", f"Content-Length: {len(block) - 4}"} <= set(
            lines
        )


def test_scanning_archives_reproduces_index(index):
    assert_rows(index_archives(index.select("file").distinct()), collect_rows(index))


def test_only_selected_records_are_returned(index):
    records = read_records(index.where("url LIKE '%7'"), gap_bytes=0)
    assert_rows(records.select("page_id"), [(7,), (17,), (27,), (37,)])


def test_payload_digest_mismatch_raises(index):
    with pytest.raises(Exception, match="wrong payload digest"):
        read_records(index.withColumn("payload_digest", F.lit(sha1("other")))).collect()


def test_ranges_are_coalesced_per_file_within_gap_and_size_limits():
    locations = [("a", 0), ("a", 10), ("a", 25), ("a", 35), ("a", 51), ("b", 61)]
    entries = [
        {"file": file, "offset": offset, "length": 10} for file, offset in locations
    ]
    groups = coalesce_ranges(entries, gap_bytes=5, request_bytes=40)
    offsets = [[entry["offset"] for entry in group] for group in groups]
    assert offsets == [[0, 10, 25], [35], [51], [61]]


def test_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, no_broadcasts
):
    rows = [
        (1, "u", "é"),
        (3, "v", "é"),
        (3, "v", "é"),
        (2, None, "é"),
        (4, "w", None),
        (5, "x", ""),
    ]
    pq.write_table(
        arrow_table([*rows, (6, "y", "own")], PAGE_COLUMNS), tmp_path / "pages.parquet"
    )
    expected = [
        *((page_id, 2, sha1("é"), "revisit", 3) for page_id in (1, 2)),
        *[(3, 2, sha1("é"), "response", None)] * 2,
        (4, 0, sha1(""), "revisit", 5),
        (5, 0, sha1(""), "response", None),
        (6, 3, sha1("own"), "response", None),
    ]
    assert_rows(archived_pages(spark, str(tmp_path)), expected)


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages = frame(
        [(1, "a", "x"), (2, "b", "x"), (3, "c", "xx"), (4, "d", "xx")], PAGE_COLUMNS
    )
    index = write_archives(pages, str(tmp_path), revisit_from_bytes=2)
    assert_rows(index.where("record_type = 'revisit'").select("url"), [("c",)])


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert_rows(
        read_records(write_archives(frame([], PAGE_COLUMNS), str(tmp_path))), []
    )

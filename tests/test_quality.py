"""Test the data that quality checks persist in addition to their reports."""

from __future__ import annotations

import logging

import pytest

from tests.helpers import assert_rows, at, frame, make_messages_df
from tickloom.quality import delivery, landed, series
from tickloom.sources.landing import TICK_COLUMNS

pytestmark = pytest.mark.usefixtures("spark")


def test_dead_letters_preserve_raw_bytes_and_are_deduplicated(warehouse):
    # The corrupt bytes are synthetic test data.
    messages = [(0, at(), b"\xff\x00"), (1, at(), None), (2, at(), {"A": "{}"})] * 2
    table = warehouse.table(delivery.DEAD_LETTERS)
    for _ in range(2):
        delivery.collect_dead_letters(make_messages_df(*messages), table)
    stored_df = table.read().select("msg_value", "reason", "payload_bytes")
    assert_rows(
        stored_df, [(b"\xff\x00", "malformed", 2), (None, "null_payload", None)]
    )


def test_revalidating_a_load_overwrites_its_output(warehouse):
    rows = [("A", rate, at(), 1) for rate in (" 2", " 2", "")]
    ticks_df = frame(rows, f"{TICK_COLUMNS}, file_id long")
    valid_table, rejected_table = map(
        warehouse.batch_table, (landed.VALID_TICKS, landed.REJECTED_TICKS)
    )
    for load_id in ("monday", "monday", "tuesday"):
        landed.validate_ticks(ticks_df, valid_table, rejected_table, load_id)
    assert_rows(valid_table.read(), [(1, "A", " 2", at(), 2)] * 4)
    assert_rows(rejected_table.read(), [(1, "A", "", at(), "unreadable_rate")] * 2)


def test_spikes_are_quarantined(warehouse):
    ticks_df = frame(
        [("A", rate, at()) for rate in ("3", "4", "4", "5", "400", "n/a")], TICK_COLUMNS
    )
    quarantine_table = warehouse.batch_table(series.SPIKES)
    summary_df = series.summarize_without_spikes(ticks_df, quarantine_table, "monday")
    assert_rows(summary_df, [(at(), "A", 3, 2, 13 / 3, 4, 5)])
    assert_rows(quarantine_table.read(), [("A", 3, at(), 4), ("A", 400, at(), 4)])


def test_preview_parquet_numbers_rows_and_logs_schema(spark, tmp_path, caplog):
    frame([("B", None, at()), ("B", "1", at())], TICK_COLUMNS).write.parquet(
        str(tmp_path / "1/2")
    )
    with caplog.at_level(logging.INFO, "tickloom"):
        preview_df = landed.preview_parquet(spark, str(tmp_path))
    assert_rows(preview_df, [(1, "B", "1", at()), (2, "B", None, at())])
    assert "struct<currency:string,rate:string,ts:timestamp>" in caplog.text

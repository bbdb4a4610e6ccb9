"""Tests for batch job output, idempotency and recovery from interrupted runs."""

from __future__ import annotations

import json
import math
import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from tests.helpers import (
    assert_rows,
    at,
    data_files,
    frame,
    collect_rows,
    recorded_plans,
    recorded_task_counts,
    stop_after,
    write_lines,
)
from tests.odd_recording import EdgeCaseDataGenerator, write_recording
from tickloom.operators.ticks import snapshot_ticks
from tickloom.plans import landing_repair
from tickloom.plans.catch_up import (
    MALFORMED_LINES,
    PROGRESS_LOG,
    SUMMARY,
    catch_up,
    progress_report,
)
from tickloom.plans.compaction import (
    COMPACTED_TICKS,
    RowCountMismatch,
    check_hour_counts,
    compact_landing,
)
from tickloom.plans.drift import repair_summary
from tickloom.plans.end_to_end import run_end_to_end
from tickloom.plans.history import RateHistory
from tickloom.plans.landing_repair import (
    DISTINCT_TICKS,
    repartition_by_tick_time,
    remove_replays,
)
from tickloom.plans.publish import (
    UNUSABLE_RESPONSES,
    publish_snapshots,
    republish_snapshots,
)
from tickloom.plans.queries import RATE_HISTORY_MERGE_SQL
from tickloom.plans.retention import LandingCopy, RetentionPolicy
from tickloom.plans.revisable_summary import REVISABLE_SUMMARY, RevisableSummary
from tickloom.plans.wide_table import WIDE_QUOTES, load_wide_table
from tickloom.sources.delivery import Delivery
from tickloom.sources.files import input_bytes
from tickloom.sources.folders import FolderTable
from tickloom.sources.recording import SCHEMAS
from tickloom.sources.text_feed import TextFolder
from tickloom.streaming.ingest import INVALID_LINES

pytestmark = pytest.mark.usefixtures("spark")

RESPONSES = [
    (1, at(), 200, '{"data":{"rates":{"A":"9","Ð":null,"A":"1"}}}'),
    (2, at(1), 503, '{"data":{"rates":{}}}'),
    (3, at(2), 200, "<html>"),
    (4, at(3), None, None),
]


def hour(hour_of_day: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, 5, hour_of_day, minute)


def tick_line(currency: str, rate: str | None) -> str:
    return json.dumps({"currency": currency, "rate": rate})


def landed(*rows: tuple):
    """Build ticks from (currency, rate, local partition hour, file ID, landing delay in minutes)."""
    ticks = [
        (c, rate, at(), f"2024/1/5/{h}", file_id, at(delay))
        for c, rate, h, file_id, delay in rows
    ]
    return frame(ticks, SCHEMAS["landed_ticks"])


@pytest.fixture
def filled_landing(landing):
    day_dir = Path(landing.root, "2024/1/5")
    write_lines(day_dir / "15/a.json", tick_line("A", "5"))
    write_lines(
        day_dir / "16/a.json", tick_line("A", "1"), tick_line("B", None), "", '{"torn'
    )
    write_lines(
        day_dir / "16/b.json", tick_line("A", "2"), tick_line("A", "n/a"), '{"torn'
    )
    write_lines(day_dir / "18/a.json", "")
    write_lines(day_dir / "19/a.json", tick_line("A", "7"))
    return landing


def test_catch_up_processes_closed_hours_from_cursor(filled_landing, tables, warehouse):
    summary = tables.table(SUMMARY)
    log = tables.table(PROGRESS_LOG)
    quarantine = warehouse.table(MALFORMED_LINES)
    log.append(frame([(None,), (hour(16, 7),)], PROGRESS_LOG.columns))

    assert catch_up(filled_landing, summary, log, quarantine, hour(19, 20)) == [
        hour(16),
        hour(18),
    ]
    assert catch_up(filled_landing, summary, log, quarantine, hour(19, 59)) == []
    assert_rows(
        summary.read(), [(hour(16), "A", 1.5, 1, 2), (hour(16), "B", None, None, None)]
    )
    assert_rows(log.read(), zip([None, hour(16, 7), hour(17), hour(19)]))
    assert_rows(quarantine.read(), [(hour(16), '{"torn', 2)])


def test_catch_up_completes_partially_written_hour(filled_landing, tables, warehouse):
    summary = tables.table(SUMMARY)
    log = tables.table(PROGRESS_LOG)
    args = (filled_landing, summary, log, warehouse.table(MALFORMED_LINES), hour(19))
    summary.append(frame([(hour(16), "A", 1.5, 1, 2)], SUMMARY.columns))
    with stop_after(summary, "append"):
        catch_up(*args)
    assert log.read().isEmpty()
    catch_up(*args)
    report = progress_report(log.read(), summary.read())
    assert_rows(report, [(hour(16), 1), (hour(17), 2), (hour(19), 0)])


def test_corrupt_file_fails_only_the_run_that_reads_it(filled_landing, warehouse):
    write_lines(Path(filled_landing.root, "2024/1/5/18/b.json.gz"), "not gzip")
    summary, log, quarantine = map(
        warehouse.table, (SUMMARY, PROGRESS_LOG, MALFORMED_LINES)
    )
    catch_up(filled_landing, summary, log, quarantine, hour(18))
    with pytest.raises(Exception, match="b.json.gz"):
        catch_up(filled_landing, summary, log, quarantine, hour(20))
    assert_rows(log.read(), zip([hour(16), hour(17)]))


def test_catch_up_resumes_after_last_completed_step(filled_landing, warehouse):
    summary, log, quarantine = map(
        warehouse.table, (SUMMARY, PROGRESS_LOG, MALFORMED_LINES)
    )
    with stop_after(summary, "append", calls=2):
        catch_up(filled_landing, summary, log, quarantine, hour(20), hours_per_step=3)
    assert catch_up(filled_landing, summary, log, quarantine, hour(20)) == [hour(19)]
    assert summary.read().count() == 4


def test_catch_up_stops_at_hour_with_uncommitted_batch(filled_landing, warehouse):
    tables = list(map(warehouse.table, (SUMMARY, PROGRESS_LOG, MALFORMED_LINES)))
    lines = frame(
        [(tick_line("A", "1"), hour(18))], "line_text string, hour_start timestamp_ntz"
    )
    with stop_after(Delivery, "write_lines"):
        filled_landing.land_lines(lines, "feed", 0)
    assert catch_up(filled_landing, *tables, hour(20)) == [hour(15), hour(16)]
    filled_landing.land_lines(lines, "feed", 0)
    assert catch_up(filled_landing, *tables, hour(20)) == [hour(18), hour(19)]


def test_repair_summary_replaces_only_logged_hours_with_drift(filled_landing, tables):
    write_lines(Path(filled_landing.root, "2024/1/4/0/a.json"), "")
    write_lines(Path(filled_landing.root, "2024/1/5/14/a.json"), tick_line("A", "1e40"))
    rounded = (hour(15), "A", 5.000000001, 5, 5)
    unlogged = (hour(19), "A", 9, 9, 9)
    missing_source = (hour(3), "A", None, 1, 1)
    empty_source = (datetime(2024, 1, 4), "A", 1, 1, 1)
    stored = [
        rounded,
        *[unlogged, missing_source] * 2,
        empty_source,
        (hour(16), "A", 1, 1, 1),
    ]
    tables.table(replace(SUMMARY, key=())).append(frame(stored, SUMMARY.columns))
    summary = tables.table(SUMMARY)
    log = tables.table(PROGRESS_LOG)
    assert repair_summary(filled_landing, summary, log) == 0

    log.append(frame([(hour(19, 7),)], PROGRESS_LOG.columns))
    assert [repair_summary(filled_landing, summary, log) for _ in range(2)] == [4, 0]
    rebuilt = [
        (hour(14), "A", *[math.inf] * 3),
        (hour(16), "A", 1.5, 1, 2),
        (hour(16), "B", *[None] * 3),
    ]
    assert_rows(summary.read(), [rounded, unlogged, unlogged, missing_source, *rebuilt])


def test_each_response_is_published_or_quarantined_once(topic, warehouse):
    quarantine = warehouse.table(UNUSABLE_RESPONSES)
    for _ in range(2):
        publish_snapshots(frame(RESPONSES, SCHEMAS["api_responses"]), topic, quarantine)
    published = topic.read().select("sent_at", "msg_value")
    assert_rows(published, [(at(), b'{"A": "1", "\\u00d0": null}'), (at(1), b"{}")])
    assert_rows(quarantine.read(), RESPONSES[2:])


def test_republished_snapshots_round_trip_to_ticks(topic):
    ticks = frame(
        EdgeCaseDataGenerator(seed=2).tables()["landed_ticks"], SCHEMAS["landed_ticks"]
    )
    republish_snapshots(ticks, topic)
    expected = ticks.groupBy("currency", "ts").agg(F.max("rate"))
    assert_rows(
        snapshot_ticks(topic.read()).select("currency", "ts", "rate"),
        collect_rows(expected),
    )


def test_end_to_end_run_is_idempotent(spark, warehouse, tmp_path):
    text_folder = TextFolder(spark, str(tmp_path / "incoming"), clock="folder")
    lines = [("A,3,2020-01-01 00:00:00", at(59)), ("A,8,2024-01-05 10:00:00", at(60))]
    lines.append(("junk", at()))
    text_folder.deliver(frame(lines, INVALID_LINES.columns), "Asia/Jerusalem")
    responses = frame(RESPONSES, SCHEMAS["api_responses"])
    for _ in range(2):
        summary = run_end_to_end(
            responses, text_folder, warehouse, hour(13, 30), clock="message"
        )
        assert_rows(
            summary.read(),
            [(hour(12), "A", 2, 1, 3), (hour(12), "Ð", None, None, None)],
        )
        assert_rows(warehouse.table(PROGRESS_LOG).read(), [(hour(13),)])
        assert_rows(warehouse.batch_table(INVALID_LINES).read(), [("junk", at())])
        assert len(data_files(warehouse.path("landing"))) == 3


def test_wide_table_load_is_idempotent_and_rejects_duplicate_ids(tables):
    rows = [
        (1, "A", 1.0, at()),
        (2, "A", -2.0, at(59)),
        (3, "A", 5.0, None),
        (4, "a", 0.0, at()),
    ]
    wide_table = tables.table(WIDE_QUOTES)
    for _ in range(2):
        load_wide_table(frame(rows, SCHEMAS["raw_rates"]), wide_table)
    expected_stats = [(-0.5, -2, 1), (-0.5, -2, 1), (5, 5, 5), (0, 0, 0)]
    loaded = wide_table.read().where("insert_date IS NOT NULL").drop("insert_date")
    assert_rows(loaded, [(*row, *stats) for row, stats in zip(rows, expected_stats)])
    with pytest.raises(ValueError, match="occurs 2 times"):
        load_wide_table(frame(rows[:1] * 2, SCHEMAS["raw_rates"]), wide_table)


def test_incremental_loads_splitting_an_hour_match_full_load(tables):
    first = [
        (1, "A", 1.0, at()),
        (2, "A", 4.0, None),
        (3, "B", 1.0, at()),
        (4, "A", 9.0, at(60)),
    ]
    second = [(5, "A", 3.0, at(59)), (0, "A", 6.0, None)]
    incremental = tables.table(WIDE_QUOTES)
    full = tables.table(WIDE_QUOTES, "loaded_once")
    for table, rows in [
        (incremental, first),
        (incremental, second),
        (full, first + second),
    ]:
        load_wide_table(frame(rows, SCHEMAS["raw_rates"]), table)
    assert_rows(
        incremental.read().drop("insert_date"),
        collect_rows(full.read().drop("insert_date")),
    )


def test_compaction_rerun_overwrites_hour_partitions(filled_landing, warehouse):
    compacted = warehouse.table(COMPACTED_TICKS)
    quarantine = warehouse.table(MALFORMED_LINES)
    compact_landing(filled_landing, compacted, quarantine)
    write_lines(Path(filled_landing.root, "2024/1/5/16/c.json"), tick_line("C", "3"))
    compact_landing(filled_landing, compacted, quarantine, hour(16), hour(17))
    counts = compacted.read().groupBy("hour_start").count()
    assert_rows(counts, [(hour(15), 1), (hour(16), 5), (hour(19), 1)])
    assert len(data_files(compacted.path)) == 3
    assert_rows(quarantine.read(), [(hour(16), '{"torn', 2)])
    with pytest.raises(RowCountMismatch, match="4 rows instead of 5"):
        check_hour_counts(compacted.read(), compacted.read().where("currency != 'C'"))


def test_landing_repairs_are_idempotent(landing, warehouse):
    ticks = landed(("A", None, 14, 1, 120), ("A", None, 12, 2, 0), ("A", "1", 12, 2, 0))
    deduped = warehouse.table(DISTINCT_TICKS)
    for _ in range(2):
        moves = repartition_by_tick_time(ticks, landing)
        remove_replays(ticks, deduped)
    hour_12_dir = "2024/1/5/12"
    assert_rows(
        moves, [("2024/1/5/14", hour_12_dir, 1, -2), (hour_12_dir, hour_12_dir, 2, 0)]
    )
    assert_rows(
        deduped.read().select("rate", "file_id", "copy_count"),
        [(None, 2, 2), ("1", 2, 1)],
    )


def test_remove_replays_scales_task_count_with_input_size(
    spark, warehouse, monkeypatch
):
    num_files = 4 * max(spark.sparkContext.defaultParallelism, 8)
    path = warehouse.path("ticks")
    spark.range(0, 1000 * num_files, numPartitions=num_files).selectExpr(
        "'A' AS currency",
        "string(xxhash64(id)) AS rate",
        "timestamp_seconds(id) AS ts",
        "'2024/1/5/12' AS hour_dir",
        "id AS file_id",
        "timestamp_seconds(id) AS landed_at",
    ).write.parquet(path)
    ticks = spark.read.parquet(path)
    deduped = warehouse.table(DISTINCT_TICKS)
    for limit in (
        "_INPUT_BYTES_PER_SCAN",
        "_INPUT_BYTES_PER_SHUFFLE",
        "_SHUFFLED_BYTES_PER_WRITE",
    ):
        monkeypatch.setattr(landing_repair, limit, input_bytes(ticks) // num_files)
    original_conf = spark.conf.getAll
    with recorded_task_counts(spark) as task_counts:
        remove_replays(ticks, deduped)
    assert len(task_counts) == 3 and min(task_counts) >= num_files / 2
    assert (
        deduped.read().count() == 1000 * num_files
        and spark.conf.getAll == original_conf
    )


def test_remove_replays_handles_edge_cases_and_empty_input(warehouse):
    hour_9_dir = "2024/1/5/9"
    hour_10_dir = "2024/1/5/10"
    deduped = warehouse.table(DISTINCT_TICKS)
    remove_replays(landed(), deduped)
    assert_rows(deduped.read(), [])

    tied = [("A", "1", 9, 1, 0), ("A", "1", 10, 1, 0), ("A", "1", 9, 2, 0)]
    edge_cases = [
        ("A", "1.0", 9, 1, 0),
        ("", "", 9, 1, 0),
        (None, None, 9, 1, 5),
        (None, None, 10, 2, 0),
    ]
    remove_replays(landed(*tied, *tied, *edge_cases), deduped)
    expected = [
        ("A", "1", hour_10_dir, 1, 6),
        ("A", "1.0", hour_9_dir, 1, 1),
        ("", "", hour_9_dir, 1, 1),
    ]
    assert_rows(
        deduped.read().drop("ts", "hour_start"),
        [*expected, (None, None, hour_10_dir, 2, 2)],
    )


@pytest.mark.parametrize("stop", [None, "append", "replace"])
def test_late_file_is_merged_once_and_rewrites_only_its_partition(warehouse, stop):
    summary = RevisableSummary(warehouse)
    table_path = warehouse.path(REVISABLE_SUMMARY.name)
    on_time = [("A", "1", 12, 1, 0), ("C", "1", 12, 1, 0), ("A", "9", 13, 2, 60)]
    late = [("A", "4", 12, 3, 60), ("B", None, 12, 3, 60)]
    very_late = [("A", "4", 12, 4, 900)]
    summary.merge_files(landed(*on_time))
    unaffected_files = {
        path for path in data_files(table_path) if "T13" in path.parts[0]
    }
    if stop:
        with stop_after(FolderTable, stop):
            summary.merge_files(landed(*late))
    for ticks in (very_late, late, on_time + late + very_late):
        summary.merge_files(landed(*ticks))

    expected = [
        (hour(12), "A", 3, 3, 1, 4, "updated"),
        (hour(12), "B", 1, None, None, None, "inserted"),
        (hour(12), "C", 1, 1, 1, 1, "unchanged"),
        (hour(13), "A", 1, 9, 9, 9, "unchanged"),
    ]
    assert_rows(summary.read().drop("recomputed"), expected)
    assert unaffected_files and unaffected_files <= data_files(table_path)


def test_recompute_replaces_only_requested_range(warehouse):
    ticks = landed(
        *(("A", "1", h, file_id, 0) for h in (12, 13, 14) for file_id in (1, 2))
    )
    summary = RevisableSummary(warehouse)
    for _ in range(2):
        summary.merge_files(ticks)
        summary.recompute(ticks, hour(12, 30), hour(14))
    summary.merge_files(ticks)
    counts = summary.read().select("hour_start", "tick_count", "recomputed")
    assert_rows(
        counts, [(hour(12), 2, False), (hour(13), 1, True), (hour(14), 2, False)]
    )


def test_late_quotes_split_and_merge_history_intervals(warehouse):
    history = RateHistory(warehouse)
    days = [at(days=n) for n in range(3)]

    history.merge(
        frame([(1, "A", 1.0, days[0]), (2, "A", 1.0, days[2])], SCHEMAS["raw_rates"])
    )
    history.merge(frame([(3, "A", 2.0, days[1])], SCHEMAS["raw_rates"]))
    expected = [
        ("A", *days[:2], 1, False),
        ("A", *days[1:], 2, False),
        ("A", days[2], None, 1, True),
    ]
    assert_rows(history.read(), expected)

    history.merge(frame([(4, "A", 1.0, days[1])], SCHEMAS["raw_rates"]))
    history.merge(frame([(3, "A", 2.0, days[1])], SCHEMAS["raw_rates"]))
    assert_rows(history.read(), [("A", days[0], None, 1, True)])


def test_merge_scans_input_and_history_once(spark, warehouse):
    history = RateHistory(warehouse)
    columns = (
        "id",
        "'A' AS currency",
        "float(id) AS rate",
        "timestamp_seconds(id) AS ts",
    )
    for start_id, expected_scans in [(10, 0), (20, 1)]:
        with recorded_plans(spark) as plans:
            history.merge(spark.range(start_id, start_id + 10).selectExpr(*columns))
        final_plans = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
        assert (
            final_plans.count(f"Range ({start_id}, ") == 1
            and final_plans.count("partial_max_by") == 1
        )
        assert (
            final_plans.count("PushedFilters: [IsNotNull(is_retired)") == expected_scans
        )
    assert history.read().count() == 20


@pytest.mark.parametrize("stop", [False, True])
def test_history_merge_handles_edge_case_empty_and_duplicate_batches(warehouse, stop):
    first = [
        (1, "A", 1.0, at()),
        (2, None, 5.0, at()),
        (3, "A", 9.0, None),
        (4, "B", None, at()),
    ]
    second = [(5, "A", 7.0, at(1)), (6, "A", 2.0, at(1)), (None, "A", 8.0, at(1))]
    history = RateHistory(warehouse)
    history.merge(frame([], SCHEMAS["raw_rates"]))
    assert_rows(history.read(), [])
    if stop:
        with stop_after(FolderTable, "replace"):
            history.merge(frame(first, SCHEMAS["raw_rates"]))
    for batch in (first * 2, [], [(7, "C", 1.0, None)], second * 2, second):
        history.merge(frame(batch, SCHEMAS["raw_rates"]))
    expected = [("A", at(), at(1), 1, False), ("A", at(1), None, 2, True)]
    assert_rows(history.read(), [*expected, (None, at(), None, 5, True)])


def test_history_is_independent_of_batch_boundaries(warehouse, tmp_path):
    quotes = EdgeCaseDataGenerator(seed=3).tables()["raw_rates"]
    random.Random(3).shuffle(quotes)
    history = RateHistory(warehouse)
    for batch in (quotes[:1400], quotes[1490:], quotes[1400:1490]):
        history.merge(frame(batch, SCHEMAS["raw_rates"]))
    data_dir = write_recording(tmp_path / "data", raw_rates=quotes)
    assert_same_rows(history.read(), run_sql(RATE_HISTORY_MERGE_SQL, data_dir))


@pytest.mark.parametrize(
    ("cursor", "first"), [(hour(13, 5), "dropped"), (None, "unsummarized")]
)
def test_retention_keeps_recent_and_unsummarized_hours(warehouse, cursor, first):
    log = warehouse.table(PROGRESS_LOG)
    log.append(frame([(cursor,)], PROGRESS_LOG.columns))
    policy = RetentionPolicy.at(datetime(2024, 2, 4, 14, 20), log)
    landing_copy = LandingCopy(
        landed(*(("A", "1", h, 1, 0) for h in (12, 13, 14))), warehouse.root
    )
    files_before = data_files(landing_copy.zone.root)
    assert len(landing_copy.drop_expired(policy)) == (first == "dropped")
    assert (
        landing_copy.drop_expired(policy) == []
        and data_files(landing_copy.zone.root) <= files_before
    )
    remaining = 0 if first == "dropped" else 1
    expected = [
        (12, first, 1, remaining),
        (13, "unsummarized", 1, 1),
        (14, "recent", 1, 1),
    ]
    assert_rows(
        landing_copy.report(policy), [(f"2024/1/5/{h}", *rest) for h, *rest in expected]
    )

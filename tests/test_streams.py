"""Test streaming queries with mid-batch failures, out-of-order input and restarts."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pytest

from tests.helpers import (
    assert_rows,
    at,
    data_files,
    frame,
    collect_rows,
    make_messages_df,
    recorded_plans,
    spot,
    stop_after,
    write_lines,
)
from tickloom.sources import delivery
from tickloom.sources.delivery import Delivery
from tickloom.sources.files import Intake
from tickloom.sources.folders import BatchTable, FolderTable
from tickloom.sources.recording import SCHEMAS
from tickloom.sources.text_feed import TextFolder
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import alerts, dedup, ingest, late_lines, latest, windows
from tickloom.streaming.handover import BackfillHandover
from tickloom.streaming.offsets import DeduplicatingSnapshotWriter, OffsetIngest
from tickloom.streaming.replay import ReplayFeed, replay
from tickloom.streaming.runner import (
    MicroBatch,
    Schedule,
    run_concurrently,
    start_batches,
)
from tickloom.streaming.spot_ingest import (
    RAW_QUOTES,
    REJECTED_QUOTES,
    SpotIngest,
    with_new_ids,
)
from tickloom.streaming.watermarked import late_messages

pytestmark = pytest.mark.usefixtures("spark")


def drain(start_query):
    query = start_query()
    query.awaitTermination()
    return query


def get_state_row_counts(query) -> list[int]:
    return [
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    ]


@pytest.mark.parametrize("deliveries", [1, 6])
def test_replay_preserves_time_order_and_batches_equal_timestamps_together(deliveries):
    timestamps = [at(5)] * 50 + [at(minutes) for minutes in range(50, 0, -1)]
    feed = ReplayFeed(frame(zip(timestamps), "sent_at timestamp"))
    batches = []
    job = partial(
        start_batches,
        feed.stream,
        lambda batch_df, _: batches.append(sorted(collect_rows(batch_df))),
    )
    replay(job, feed, deliveries=deliveries)
    assert sum(batches, []) == sorted(zip(timestamps))
    assert (
        sum((at(5),) in batch for batch in batches) == 1
        and len(batches) > deliveries / 2
    )


@pytest.mark.parametrize("stop", [(Delivery, "write_ticks"), (BatchTable, "write")])
def test_snapshots_land_exactly_once_after_failure(
    topic, landing, warehouse, schedule, stop
):
    tickless_table = warehouse.batch_table(ingest.TICKLESS_MESSAGES)
    job = partial(
        ingest.start_snapshot_ingest, topic.stream(), landing, tickless_table, schedule
    )
    job = partial(job, clock="message")
    topic.deliver(
        make_messages_df(
            (0, at(), {"A": "1"}), (0, at(), {"A": "1"}), (1, at(), b"oops")
        )
    )
    with stop_after(*stop):
        drain(job)
    topic.deliver(make_messages_df((2, at(60), {"B": None}), (3, at(), None)))
    drain(job)
    expected_ticks = [("A", "1", at(), "2024/1/5/12")] * 2 + [
        ("B", None, at(60), "2024/1/5/13")
    ]
    assert_rows(landing.read_ticks(), expected_ticks)
    assert_rows(tickless_table.read(), [(1, 0, at(), b"oops"), (3, 0, at(), None)])


def test_snapshot_ticks_are_written_without_buffering(spark, landing, warehouse):
    messages_df = ingest.stamped(
        make_messages_df((0, at(), {"A": "1", "B": "2"})), "message"
    )
    with recorded_plans(spark) as plans:
        DeduplicatingSnapshotWriter(landing, warehouse).store(
            messages_df, MicroBatch("feed", 0)
        )
    [write_plan] = [plan for plan in plans if "MapInArrow" in plan]
    post_parse_plan = write_plan.partition("InMemoryRelation")[0]
    assert "Generate" in post_parse_plan
    assert "Window" not in post_parse_plan and "Sort" not in post_parse_plan


def test_edge_case_snapshots_land_intact_when_tasks_write_multiple_files(
    landing, warehouse, monkeypatch
):
    monkeypatch.setattr(delivery, "FILE_BYTES", 50)
    # The malformed payloads are synthetic test data.
    payloads = [b'{"A": "1", "A": "2", "": null}', None, b"{}", b'{"torn', b"\xff"]
    messages = [(n, at(seconds=n), payloads[n % 5]) for n in range(200)] + [
        (200, at(60), None)
    ]
    messages_df = ingest.stamped(make_messages_df(*messages, *messages[:10]), "message")
    for _ in range(2):
        DeduplicatingSnapshotWriter(landing, warehouse).store(
            messages_df, MicroBatch("feed", 0)
        )

    members = [("A", "1"), ("A", "2"), ("", None)]
    expected_ticks = [
        (*member, at(seconds=n), "2024/1/5/12")
        for n in range(0, 200, 5)
        for member in members
    ]
    assert_rows(landing.read_ticks(), expected_ticks)
    assert len(data_files(landing.root)) > 8 and len(landing.folders()) == 1
    assert warehouse.batch_table(ingest.TICKLESS_MESSAGES).read().count() == 161


def test_late_message_is_partitioned_by_arrival_hour(
    topic, landing, warehouse, schedule
):
    tickless_table = warehouse.batch_table(ingest.TICKLESS_MESSAGES)
    started_at = datetime.now(timezone.utc)
    topic.deliver(make_messages_df((0, at(), {"A": "1"})))
    job = partial(
        ingest.start_snapshot_ingest, topic.stream(), landing, tickless_table, schedule
    )
    drain(partial(job, zone="UTC"))
    [(_, _, ts, partition_path)] = collect_rows(landing.read_ticks())
    assert (
        ts > started_at and partition_path == f"{ts.year}/{ts.month}/{ts.day}/{ts.hour}"
    )


def test_running_text_stream_discovers_new_files(spark, landing, warehouse, tmp_path):
    text_source = TextFolder(spark, str(tmp_path / "incoming"), clock="file")
    invalid_table = warehouse.batch_table(ingest.INVALID_LINES)
    stream_config = Schedule(str(tmp_path / "checkpoint"), "100 milliseconds")
    query = ingest.start_text_ingest(
        text_source.stream(), landing, invalid_table, stream_config
    )
    try:
        for number in range(3):
            file = tmp_path / f"{number}.csv"
            write_lines(file, "currency,rate,ts", f"A,{number},2024-01-05 10:00:00")
            os.utime(file, (time.time(), at(hours=number).timestamp()))
            file.rename(tmp_path / "incoming" / file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        landing.read_ticks(),
        [("A", str(n), at(), f"2024/1/5/{12 + n}") for n in range(3)],
    )
    assert_rows(
        invalid_table.read(), [("currency,rate,ts", at(hours=n)) for n in range(3)]
    )
    assert len(list((tmp_path / "landing/_unfinished").iterdir())) == 1


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_spot_quotes_are_written_exactly_once_with_unique_ids(
    topic, tables, warehouse, schedule, writes_before_stop
):
    raw_table = tables.table(RAW_QUOTES)
    existing_row = (70, "OLD", 1.0, None)
    raw_table.append(frame([existing_row], SCHEMAS["raw_rates"]))
    first_batch = [(0, at(), spot("A", " 2 ")), (1, at(), spot("ELEVENCHARS", "1"))]
    topic.deliver(make_messages_df(*first_batch, *first_batch))

    def start_query():
        return SpotIngest(raw_table, warehouse).start(
            topic.stream(), schedule, clock="message"
        )

    failure_point = (
        (raw_table, "append") if writes_before_stop == 2 else (FolderTable, "append")
    )
    with stop_after(*failure_point):
        drain(start_query)
    resent_message = (2, at(), spot("A", " 2 "))
    later_message = (3, at(days=3), spot("", "-1", "X"))
    topic.deliver(make_messages_df(*first_batch, resent_message, later_message))
    drain(start_query)

    appended_df = SpotIngest(raw_table, warehouse).appended()
    expected = [(0, 0, "A", 2, at()), (0, 2, "A", 2, at()), (0, 3, "", -1, at(days=3))]
    assert_rows(appended_df.drop("id"), expected)
    stored = sorted(collect_rows(raw_table.read()))
    assert (
        stored[0] == existing_row
        and len({row[0] for row in stored}) == len(stored) == 4
    )
    rejected_df = warehouse.table(REJECTED_QUOTES).read()
    assert_rows(rejected_df.select("msg_offset", "verdict"), [(1, "long_code")])


def test_ids_generated_in_parallel_are_unique_and_nearly_contiguous():
    with_ids_df = with_new_ids(
        make_messages_df(*((n, at(), None) for n in range(5000))), above=70, lanes=5
    )
    ids = {row_id for (row_id,) in collect_rows(with_ids_df.select("id"))}
    assert len(ids) == 5000 and min(ids) == 71 and max(ids) < 5500


@pytest.mark.parametrize(
    ("start", "positions"),
    [
        ("earliest", [(0, 3, 10, 4, 4), (1, 0, 2, 2, 2)]),
        ("latest", [(0, 8, 10, 1, 2), (1, 0, 2, 2, 2)]),
        (at(5), [(0, 5, 10, 3, 3), (1, 1, 2, 1, 1)]),
    ],
)
def test_reingest_starts_at_configured_position(
    topic, landing, warehouse, schedule, start, positions
):
    payload = {"A": "1"}
    backlog = [(3, at(), payload), (5, at(5), b"oops"), (7, at(-60), payload)]
    topic.deliver(make_messages_df(*backlog))
    job = OffsetIngest(topic, start, landing, warehouse)
    drain(partial(job.start, schedule))

    topic.deliver(make_messages_df(*backlog, (9, at(9), b'{"A": "1", "A": "2"}')))
    topic.deliver(
        make_messages_df((0, at(), payload), (1, at(6), payload), partition=1)
    )
    for step in ("merge", "append"):
        with stop_after(FolderTable, step):
            drain(partial(job.start, schedule))
    for restart_config in (schedule, Schedule.drain(warehouse.path("new_checkpoint"))):
        drain(partial(job.start, restart_config))
        assert_rows(job.positions(), positions)
    assert landing.read_ticks().count() == sum(position[-1] for position in positions)


def test_hourly_window_is_emitted_on_close_and_evicted_from_state(
    topic, warehouse, schedule
):
    table = warehouse.table(windows.CLOSED_HOURS)
    job = partial(windows.start_hourly_summary, topic.stream(), table, schedule)
    just_before_close = at(70, milliseconds=-1)
    topic.deliver(
        make_messages_df(
            (0, at(), {"A": "1"}), (1, just_before_close, {"B": "x"}), (2, at(600), {})
        )
    )
    drain(job)
    assert table.read().isEmpty()
    topic.deliver(make_messages_df((3, at(59), {"A": 3}), (4, at(70), {"B": None})))
    assert get_state_row_counts(drain(job)) == [1]
    assert_rows(table.read(), [(at(), "A", 2, 2, 1, 3)])


def test_sliding_windows_include_late_data_after_failure(topic, warehouse, schedule):
    table = warehouse.table(windows.SLIDING_STATISTICS)
    job = partial(windows.start_sliding_statistics, topic.stream(), table, schedule)
    topic.deliver(make_messages_df((0, at(), {"A": "1"}), (1, at(600), {"B": "1"})))
    drain(job)
    topic.deliver(make_messages_df((2, at(45), {"A": "3"})))
    with stop_after(FolderTable, "replace"):
        drain(job)
    drain(job)
    expected = [(at(m), 1 if m < 0 else 3 if m else 2) for m in range(-45, 60, 15)]
    stored_df = table.read().where("currency = 'A'")
    assert_rows(stored_df.select("window_start", "average_rate"), expected)


def test_feed_spreads_drop_no_data_when_one_feed_lags_by_weeks(
    spark, topic, warehouse, schedule
):
    snapshot_topic = FolderTopic(spark, warehouse.path("snapshots"))
    table = warehouse.table(windows.FEED_SPREADS)
    job = partial(
        windows.start_feed_spreads,
        topic.stream(),
        snapshot_topic.stream(),
        table,
        schedule,
    )
    for offset, days in enumerate((0, 20, 40)):
        topic.deliver(make_messages_df((offset, at(days=days), spot("A", "4"))))
        drain(job)
    snapshot_topic.deliver(make_messages_df((0, at(14), {"A": "0.5"})))
    drain(job)
    assert_rows(table.read(), [(at(), "A", 4, 0.5, 2)])


def test_gap_equal_to_timeout_does_not_end_session(topic, warehouse, schedule):
    table = warehouse.table(windows.QUOTE_SESSIONS)
    just_after_timeout = at(60, milliseconds=1)
    for ts, code in [
        (at(), "A"),
        (at(30), "A"),
        (just_after_timeout, "A"),
        (at(100), "B"),
    ]:
        topic.deliver(make_messages_df((0, ts, spot(code, None))))
        drain(partial(windows.start_quote_sessions, topic.stream(), table, schedule))
    assert_rows(table.read(), [("A", at(), at(30), 2)])


def test_late_lines_are_routed_to_late_table_and_counted_once(warehouse, schedule):
    arrival_by_rate = {1: at(), 3: at(70), 9: at(71)}
    lines = [
        (f"A,{rate},2024-01-05 10:00:00", arrival)
        for rate, arrival in arrival_by_rate.items()
    ]
    feed = ReplayFeed(frame(lines, ingest.INVALID_LINES.columns), "arrived_at")
    summary_table = warehouse.table(late_lines.LINE_SUMMARY)
    late_table = warehouse.batch_table(late_lines.LATE_LINES)
    job = partial(
        late_lines.start_line_summary, feed.stream, summary_table, late_table, schedule
    )
    feed.prepare(2)
    for batch_index in range(2):
        feed.deliver(batch_index)
        with stop_after(FolderTable, "merge"):
            drain(job)
        drain(job)
    assert_rows(
        summary_table.read().select("on_time_count", "late_count", "average_rate"),
        [(2, 1, 2)],
    )
    assert_rows(late_table.read(), [("A", "9", at(), at(71))])


def test_dedup_drops_duplicates_across_restarts_and_evicts_state(
    topic, warehouse, schedule
):
    clean_table = warehouse.table(dedup.CLEAN_MESSAGES)
    job = partial(dedup.start_message_dedup, topic.stream(), clean_table, schedule)
    topic.deliver(
        make_messages_df(
            (0, at(), b"x"), (0, at(), b"x"), (1, at(), None), (2, at(), b"")
        )
    )
    drain(job)
    topic.deliver(make_messages_df((3, at(), b"x"), (4, at(days=9), b"x"), partition=1))
    assert set(get_state_row_counts(drain(job))) == {1}
    deduplicated_df = clean_table.read().select("sent_at", "msg_value")
    assert_rows(deduplicated_df, [(at(), b"x"), (at(), b""), (at(days=9), b"x")])


def test_late_ticks_do_not_overwrite_current_rate(
    spark, topic, warehouse, schedule, tmp_path
):
    text_source = TextFolder(spark, str(tmp_path / "in"))
    table = warehouse.table(latest.CURRENT_RATES)
    job = partial(
        latest.start_current_rates,
        topic.stream(),
        text_source.stream(),
        table,
        schedule,
    )
    write_lines(
        tmp_path / "in/a.csv", *(f"{code},2,2024-01-05 10:00:00" for code in "ABC")
    )
    drain(job)
    topic.deliver(
        make_messages_df(
            (0, at(-1), {"A": "9"}), (1, at(), {"B": "2"}), (2, at(1), {"C": "0"})
        )
    )
    drain(job)
    expected_feeds = {"A": "text", "B": "snapshot", "C": "text"}
    assert_rows(
        table.read(), [(code, at(), 2, feed) for code, feed in expected_feeds.items()]
    )


@pytest.mark.parametrize("step", ["append", "replace"])
def test_jump_alerts_are_emitted_exactly_once_across_restarts(
    topic, warehouse, schedule, step
):
    alerts_table = warehouse.table(alerts.JUMP_ALERTS)
    last_rates_table = warehouse.table(alerts.LAST_RATES)
    late_table = warehouse.batch_table(alerts.LATE_RATES)
    job = partial(
        alerts.start_jump_alerts,
        topic.stream(),
        alerts_table,
        last_rates_table,
        late_table,
        schedule,
    )
    first_message = (0, at(), {"A": "100", "B": "100"})
    topic.deliver(make_messages_df(first_message))
    drain(job)
    rise_ts, fall_ts = at(days=40), at(days=41)
    topic.deliver(
        make_messages_df(
            first_message,
            (1, rise_ts, {"A": "200", "B": "105"}),
            (2, fall_ts, {"A": 50}),
        )
    )
    topic.deliver(make_messages_df((3, at(-1), {"A": "7"})))
    with stop_after(FolderTable, step):
        drain(job)
    drain(job)
    expected = [
        ("A", rise_ts, 200, at(), 100, 2),
        ("A", fall_ts, 50, rise_ts, 200, 0.25),
    ]
    assert_rows(alerts_table.read(), expected)
    assert_rows(late_table.read(), [("A", at(-1), 7)])


def test_breakout_alerts_use_refreshed_history_and_are_emitted_once(
    topic, warehouse, schedule
):
    table = warehouse.table(alerts.BREAKOUTS)
    raw_table = warehouse.table(RAW_QUOTES)
    spot_messages = [
        (offset, at(), spot("A", amount)) for offset, amount in enumerate("1245")
    ]
    steps = [
        ([(1, "A", 2.0, at(days=-1)), (2, "A", 4.0, at(days=-1))], spot_messages),
        ([(3, "A", 8.0, at(days=29))], [(9, at(days=30), spot("A", "9"))]),
        ([], spot_messages),
    ]
    stream_config = Schedule(schedule.checkpoint, "100 milliseconds")
    query = alerts.start_range_breakouts(
        topic.stream(), raw_table.read, table, stream_config
    )
    try:
        for quotes, messages in steps:
            raw_table.append(frame(quotes, SCHEMAS["raw_rates"]))
            topic.deliver(make_messages_df(*messages))
            query.processAllAvailable()
    finally:
        query.stop()
    expected = [(1, "below"), (5, "above"), (9, "above")]
    assert_rows(table.read().select("amount", "direction"), expected)


def test_file_with_old_modification_time_is_not_skipped(
    spark, landing, warehouse, schedule, tmp_path
):
    text_source = TextFolder(spark, str(tmp_path / "in"))
    invalid_table = warehouse.batch_table(ingest.INVALID_LINES)
    for days_old in (0, 8, 8000):
        write_lines(
            file := tmp_path / f"in/{days_old}.csv", f"A,{days_old},2024-01-05 10:00:00"
        )
        os.utime(file, (time.time(), time.time() - days_old * 86400))
        drain(
            partial(
                ingest.start_text_ingest,
                text_source.stream(),
                landing,
                invalid_table,
                schedule,
            )
        )
    assert_rows(landing.read_ticks().select("rate"), [("0",), ("8",), ("8000",)])


def test_batch_size_limit_splits_backlog_across_micro_batches(spark, topic, schedule):
    for offset in range(3):
        topic.deliver(make_messages_df((offset, at(), None)).coalesce(1))
    limited_topic = FolderTopic(spark, topic.path, Intake(batch_bytes=1))
    batch_sizes = []
    drain(
        partial(
            start_batches,
            limited_topic.stream(),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            schedule,
        )
    )
    assert batch_sizes == [1, 1, 1]


@pytest.mark.parametrize(
    ("spec", "start", "counted"),
    [
        (windows.CLOSED_HOURS, windows.start_hourly_summary, "sum(tick_count)"),
        (windows.QUOTE_SESSIONS, windows.start_quote_sessions, "sum(quote_count)"),
        (
            dedup.CLEAN_MESSAGES,
            partial(dedup.start_message_dedup, delay=600_000_000),
            "count(*) - 1",
        ),
    ],
)
def test_out_of_order_messages_are_counted_or_stored_as_late(
    topic, warehouse, schedule, spec, start, counted
):
    table = warehouse.table(spec)
    minutes_by_batch = [[0, 370], [5, 329, 330, 331, 359, 360, 361], [9000]]
    for minutes in minutes_by_batch:
        topic.deliver(make_messages_df(*((n, at(n), spot("A", "1")) for n in minutes)))
        drain(partial(start, topic.stream(), table, schedule))
    [(processed_count,)], late_df = (
        collect_rows(table.read().selectExpr(counted)),
        late_messages(table).read(),
    )
    assert (5,) in collect_rows(
        late_df.select("msg_offset")
    ) and processed_count + late_df.count() == 9


@pytest.mark.parametrize(("micros", "sessions"), [(499, 0), (500, 1)])
def test_session_closes_with_microsecond_precision(
    topic, warehouse, schedule, micros, sessions
):
    table = warehouse.table(windows.QUOTE_SESSIONS)
    timestamps = at(microseconds=500), at(40, microseconds=micros)
    topic.deliver(make_messages_df(*((0, ts, spot("A", "1")) for ts in timestamps)))
    drain(partial(windows.start_quote_sessions, topic.stream(), table, schedule))
    assert table.read().count() == sessions


def test_batch_reads_and_rewrites_only_affected_hours(
    spark, topic, warehouse, tmp_path
):
    spot_topic = FolderTopic(spark, str(tmp_path / "spots"))
    text_source = TextFolder(spark, str(tmp_path / "in"))
    specs = (
        RAW_QUOTES,
        windows.SLIDING_STATISTICS,
        windows.FEED_SPREADS,
        late_lines.LINE_SUMMARY,
    )
    raw_table, sliding_table, spreads_table, summary_table = map(warehouse.table, specs)
    late_table = warehouse.batch_table(late_lines.LATE_LINES)
    jobs = [
        lambda stream_config: SpotIngest(raw_table, warehouse).start(
            spot_topic.stream(), stream_config, "message"
        ),
        partial(windows.start_sliding_statistics, topic.stream(), sliding_table),
        partial(
            windows.start_feed_spreads,
            spot_topic.stream(),
            topic.stream(),
            spreads_table,
        ),
        partial(
            late_lines.start_line_summary,
            text_source.stream(),
            summary_table,
            late_table,
        ),
    ]

    def process_hours(*hours: int) -> set[Path]:
        topic.deliver(make_messages_df(*((n, at(hours=n), {"A": "1"}) for n in hours)))
        spot_topic.deliver(
            make_messages_df(*((n, at(hours=n), spot("A", "1")) for n in hours))
        )
        write_lines(
            tmp_path / f"in/{hours[0]}.csv",
            *(f"A,1,{at(hours=n):%F %T}" for n in hours),
        )
        stream_configs = (
            Schedule.drain(str(tmp_path / f"checkpoint{n}"), 2)
            for n in range(len(jobs))
        )
        run_concurrently(spark, *map(partial, jobs, stream_configs))
        return {warehouse.root / file for file in data_files(warehouse.root)}

    # The first batch's files are deliberately corrupted, so that reading any of them would fail.
    first_batch_files = process_hours(3)
    for file in first_batch_files:
        file.write_text("corrupted")
    assert first_batch_files < process_hours(1, 5)


def test_backfill_handover_offsets_are_stable_across_restarts(
    spark, topic, tables, warehouse, schedule
):
    raw_table = tables.table(RAW_QUOTES)
    started_at = datetime.now(timezone.utc)
    for offsets in ([0, 1], [1, 2], [2, 3]):
        topic.deliver(
            make_messages_df(*((n, at(-n), spot("A", str(n))) for n in offsets))
        )
        handover = BackfillHandover(
            topic, SpotIngest(raw_table, warehouse).store, schedule
        )
        run_concurrently(spark, handover.start_live, handover.start_backfill)
    stored = collect_rows(raw_table.read().select("rate", "ts").orderBy("rate"))
    assert handover.offsets == {0: 2} and stored[:2] == [(0, at()), (1, at(-1))]
    assert [(rate, ts > started_at) for rate, ts in stored[2:]] == [
        (2, True),
        (3, True),
    ]

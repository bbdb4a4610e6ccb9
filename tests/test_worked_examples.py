"""Test the named queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime
from unittest.mock import ANY

import pytest

from tests.helpers import at, collect_rows, make_messages_df, spot, utc
from tests.odd_recording import write_recording
from tickloom.catalog import get_named_queries

DAY = date(2024, 1, 5)
NOON_PARTITION = "2024/1/5/12"

# DST ends: both instants map to 01:30 local time in Jerusalem.
DST_END_TIMES = utc(2023, 10, 28, 22, 30), utc(2023, 10, 28, 23, 30)
# DST starts: the minutes just before and after local time jumps from 02:00 to 03:00.
DST_START_TIMES = utc(2024, 3, 28, 23, 59), utc(2024, 3, 29)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query's rows, sorted by `order_by`, match `expected`."""

    def assert_query_result(
        name: str,
        order_by: str,
        expected: list[tuple],
        where: str = "true",
        **tables: list[tuple],
    ):
        result_df = get_named_queries()[name](
            spark, write_recording(tmp_path, **tables)
        )
        rows = collect_rows(result_df.where(where).orderBy(*order_by.split()))
        assert rows == [tuple(map(roughly, row)) for row in expected]

    return assert_query_result


def roughly(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def ticks(*rows: tuple) -> list[tuple]:
    """Landed ticks from (currency, rate, ts), optionally with (folder, file, time of landing)."""
    padded_rows = ((*row, *(NOON_PARTITION, 1, at())[len(row) - 3 :]) for row in rows)
    return [
        (code, None if rate is None else str(rate), *rest)
        for code, rate, *rest in padded_rows
    ]


def make_hourly_ticks(code: str, *rates: float) -> list[tuple]:
    return ticks(*((code, rate, at(hours=n)) for n, rate in enumerate(rates)))


def make_message_rows(*rows: tuple) -> list[tuple]:
    """Build message rows with consecutive offsets from (timestamp, payload) tuples."""
    return collect_rows(
        make_messages_df(*((offset, *row) for offset, row in enumerate(rows)))
    )


def test_zoned_hourly_summary(check):
    rows = ticks(
        *(
            ("A", rate, ts)
            for rate, ts in zip([1, 2, 3, 5], DST_END_TIMES + DST_START_TIMES)
        )
    )
    expected = [
        ("Asia/Jerusalem", datetime(2023, 10, 29, 1), 180, "A", 1, 1, 1, 1),
        ("Asia/Jerusalem", datetime(2023, 10, 29, 1), 120, "A", 1, 2, 2, 2),
        ("Asia/Jerusalem", datetime(2024, 3, 29, 1), 120, "A", 1, 3, 3, 3),
        ("Asia/Jerusalem", datetime(2024, 3, 29, 3), 180, "A", 1, 5, 5, 5),
        ("Asia/Kolkata", datetime(2023, 10, 29, 4), 330, "A", 1, 1, 1, 1),
        ("Asia/Kolkata", datetime(2023, 10, 29, 5), 330, "A", 1, 2, 2, 2),
        ("Asia/Kolkata", datetime(2024, 3, 29, 5), 330, "A", 2, 4, 3, 5),
    ]
    check("zoned_hourly_summary", "zone_name min_rate", expected, landed_ticks=rows)


def test_summary_period_rollup(check):
    rows = ticks(
        *[("A", 1, DST_END_TIMES[0])] * 2,
        ("A", 4, DST_END_TIMES[1]),
        ("A", 10, utc(2023, 10, 31, 22)),
        ("A", 0, at()),
    )
    expected = [
        ("A", "month", "2023-10", 3, 1, 2, 1, 4),
        ("A", "day", "2023-10-29", 3, 1, 2, 1, 4),
        ("A", "month", "2023-11", 1, 1, 10, 10, 10),
        ("A", "day", "2023-11-01", 1, 1, 10, 10, 10),
        ("A", "all", "all", 4, 2, 4, 1, 10),
    ]
    check("summary_period_rollup", "period_label", expected, landed_ticks=rows)


def test_hour_status_calendar(check):
    rows = ticks(*(("A", 1, at(), f"2024/3/29/{hour}") for hour in (0, 1, 1, 4)))
    log_rows = [(datetime(2024, 3, 29, 2),), (datetime(2024, 3, 29, 4, 7),), (None,)]
    statuses = [
        (1, "unlogged"),
        (2, "logged"),
        (0, "nonexistent"),
        (0, "missing"),
        (1, "pending"),
    ]
    expected = [
        (datetime(2024, 3, 29, hour), *status) for hour, status in enumerate(statuses)
    ]
    expected += [(datetime(2024, 3, 30, 19), 0, "open")]
    predicate = (
        "hour_start < TIMESTAMP_NTZ '2024-03-29 05:00:00' OR hour_status != 'missing'"
    )
    check(
        "hour_status_calendar",
        "hour_start",
        expected,
        predicate,
        landed_ticks=rows,
        process_log=log_rows,
    )


def test_rate_precision_audit(check):
    rates_by_code = {
        "A": ["16777216", "16777217", " 1.6777217e7 ", "0"],
        "B": ["1e40"],
        "C": ["1e-50"],
    }
    rows = ticks(
        *((code, rate, at()) for code, rates in rates_by_code.items() for rate in rates)
    )
    expected = [
        ("A", 3, 0, 0, 2, 1, 1 / 16777217),
        ("B", 1, 1, 0, 1, 1, None),
        ("C", 1, 0, 1, 1, 1, 1),
    ]
    check("rate_precision_audit", "currency", expected, landed_ticks=rows)


def test_landing_profile(check):
    partition = "2023/10/29/1"
    hour_end = utc(2023, 10, 29)
    rows = ticks(
        ("A", None, DST_END_TIMES[0], partition, 1, DST_END_TIMES[1]),
        ("a", "", DST_END_TIMES[1], partition, 2, hour_end),
        ("A", 1, hour_end, partition, 2, hour_end),
    )
    expected = [(partition, 2, 2, 3, 1, DST_END_TIMES[0], hour_end, 1, 2)]
    check("landing_profile", "hour_dir", expected, landed_ticks=rows)


def test_poll_health(check):
    polls = [
        (1, at(59), 200, '{"data":{"rates":{"A":"1"}}}'),
        (2, at(60, milliseconds=500), 200, '{"data":{"rates":{}}}'),
        (3, at(61), None, None),
        (4, at(61), 200, None),
    ]
    expected = [(at(), 1, 0, 0, None), (at(60), 3, 1, 2, 60.5)]
    check("poll_health", "hour_start", expected, api_responses=polls)


def test_topic_offset_audit(check):
    rows = [
        (offset, 0, at(minute), None)
        for offset, minute in [(3, 5), (4, 5), (7, 1), (7, 1), (9, 2)]
    ]
    expected = [("snapshot", 0, 3, 9, 4, 1, 3, 2, 2), ("spot", 0, 3, 3, 1, 0, 0, 0, 0)]
    check(
        "topic_offset_audit",
        "topic",
        expected,
        snapshot_messages=rows,
        spot_messages=rows[:1],
    )


def test_feed_reconciliation(check):
    snapshots = make_message_rows((at(59), {"A": "100", "B": 100, "C": "1", "D": "0"}))
    lines = [
        (n, 1, at(600), f"{tick},2024-01-05 10:00:00")
        for n, tick in enumerate(["A,101", "B,102", "D,1"])
    ]
    expected = [
        (at(), "A", 100, 101, "agree"),
        (at(), "B", 100, 102, "differ"),
        (at(), "C", 1, None, "snapshot_only"),
        (at(), "D", None, 1, "text_only"),
    ]
    check(
        "feed_reconciliation",
        "currency",
        expected,
        snapshot_messages=snapshots,
        tick_lines=lines,
    )


def test_listing_changes(check):
    rows = make_message_rows(
        (at(), {"A": "1", "B": "x"}),
        (at(60), {"A": None}),
        (at(180), {"B": 2, "C": "", "A": []}),
    )
    expected = [(at(180), "A", at(), "removed"), (at(180), "C", at(), "added")]
    check("listing_changes", "currency", expected, snapshot_messages=rows)


def test_currency_quote_gaps(check):
    gap_end = at(120, microseconds=1)
    rows = ticks(
        ("A", 1, at()),
        ("A", 2, at(60)),
        ("A", 3, at(60)),
        ("A", "NaN", at(90)),
        ("A", 4, gap_end),
    )
    check(
        "currency_quote_gaps",
        "currency",
        [("A", at(60), gap_end, 3600.000001, 3, 4)],
        landed_ticks=rows,
    )


def test_code_spelling_variants(check):
    rows = ticks(
        *(
            (code, None, at())
            for code in ["ab", "AB ", "c", "c", "C", "é", "É", "", " ", "\tAB"]
        )
    )
    expected = [
        ("AB ", "AB", 1, True),
        ("C", "C", 1, False),
        ("ab", "AB", 1, False),
        ("c", "C", 2, True),
    ]
    check("code_spelling_variants", "currency", expected, landed_ticks=rows)


def test_hourly_candles(check):
    series = [(3, 0), (2, 0), (9, 5), (1, 59), (4, 59), (6, 60), (7, 180)]
    expected = [
        (at(), "A", 2, 9, 1, 4, 5, None),
        (at(60), "A", 6, 6, 6, 6, 1, 1.5),
        (at(180), "A", 7, 7, 7, 7, 1, None),
    ]
    rows = ticks(*(("A", rate, at(minute)) for rate, minute in series))
    check("hourly_candles", "hour_start", expected, landed_ticks=rows)


def test_time_weighted_average(check):
    rows = ticks(
        ("A", 1, at(30)), ("A", 2, at(30)), ("A", 8, at(50)), ("A", 5, at(180))
    )
    expected = [
        (at(), "A", 1800.0, 4.0),
        (at(60), "A", 3000.0, 8.0),
        (at(180), "A", 3600.0, 5.0),
    ]
    check("time_weighted_average", "hour_start", expected, landed_ticks=rows)


def test_regular_grid_fill(check):
    rows = ticks(("A", 1, at(1)), ("A", 2, at(30)), ("A", 3, at(30)))
    expected = [("A", at(15), 1, at(1), False), ("A", at(30), 3, at(30), False)]
    expected += [
        ("A", at(minute), 3, at(30), True) for minute in (45, 60, 75, 90, 105, 120, 135)
    ]
    check("regular_grid_fill", "grid_ts", expected, landed_ticks=rows)


def test_moving_average_bands(check):
    rows = (
        make_hourly_ticks("A", *[1] * 11, 13)
        + make_hourly_ticks("B", *[2] * 11)
        + ticks(("B", 2, at(hours=23)))
    )
    rows += make_hourly_ticks("C", *[2] * 11) + ticks(("C", 2, at(hours=24)))
    expected = [
        (at(hours=11), "A", 13, 12, 2.0, math.sqrt(12), "above"),
        (at(hours=23), "B", 2, 12, 2.0, 0, "inside"),
    ]
    check("moving_average_bands", "currency", expected, landed_ticks=rows)


def test_daily_top_movers(check):
    rows = [
        row for code in "aBCDE" for row in make_hourly_ticks(code, 1, 2)
    ] + make_hourly_ticks("FLAT", 1, 9, 1)
    rows += ticks(("Z", 1, at()), ("Z", 3, at())) + make_hourly_ticks("DOWN", 4, 1)
    expected = [(DAY, "down", 1, "DOWN", 0.25), (DAY, "up", 1, "Z", 3)]
    expected += [
        (DAY, "up", rank, code, 2) for rank, code in enumerate("BCDE", start=2)
    ]
    check("daily_top_movers", "direction place", expected, landed_ticks=rows)


def test_daily_realized_volatility(check):
    series = [(5, 0), (8, 4), (9, 5), (64, 30), (72, 90), (73, 14 * 60)]
    rows = ticks(*(("A", rate, at(minute)) for rate, minute in series))
    expected = [(DAY, "A", 2, math.sqrt(2) * math.log(9 / 8))]
    check("daily_realized_volatility", "currency", expected, landed_ticks=rows)


def test_max_drawdown(check):
    series = [
        *(("A", rate, hour) for hour, rate in enumerate([8, 8, 2, 2, 8])),
        ("A", 50, 2),
    ]
    series += [("B", 1, 0), ("B", 2, 1), ("C", 2, 0), ("C", 1, 1)]
    rows = [
        (n, code, rate, at(hours=hour)) for n, (code, rate, hour) in enumerate(series)
    ]
    expected = [
        ("A", 0.75, at(), at(120), at(240)),
        ("B", 0, None, None, None),
        ("C", 0.5, at(), at(60), None),
    ]
    check("max_drawdown", "currency", expected, raw_rates=rows)


def test_market_index(check):
    rows = make_hourly_ticks("A", 100, 121, 100) + make_hourly_ticks("B", 1, 1, 2)
    expected = [(at(60), 2, 1, 0, 110.0), (at(120), 1, 0, 1, 110 / 1.21)]
    check("market_index", "hour_start", expected, landed_ticks=rows)


def test_approx_busiest_currencies(check):
    rows = ticks(*((code, None, at()) for code in "A" * 97 + "BBa"))
    check(
        "approx_busiest_currencies",
        "currency",
        [("A", 97, 100), ("B", 2, 100)],
        landed_ticks=rows,
    )


def test_best_conversion_rates(check):
    quotes = [
        ("A", "9", "ORU"),
        ("ORU", "0.5", "A"),
        ("B", "1", "ORU"),
        ("B", "3", "A"),
    ]
    quotes += [("C", "1", "B"), ("D", "1", "C"), ("E", "1", "D"), ("F", "1", "E")]
    expected = [
        (DAY, "A", 2 * 0.999, 2 * 0.999),
        (DAY, "B", 6 * 0.999**2, 0.999),
        (DAY, "C", 6 * 0.999**3, None),
        (DAY, "D", 6 * 0.999**4, None),
        (DAY, "E", 0.999**4, None),
    ]
    rows = make_message_rows(*((at(), spot(*quote)) for quote in quotes))
    check("best_conversion_rates", "currency", expected, spot_messages=rows)


def test_triangular_arbitrage(check):
    rows = make_message_rows(
        *(
            (at(hours=hour), spot(*quote))
            for hour, direct_rate in enumerate(["8", "6.005", "5"])
            for quote in [
                ("A", "2", "B"),
                ("B", "3", "C"),
                ("C", "99", "A"),
                ("A", direct_rate, "C"),
            ]
        )
    )
    expected = [(at(), "A", "B", "C", 0.75), (at(120), "A", "B", "C", 1.2)]
    check("triangular_arbitrage", "hour_start", expected, spot_messages=rows)


def test_return_autoregression(check):
    rows = (
        make_hourly_ticks("A", *[8, 9] * 13)
        + make_hourly_ticks("FEW", *[8, 9] * 12, 8)
        + make_hourly_ticks("FLAT", *[1] * 30)
    )
    rows += ticks(
        *(("A", rate, utc(2024, 2, 29, 22 + n)) for n, rate in enumerate([8, 9]))
    )
    rows += ticks(("A", 9, utc(2024, 3, 1)))
    expected = [("A", 24, -1.0, 0.0, 1, math.log(9 / 8))]
    check("return_autoregression", "currency", expected, landed_ticks=rows)


def test_text_line_rejects(check):
    lines = [
        "",
        " ",
        "currency,rate,ts",
        "A;1;x",
        "A,1",
        "A,1,x,y",
        "A,1,2024-02-30 01:00:00",
    ]
    rows = [
        (1, n, at(), line) for n, line in enumerate([*lines, "A,,2024-02-29 01:00:00"])
    ]
    reasons = [
        "bad_time",
        "blank",
        "header",
        "too_few_fields",
        "too_many_fields",
        "wrong_separator",
    ]
    expected = [(DAY, reason, 2 if reason == "blank" else 1, 1) for reason in reasons]
    check("text_line_rejects", "reason", expected, tick_lines=rows)


def test_catch_up_wait_costs(check):
    rows = ticks(
        *(("A", 1, at(), NOON_PARTITION, 1, at(minute)) for minute in (59, 60, 70))
    )
    rows += ticks(("A", 1, at(), "2023/10/29/1", 2, DST_END_TIMES[1]))
    expected = [(0, 2, 0.5, 1), (1, 1, 0.25, 1), (10, 1, 0.25, 1), (60, 0, 0, 0)]
    check(
        "catch_up_wait_costs",
        "wait_minutes",
        expected,
        "wait_minutes <= 60",
        landed_ticks=rows,
    )


def test_replayed_files(check):
    files = {
        1: (5, [1, None]),
        2: (0, [None, 1]),
        3: (0, [1, None]),
        4: (9, [1, None, None]),
        5: (9, [1, ""]),
    }
    rows = ticks(
        *(
            ("A", rate, at(), NOON_PARTITION, file_id, at(minute))
            for file_id, (minute, rates) in files.items()
            for rate in rates
        )
    )
    check("replayed_files", "file_id", [(1, 2, 2), (3, 2, 2)], landed_ticks=rows)


def test_repeated_quotes(check):
    quotes = (
        [("A", 1, at())] * 2
        + [("B", 1, at()), ("B", 2, at()), ("a", 1, at())]
        + [("C", 1, None)] * 2
    )
    expected = [
        ("A", at(), 2, 0, 1, 1, "duplicate"),
        ("B", at(), 2, 2, 1, 2, "conflict"),
    ]
    check(
        "repeated_quotes",
        "currency",
        expected,
        raw_rates=[(n, *q) for n, q in enumerate(quotes)],
    )


def test_backfill_live_handover(check):
    backfill_ts = utc(2024, 1, 4, 13, 59)
    cutover_ts = utc(2024, 1, 4, 14)
    duplicate_key_json = b'{"A": "1", "A": null}'
    snapshots = [
        (1, 0, backfill_ts, duplicate_key_json),
        *[(2, 0, cutover_ts, duplicate_key_json)] * 2,
        (3, 0, backfill_ts, b'{"B": 1}'),
    ]
    # These partitions have no messages at or after the cutover, so they are backfilled in full.
    snapshots += [(9, 1, backfill_ts, duplicate_key_json)]
    spot_rows = make_message_rows(
        (backfill_ts, spot("A", "1")), (backfill_ts, spot("A", "NaN"))
    )
    expected = [
        ("snapshot", "A", 4, 2, backfill_ts, ANY),
        ("snapshot", "B", 0, 1, None, ANY),
        ("spot", "A", 1, 0, backfill_ts, None),
    ]
    feeds = {"snapshot_messages": snapshots, "spot_messages": spot_rows}
    check("backfill_live_handover", "topic currency", expected, **feeds)


def test_summary_drift_check(check):
    landed_rates = [(1, "NaN"), (2, "NaN"), (3, "1"), (4, "1"), (5, "1"), (9, "1")]
    lines = [
        (hour, 1, f"2024/1/5/{hour}", f'{{"currency":"A","rate":"{rate}"}}')
        for hour, rate in landed_rates
    ]
    stats_by_hour = {
        1: [math.nan] * 3,
        2: [None] * 3,
        3: [1 + 9e-10, 1, 1],
        4: [1 + 2e-9, 1, 1],
    }
    summary_rows = [
        (datetime(2024, 1, 5, hour), "A", *stats_by_hour.get(hour, [7, 7, 7]))
        for hour in (1, 2, 3, 4, 6, 7, 7, 8, 9)
    ]
    drift_counts = {
        2: (0, 0, 1),
        4: (0, 0, 1),
        5: (1, 0, 0),
        6: (0, 0, 1),
        7: (0, 1, 0),
    }
    check(
        "summary_drift_check",
        "hour_start",
        [
            (datetime(2024, 1, 5, hour), *counts)
            for hour, counts in drift_counts.items()
        ],
        archived_json=[*lines, (6, 1, "2024/1/5/6", "")],
        stored_summary=summary_rows,
        process_log=[(datetime(2024, 1, 5, 9, 59),)],
    )

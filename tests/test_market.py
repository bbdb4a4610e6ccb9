"""Test market analytics with no SQL equivalent against sequential references and error bounds."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_rows, at, frame, collect_rows, get_executed_plan
from tickloom.market import pairs, sketches
from tickloom.market.bars import build_candles
from tickloom.market.deadband import compress_quotes
from tickloom.market.smoothing import smooth_exponentially
from tickloom.market.trailing import trailing_statistics
from tickloom.scratch import store
from tickloom.session import session_settings
from tickloom.sources.landing import TICK_COLUMNS
from tickloom.sources.recording import SCHEMAS, read_table

pytestmark = pytest.mark.usefixtures("spark")

INVALID_QUOTES = [
    (-1, "WALK", 0.0, at()),
    (-2, "WALK", -3.0, at()),
    (-3, "WALK", 5.0, None),
]


@pytest.fixture(scope="module")
def quotes() -> list[tuple]:
    """Return quotes sorted by time within each currency, with many sharing one timestamp.

    The series cover a random walk, a steady rise, an oscillation, extreme rates and a single quote.
    """
    rng = random.Random(5)
    random_walk = np.exp(np.cumsum([rng.gauss(0, 0.001) for _ in range(16_000)]))
    series = {
        "WALK": [rate * (100 if rng.random() < 0.001 else 1) for rate in random_walk],
        "RAMP": 1.0001 ** np.arange(2000),
        "ZIGZAG": [1 + 0.004 * (n % 3) for n in range(900)],
        "EXTREME": [3e38] + [1e-38] * 3000,
        "": [7.0],
    }
    rows = []
    for currency, rates in series.items():
        minutes = sorted(rng.choice([700, *2 * [rng.uniform(0, 2000)]]) for _ in rates)
        for rate, minute in zip(np.float32(rates).tolist(), minutes):
            rows.append((len(rows), currency, rate, at(minute)))
    return rows


def stored(quotes: list[tuple]):
    return frame(
        random.Random(0).sample(quotes, len(quotes)) + INVALID_QUOTES,
        SCHEMAS["raw_rates"],
    )


@pytest.mark.parametrize(
    ("weight", "tasks"), [(0.1, "1"), (0.1, "8"), (0.9, "8"), (0.001, "8")]
)
def test_smoothing_matches_sequential_recurrence(spark, quotes, weight, tasks):
    levels, expected = {}, []
    for _, currency, rate, _ in quotes:
        levels[currency] = weight * rate + (1 - weight) * levels.get(currency, rate)
        expected.append(levels[currency])
    with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        actual = sorted(collect_rows(smooth_exponentially(stored(quotes), weight)))
    np.testing.assert_allclose([row[-1] for row in actual], expected, rtol=1e-11)


@pytest.mark.parametrize("tolerance", [0.005, 0.05, 0.0])
def test_deadband_compression_matches_sequential_pass(quotes, tolerance):
    expected = []
    for quote_id, currency, rate, ts in quotes:
        same_day = (
            expected
            and expected[-1][1] == currency
            and expected[-1][2].date() == ts.date()
        )
        if same_day and abs(rate - expected[-1][3]) <= tolerance * expected[-1][3]:
            expected[-1][4] += 1
        else:
            expected.append([quote_id, currency, ts, rate, 1])
    assert_rows(compress_quotes(stored(quotes), tolerance), map(tuple, expected))


def test_trailing_statistics_match_brute_force_windows(quotes):
    sample = quotes[::20]
    actual = {
        row[0]: row[3:] for row in collect_rows(trailing_statistics(stored(sample)))
    }
    assert len(actual) == len(sample)
    for quote_id, currency, _, end in sample:
        start = end - timedelta(hours=1)
        rates = [
            rate
            for _, code, rate, ts in sample
            if code == currency and start < ts <= end
        ]
        expected = (len(rates), np.mean(rates), min(rates), max(rates))
        assert actual[quote_id] == pytest.approx(expected, rel=1e-12, abs=0)


def test_correlations_are_independent_of_band_size():
    rng = np.random.default_rng(6)
    series = {
        f"C{n}": {
            int(h): rng.normal(0, 0.01) for h in rng.choice(50, 35, replace=False)
        }
        for n in range(14)
    }
    series["PEGGED"] = dict.fromkeys(range(50), 0.0)
    series["CRAWLING"] = dict.fromkeys(range(50), 0.1) | {99: 0.05}
    series["JITTERY"] = {hour: 0.1 + rng.normal(0, 1e-9) for hour in range(50)}
    expected = {}
    for a, b in combinations(sorted(series), 2):
        x, y = np.array(
            [(series[a][h], series[b][h]) for h in series[a].keys() & series[b]]
        ).T
        if len(x) >= 24:
            both_vary = np.ptp(x) and np.ptp(y)
            expected[a, b] = (
                len(x),
                pytest.approx(np.corrcoef(x, y)[0, 1]) if both_vary else None,
            )

    rows = [
        (code, list(returns), list(returns.values()))
        for code, returns in series.items()
    ]
    table = store(
        frame(rows, "currency string, hours array<long>, returns array<double>")
    )
    for band_size in (1, 4, 100):
        actual = collect_rows(pairs.correlate_returns(table, band_size=band_size))
        assert (
            len(actual) == len(expected)
            and {row[:2]: row[2:] for row in actual} == expected
        )


def test_cross_rates_emit_each_pair_once():
    rates = {f"C{n:02}": 2.0**n for n in range(12)}
    ticks_df = frame(
        [(code, str(rate), at()) for code, rate in rates.items()], TICK_COLUMNS
    )
    expected = [
        (at().date(), a, b, rates[b] / rates[a]) for a, b in combinations(rates, 2)
    ]
    assert_rows(pairs.cross_rates(ticks_df, min_hours=1, band_size=3), expected)


def test_quantile_rank_error_is_within_one_percent():
    sizes = {"ONE": 1, "FEW": 7, "MANY": 30_000}
    rows = [
        (code, str(rank), at()) for code, n in sizes.items() for rank in range(1, n + 1)
    ]
    random.Random(7).shuffle(rows)
    actual = collect_rows(
        sketches.daily_quantiles(frame([*rows, ("ONE", "NaN", at())], TICK_COLUMNS))
    )
    assert {row[1]: row[2] for row in actual} == sizes
    for _, _, n, *ranks in actual:
        for quantile, rank in zip((0.05, 0.5, 0.95), ranks):
            assert (
                math.floor((quantile - 0.01) * n)
                <= rank
                <= math.ceil((quantile + 0.01) * n)
            )


def test_stored_daily_sketches_roll_up_to_longer_periods(warehouse):
    rng = random.Random(8)
    rows = [
        (str(rng.randrange(900) or ""), str(rng.randrange(60)), at(days=day_offset))
        for day_offset in rng.choices([0, 1, 40], k=60_000)
    ]
    table = warehouse.table(sketches.DAY_SKETCHES)
    table.replace(
        sketches.build_daily_sketches(
            frame([*rows, ("A", None, at(days=9))], TICK_COLUMNS)
        )
    )
    actual = collect_rows(sketches.estimate_distinct_counts(table.read()))
    assert len(actual) == 6
    for label, count, distinct_currencies, distinct_quotes in actual:
        period_rows = [
            row[:2]
            for row in rows
            if label == "all" or row[2].isoformat().startswith(label)
        ]
        assert count == len(period_rows)
        assert distinct_currencies == pytest.approx(
            len({code for code, _ in period_rows}), rel=0.05
        )
        assert distinct_quotes == pytest.approx(len(set(period_rows)), rel=0.05)


def test_stratified_sample_is_uniform_weighted_and_deterministic():
    codes = ["C"] * 10 + [f"C{n % 150}" for n in range(10, 15_000)]
    rows = [(n, code, float(n % 3), at(days=n % 2)) for n, code in enumerate(codes)]
    strata = defaultdict(list)
    for quote_id, currency, _, ts in rows:
        strata[currency, ts].append(quote_id)
    quotes_df = frame([*rows, (-1, "C", 1.0, None)], SCHEMAS["raw_rates"])
    sample_df = sketches.sample_strata(quotes_df)
    assert "Partial" in get_executed_plan(sample_df)

    weights, positions = defaultdict(list), []
    for quote_id, currency, rate, ts, weight in collect_rows(sample_df):
        assert rows[quote_id] == (quote_id, currency, rate, ts)
        weights[currency, ts].append(weight)
        positions.append(
            (strata[currency, ts].index(quote_id) + 0.5) / len(strata[currency, ts])
        )
    for stratum, ids in strata.items():
        assert len(weights[stratum]) == min(len(ids), 20)
        assert sum(weights[stratum]) == pytest.approx(len(ids))
    assert abs(np.mean(positions) - 0.5) < 1 / math.sqrt(len(positions))
    assert_rows(
        sketches.sample_strata(quotes_df.repartition(3)), collect_rows(sample_df)
    )


def test_candle_plan_prunes_columns_and_avoids_sort_aggregate(spark, data_root):
    plan = get_executed_plan(
        build_candles(read_table(spark, str(data_root / "sf0.001"), "landed_ticks"))
    )
    assert "ReadSchema: struct<currency:string,rate:string,ts:timestamp>" in plan
    assert "partial_max_by" in plan and "SortAggregate" not in plan

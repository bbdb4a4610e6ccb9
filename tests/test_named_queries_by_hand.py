"""Test named queries that have no reference SQL against plain Python on edge-case data."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import run_sql
from tests.helpers import assert_rows, collect_rows, utc
from tests.odd_recording import EdgeCaseDataGenerator, write_recording
from tickloom.functions import sql
from tickloom.graph.queries import TRIANGULAR_ARBITRAGE_SQL, arbitrage_cycles
from tickloom.market import queries as market
from tickloom.models import queries as models

TABLES = EdgeCaseDataGenerator(seed=4).tables()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_recording(tmp_path_factory.mktemp("odd"), **TABLES)


def select(data_dir: str, columns: str, source: str) -> list[tuple]:
    """Return sorted rows from the valid `ticks`, the `returns` or the valid `quotes`."""
    statement = (
        f"WITH {sql.RETURNS}, {sql.QUOTES} SELECT {columns} FROM {source} ORDER BY ALL"
    )
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.fixture(scope="module")
def returns(data_dir) -> dict[str, dict]:
    rows = select(data_dir, "currency, hour_start, log_return", "returns")
    return {
        code: dict(pairs)
        for code, pairs in group_by_key((c, rest) for c, *rest in rows).items()
    }


def test_smoothed_rates(spark, data_dir):
    levels, expected = {}, {}
    for _, quote_id, currency, rate in select(
        data_dir, "ts, id, currency, rate", "quotes"
    ):
        expected[quote_id] = levels[currency] = 0.1 * rate + 0.9 * levels.get(
            currency, rate
        )
    actual = collect_rows(
        market.smoothed_rates(spark, data_dir).select("id", "smoothed_rate")
    )
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        expected, rel=1e-11
    )


def test_deadband_compression(spark, data_dir):
    anchors, quote_counts = {}, Counter()
    for ts, quote_id, currency, rate in select(
        data_dir, "ts, id, currency, rate", "quotes"
    ):
        key = (currency, ts.timestamp() // 86400)
        if key not in anchors or abs(rate - anchors[key][3]) > 0.005 * anchors[key][3]:
            anchors[key] = (quote_id, currency, ts, rate)
        quote_counts[anchors[key]] += 1
    expected = [(*quote, count) for quote, count in quote_counts.items()]
    assert_rows(market.deadband_compression(spark, data_dir), expected)


def test_approx_rate_quantiles(spark, data_dir):
    rows = select(data_dir, f"{sql.utc_date('ts')}, currency, rate", "ticks")
    daily_rates = group_by_key(((day, currency), rate) for day, currency, rate in rows)
    actual = collect_rows(market.approx_rate_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(rates) for key, rates in daily_rates.items()
    }
    for day, currency, n, *estimates in actual:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert (
                estimate in daily_rates[day, currency][max(min_rank - 1, 0) : max_rank]
            )


def test_approx_distinct_quotes(spark, data_dir):
    periods = group_by_key(
        (label, (currency, rate))
        for currency, rate, ts, *_ in TABLES["landed_ticks"]
        for label in (f"{ts:%Y-%m-%d}", f"{ts:%Y-%m}", "all")
        if rate is not None
    )
    actual = collect_rows(market.approx_distinct_quotes(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(rows) for key, rows in periods.items()
    }
    for label, _, *estimates in actual:
        exact_counts = [len(dict(periods[label])), len(set(periods[label]))]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_stratified_rate_sample(spark, data_dir):
    stratum_sizes = Counter(
        (code, ts.date()) for _, code, _, ts in TABLES["raw_rates"] if ts
    )
    actual = collect_rows(market.stratified_rate_sample(spark, data_dir))
    weights = group_by_key(
        ((code, ts.date()), weight) for _, code, _, ts, weight in actual
    )
    assert weights == {
        key: [n / min(n, 20)] * min(n, 20) for key, n in stratum_sizes.items()
    }


def test_arbitrage_cycles(spark, data_dir):
    actual = collect_rows(arbitrage_cycles(spark, data_dir))
    assert all(
        len(set(json.loads(route))) == n and gain > 1 for _, route, n, gain in actual
    )
    triangles = run_sql(TRIANGULAR_ARBITRAGE_SQL, data_dir).to_pylist()
    profitable_hours = {
        row["hour_start"]
        for row in triangles
        if abs(math.log(row["round_trip"])) > 0.004
    }
    assert profitable_hours and profitable_hours <= {row[0] for row in actual}


def test_forecasts_score_exactly_the_held_out_returns(spark, data_dir, returns):
    held_out = {
        (hour, code): value
        for code, hourly_returns in returns.items()
        for hour, value in hourly_returns.items()
        if hour >= utc(2024, 3, 1)
    }
    closes = collect_rows(models.next_hour_rate_forecast(spark, data_dir))
    assert held_out and sorted(row[:2] for row in closes) == sorted(held_out)
    assert all(0 < low <= forecast <= high for *_, forecast, low, high in closes)

    moves = collect_rows(
        models.volatility_forecast(spark, data_dir).where("predicted_move >= 0")
    )
    expected = {key: abs(value) for key, value in held_out.items()}
    assert {row[:2]: row[2] for row in moves} == pytest.approx(expected)

    directions = collect_rows(models.direction_classifier(spark, data_dir))
    expected = {key: value > 0 for key, value in held_out.items() if value}
    assert {row[:2]: row[2] for row in directions if 0 < row[3] < 1} == expected


def test_currency_clusters(spark, data_dir, returns):
    series = {
        code: np.array([*hourly_returns.values()])
        for code, hourly_returns in returns.items()
    }
    actual = collect_rows(models.currency_clusters(spark, data_dir))
    assert {row[-1] for row in actual} == {0, 1, 2, 3}
    assert {row[0]: row[1:4] for row in actual} == {
        code: pytest.approx((values.mean(), values.std(ddof=1), (values == 0).mean()))
        for code, values in series.items()
        if len(values) >= 24
    }


def test_return_factors(spark, data_dir, returns):
    codes = sorted(
        code for code, hourly_returns in returns.items() if len(hourly_returns) >= 24
    )
    hours = {hour for code in codes for hour in returns[code]}
    correlations = np.corrcoef(
        [[returns[code].get(hour, 0) for hour in hours] for code in codes]
    )
    actual = sorted(collect_rows(models.return_factors(spark, data_dir)))
    assert [row[:2] for row in actual] == [
        (factor, code) for factor in (1, 2, 3) for code in codes
    ]
    loadings = np.array([row[2] for row in actual]).reshape(3, -1).T
    top_eigenvalues = np.linalg.eigvalsh(correlations)[:-4:-1]
    np.testing.assert_allclose(
        correlations @ loadings, loadings * top_eigenvalues, atol=1e-9
    )


def test_tick_anomaly_scores(spark, data_dir):
    scored_df = models.tick_anomaly_scores(spark, data_dir).where(
        "error_probability BETWEEN 0 AND 1"
    )
    assert_rows(
        scored_df.select("currency", "rate", "ts"),
        [t[:3] for t in TABLES["landed_ticks"]],
    )
    invalid_count = len(TABLES["landed_ticks"]) - len(select(data_dir, "rate", "ticks"))
    assert (
        scored_df.where("deviation IS NULL AND error_probability = 1").count()
        == invalid_count
    )


def test_volatility_regimes(spark, data_dir, returns):
    return_counts = Counter()
    for code, _, _, start, end, n, volatility in collect_rows(
        models.volatility_regimes(spark, data_dir)
    ):
        regime_returns = [
            value for hour, value in returns[code].items() if start <= hour <= end
        ]
        assert (n, volatility) == pytest.approx(
            (len(regime_returns), np.sqrt(np.square(regime_returns).mean()))
        )
        return_counts[code] += n
    assert return_counts == {
        code: len(hourly_returns) for code, hourly_returns in returns.items()
    }

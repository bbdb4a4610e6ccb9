"""Test models against held-out hours, synthetic ground truth and dense linear algebra."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import assert_rows, at, frame, collect_rows
from tickloom.models import forecasts
from tickloom.models.anomalies import score_ticks
from tickloom.models.clusters import cluster_profiles
from tickloom.models.factors import extract_factors
from tickloom.models.features import build_examples
from tickloom.models.queries import TEST_FROM, currency_clusters
from tickloom.models.regimes import find_regimes
from tickloom.sources.landing import TICK_COLUMNS
from tickloom.sources.recording import read_table

pytestmark = pytest.mark.usefixtures("spark")

EDGE_CASE_TICKS = [
    ("C0", None, at(1)),
    ("C0", "NaN", at(2)),
    ("C0", "-1", at(3)),
    ("", "1", at()),
]
PROFILE_COLUMNS = (
    "currency string, mean_return double, return_stddev double, flat_share double"
)


def make_ticks_from_returns(
    returns: dict[str, np.ndarray], start_hours: dict[str, int] | None = None
):
    """Build a DataFrame of hourly ticks from each currency's log returns, plus edge-case ticks."""
    rows = [
        (code, repr(rate), at(hours=hour))
        for code, log_returns in returns.items()
        for hour, rate in enumerate(
            np.exp(np.cumsum([0, *log_returns])).tolist(),
            (start_hours or {}).get(code, 0),
        )
    ]
    return frame(rows + EDGE_CASE_TICKS, TICK_COLUMNS)


def generate_trending_market() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(10)
    market = {"PEGGED": np.zeros(300)}
    for n, scale in enumerate(np.geomspace(0.0005, 0.02, 15)):
        shocks = (
            scale * rng.standard_t(6, 300) * (1.2 + np.sin(np.arange(300) / 15 + n))
        )
        market[f"C{n}"] = np.convolve(shocks, 0.4 ** np.arange(8))[:300]
    return market


@pytest.fixture(scope="module", params=["built", "sf0.01"])
def examples(request, spark, data_root):
    if request.param == "built":
        market = generate_trending_market()
        ticks_df = make_ticks_from_returns(
            market | {"UNSEEN": market["C9"][:20]}, {"UNSEEN": 250}
        )
        return build_examples(ticks_df, at(hours=200))
    ticks_df = read_table(spark, str(data_root / request.param), "landed_ticks")
    return build_examples(ticks_df, TEST_FROM)


def test_direction_forecast_beats_base_rate(examples):
    train_df = examples.where("is_training AND log_return != 0")
    base_rate = train_df.where("log_return > 0").count() / train_df.count()
    *_, went_up, prob_up = map(
        np.array, zip(*collect_rows(forecasts.forecast_direction(examples)))
    )
    assert len(prob_up) > 1000 and 0 < prob_up.min() and prob_up.max() < 1
    loss, baseline_loss = (
        -np.log(np.where(went_up, p, 1 - p)).mean() for p in (prob_up, base_rate)
    )
    assert loss < baseline_loss - 0.01


def test_move_forecast_beats_best_constant_baseline(examples):
    *_, actual, predicted = map(
        np.array, zip(*collect_rows(forecasts.forecast_move(examples)))
    )
    assert (
        len(actual) == examples.where("NOT is_training").count()
        and predicted.min() >= 0
    )
    assert (
        np.abs(actual - predicted).mean()
        < 0.9 * np.abs(actual - np.median(actual)).mean()
    )


def test_prediction_intervals_are_calibrated_and_narrow(examples):
    forecast_df = forecasts.forecast_close(examples).join(
        examples.select("hour_start", "currency", "log_return"),
        ["hour_start", "currency"],
    )
    *_, close, forecast, low, high, log_return = map(
        np.array, zip(*collect_rows(forecast_df))
    )
    naive_error = np.abs(log_return).mean()
    assert ((0 < low) & (low <= forecast) & (forecast <= high)).all()
    assert 0.87 < ((low <= close) & (close <= high)).mean() < 0.94
    assert np.log(high / low).mean() < 6 * naive_error
    assert np.abs(np.log(forecast / close)).mean() < naive_error


def test_prediction_intervals_are_calibrated_for_short_lived_tokens():
    rng = np.random.default_rng(16)
    tokens = {f"T{n}": rng.normal(0, rng.uniform(0.005, 0.02), 5) for n in range(1000)}
    start_hours = {code: n % 290 for n, code in enumerate(tokens)}
    examples = build_examples(
        make_ticks_from_returns(generate_trending_market() | tokens, start_hours),
        at(hours=200),
    )
    forecast_df = forecasts.forecast_close(examples).where("currency LIKE 'T%'")
    covered_df = forecast_df.where("close_rate BETWEEN low_rate AND high_rate")
    assert 0.87 < covered_df.count() / forecast_df.count() < 0.93


@pytest.mark.parametrize(
    "forecast",
    [forecasts.forecast_direction, forecasts.forecast_move, forecasts.forecast_close],
)
def test_forecasts_have_no_lookahead_bias(forecast):
    market = generate_trending_market()
    is_perturbed = np.arange(1, 301) >= 230
    perturbed = {
        code: np.where(is_perturbed, -series / 2, series)
        for code, series in market.items()
    }
    predictions = []
    for returns in (market, perturbed):
        rows = sorted(
            collect_rows(
                forecast(
                    build_examples(make_ticks_from_returns(returns), at(hours=200))
                )
            )
        )
        predictions.append([row[3:] for row in rows if row[0] <= at(hours=230)])
    np.testing.assert_allclose(*predictions, rtol=1e-9)


@pytest.mark.parametrize("training_hours", [0, 2, 3, 4])
def test_forecasts_handle_little_or_no_training_data(training_hours):
    ticks_df = make_ticks_from_returns(
        {"A": np.array([0.01, 0.02, -0.01, 0.0, 0.01, 0.03])}
    )
    examples = build_examples(ticks_df, at(hours=training_hours + 1))
    assert all(
        0 < row[-1] < 1 for row in collect_rows(forecasts.forecast_direction(examples))
    )
    closes = collect_rows(forecasts.forecast_close(examples))
    assert len(closes) == 6 - training_hours
    assert all(0 < low <= forecast <= high < 2 for *_, forecast, low, high in closes)


def test_clustering_recovers_synthetic_currency_groups():
    rng = np.random.default_rng(11)
    centroids = [(0, 0, 1), (0, 0.001, 0.05), (0.004, 0.01, 0), (0, 0.03, 0)]
    rows = [
        (f"{label}-{n}", *(centroid * rng.normal(1, 0.03, 3)).tolist())
        for label, centroid in enumerate(centroids)
        for n in range(10)
    ]
    actual_df = cluster_profiles(frame(rows, PROFILE_COLUMNS)).select(
        "currency", "cluster_id"
    )
    assert_rows(actual_df, [(row[0], int(row[0][0])) for row in rows])


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profiles(distinct):
    rows = [(f"C{n}", 0.0, float(min(n, distinct - 1)), 0.5) for n in range(50)]
    clustered = collect_rows(cluster_profiles(frame(rows, PROFILE_COLUMNS)))
    assert {row[-1] for row in clustered} == set(range(distinct))


def test_recorded_currencies_form_compact_clusters(spark, data_root):
    rows = np.array(
        collect_rows(
            currency_clusters(spark, str(data_root / "sf0.01")).drop("currency")
        )
    )
    points = (rows[:, :3] - rows[:, :3].mean(0)) / rows[:, :3].std(0)
    labels = rows[:, 3]
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).all()
    assert distances.min(1).sum() < 0.5 * (points**2).sum()


def extract_loadings_and_variance_ratios(factors_df) -> tuple[np.ndarray, np.ndarray]:
    rows = sorted(collect_rows(factors_df))
    values = np.array([row[2:] for row in rows]).reshape(rows[-1][0], -1, 2)
    return values[:, :, 0], values[:, 0, 1]


def test_factors_match_leading_eigenvectors():
    rng = np.random.default_rng(12)
    common_component = rng.normal(size=(8, 3)) @ rng.normal(size=(3, 120))
    return_matrix = (common_component + rng.normal(size=(8, 120))) / 99
    return_matrix[0, :30] = return_matrix[1, 80:] = 0
    returns = {f"C{n}": row for n, row in enumerate(return_matrix)}
    returns |= {"C0": return_matrix[0, 30:], "C1": return_matrix[1, :80]}
    returns |= {"PEGGED": np.zeros(150), "NEW": return_matrix[2, :9]}
    factors_df = extract_factors(make_ticks_from_returns(returns, {"C0": 30}))

    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(return_matrix))
    expected_loadings = [
        vector * np.sign(max(vector, key=abs)) for vector in eigenvectors.T[:-4:-1]
    ]
    loadings, variance_ratios = extract_loadings_and_variance_ratios(factors_df)
    np.testing.assert_allclose(loadings, expected_loadings, atol=1e-4)
    np.testing.assert_allclose(variance_ratios, eigenvalues[:-4:-1] / 8, atol=1e-5)


@pytest.mark.parametrize("count", [1, 2, 4])
def test_first_factor_explains_all_variance_for_identical_currencies(count):
    log_returns = np.random.default_rng(13).normal(0, 0.01, 30)
    ticks_df = make_ticks_from_returns({f"C{n}": log_returns for n in range(count)})
    loadings, variance_ratios = extract_loadings_and_variance_ratios(
        extract_factors(ticks_df)
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(min(count, 3)), atol=1e-9)
    np.testing.assert_allclose(variance_ratios, [1, 0, 0][:count], atol=1e-9)


def test_detects_injected_regime_changes():
    noise = np.random.default_rng(14).normal(0, 0.001, (2, 300))
    returns = {"STORMY": noise[0] * np.repeat([1, 6, 1], 100), "STEADY": noise[1] * 9}
    returns |= {"PEGGED": np.zeros(9), "NEW": [0.1]}
    regimes = sorted(collect_rows(find_regimes(make_ticks_from_returns(returns))))
    assert [row[:3] for row in regimes] == [
        *((code, 1, "calm") for code in ("NEW", "PEGGED", "STEADY", "STORMY")),
        ("STORMY", 2, "turbulent"),
        ("STORMY", 3, "calm"),
    ]
    _, _, _, start, end, _, volatility = regimes[-2]
    assert at(hours=98) <= start <= at(hours=104) and at(hours=197) <= end <= at(
        hours=203
    )
    assert volatility == pytest.approx(0.006, rel=0.2)
    assert sum(row[5] for row in regimes[3:]) == 300


def test_anomaly_scores_separate_injected_errors_from_real_moves():
    rng, rows = np.random.default_rng(15), []
    profiles = [
        ("CALM", 0.001, 30),
        ("WILD", 0.02, 30),
        ("THIN", 0.005, 1),
        ("PEG", 0, 8),
    ]
    for code, volatility, ticks_per_hour in profiles:
        count = 150 * ticks_per_hour
        rates = np.exp(
            np.cumsum(rng.normal(0, volatility / ticks_per_hour**0.5, count))
        )
        # Simulate a devaluation: a sudden level shift that persists, so it is not an error.
        rates[count // 2 + ticks_per_hour // 3 :] *= 1.3
        error_mask = np.arange(count) % 53 == 7
        rates[error_mask] *= rng.choice([0.01, 0.5, 1.5, 100], error_mask.sum())
        for n, (rate, is_error) in enumerate(zip(rates.tolist(), error_mask.tolist())):
            rows.append((code, repr(rate), at(hours=n / ticks_per_hour), is_error))
    rows += [(*tick, tick[1] != "1") for tick in EDGE_CASE_TICKS]

    scored_df = score_ticks(frame(rows, f"{TICK_COLUMNS}, is_wrong boolean"))
    error_mask, scores = map(
        np.array, zip(*collect_rows(scored_df.select("is_wrong", "error_probability")))
    )
    assert len(scores) == len(rows) and 0 <= scores.min() and scores.max() <= 1
    assert (scores[error_mask] > 0.5).mean() > 0.98
    assert (scores[~error_mask] > 0.5).mean() < 0.001

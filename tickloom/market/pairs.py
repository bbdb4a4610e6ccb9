"""Pairwise cross rates and return correlations for currencies with sufficient history.

The results have one row per pair. Short-lived currency codes, whose cardinality grows with the
data, are filtered out before pairing, and the rest are processed in tiles of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_hour, utc_date
from tickloom.market.bars import MIN_HOURS, hourly_closes, hourly_returns
from tickloom.operators.tiles import BAND_SIZE, TILE, replicate_to_tiles
from tickloom.scratch import MaterializedResult, store
from tickloom.session import get_shuffle_partitions

# Below this ratio of centred to raw sum of squares, a one-pass variance loses too much precision.
_CANCELLATION_LIMIT = 1e-4


def cross_rates(
    ticks: DataFrame, min_hours: int = MIN_HOURS, band_size: int = BAND_SIZE
) -> DataFrame:
    """Compute cross rates (units of `currency_b` per `currency_a`) from UTC daily closes.

    Only currencies quoted in at least `min_hours` hours are included.
    """
    eligible_currencies = store(
        hourly_closes(ticks)
        .groupBy("currency", utc_date("hour_start").alias("rate_date"))
        .agg(
            F.count("*").alias("hours"),
            F.max_by("close_rate", "hour_start").alias("close_rate"),
        )
        .groupBy("currency")
        .agg(
            F.sum("hours").alias("hours"),
            F.collect_list(F.struct("rate_date", "close_rate")).alias("closes"),
        )
        .where(F.col("hours") >= min_hours)
    )
    closes = eligible_currencies.frame.select("currency", F.inline("closes"))
    tiled = _partition_by_tile(closes, eligible_currencies, band_size, "rate_date")
    band_a, band_b = F.col("a.band"), F.col("b.band")
    return (
        tiled.alias("a")
        .join(tiled.alias("b"), ["rate_date", *TILE])
        .where((band_a != band_b) | (F.col("low_band") == F.col("high_band")))
        .where(F.col("a.currency") < F.col("b.currency"))
        .select(
            "rate_date",
            F.col("a.currency").alias("currency_a"),
            F.col("b.currency").alias("currency_b"),
            (F.col("b.close_rate") / F.col("a.close_rate")).alias("cross_rate"),
        )
    )


def return_series(ticks: DataFrame, min_hours: int = MIN_HOURS) -> MaterializedResult:
    """Materialize one row per currency with arrays of epoch `hours` and log `returns`.

    Currencies with fewer than `min_hours` returns are dropped.
    """
    entries = F.struct(epoch_hour("hour_start").alias("hour"), "log_return")
    return store(
        hourly_returns(ticks)
        .groupBy("currency")
        .agg(F.sort_array(F.collect_list(entries)).alias("series"))
        .where(F.size("series") >= min_hours)
        .selectExpr("currency", "series.hour AS hours", "series.log_return AS returns")
    )


def correlate_returns(
    series: MaterializedResult,
    min_hours: int = MIN_HOURS,
    band_size: int = BAND_SIZE,
    at_least: float | None = None,
) -> DataFrame:
    """Compute Pearson correlations for `return_series` pairs sharing at least `min_hours` hours.

    A self-join on the hour would shuffle one row per pair and hour. Instead, each tile computes
    the same sums with a few matrix products and emits one row per pair. If `at_least` is set,
    only pairs with a correlation at or above that threshold are returned.
    """

    def correlate(bands: tuple[int, int], tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tile(bands, tile, min_hours)
        return pairs if at_least is None else pairs[pairs["correlation"] >= at_least]

    schema = (
        "currency_a string, currency_b string, hour_count bigint, correlation double"
    )
    tiles = _partition_by_tile(series.frame, series, band_size).groupBy(*TILE)
    return tiles.applyInPandas(correlate, schema)


def _partition_by_tile(
    rows: DataFrame, currencies: MaterializedResult, band_size: int, *keys: str
) -> DataFrame:
    # Tiles are compute-heavy for their size, so Spark must not coalesce partitions by input size.
    tiled = replicate_to_tiles(rows, currencies.row_count, band_size)
    return tiled.repartition(get_shuffle_partitions(rows.sparkSession), *keys, *TILE)


def _correlate_tile(
    bands: tuple[int, int], tile: pd.DataFrame, min_hours: int
) -> pd.DataFrame:
    hours, col_indices = np.unique(
        np.concatenate(tile["hours"].tolist()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(tile)), tile["hours"].map(len))
    values, present = np.zeros((2, len(tile), len(hours)))
    values[row_indices, col_indices] = np.concatenate(tile["returns"].tolist())
    present[row_indices, col_indices] = 1

    # Entry (i, j) of each product sums over the hours in which both i and j have a return.
    counts = present @ present.T
    products = values @ values.T
    sums = values @ present.T
    squares = values**2 @ present.T

    codes = tile["currency"].to_numpy()
    band = tile["band"].to_numpy()
    pair_in_tile = (band[:, None] != band) | (bands[0] == bands[1])
    a, b = np.nonzero(pair_in_tile & (codes[:, None] < codes) & (counts >= min_hours))
    n = counts[a, b]
    m2_a = squares[a, b] - sums[a, b] ** 2 / n
    m2_b = squares[b, a] - sums[b, a] ** 2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (products[a, b] - sums[a, b] * sums[b, a] / n) / np.sqrt(
            m2_a * m2_b
        )
        variance_ratio = np.minimum(m2_a / squares[a, b], m2_b / squares[b, a])
    for pair in np.flatnonzero(variance_ratio < _CANCELLATION_LIMIT):
        common = present[a[pair]] * present[b[pair]] > 0
        correlation[pair] = _stable_correlation(
            values[a[pair], common], values[b[pair], common]
        )
    return pd.DataFrame(
        {
            "currency_a": codes[a],
            "currency_b": codes[b],
            "hour_count": n.astype(np.int64),
            "correlation": np.clip(correlation, -1, 1),
        }
    )


def _stable_correlation(x: np.ndarray, y: np.ndarray) -> float:
    return np.nan if np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]

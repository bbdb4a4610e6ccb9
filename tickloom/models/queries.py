"""Named queries that run the models on a recording, with equivalent SQL where possible."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import sql
from tickloom.models import forecasts
from tickloom.models.anomalies import score_ticks
from tickloom.models.autoregression import fit_autoregressions
from tickloom.models.clusters import behaviour_profiles, cluster_profiles
from tickloom.models.factors import extract_factors
from tickloom.models.features import build_examples
from tickloom.models.regimes import find_regimes
from tickloom.sources.recording import read_table

# Train/test split in UTC: hours before this time are used for training, the rest for testing.
TEST_FROM = datetime(2024, 3, 1)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_examples(read_table(spark, data_dir, "landed_ticks"), TEST_FROM)


def next_hour_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each currency's next hourly close with a 90% interval, on held-out hours."""
    return forecasts.forecast_close(_load_examples(spark, data_dir))


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a rate rises in the next hour, on held-out hours."""
    return forecasts.forecast_direction(_load_examples(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each currency's absolute return for the next hour, on held-out hours."""
    return forecasts.forecast_move(_load_examples(spark, data_dir))


RETURN_AUTOREGRESSION_SQL = f"""
WITH {sql.RETURNS},
examples AS (
    SELECT a.currency, a.log_return AS y, b.log_return AS x,
           a.hour_start < TIMESTAMPTZ '2024-03-01 00:00:00+00' AS trains
    FROM returns a JOIN returns b
      ON a.currency = b.currency AND epoch(a.hour_start) = epoch(b.hour_start) + 3600),
lines AS (
    SELECT currency, count(*) AS train_count, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM examples WHERE trains GROUP BY currency HAVING train_count >= 24 AND min(x) < max(x))
SELECT lines.*, count(*) FILTER (NOT trains) AS test_count,
       sqrt(avg((y - intercept - slope * x) ** 2) FILTER (NOT trains)) AS test_rmse
FROM lines JOIN examples USING (currency) GROUP BY ALL
"""


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each currency's hourly returns."""
    return fit_autoregressions(read_table(spark, data_dir, "landed_ticks"), TEST_FROM)


def currency_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currencies into four behaviour clusters, numbered by increasing volatility."""
    return cluster_profiles(
        behaviour_profiles(read_table(spark, data_dir, "landed_ticks"))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from hourly returns, with each currency's loadings."""
    return extract_factors(read_table(spark, data_dir, "landed_ticks"))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each landed tick by how likely it is to be a feed error."""
    ticks = read_table(spark, data_dir, "landed_ticks")
    return score_ticks(ticks.select("file_id", "currency", "rate", "ts"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each currency's history into calm and turbulent volatility regimes."""
    return find_regimes(read_table(spark, data_dir, "landed_ticks"))

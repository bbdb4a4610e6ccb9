"""Connected components of currencies linked by quotes or by correlated returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HOME_CURRENCY
from tickloom.functions.times import utc_date
from tickloom.graph.quotes import filter_valid_pair_quotes
from tickloom.market.pairs import correlate_returns, return_series
from tickloom.operators.components import connected_groups


def find_daily_convertible_groups(
    spots: DataFrame, home: str = HOME_CURRENCY
) -> DataFrame:
    """Find the groups of mutually convertible currencies for each UTC day."""
    edges = filter_valid_pair_quotes(spots).select(
        utc_date("sent_at").alias("rate_date"),
        F.col("base").alias("currency_a"),
        F.col("counter").alias("currency_b"),
    )
    reaches_home = F.bool_or(F.col("currency") == home).alias("reaches_home")
    return connected_groups(edges, ["rate_date"], [reaches_home])


def find_correlated_groups(ticks: DataFrame, min_correlation: float = 0.6) -> DataFrame:
    """Group currencies transitively by strong correlation; isolated ones form singleton groups."""
    series = return_series(ticks)
    correlated_pairs = correlate_returns(series, at_least=min_correlation)
    self_loops = series.frame.selectExpr(
        "currency AS currency_a", "currency AS currency_b"
    )
    return connected_groups(
        self_loops.unionByName(correlated_pairs.select(*self_loops.columns))
    )

"""Detection of arbitrage cycles within each hour's quotes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_hour
from tickloom.graph.quotes import TRADE_FEE, get_latest_trades, filter_valid_pair_quotes
from tickloom.operators.components import component_labels
from tickloom.operators.lookup import join_lookup
from tickloom.scratch import (
    MaterializedResult,
    materialize,
    read_materialized_results,
    store,
)

# Log gains up to this size are treated as rounding error.
_GAIN_TOLERANCE = 1e-9


def _build_hourly_trades(spots: DataFrame) -> MaterializedResult:
    quotes = filter_valid_pair_quotes(spots).withColumn(
        "hour_start", utc_hour("sent_at")
    )
    return store(get_latest_trades(quotes, ["hour_start"]))


def _with_degrees(trades: DataFrame) -> DataFrame:
    """Add `source_degree` and `target_degree`, the number of pairs per endpoint in that hour."""
    degrees = store(trades.groupBy("hour_start", F.col("source").alias("code")).count())
    for side in ("source", "target"):
        side_degrees = degrees.renamed(code=side, count=f"{side}_degree")
        trades = join_lookup(
            trades, side_degrees, ["hour_start", side], key_rows=f"{side}_degree"
        )
    return trades


def find_triangular_arbitrage(spots: DataFrame, min_gain: float = 1.001) -> DataFrame:
    """Find triples a < b < c whose `round_trip` a-b-c-a, or its reverse, exceeds `min_gain`.

    Each triangle is enumerated only from its lowest-degree vertex. This avoids pairing up a hub's
    neighbours and limits every vertex to at most sqrt(2 * pairs) candidates.
    """
    trades = _build_hourly_trades(spots)
    oriented = _with_degrees(trades.frame).where(
        "source_degree < target_degree OR (source_degree = target_degree AND source < target)"
    )
    first_legs = oriented.selectExpr(
        "hour_start", "source AS corner", "target AS source", "amount AS out"
    )
    last_legs = oriented.selectExpr(
        "hour_start", "source AS corner", "target", "amount AS back"
    )
    wedges = first_legs.join(last_legs, ["hour_start", "corner"]).where(
        "source < target"
    )

    round_trip = F.col("out") * F.col("amount") / F.col("back")
    is_reversed = F.col("corner").between(F.col("source"), F.col("target"))
    codes = F.sort_array(F.array("corner", "source", "target"))
    return (
        join_lookup(wedges, trades, ["hour_start", "source", "target"])
        .where(F.greatest(round_trip, F.pow(round_trip, -1)) > min_gain)
        .select(
            "hour_start",
            *(
                codes[index].alias(f"currency_{suffix}")
                for index, suffix in enumerate("abc")
            ),
            F.when(is_reversed, F.pow(round_trip, -1))
            .otherwise(round_trip)
            .alias("round_trip"),
        )
    )


def find_arbitrage_cycles(spots: DataFrame, fee: float = TRADE_FEE) -> DataFrame:
    """Find cycles of any length that are profitable after fees.

    Returns (hour_start, route, trade_count, round_trip). `route` is a JSON array of the cycle's
    currency codes in trading order, starting from the smallest.

    One mispriced quote can belong to exponentially many profitable cycles, so not all are returned.
    Every returned cycle is profitable, and every profitable cycle shares a trade with one of them.

    Uses multi-source Bellman-Ford. Each currency keeps its highest-gain path so far and extends it
    to its neighbours; reaching a currency already on the path closes a cycle. Paths never repeat a
    currency, which guarantees termination. Each iteration materializes only the paths it improved.
    """
    edges = _with_degrees(_build_hourly_trades(spots).frame)
    non_leaf_edges = materialize(edges.where("source_degree > 1 AND target_degree > 1"))
    trades = materialize(_reweight_trades(non_leaf_edges, fee))
    initial_state = {
        "gain": F.lit(0.0),
        "path": F.array("source"),
        "gains": F.array(F.lit(0.0)),
    }
    open_count = F.count_if(~F.col("is_closed"))
    iterations = [
        store(
            _select_best_extensions(trades.withColumns(initial_state)), fresh=open_count
        )
    ]
    while iterations[-1].metrics["fresh"]:
        frontier = iterations[-1].where("NOT is_closed").renamed(currency="source")
        candidates = _select_best_extensions(
            join_lookup(trades, frontier, ["hour_start", "source"])
        )
        iterations.append(
            store(
                _filter_improved_paths(
                    candidates, frontier, read_materialized_results(iterations)
                ),
                fresh=open_count,
            )
        )
    return _canonicalize_cycles(
        read_materialized_results(iterations).where("is_closed")
    )


def _reweight_trades(trades: DataFrame, fee: float) -> DataFrame:
    """Compute each trade's log gain as `step`, relative to prices implied by a spanning forest.

    Reweighting preserves every cycle's gain, but only trades inconsistent with other quotes keep a
    positive weight. Bridges, dangling trees and consistent subgraphs of any size start no path.
    """
    pairs = trades.where("source < target").withColumnsRenamed(
        {"source": "a", "target": "b"}
    )
    prices = component_labels(pairs, ["hour_start"], F.ln("amount"))
    for side in ("source", "target"):
        side_prices = prices.select("hour_start", "node", "height").renamed(
            node=side, height=f"at_{side}"
        )
        trades = join_lookup(
            trades, side_prices, ["hour_start", side], key_rows=f"{side}_degree"
        )
    log_gain = (
        F.ln((1 - fee) * F.col("amount")) + F.col("at_source") - F.col("at_target")
    )
    return trades.select("hour_start", "source", "target", log_gain.alias("step"))


def _select_best_extensions(paths_and_trades: DataFrame) -> DataFrame:
    """Select the highest-gain extension to each currency, and any closing a profitable cycle."""
    candidates = paths_and_trades.selectExpr(
        "hour_start",
        "target AS currency",
        "gain + step AS gain",
        "array_append(path, target) AS path",
        "array_append(gains, gain + step) AS gains",
        "array_contains(path, target) AS is_closed",
    )
    is_closed = F.col("is_closed")
    return (
        candidates.where(
            F.when(is_closed, _cycle_gain()).otherwise(F.col("gain")) > _GAIN_TOLERANCE
        )
        .groupBy("hour_start", "currency", F.when(is_closed, F.element_at("path", -2)))
        .agg(F.max(F.struct("gain", "path", "gains", "is_closed")).alias("best"))
        .select("hour_start", "currency", "best.*")
    )


def _filter_improved_paths(
    candidates: DataFrame, frontier: MaterializedResult, previous_paths: DataFrame
) -> DataFrame:
    """Keep candidates that close a cycle or beat all `previous_paths`, skipping converged hours."""
    join_keys = ["hour_start", "currency"]
    active_hours = replace(
        frontier, frame=frontier.frame.select("hour_start").distinct()
    )
    open_paths = join_lookup(
        previous_paths.where("NOT is_closed"), active_hours, ["hour_start"]
    )
    best_gains = open_paths.groupBy(*join_keys).agg(F.max("gain").alias("held"))
    is_better = (
        F.col("is_closed")
        | F.isnull("held")
        | (F.col("gain") > F.col("held") + _GAIN_TOLERANCE)
    )
    return candidates.join(best_gains, join_keys, "left").where(is_better).drop("held")


def _cycle_start() -> Column:
    """Return the 1-based index of the first occurrence of a closed path's last currency."""
    return F.array_position("path", F.col("currency")).cast("int")


def _cycle_gain() -> Column:
    return F.col("gain") - F.element_at("gains", _cycle_start())


def _canonicalize_cycles(closed_paths: DataFrame) -> DataFrame:
    codes, length = F.col("codes"), F.size("codes")
    min_code_index = F.array_position(codes, F.array_min(codes)).cast("int")
    return (
        closed_paths.withColumn(
            "codes", F.slice("path", _cycle_start() + 1, F.size("path"))
        )
        .groupBy(
            "hour_start",
            F.to_json(F.slice(F.concat(codes, codes), min_code_index, length)).alias(
                "route"
            ),
            length.alias("trade_count"),
        )
        .agg(F.exp(F.max(_cycle_gain())).alias("round_trip"))
    )

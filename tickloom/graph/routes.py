"""Conversion routes from any currency to the home currency through quoted pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HOME_CURRENCY
from tickloom.functions.times import utc_date
from tickloom.graph.quotes import TRADE_FEE, get_latest_trades, filter_valid_pair_quotes
from tickloom.operators.lookup import join_lookup
from tickloom.scratch import materialize, read_materialized_results, store


def find_shortest_routes(spots: DataFrame, home: str = HOME_CURRENCY) -> DataFrame:
    """Return (currency, hop_count, next_currency, home_price) for each shortest route to `home`.

    The search expands from `home` with no hop limit: each iteration joins the newly updated routes
    to the legs that end at their currency. Ties on hop count go to the smallest next currency code.
    Each iteration materializes only the routes it updated.
    """
    legs = _contract_chains(
        materialize(get_latest_trades(filter_valid_pair_quotes(spots))), home
    )
    legs_to_home = legs.where(F.col("target") == home)
    initial_state = {"hop_count": F.lit(0), "home_price": F.lit(1.0)}
    iterations = [
        store(_select_best_extensions(legs_to_home.withColumns(initial_state), 0))
    ]
    while iterations[-1].row_count:
        frontier = iterations[-1].renamed(currency="target")
        iteration = len(iterations)
        candidates = store(
            _select_best_extensions(join_lookup(legs, frontier, ["target"]), iteration)
        )
        existing = join_lookup(
            read_materialized_results(iterations),
            candidates.select("currency"),
            ["currency"],
        )
        best = _select_shortest_routes(existing.unionByName(candidates.frame))
        iterations.append(store(best.where(F.col("pass_no") == iteration)))
        candidates.discard()
    return _select_shortest_routes(read_materialized_results(iterations)).drop(
        "pass_no"
    )


def _select_best_extensions(priced_legs: DataFrame, iteration: int) -> DataFrame:
    candidates = priced_legs.selectExpr(
        "source AS currency",
        "hop_count + hops AS hop_count",
        "via AS next_currency",
        "amount * home_price AS home_price",
        f"{iteration} AS pass_no",
    )
    return _select_shortest_routes(candidates)


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    """Select each currency's shortest route, keeping the latest duplicate for its newer price."""
    sort_key = F.struct(
        "hop_count", "next_currency", -F.col("pass_no"), "home_price", "pass_no"
    )
    best = routes.groupBy("currency").agg(F.min(sort_key).alias("best"))
    return best.select("currency", *(f"best.{name}" for name in routes.columns[1:]))


def _contract_chains(trades: DataFrame, home: str) -> DataFrame:
    """Extend each trade through degree-2 currencies to the next branch or terminal vertex.

    A leg leaves `source` through `via` and reaches `target` after `hops` trades. It is open while
    it has a next hop, `onward`. Joining open legs to their continuations doubles their length
    (pointer jumping), so a chain of n currencies takes log n iterations instead of n.
    """
    trades = trades.where(F.col("source") != home)
    chain_nodes = (
        trades.groupBy(F.col("source").alias("via"))
        .agg(
            F.min("target").alias("one"),
            F.max("target").alias("other"),
            F.count("*").alias("n"),
        )
        .where("n = 2")
    )
    extended = join_lookup(
        trades.withColumn("via", F.col("target")), chain_nodes, ["via"], "left"
    )
    extended = extended.selectExpr(
        "source",
        "via",
        "target",
        "IF(source = one, other, one) AS onward",
        "1 AS hops",
        "amount",
    )
    previous_open_count = None
    while True:
        legs = store(extended, open=F.count("onward"))
        # If an iteration closes no legs, the remaining open ones are on cycles with no exit.
        if legs.metrics["open"] in (0, previous_open_count):
            return legs.frame
        previous_open_count = legs.metrics["open"]
        renames = {
            name: f"more_{name}" for name in ("target", "onward", "hops", "amount")
        }
        continuations = legs.renamed(**renames).renamed(source="target", via="onward")
        extended = join_lookup(
            legs.frame, continuations, ["target", "onward"], "left"
        ).selectExpr(
            "source",
            "via",
            "coalesce(more_target, target) AS target",
            "more_onward AS onward",
            "hops + coalesce(more_hops, 0) AS hops",
            "amount * coalesce(more_amount, 1D) AS amount",
        )


def find_best_routes(
    spots: DataFrame,
    home: str = HOME_CURRENCY,
    max_trades: int = 4,
    fee: float = TRADE_FEE,
) -> DataFrame:
    """Find the maximum proceeds in `home` within `max_trades` trades, per UTC day and currency.

    Each iteration extends only each currency's best amount by one trade, so routes are never
    enumerated.
    """
    quotes = filter_valid_pair_quotes(spots).withColumn(
        "rate_date", utc_date("sent_at")
    )
    trades = materialize(
        get_latest_trades(quotes, ["rate_date"]).where(F.col("source") != home)
    )
    proceeds = (1 - fee) * F.col("amount")
    direct_amount = F.when(F.col("target") == home, proceeds)

    extended = trades.withColumn("onward", F.lit(None).cast("double"))
    for trade_count in range(1, max_trades + 1):
        best = (
            extended.groupBy("rate_date", F.col("source").alias("currency"))
            .agg(
                F.max(F.coalesce(direct_amount, proceeds * F.col("onward"))).alias(
                    "best_amount"
                ),
                F.max(direct_amount).alias("direct_amount"),
            )
            .where(F.col("best_amount").isNotNull())
        )
        if trade_count < max_trades:
            target_rates = best.selectExpr(
                "rate_date", "currency AS target", "best_amount AS onward"
            )
            extended = join_lookup(
                trades, target_rates, ["rate_date", "target"], "left"
            )
    return best

"""Build the edges of the conversion graph from spot messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.binding import evaluate_once
from tickloom.functions.rates import is_positive_finite, parse_double
from tickloom.operators.ticks import MESSAGE_KEY, parse_spot_messages

# Fee per trade, as a fraction of the traded amount.
TRADE_FEE = 0.001


def filter_valid_pair_quotes(spots: DataFrame) -> DataFrame:
    """Keep quotes with distinct, non-empty `base` and `counter` and a positive, finite `amount`."""
    return (
        parse_spot_messages(spots)
        .where("base != '' AND counter != '' AND base != counter")
        .withColumn("amount", evaluate_once(parse_double("amount")))
        .where(is_positive_finite("amount"))
        .select(*MESSAGE_KEY, "sent_at", "base", "counter", "amount")
    )


def get_latest_trades(quotes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return (source, target, amount) in both directions for each pair's latest quote per group."""
    latest = F.max(F.struct("sent_at", *MESSAGE_KEY, "base", "counter", "amount"))
    directed_edges = F.stack(
        F.lit(2),
        *("latest.base", "latest.counter", "latest.amount"),
        *("latest.counter", "latest.base", 1 / F.col("latest.amount")),
    )
    return (
        quotes.groupBy(
            *group_cols, F.least("base", "counter"), F.greatest("base", "counter")
        )
        .agg(latest.alias("latest"))
        .select(*group_cols, directed_edges.alias("source", "target", "amount"))
    )

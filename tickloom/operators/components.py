"""Connected components.

Applies randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020) until no edges remain: every node merges into its leader, the member of its
neighbourhood with the smallest hash. Each round removes a constant fraction of the nodes, even on
path graphs, so the number of rounds is logarithmic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_lookup
from tickloom.scratch import MaterializedResult, store


def component_labels(
    edges: DataFrame, keys: Sequence[str] = (), weight: Column | float = 0.0
) -> MaterializedResult:
    """Return (node, label, height) for each endpoint of the non-null (a, b) edges.

    Each component is labelled with one of its nodes. Each value of the `keys` columns defines a
    separate graph. Given a signed edge `weight` from a to b, `height` is the sum of the weights
    along the spanning-forest path from the label to the node.
    """
    rounds: list[MaterializedResult] = []
    remaining = store(_deduplicate_edges(edges, keys, "a", "b", F.lit(weight)))
    while remaining.row_count or not rounds:
        # Reusing a seed for two rounds fully contracts a star graph of any degree.
        rounds.append(
            store(_select_leaders(remaining.frame, keys, seed=len(rounds) // 2))
        )
        contracted = store(_contract_edges(remaining.frame, rounds[-1], keys))
        remaining.discard()
        remaining = contracted

    columns = (*keys, "node", "label", "height")
    labels = rounds.pop().renamed(leader="label").select(*columns)
    for leaders in reversed(rounds):
        leader_labels = labels.renamed(node="leader", height="base")
        joined = join_lookup(
            leaders.frame, leader_labels, [*keys, "leader"], "left"
        ).fillna({"base": 0})
        updates = {
            "label": F.coalesce("label", "leader"),
            "height": F.expr("base + height"),
        }
        labels = store(joined.withColumns(updates).select(*columns))
    return labels


def connected_groups(
    pairs: DataFrame, keys: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return (currency, group_code, group_size) per currency in the (currency_a, currency_b) pairs.

    Each value of the `keys` columns defines a separate graph. A group is identified by its
    smallest currency code. A self-loop adds a currency without connecting it to any other.
    `extra_aggs` are aggregates over a group's `currency` values, added to each member's row.
    """
    edges = pairs.withColumnsRenamed({"currency_a": "a", "currency_b": "b"})
    labels = component_labels(edges, keys).renamed(node="currency").frame.drop("height")
    groups = labels.groupBy(*keys, "label").agg(
        F.min("currency").alias("group_code"),
        F.count("*").alias("group_size"),
        *extra_aggs,
    )
    return join_lookup(labels, groups, [*keys, "label"], key_rows="group_size").drop(
        "label"
    )


def _deduplicate_edges(
    edges: DataFrame, keys: Sequence[str], src: str, dst: str, weight: Column
) -> DataFrame:
    oriented_weight = F.when(F.col(src) <= F.col(dst), weight).otherwise(-weight)
    endpoints = F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    return edges.groupBy(*keys, *endpoints).agg(F.min(oriented_weight).alias("rise"))


def _select_leaders(edges: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    a, b, node, leader = map(F.col, ("a", "b", "node", "leader"))
    candidates = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), endpoint.alias("leader"))
        for endpoint in (a, b)
    )
    height = (
        F.when(node == leader, 0.0)
        .when(node == b, F.col("rise"))
        .otherwise(-F.col("rise"))
    )
    return (
        edges.select(
            "*",
            F.least(*candidates).alias("first"),
            F.explode(F.array(a, b)).alias("node"),
        )
        .withColumn("leader", F.col("first.leader"))
        .withColumn("height", height)
        .groupBy(*keys, "node")
        .agg(
            F.min(F.struct("first", "height")).alias("best"),
            F.count("*").alias("degree"),
        )
        .select(*keys, "node", "best.first.leader", "best.height", "degree")
    )


def _contract_edges(
    edges: DataFrame, leaders: MaterializedResult, keys: Sequence[str]
) -> DataFrame:
    for endpoint in "ab":
        lookup = leaders.renamed(
            node=endpoint, leader=f"leader_{endpoint}", height=f"height_{endpoint}"
        )
        edges = join_lookup(edges, lookup, [*keys, endpoint], key_rows="degree").drop(
            "degree"
        )
    cross_edges = edges.where("leader_a != leader_b")
    weight = F.expr("height_a + rise - height_b")
    return _deduplicate_edges(cross_edges, keys, "leader_a", "leader_b", weight)

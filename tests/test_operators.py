"""Test the skew-safe operators against reference implementations on skewed input."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    at,
    frame,
    collect_rows,
    get_executed_plan,
    recorded_plans,
)
from tickloom.functions.times import MINUTE
from tickloom.operators.asof import with_rate_asof
from tickloom.operators.components import connected_groups
from tickloom.operators.lookup import join_lookup
from tickloom.operators.median import median_rates
from tickloom.operators.ordered import (
    RangeBlocks,
    aggregate_preceding,
    later,
    with_running,
)
from tickloom.operators.runs import equal_rate_runs
from tickloom.scratch import store
from tickloom.session import session_settings
from tickloom.sources.recording import SCHEMAS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def crowded() -> list[tuple]:
    """Return quotes skewed toward one currency, with about half sharing a single timestamp."""
    rng = random.Random(2)
    return [
        (
            quote_id,
            rng.choice("AAAAAAB") if quote_id else "LONE",
            rng.choice([1.0] * 12 + [2.0, 2.0 + 2**-20]),
            at(rng.choice([500, rng.randrange(1000)])),
        )
        for quote_id in rng.sample(range(6000), 6000)
    ]


def sort_quotes(quotes: list[tuple]) -> list[tuple]:
    return sorted(quotes, key=lambda quote: (quote[1], quote[3], quote[0]))


def test_range_blocks_preserve_order_and_split_skewed_timestamp(crowded):
    quotes_df = frame(crowded, SCHEMAS["raw_rates"])
    assigned_df = RangeBlocks.fit(quotes_df, "ts", "id").assign(quotes_df)
    blocks = collect_rows(assigned_df.orderBy("ts", "id").select("block"))
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < len(crowded) / 12


@pytest.mark.parametrize("keys", [["currency"], []])
def test_running_aggregates_match_window_functions(crowded, keys):
    quotes_df = frame(crowded, SCHEMAS["raw_rates"])
    sparse_id = F.when(F.col("id") < 5, F.col("id"))
    window = Window.partitionBy(*keys).orderBy("ts", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = quotes_df.select(
        "*",
        F.sum(sparse_id).over(preceding),
        F.max("id").over(preceding),
        F.lead("ts").over(window),
    )
    actual_df = with_running(
        quotes_df,
        keys,
        RangeBlocks.fit(quotes_df, "ts", "id"),
        total=aggregate_preceding(F.sum, sparse_id),
        highest=aggregate_preceding(F.max, "id"),
        following=later(F.min, "ts"),
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_runs_are_merged_across_block_boundaries(crowded):
    runs = [
        list(run)
        for _, run in groupby(sort_quotes(crowded), key=lambda quote: quote[1:3])
    ]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], None]):
        first_id, currency, rate, start = run[0]
        next_start = next_run[0][3] if next_run and next_run[0][1] == currency else None
        expected.append(
            (currency, rate, first_id, start, run[-1][3], len(run), next_start)
        )

    quotes_df = frame(crowded, SCHEMAS["raw_rates"])
    blocks = RangeBlocks.fit(quotes_df, "ts", "id")
    assert_rows(equal_rate_runs(quotes_df, blocks), expected)
    long_runs_df = equal_rate_runs(quotes_df, blocks, keep=F.col("quote_count") >= 15)
    assert_rows(long_runs_df, [run for run in expected if run[5] >= 15])


def test_medians_are_exact():
    rng = random.Random(3)
    groups = {
        "one": [3.0],
        "even": [1.0, 2.0, 2.0**100, 2.0**-140],
        "copies": [5.0] * 500 + [4.0] * 500,
        "close": [1 + rng.randrange(20_000) * 2**-23 for _ in range(999)],
    }
    rows = [(key, rate) for key, rates in groups.items() for rate in rates]
    ticks_df = frame(rows, "k string, rate float")
    expected = [(key, median_low(rates), len(rates)) for key, rates in groups.items()]
    assert_rows(median_rates(ticks_df, ["k"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_broadcast_join(how):
    df = frame(enumerate([7] * 200 + [None] * 50 + list(range(60))), "n int, k int")
    lookup_df = frame(
        [(key, f"v{key}") for key in [None, *range(1, 80, 2)]], "k int, v string"
    )
    broadcast_df = join_lookup(df, lookup_df, ["k"], how)
    shuffled_df = join_lookup(df, lookup_df, ["k"], how, broadcast_bytes=100)
    assert "SortMergeJoin" in get_executed_plan(
        shuffled_df
    ) and "SortMergeJoin" not in get_executed_plan(broadcast_df)
    assert (
        broadcast_df.count()
        == {"inner": 280, "left": 310, "left_semi": 280, "left_anti": 30}[how]
    )
    assert_rows(shuffled_df, collect_rows(broadcast_df))


def test_large_lookup_join_scans_input_once_and_distributes_hot_key(spark):
    df = spark.range(0, 4000, numPartitions=8).selectExpr("IF(id % 2 = 0, 0, id) AS k")
    key_counts = store(df.groupBy("k").count())
    aqe_disabled = {"spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, aqe_disabled), recorded_plans(spark) as plans:
        joined_df = join_lookup(
            df, key_counts, ["k"], broadcast_bytes=0, key_rows="count"
        )
        hot_key_partitions = [
            partition
            for key, partition in collect_rows(
                joined_df.select("k", F.spark_partition_id())
            )
            if not key
        ]
    assert sum(plan.count("Range (") for plan in plans) == 1
    assert len(hot_key_partitions) == 2000 and len(set(hot_key_partitions)) > 3


@pytest.mark.parametrize("max_minutes", [None, 3])
def test_asof_join_uses_latest_tick_and_breaks_ties_by_highest_rate(
    crowded, max_minutes
):
    quotes = crowded[:400]
    left_rows = [(currency, ts) for _, currency, _, ts in crowded[400:900]]
    left_rows += [("A", None), (None, at()), ("NEW", at()), ("A", at(-1))]
    expected = []
    for currency, asof_ts in left_rows:
        currency_ticks = [
            (ts, rate) for _, code, rate, ts in quotes if code == currency
        ]
        matches = [tick for tick in currency_ticks if asof_ts and tick[0] <= asof_ts]
        if max_minutes:
            matches = [
                tick
                for tick in matches
                if (asof_ts - tick[0]).total_seconds() <= 60 * max_minutes
            ]
        expected.append((currency, asof_ts, *max(matches, default=(None, None))))

    left_df = frame(left_rows, "currency string, ts timestamp")
    max_age = max_minutes and max_minutes * MINUTE
    assert_rows(
        with_rate_asof(left_df, frame(quotes, SCHEMAS["raw_rates"]), max_age), expected
    )


def test_connected_components_handle_chains_stars_and_self_loops():
    rng = random.Random(4)
    codes = [f"C{n:03}" for n in rng.sample(range(300), 300)]
    edges = [(1, a, b) for a, b in zip(codes[:60], codes[1:61])]
    edges += [(1, codes[100], leaf) for leaf in codes[101:200]] * 2
    edges += [(1, "SELF", "SELF"), *((2, *rng.sample(codes, 2)) for _ in range(120))]

    components = defaultdict(set)
    for day, a, b in edges:
        merged = components[day, a] | components[day, b] | {a, b}
        components.update({(day, code): merged for code in merged})

    edges_df = frame(edges, "day int, currency_a string, currency_b string")
    actual_df = connected_groups(edges_df, ["day"])
    assert_rows(
        actual_df, [(*key, min(nodes), len(nodes)) for key, nodes in components.items()]
    )

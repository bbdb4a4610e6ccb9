"""Test conversion routes and arbitrage detection on graphs small enough for brute-force search."""

from __future__ import annotations

import json
import math
import random
from itertools import combinations, pairwise, permutations

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.helpers import assert_rows, at, collect_rows, make_messages_df, spot
from tests.odd_recording import write_recording
from tickloom.graph import arbitrage, routes
from tickloom.graph.arbitrage import find_arbitrage_cycles
from tickloom.graph.queries import CONVERSION_ROUTES_SQL, conversion_routes
from tickloom.graph.routes import find_shortest_routes
from tickloom.scratch import store

pytestmark = pytest.mark.usefixtures("spark")


def spots(*quotes: tuple):
    """Build a DataFrame of spot messages from (hour, base, counter, amount) tuples."""
    return make_messages_df(
        *(
            (n, at(hours=h), spot(a, repr(amount), b))
            for n, (h, a, b, amount) in enumerate(quotes)
        )
    )


def cycle_edges(route) -> list[tuple[str, str]]:
    return list(zip(route, [*route[1:], route[0]]))


def make_ladder_quotes(length: int) -> list[tuple]:
    """Return arbitrage-free quotes forming a ladder graph connected to the home currency."""
    prices = {
        f"{side}{n}": 1.1**n * (1 + (side == "L"))
        for side in "LR"
        for n in range(length)
    }
    pairs = [(f"L{n}", f"R{n}") for n in range(length)]
    pairs += [
        (f"{side}{n}", f"{side}{n - 1}") for side in "LR" for n in range(1, length)
    ]
    return [
        (0, "L0", "ORU", 2.0),
        *((0, a, b, prices[a] / prices[b]) for a, b in pairs),
    ]


def track_stored_row_counts(monkeypatch, module) -> list[int]:
    """Patch `module.store` and return a list that records the row count of each write of paths."""

    def store_spy(*args, **metrics):
        stored = store(*args, **metrics)
        if "currency" in stored.frame.columns:
            row_counts.append(stored.row_count)
        return stored

    row_counts = []
    monkeypatch.setattr(module, "store", store_spy)
    return row_counts


def test_routes_on_ladder_graph_do_not_rewrite_finalized_rows(monkeypatch):
    row_counts = track_stored_row_counts(monkeypatch, routes)
    assert find_shortest_routes(spots(*make_ladder_quotes(12))).count() == 24
    # Writes alternate between routes and candidates. Rewriting all routes would store over 150 rows.
    assert sum(row_counts[::2]) < 2 * 24


def test_arbitrage_search_converges_in_one_pass_on_consistent_quotes(monkeypatch):
    row_counts = track_stored_row_counts(monkeypatch, arbitrage)
    assert find_arbitrage_cycles(spots(*make_ladder_quotes(200))).isEmpty()
    assert row_counts == [0]


def test_routes_follow_long_chains_and_break_ties_by_smallest_neighbour():
    chain = ["ORU", *(f"T{n:02}" for n in range(1, 901))]
    quotes = [(0, child, parent, 2.0) for parent, child in zip(chain, chain[1:])]
    quotes += [(-1, "A", "ORU", 9.0), (0, "ORU", "A", 4.0), (0, "T02", "A", 8.0)]
    quotes += [(0, "X", "Y", 1.0)]
    quotes += [(0, a, b, 3.0) for a, b in cycle_edges("PQRS")]
    expected = [("A", 1, "ORU", 0.25), ("T01", 1, "ORU", 2), ("T02", 2, "A", 2)]
    expected += [(chain[n], n, chain[n - 1], 2.0 ** (n - 1)) for n in range(3, 901)]
    assert_rows(find_shortest_routes(spots(*quotes)), expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_routes_on_random_graph_match_reference_sql(spark, tmp_path, seed):
    rng = random.Random(seed)
    hubs = ["ORU", *"ABCDEFGHIJKLMN"]
    tokens = iter(rng.sample(range(1000), 1000))
    chains = [
        [rng.choice(hubs), *(str(next(tokens)) for _ in range(n % 5)), rng.choice(hubs)]
        for n in range(28)
    ]
    quotes = [
        (0, a, b, rng.uniform(0.5, 2)) for chain in chains for a, b in pairwise(chain)
    ]
    data_dir = write_recording(tmp_path, spot_messages=collect_rows(spots(*quotes)))
    assert_same_rows(
        conversion_routes(spark, data_dir), run_sql(CONVERSION_ROUTES_SQL, data_dir)
    )


def test_long_cycle_is_reported_only_if_profitable_after_fees():
    cycle = [f"R{n}" for n in range(9)]
    quotes = [
        (hour, a, b, gain if a == "R4" else 1.0)
        for hour, gain in enumerate([1.02, 1.005])
        for a, b in [*cycle_edges(cycle), ("R0", "LEAF")]
    ]
    [(hour, route, trades, round_trip)] = collect_rows(
        find_arbitrage_cycles(spots(*quotes))
    )
    assert (hour, json.loads(route), trades) == (at(), cycle, 9)
    assert round_trip == pytest.approx(1.02 * 0.999**9)


def test_reported_cycles_are_profitable_and_overlap_every_profitable_cycle():
    rng, codes = random.Random(9), "ABCDEF"
    quotes = [
        (hour, a, b, math.exp(rng.gauss(0, 0.002)) * (ord(a) / ord(b)) ** 9)
        for hour in range(40)
        for a, b in rng.sample(list(combinations(codes, 2)), 8)
    ]
    actual = collect_rows(
        find_arbitrage_cycles(spots(*quotes, (0, "A", "A", 2.0), (0, "A", "", 2.0)))
    )
    profitable_hours = set()
    for hour in range(40):
        amounts = {(a, b): amount for h, a, b, amount in quotes if h == hour}
        amounts |= {(b, a): 1 / amount for (a, b), amount in amounts.items()}
        candidates = (
            route for length in range(2, 7) for route in permutations(codes, length)
        )
        gains = {
            r: math.prod(0.999 * amounts.get(edge, 0) for edge in cycle_edges(r))
            for r in candidates
        }
        cycles = {
            tuple(json.loads(row[1])): row[3]
            for row in actual
            if row[0] == at(hours=hour)
        }
        assert all(
            1 < gain == pytest.approx(gains[route]) for route, gain in cycles.items()
        )
        covered_edges = {edge for route in cycles for edge in cycle_edges(route)}
        for route in (route for route, gain in gains.items() if gain > 1):
            assert covered_edges.intersection(cycle_edges(route))
            profitable_hours.add(hour)
    assert 10 < len(profitable_hours) < 40

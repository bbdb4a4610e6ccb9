"""Deadband compression: drop quotes that are within a tolerance of the last retained quote.

The last retained quote is the anchor. Whether a quote is retained depends on all earlier decisions,
but processing a high-volume currency's whole day in one task would cause skew. Each day is
therefore split into blocks and processed in three passes:

1. For each block, compute the exit anchor for every possible entry anchor.
2. Chain these compact summaries to resolve each block's actual entry anchor.
3. Filter each block starting from its entry anchor.

The result is identical to a single sequential scan. Every pass is vectorized: it links each row to
the next row outside its tolerance band, then follows those links.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.ordered import BLOCK, RangeBlocks
from tickloom.operators.scan import scan_groups
from tickloom.operators.ticks import usable_quotes
from tickloom.sources.folders import FolderTable
from tickloom.sources.tables import DayPartitioning, TableSpec

TOLERANCE = 0.005

QUOTE_ARCHIVE = TableSpec(
    "quote_archive",
    "id bigint, currency string, ts timestamp, rate float, covered_count bigint",
    key=("id",),
    partitioning=DayPartitioning("ts"),
)

_QUOTE_COLUMNS = (
    f"currency string, day int, {BLOCK} bigint, micros bigint, id bigint, rate float"
)


def compress_quotes(quotes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Apply deadband compression per currency and UTC day.

    Retains the first quote and each quote outside the tolerance band of the last retained one.
    `covered_count` is the number of quotes that a retained quote represents, including itself.
    """
    deadband = _DeadbandFilter(tolerance)
    quotes = usable_quotes(quotes)
    day_keys = ["currency", "day"]
    block_keys = [*day_keys, BLOCK]
    sort_keys = ["micros", "id"]
    rows = (
        RangeBlocks.fit(quotes, "ts", "id")
        .assign(quotes)
        .withColumns(
            {"day": F.unix_date(utc_date("ts")), "micros": F.unix_micros("ts")}
        )
        .select(*block_keys, *sort_keys, "rate")
    )

    exit_anchors = scan_groups(
        rows,
        block_keys,
        sort_keys,
        deadband.exits,
        f"{_QUOTE_COLUMNS}, low float, high float",
    )
    # The running rate range only widens within a block, so this restores the exit anchors' order.
    exit_sort_keys = [BLOCK, "high", F.desc("low")]
    entry_anchors = scan_groups(
        exit_anchors, day_keys, exit_sort_keys, deadband.entries, _QUOTE_COLUMNS
    )

    # An entry anchor predates the block's quotes, so it sorts first. It has weight 0 because it is
    # counted in its source block. The final aggregation adds the quotes it covers in this block.
    zero_weight_anchors = entry_anchors.withColumn("weight", F.lit(0))
    rows_with_anchors = rows.withColumn("weight", F.lit(1)).unionByName(
        zero_weight_anchors
    )
    retained = scan_groups(
        rows_with_anchors,
        block_keys,
        sort_keys,
        deadband.thin,
        f"{_QUOTE_COLUMNS}, covered bigint",
    )
    return retained.groupBy(
        "id", "currency", F.timestamp_micros("micros").alias("ts"), "rate"
    ).agg(F.sum("covered").alias("covered_count"))


def archive_quotes(
    quotes: DataFrame, archive: FolderTable, tolerance: float = TOLERANCE
) -> None:
    """Compress `quotes` and overwrite the corresponding day partitions in `archive`."""
    archive.replace(compress_quotes(quotes, tolerance))


@dataclass(frozen=True)
class _DeadbandFilter:
    tolerance: float

    def exits(self, quotes: pa.Table, bounds: np.ndarray) -> pa.Table:
        """Return the exit anchor and running min/max for each possible first retained quote.

        The first quote outside any band must set a new low or high in its block, so only those
        quotes are candidates. Among consecutive candidates with the same exit anchor, only the
        last is returned.
        """
        rates = quotes["rate"].to_numpy()
        sizes = np.diff(bounds)
        exit_idx = self._next_kept(
            rates, rates, rates, np.arange(len(rates)) + 1, bounds
        )
        while not np.array_equal(exit_idx, next_idx := exit_idx[exit_idx]):
            exit_idx = next_idx

        # Positive floats sort like their bit patterns. Putting the block index in the high bits
        # resets the running min/max at each block boundary.
        block_prefix = np.repeat(np.arange(len(sizes)), sizes) << 32
        bits = rates.view(np.int32)
        low = np.minimum.accumulate(bits - block_prefix)
        high = np.maximum.accumulate(bits + block_prefix)
        candidates = np.flatnonzero(np.diff(high - low, prepend=-1))
        candidates = candidates[np.diff(exit_idx[candidates], append=-1) != 0]
        exit_anchors = quotes.take(exit_idx[candidates])
        for name, extrema in (("low", low), ("high", high)):
            exit_anchors = exit_anchors.append_column(
                name, [extrema[candidates].astype(np.int32).view(np.float32)]
            )
        return exit_anchors

    def entries(self, exit_anchors: pa.Table, bounds: np.ndarray) -> pa.Table:
        """Resolve entry anchors from `exit_anchors` for all blocks except the first of each day."""
        rates, low, high, block_ids = (
            exit_anchors[name].to_numpy() for name in ("rate", "low", "high", BLOCK)
        )
        block_bounds = np.union1d(bounds, np.flatnonzero(np.diff(block_ids)) + 1)
        next_block_starts = np.repeat(block_bounds[1:], np.diff(block_bounds))
        reachable = _find_reachable_rows(
            self._next_kept(rates, low, high, next_block_starts, bounds), bounds[:-1]
        )
        entry_idx = np.setdiff1d(block_bounds, bounds)
        anchors = exit_anchors.drop_columns(["low", "high"]).take(
            reachable[reachable.searchsorted(entry_idx) - 1]
        )
        return anchors.set_column(
            anchors.column_names.index(BLOCK), BLOCK, [block_ids[entry_idx]]
        )

    def thin(self, quotes: pa.Table, bounds: np.ndarray) -> pa.Table:
        """Return each retained quote with the total weight of the quotes it represents."""
        rates = quotes["rate"].to_numpy()
        successors = self._next_kept(
            rates, rates, rates, np.arange(len(rates)) + 1, bounds
        )
        retained_idx = _find_reachable_rows(successors, bounds[:-1])
        covered = np.add.reduceat(
            quotes["weight"].to_numpy(), retained_idx, dtype=np.int64
        )
        return (
            quotes.drop_columns("weight")
            .take(retained_idx)
            .append_column("covered", [covered])
        )

    def _next_kept(
        self,
        rates: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        start: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """For each row, find the first index from `start` whose `low` or `high` is out of its band.

        A row with no match in its group gets its own index. The search is vectorized over a min/max
        segment tree: ascend while entire nodes are within the band, then descend to the match.
        """
        anchors = rates.astype(float)
        positions = start.copy()
        padding = (0, 2 ** len(rates).bit_length() - len(rates))
        tree = [
            [
                np.pad(extrema, padding, constant_values=np.inf)
                for extrema in (low, high)
            ]
        ]
        while len(tree[-1][0]) > 2:
            lows, highs = tree[-1]
            tree.append(
                [np.minimum(lows[::2], lows[1::2]), np.maximum(highs[::2], highs[1::2])]
            )

        def skip_in_band_nodes(rows: np.ndarray, level: int) -> np.ndarray:
            anchor, (lows, highs), node = (
                anchors[rows],
                tree[level],
                positions[rows] >> level,
            )
            in_band = (
                np.maximum(anchor - lows[node], highs[node] - anchor)
                <= self.tolerance * anchor
            )
            positions[rows[in_band]] += 1 << level
            return rows[~in_band]

        match_level = np.full(len(rates), -1)
        for level in range(len(tree)):
            active_rows = np.flatnonzero((match_level < 0) & ((positions >> level) & 1))
            match_level[skip_in_band_nodes(active_rows, level)] = level
        for level in reversed(range(len(tree))):
            skip_in_band_nodes(np.flatnonzero(match_level > level), level)
        group_ends = np.repeat(bounds[1:], np.diff(bounds))
        return np.where(positions < group_ends, positions, np.arange(len(rates)))


def _find_reachable_rows(successors: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the sorted row indices reachable from `starts`, using pointer doubling."""
    visited = np.zeros(len(successors), bool)
    while not visited[starts].all():
        visited[starts] = True
        starts = successors[visited]
        successors = successors[successors]
    return np.flatnonzero(visited)

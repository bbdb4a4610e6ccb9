"""Verify candidate pairs from a Hamming index without comparing all pairs in a duplicate group.

1. Each shingle set is compared with one hub, the most connected set in many of its buckets. In a
   near-duplicate group this is the original, so sets linked to it need no pairwise comparison.
2. Sets similar to their hub are assigned to its cluster (`home`); any other set uses its own node
   as its cluster id. Clusters are split into bounded-size cells, which separate sets linked to the
   hub from unlinked (`loose`) ones.
3. In a cluster with many unlinked sets, such as pages generated from one template, a set is marked
   isolated if so many of its shingles are unique within the cluster that no other member can meet
   the similarity threshold with it.
4. Each unlinked cell is compared with the unlinked and linked cells of its cluster. Cells from
   different clusters are compared if they have a pair of close signatures in the same bucket. This
   covers every close pair not already known to be connected or below the threshold.
5. Each cell comparison verifies close pairs on their full shingle sets and emits a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.binding import evaluate_once
from tickloom.llm.arrays import (
    lengths_to_bounds,
    bounds_to_run_ids,
    concat_ranges,
    run_start_mask,
    run_sums,
)
from tickloom.llm.minhash import HammingIndex
from tickloom.operators.lookup import join_lookup
from tickloom.scratch import MaterializedResult, materialize, store

# These settings only affect how the work is partitioned.
_MIN_VOTE_FRACTION = 0.25
_HOME_PERCENT = 40
_CELL_SHINGLES, _CELL_SETS = 128 * 1024, 256
_TILE_SIGNATURES = 256

# Status (`standing`) of a set within its cluster. A cluster's cells are numbered in this order.
_LOOSE = "loose"
_LINKED = "linked"
_ISOLATED = "isolated"


def find_hubs(members: DataFrame) -> DataFrame:
    """Return (node, hub, buckets) for each node in the (key, node, bucket_size) rows.

    Each bucket votes for its most connected member. A node's hub is the most connected candidate
    with enough votes from its buckets; a simple majority would split a large cluster that has no
    single original.
    """
    connectivity = members.groupBy("node").agg(
        F.sum("bucket_size").alias("reach"), F.count("*").alias("buckets")
    )
    bucket_centres = (
        join_lookup(members, connectivity, ["node"], key_rows="buckets")
        .groupBy("key")
        .agg(
            F.max(F.struct("reach", "node")).alias("centre"),
            F.count("*").alias("nodes"),
        )
    )
    hub_candidate = F.when(
        F.col("count") >= _MIN_VOTE_FRACTION * F.col("most"), F.col("centre")
    )
    return (
        join_lookup(members, bucket_centres, ["key"], key_rows="nodes")
        .groupBy("node", "centre")
        .count()
        .withColumn("most", F.max("count").over(Window.partitionBy("node")))
        .groupBy("node")
        .agg(F.max(hub_candidate)["node"].alias("hub"), F.sum("count").alias("buckets"))
    )


def verify_candidate_links(
    sets: MaterializedResult, members: DataFrame, index: HammingIndex, percent: int
) -> DataFrame:
    """Return (a, b) links connecting sets with close signatures and Jaccard similarity >= `percent`.

    `sets` contains node, hub, buckets, signature and sorted shingles for each node in `members`.
    """
    assignments = _assign_cells(sets, percent)
    member = F.struct("label", "signature", "shingles")
    cells = assignments.groupBy("cell").agg(F.collect_list(member).alias("sets"))

    partner_slot = F.explode(F.sequence("slot", F.col(_LOOSE) + F.col(_LINKED) - 1))
    intra_cluster_pairs = (
        assignments.where(F.col("standing") == _LOOSE)
        .select("cell", "home", "slot", _LOOSE, _LINKED)
        .distinct()
        .withColumn("later", partner_slot)
        .select(F.col("cell").alias("left"), F.xxhash64("home", "later").alias("right"))
    )
    pairs = materialize(
        intra_cluster_pairs.unionByName(
            _find_cross_home_cell_pairs(assignments, members, index)
        ).distinct()
    )

    referenced_cells = (
        pairs.select(F.explode(F.array("left", "right")).alias("cell"))
        .groupBy("cell")
        .count()
    )
    cell_contents = store(cells.join(referenced_cells, "cell"))
    for side in ("left", "right"):
        side_contents = cell_contents.renamed(cell=side, sets=f"{side}_sets")
        pairs = join_lookup(pairs, side_contents, [side], key_rows="count").drop(
            "count"
        )

    def compare_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.array(
                list(_find_spanning_links(batch, index, percent)), np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"a": links[:, 0], "b": links[:, 1]})

    hub_links = assignments.where("node != label").selectExpr("node AS a", "label AS b")
    return hub_links.unionByName(pairs.mapInArrow(compare_cells, "a long, b long"))


def _assign_cells(sets: MaterializedResult, percent: int) -> DataFrame:
    """Extend `_compare_with_hubs` with each set's `cell`, `slot` and its cluster's cell counts."""
    compared = materialize(_compare_with_hubs(sets.frame, percent))
    sets.discard()
    cluster_stats = _compute_home_statistics(compared)
    if cluster_stats.metrics["crowds"]:
        isolated = _find_isolated_sets(
            compared, cluster_stats.where("is_crowd"), percent
        )
        flagged = join_lookup(compared, isolated, ["node"], "left", key_rows=1)
        compared = flagged.withColumn(
            "standing", F.nvl2("private", F.lit(_ISOLATED), "standing")
        )
        cluster_stats = _compute_home_statistics(compared)

    node_hash = F.xxhash64("node")
    status = F.col("standing")
    slot = (
        F.when(status == _LOOSE, F.pmod(node_hash, _LOOSE))
        .when(status == _LINKED, F.col(_LOOSE) + F.pmod(node_hash, _LINKED))
        .otherwise(F.col(_LOOSE) + F.col(_LINKED) + F.pmod(node_hash, _ISOLATED))
    )
    return (
        join_lookup(compared, cluster_stats, ["home"], key_rows="nodes")
        .withColumn("slot", slot)
        .withColumn("cell", F.xxhash64("home", "slot"))
    )


def _compare_with_hubs(sets: DataFrame, percent: int) -> DataFrame:
    """Compare each set with its hub and add `home`, `standing` and `label`.

    `label` is the hub if the set is linked to it, otherwise the node itself. Sets assigned to their
    hub's cluster also get `novel`, the shingles that are not in the hub.
    """
    hub_member_counts = (
        sets.where("node != hub").groupBy(F.col("hub").alias("node")).count()
    )
    hubs = join_lookup(sets, hub_member_counts, ["node"], key_rows=1).select(
        F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"), "count"
    )

    def get_hub_if_similar(min_percent: int) -> Column:
        intersection_size = F.col("size") - F.array_size("novel")
        union_size = F.col("size") + F.array_size("hub_shingles") - intersection_size
        return F.when(100 * intersection_size >= min_percent * union_size, F.col("hub"))

    return (
        join_lookup(sets, hubs, ["hub"], "left", key_rows="count")
        .withColumn("size", F.array_size("shingles").cast("long"))
        .withColumn("novel", evaluate_once(F.array_except("shingles", "hub_shingles")))
        .withColumn("label", F.coalesce(get_hub_if_similar(percent), "node"))
        .withColumn(
            "home", F.coalesce(get_hub_if_similar(min(percent, _HOME_PERCENT)), "node")
        )
        .withColumn(
            "standing",
            F.when(F.col("label") == F.col("home"), _LINKED).otherwise(_LOOSE),
        )
        .withColumn("novel", F.when(F.col("home") != F.col("node"), F.col("novel")))
        .drop("hub_shingles", "count")
    )


def _compute_home_statistics(sets: DataFrame) -> MaterializedResult:
    """Compute each cluster's cell count per status, minimum set size and node count."""
    cell_load = F.least(F.col("size") / _CELL_SHINGLES + 1 / _CELL_SETS, F.lit(1))
    cell_counts = (
        F.ceil(F.sum(cell_load * (F.col("standing") == status).cast("int"))).alias(
            status
        )
        for status in (_LOOSE, _LINKED, _ISOLATED)
    )
    cluster_stats = sets.groupBy("home").agg(
        *cell_counts, F.min("size").alias("smallest"), F.count("*").alias("nodes")
    )
    return store(
        cluster_stats.withColumn("is_crowd", F.col(_LOOSE) > 1),
        crowds=F.count_if("is_crowd"),
    )


def _find_isolated_sets(
    sets: DataFrame, crowds: MaterializedResult, percent: int
) -> DataFrame:
    """Return (node, private) for sets in `crowds` that cannot match another set in their cluster.

    `private` counts the shingles unique to a set within its cluster. The similarity upper bound
    assumes a match that has all of the set's other shingles, plus just enough extra ones to reach
    the cluster's minimum set size.
    """
    max_intersection_size = F.col("size") - F.col("private")
    min_union_size = F.col("private") + F.greatest(max_intersection_size, "smallest")
    node_columns = ["node", "size", "smallest"]
    return (
        join_lookup(sets, crowds, ["home"], key_rows="nodes")
        .select("home", *node_columns, F.explode("novel").alias("shingle"))
        .groupBy("home", "shingle")
        .agg(
            *(F.min(name).alias(name) for name in node_columns),
            F.count("*").alias("holders"),
        )
        .where("holders = 1")
        .groupBy(*node_columns)
        .agg(F.count("*").alias("private"))
        .where(100 * max_intersection_size < percent * min_union_size)
        .select("node", "private")
    )


def _find_cross_home_cell_pairs(
    assignments: DataFrame, members: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return (left, right) cells from different clusters with close signatures in the same bucket.

    Only minority members, those outside a bucket's most common cluster, are compared with the
    others. Large buckets are split into tiles, with minority members as rows and all members as
    columns.
    """
    node_clusters = assignments.select("node", "home", "buckets")
    clustered_members = join_lookup(
        members, node_clusters, ["node"], key_rows="buckets"
    ).drop("buckets")
    mixed_buckets = (
        clustered_members.groupBy("key", "home")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "home")).alias("main"),
            F.sum("count").alias("nodes"),
        )
        .where("nodes > main.count")
    )
    signatures = assignments.select("node", "cell", "signature", "buckets")
    mixed_members = join_lookup(
        clustered_members, mixed_buckets, ["key"], key_rows="nodes"
    )
    with_signatures = join_lookup(
        mixed_members, signatures, ["node"], key_rows="buckets"
    )

    num_rows = F.ceil((F.col("nodes") - F.col("main.count")) / _TILE_SIGNATURES)
    num_cols = F.ceil(F.col("nodes") / _TILE_SIGNATURES)
    tile_row, tile_col = (
        F.pmod(F.xxhash64("node"), count) for count in (num_rows, num_cols)
    )
    is_minority = F.col("home") != F.col("main.home")
    tile = F.col("tile")
    col_tiles = F.sequence(tile_col, num_rows * num_cols - 1, num_cols)
    row_and_col_tiles = F.array_union(
        col_tiles, F.sequence(tile_row * num_cols, (tile_row + 1) * num_cols - 1)
    )
    entry = F.struct("home", "cell", "signature")
    tiles = (
        with_signatures.withColumn(
            "tile",
            F.explode(F.when(is_minority, row_and_col_tiles).otherwise(col_tiles)),
        )
        .groupBy("key", "tile")
        .agg(
            F.collect_list(
                F.when(is_minority & (F.floor(tile / num_cols) == tile_row), entry)
            ),
            F.collect_list(F.when(tile % num_cols == tile_col, entry)),
        )
        .toDF("key", "tile", "left_sets", "right_sets")
    )

    def find_close_cell_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_batch = _SetPairBatch(batch, index)
            (left_clusters, right_clusters), (left_cells, right_cells) = (
                pair_batch.numbers("home"),
                pair_batch.numbers("cell"),
            )
            for a, b in pair_batch.close_pairs():
                cell_pairs = np.column_stack([left_cells[a], right_cells[b]])[
                    left_clusters[a] != right_clusters[b]
                ]
                unique_pairs = np.unique(np.sort(cell_pairs, axis=1), axis=0)
                yield pa.record_batch(
                    {"left": unique_pairs[:, 0], "right": unique_pairs[:, 1]}
                )

    return tiles.mapInArrow(find_close_cell_pairs, "left long, right long")


class _SetPairBatch:
    """Wraps a batch's `left_sets` and `right_sets` list columns for row-wise comparison."""

    def __init__(self, batch: pa.RecordBatch, index: HammingIndex):
        self._lists = (batch["left_sets"], batch["right_sets"])
        self._index = index

    def fields(self, name: str) -> list[pa.Array]:
        return [side.flatten().field(name) for side in self._lists]

    def numbers(self, name: str) -> list[np.ndarray]:
        return [field.to_numpy() for field in self.fields(name)]

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left_bounds, right_bounds = map(_list_bounds, self._lists)
        signatures = map(self._index.read, self.fields("signature"))
        row_ids = bounds_to_run_ids(left_bounds)
        return self._index.close_pairs(
            *signatures, right_bounds[row_ids], np.diff(right_bounds)[row_ids]
        )


def _list_bounds(lists: pa.Array) -> np.ndarray:
    return lengths_to_bounds(lists.value_lengths().to_numpy())


def _find_spanning_links(
    batch: pa.RecordBatch, index: HammingIndex, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield verified links between labels, skipping pairs already in the same component."""
    pair_batch = _SetPairBatch(batch, index)
    left_labels, right_labels = pair_batch.numbers("label")
    _, components = np.unique(
        np.concatenate([left_labels, right_labels]), return_inverse=True
    )
    left_components, right_components = np.split(components, [len(left_labels)])
    left_bounds, right_bounds = map(_list_bounds, pair_batch.fields("shingles"))
    left_shingles, right_shingles = (
        field.flatten().to_numpy() for field in pair_batch.fields("shingles")
    )

    for left_indices, right_indices in pair_batch.close_pairs():
        run_starts = np.flatnonzero(run_start_mask(left_indices))
        for a, candidates in zip(
            left_indices[run_starts], np.split(right_indices, run_starts[1:])
        ):
            candidates = candidates[right_components[candidates] != left_components[a]]
            shingles = left_shingles[left_bounds[a] : left_bounds[a + 1]]
            sizes = right_bounds[candidates + 1] - right_bounds[candidates]
            candidate_shingles = right_shingles[
                concat_ranges(right_bounds[candidates], sizes)
            ]
            is_shared = (
                shingles.take(shingles.searchsorted(candidate_shingles), mode="clip")
                == candidate_shingles
            )
            intersection_sizes = run_sums(is_shared, lengths_to_bounds(sizes))
            for b in candidates[
                100 * intersection_sizes
                >= percent * (len(shingles) + sizes - intersection_sizes)
            ]:
                if right_components[b] != left_components[a]:
                    components[components == right_components[b]] = left_components[a]
                    yield left_labels[a], right_labels[b]

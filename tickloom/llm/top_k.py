"""Exact nearest-neighbour search, pruned by segment statistics.

Each segment of a vector is summarized by its mean and standard deviation, scaled by the square root
of its length. This preserves the vector's norm and never increases the distance between vectors, so
distances between summaries are lower bounds and their inner products are upper bounds (Hwang, Han
and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012). Candidates are
pruned using progressively finer summaries, and only the remaining ones are scored exactly.

Queries and candidates are both partitioned into blocks, and each pair of blocks (a tile) is one
unit of work, so neither side has to fit in memory. Pruning relies on adjacent components being
correlated; on isotropic noise almost nothing is pruned, and the search costs slightly more than a
brute-force scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickloom.llm.workspace import keep, workspace
from tickloom.scratch import MaterializedResult, store
from tickloom.session import get_shuffle_partitions

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

_STRIP_ROWS = 256
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
_DENSE_THRESHOLD = 0.03
_ROUNDING_TOLERANCE = 1e-9


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def exact_top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    metric: str = INNER_PRODUCT,
    segment_lengths: Sequence[int] = (16, 4),
    block_rows: tuple[int, int] = (1024, 16384),
) -> DataFrame:
    """Return the top `k` candidates per query. Both inputs are (vec_id, vector) with integer ids.

    The output columns are query_id, rank (1-based), vec_id and score (the inner product or negated
    squared distance). Ties go to the smaller vec_id, and candidates with the query's own id are
    excluded. Integer vectors produce exact long scores, clamped to that type's range.
    `block_rows` sets the number of queries and of candidates that a task holds at a time.

    Rows with a null id, a null vector or a non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate rows are treated as separate queries or candidates. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(f"unknown metric {metric}")
    spark = queries_df.sparkSession
    element_types = (
        df.schema["vector"].dataType.elementType for df in (queries_df, candidates_df)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    search = SegmentSearch(k, metric, segment_lengths)

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(search, queries, candidates.sort_by("vec_id"), is_integral)

    with workspace(spark):
        sides = _store_valid_vectors(queries_df), _store_valid_vectors(candidates_df)
        grid_shape = [
            math.ceil(side.row_count / block_size) or 1
            for side, block_size in zip(sides, block_rows)
        ]
        num_partitions = min(math.prod(grid_shape), get_shuffle_partitions(spark))
        queries_by_tile, candidates_by_tile = (
            _with_tiles(side.frame, axis, grid_shape)
            .repartition(num_partitions, "tile")
            .groupBy("tile")
            for axis, side in enumerate(sides)
        )
        score_type = "long" if is_integral else "double"
        schema = f"row_id long, query_id long, vec_id long, score {score_type}"
        rank_window = Window.partitionBy("row_id").orderBy(F.desc("score"), "vec_id")
        return keep(
            queries_by_tile.cogroup(candidates_by_tile)
            .applyInArrow(search_tile, schema)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )


@dataclass(frozen=True)
class SegmentSearch:
    """Top-k search for one block of queries against one block of candidates."""

    k: int
    metric: str
    segment_lengths: Sequence[int]

    def run(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        query_ids: np.ndarray,
        candidate_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` scores (-inf if missing) and their candidate row indices.

        Ties go to the earlier row. Candidate batches start small to set a pruning threshold early.
        """
        summary_levels = [
            (
                summarize_segments(queries, length),
                summarize_segments(candidates, length),
            )
            for length in self.segment_lengths
        ]
        query_sq_norms, candidate_sq_norms = (
            (side**2).sum(axis=1) for side in (queries, candidates)
        )
        scores = np.full((len(queries), self.k), -np.inf, queries.dtype)
        rows = np.zeros(scores.shape, np.int64)
        start = 0
        while start < len(candidates):
            batch = slice(start, start + min(max(start, self.k), _STRIP_ROWS))
            threshold = scores[:, -1:]
            tolerance = _ROUNDING_TOLERANCE * (
                query_sq_norms[:, None] + candidate_sq_norms[batch].max()
            )
            pair_mask = query_ids[:, None] != candidate_ids[batch]
            for query_summaries, candidate_summaries in summary_levels:
                pair_mask &= (
                    self._scores(query_summaries, candidate_summaries[batch], pair_mask)
                    >= threshold - tolerance
                )
            exact_scores = self._scores(queries, candidates[batch], pair_mask)
            query_indices, batch_indices = np.nonzero(
                pair_mask & (exact_scores > threshold)
            )
            scores, rows = _merge_top_k(
                scores,
                rows,
                query_indices,
                exact_scores[query_indices, batch_indices],
                batch_indices + start,
            )
            start = batch.stop
        return scores, rows

    def _scores(
        self, left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Score the pairs selected by `pair_mask`; all other entries are unspecified."""
        if np.count_nonzero(pair_mask) > _DENSE_THRESHOLD * pair_mask.size:
            products = left @ right.T
        else:
            products, (i, j) = np.zeros(pair_mask.shape, left.dtype), np.nonzero(
                pair_mask
            )
            products[i, j] = np.einsum("ij,ij->i", left[i], right[j])
        if self.metric == INNER_PRODUCT:
            return products
        return 2 * products - (left**2).sum(axis=1)[:, None] - (right**2).sum(axis=1)


def summarize_segments(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the scaled mean and standard deviation of each segment of `length` components."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _merge_top_k(
    scores: np.ndarray,
    rows: np.ndarray,
    query_indices: np.ndarray,
    candidate_scores: np.ndarray,
    candidate_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new results into each query's top k. The sort is stable, so earlier rows win ties."""
    k = scores.shape[1]
    updated_queries = np.unique(query_indices)
    query_indices = np.concatenate([np.repeat(updated_queries, k), query_indices])
    candidate_scores = np.concatenate(
        [scores[updated_queries].ravel(), candidate_scores]
    )
    candidate_rows = np.concatenate([rows[updated_queries].ravel(), candidate_rows])
    order = np.lexsort((-candidate_scores, query_indices))
    top_indices = order[
        query_indices[order].searchsorted(updated_queries)[:, None] + np.arange(k)
    ]
    scores[updated_queries], rows[updated_queries] = (
        candidate_scores[top_indices],
        candidate_rows[top_indices],
    )
    return scores, rows


def _store_valid_vectors(df: DataFrame) -> MaterializedResult:
    vectors_df = df.select(F.col("vec_id").cast("long"), "vector")
    valid_df = vectors_df.where(
        F.isnotnull("vec_id") & is_finite_vector(F.col("vector"))
    )
    return store(valid_df.withColumn("row_id", F.monotonically_increasing_id()))


def _with_tiles(rows: DataFrame, axis: int, grid_shape: Sequence[int]) -> DataFrame:
    """Hash each row to one block on `axis` and replicate it for every block on the other axis."""
    block_index = F.pmod(F.xxhash64("row_id"), F.lit(grid_shape[axis]))
    other_blocks = F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(grid_shape[1 - axis] - 1))
    )
    tile_row, tile_column = (
        (F.col("other"), block_index) if axis else (block_index, F.col("other"))
    )
    return rows.withColumn("other", other_blocks).withColumn(
        "tile", tile_row * grid_shape[1] + tile_column
    )


def _search_tile(
    search: SegmentSearch, queries: pa.Table, candidates: pa.Table, is_integral: bool
) -> pa.Table:
    sides = queries, candidates
    lengths = [pc.list_value_length(side["vector"]).to_numpy() for side in sides]
    values = [pc.list_flatten(side["vector"]).to_numpy() for side in sides]
    dim = max(int(side_lengths.max(initial=1)) for side_lengths in lengths)
    max_abs = max(
        np.abs(side_values, dtype=float).max(initial=0) for side_values in values
    )
    # Doubles represent integers exactly below 2**53; beyond that, use slower extended precision.
    dtype = (
        np.longdouble if is_integral and 4 * dim * max_abs**2 >= 2**53 else np.float64
    )
    matrices = [np.zeros((len(side_lengths), dim), dtype) for side_lengths in lengths]
    for matrix, side_lengths, side_values in zip(matrices, lengths, values):
        matrix[np.arange(dim) < side_lengths[:, None]] = side_values

    query_ids, candidate_ids = (side["vec_id"].to_numpy() for side in sides)
    scores, rows = search.run(*matrices, query_ids, candidate_ids)
    query_indices, rank_indices = np.nonzero(scores > -np.inf)
    valid_scores = scores[query_indices, rank_indices]
    limits = np.iinfo(np.int64)
    return pa.table(
        {
            "row_id": queries["row_id"].to_numpy()[query_indices],
            "query_id": query_ids[query_indices],
            "vec_id": candidate_ids[rows[query_indices, rank_indices]],
            "score": (
                np.clip(valid_scores, limits.min, limits.max).astype(np.int64)
                if is_integral
                else valid_scores
            ),
        }
    )

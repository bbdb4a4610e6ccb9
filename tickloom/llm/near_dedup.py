"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Documents with identical shingle sets are first merged into one node. Nodes are bucketed by a
`HammingIndex`, and only those that share a bucket have their text reread to verify candidate links
against the full shingle sets. Duplicate groups are the connected components of the verified links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import sharded
from tickloom.llm.arrays import pack, iter_bounded_batches, unpack
from tickloom.llm.minhash import HammingIndex, compute_set_digests, compute_shingle_sets
from tickloom.llm.near_links import verify_candidate_links, find_hubs
from tickloom.llm.selection import text_hash
from tickloom.llm.workspace import keep, workspace
from tickloom.operators.components import component_labels
from tickloom.operators.lookup import join_lookup
from tickloom.scratch import MaterializedResult, materialize, store


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    index: HammingIndex | None = None,
) -> DataFrame:
    """Group (doc_id, text) rows by linking pairs whose Jaccard similarity is at least `percent`%.

    Returns doc_id, n_shingles, component_id (the smallest ID in the group), kept (whether doc_id
    equals component_id) and text_hash for every row. There are no false-positive links, and no
    false negatives among signatures within the maximum distance of `index`. The default index is
    derived from `percent`.

    Null or blank texts are never linked, and null IDs sort last. Duplicate rows get identical
    results. Other columns are ignored, and empty input returns no rows.
    """
    index = index or HammingIndex.for_threshold(percent / 100)
    texts_df = docs.select(F.col("doc_id").cast("long"), "text", text_hash())
    with workspace(docs.sparkSession):
        sketches_df = materialize(_compute_sketches(texts_df, shingle_words, index))
        distinct_sets = store(_deduplicate_shingle_sets(sketches_df))
        nodes_df = distinct_sets.frame
        bucket_members_df = _find_shared_buckets(distinct_sets, index)
        candidates_df = join_lookup(
            nodes_df, find_hubs(bucket_members_df), ["node"], key_rows=1
        )
        shingle_sets = store(
            _with_shingles(candidates_df, texts_df, shingle_words, index)
        )
        labels = component_labels(
            verify_candidate_links(shingle_sets, bucket_members_df, index, percent)
        )

        representatives_df = _get_group_representatives(
            nodes_df, labels.select("node", "label")
        )
        component_id = F.coalesce("first_id", "doc_id")
        return keep(
            join_lookup(
                sketches_df, representatives_df, ["digest"], "left", key_rows="docs"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
                "text_hash",
            )
        )


def _compute_sketches(
    texts_df: DataFrame, shingle_words: int, index: HammingIndex
) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text"):
            shingles, bounds = compute_shingle_sets(batch["text"], shingle_words)
            row_bounds = np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(bounds),
                    "digest": pack(compute_set_digests(shingles, bounds), row_bounds),
                    "signature": pack(index.signatures(shingles, bounds), row_bounds),
                }
            )

    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
    )
    return texts_df.mapInArrow(sketch_batches, schema)


def _deduplicate_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty set, with its first document and count (`docs`)."""
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "signature"))
    return (
        sketches_df.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc.alias("first"), F.count("*").alias("docs"))
        .select("digest", "docs", "first.doc_id", "first.text_hash", "first.signature")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_shared_buckets(nodes: MaterializedResult, index: HammingIndex) -> DataFrame:
    """Return (key, node, bucket_size) rows for each index key shared by multiple nodes.

    Nearly all keys are unique, so keys are counted in packed arrays and only shared keys are
    expanded into rows.
    """
    key_count = nodes.row_count * index.keys_per_signature
    layout = sharded.TableLayout(
        sharded.shard_count(nodes.frame.sparkSession, key_count), key_bytes=8
    )

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "signature"):
            node_ids = batch["node"].to_numpy()
            signatures = index.read(batch["signature"])
            yield pa.record_batch(
                {"nodes": pack(node_ids), "signatures": pack(signatures)}
            )

    def extract_keys(block: sharded.Block) -> np.ndarray:
        return index.keys(index.read(block["signatures"])).reshape(-1, 1)

    def count_keys(block: sharded.Block) -> pa.Table:
        keys = extract_keys(block)
        return layout.partial_sums(keys, np.ones(keys.shape))

    def list_bucket_members(block: sharded.Block, bucket_sizes: np.ndarray) -> pa.Table:
        shared_indices = np.flatnonzero(bucket_sizes)
        return pa.table(
            {
                "key": extract_keys(block)[shared_indices, 0].view(np.int64),
                "node": unpack(block["nodes"], np.int64)[0][
                    shared_indices // index.keys_per_signature
                ],
                "bucket_size": bucket_sizes[shared_indices].astype(np.int64),
            }
        )

    signatures_df = nodes.frame.select("node", "signature")
    blocks_df = signatures_df.mapInArrow(pack_blocks, "nodes binary, signatures binary")
    blocks_df = materialize(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    partial_counts_df = sharded.map_blocks(blocks_df, count_keys, sharded.ENTRY_COLUMNS)
    size_table = sharded.ShardedTable(
        materialize(sharded.merge_partial_sums(partial_counts_df, layout, least=2)),
        layout,
    )
    requests = [sharded.LookupRequest(size_table, 0, extract_keys)]
    schema = "key long, node long, bucket_size long"
    return sharded.look_up(
        blocks_df, key_count, requests, list_bucket_members, schema
    ).frame


def _with_shingles(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    shingle_words: int,
    index: HammingIndex,
) -> DataFrame:
    """Compute the shingle set and signature of each candidate node.

    Recomputing signatures is cheaper than carrying them through the join.
    """
    passthrough_cols = ["node", "hub", "buckets"]

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, "text"):
            shingles, bounds = compute_shingle_sets(batch["text"], shingle_words)
            shingle_sets = pa.ListArray.from_arrays(
                bounds.astype(np.int32), shingles.view(np.int64)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_cols},
                    "signature": pack(
                        index.signatures(shingles, bounds), np.arange(len(bounds))
                    ),
                    "shingles": shingle_sets,
                }
            )

    join_keys = ["doc_id", "text_hash"]
    lookup_df = candidates_df.select(*join_keys, *passthrough_cols, "docs")
    candidate_texts_df = join_lookup(texts_df, lookup_df, join_keys, key_rows="docs")
    schema = "node long, hub long, buckets long, signature binary, shingles array<long>"
    return (
        candidate_texts_df.select(*passthrough_cols, "text")
        .dropDuplicates(["node"])
        .mapInArrow(shingle_batches, schema)
    )


def _get_group_representatives(
    nodes_df: DataFrame, labels: MaterializedResult
) -> DataFrame:
    """Return (digest, docs, first_id) for each shingle set whose group has multiple documents."""
    labeled_df = (
        join_lookup(nodes_df, labels, ["node"], "left", key_rows=1)
        .where("label IS NOT NULL OR docs > 1")
        .withColumn("label", F.coalesce("label", "node"))
    )
    groups_df = labeled_df.groupBy("label").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("nodes")
    )
    representatives_df = join_lookup(labeled_df, groups_df, ["label"], key_rows="nodes")
    return representatives_df.select("digest", "docs", "first_id")

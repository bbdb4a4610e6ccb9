"""Distributed aggregation and lookup of billions of short keys by shuffling packed arrays.

One Spark row per token would dominate the runtime. Instead, each input block emits one row per
shard, containing the block's distinct keys that hash to that shard. A hot key is therefore shuffled
only once per block, and no task holds more than one block or shard at a time. When there are so
many shards that these rows would be nearly empty, keys are first partitioned by shard range, and
intermediate relays combine the keys of many blocks before forwarding them.

Keys are rows of uint64 values, of which only the used bytes are shuffled. Keys of up to eight bytes
are compared exactly, and longer keys by a 64-bit hash. Values are rows of doubles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    uint64_rows_to_bytes,
    pack,
    bytes_to_uint64_rows,
    run_start_mask,
    splitmix64_mix,
    unpack,
)
from tickloom.scratch import MaterializedResult, read_materialized_results, store

KEYS_PER_SHARD = 1_000_000
_DIRECT_SHARDS = 32_768

ENTRY_COLUMNS = "shard long, keys binary, values binary"
_RESPONSE_COLUMNS = "block long, shard long, ask long, values binary"

# A single DataFrame row, as either of the Arrow types that Spark passes to UDFs.
Block = pa.RecordBatch | pa.Table
KeyExtractor = Callable[[Block], np.ndarray]
Values = np.ndarray | float


class SortedKeys:
    """The distinct rows of `keys`, sorted by a hash whose leading bits determine the shard."""

    def __init__(self, keys: np.ndarray):
        hashes = hash_keys(keys)
        self._order = np.argsort(hashes)
        self._is_first = run_start_mask(hashes[self._order])
        first_indices = self._order[self._is_first]
        self.hashes = hashes[first_indices]
        self.keys = keys.take(first_indices, axis=0)

    @cached_property
    def places(self) -> np.ndarray:
        """The index of each input key in the deduplicated keys."""
        inverse_indices = np.empty(len(self._order), np.int64)
        inverse_indices[self._order] = np.cumsum(self._is_first) - 1
        return inverse_indices

    def sums(self, values: np.ndarray) -> np.ndarray:
        sums = [np.bincount(self.places, column, len(self.keys)) for column in values.T]
        return np.column_stack(sums).astype(float, copy=False)


def hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = splitmix64_mix(keys[:, 0])
    for column in keys.T[1:]:
        hashes = splitmix64_mix(hashes + column)
    return hashes


@dataclass(frozen=True)
class TableLayout:
    """The layout of a sharded table: shard count, bytes per key and values per key."""

    shards: int
    key_bytes: int
    columns: int = 1

    @property
    def first_hop(self) -> TableLayout:
        """The layout of the first shuffle: the final shards, or shard ranges served by relays."""
        is_direct = self.shards <= _DIRECT_SHARDS
        return self if is_direct else replace(self, shards=math.isqrt(self.shards))

    def values(self, rows: Block) -> np.ndarray:
        return unpack(rows["values"], float)[0].reshape(-1, self.columns)

    def keys(self, rows: Block, skip: int = 0, drop: int = 0) -> np.ndarray:
        """Unpack the keys, omitting the first `skip` and last `drop` bytes of each."""
        data, _ = unpack(rows["keys"], np.uint8)
        starts = np.arange(skip, len(data), self.key_bytes)
        return bytes_to_uint64_rows(data, starts, self.key_bytes - skip - drop)

    def addressed(self, distinct: SortedKeys) -> tuple[dict[str, pa.Array], np.ndarray]:
        """Return the `shard` and `keys` columns for non-empty shards, and their key offsets."""
        shard_ids = ((distinct.hashes >> 32) * self.shards >> 32).view(np.int64)
        bounds = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
        keys = pack(uint64_rows_to_bytes(distinct.keys, self.key_bytes), bounds)
        return {"shard": pa.array(shard_ids[bounds[:-1]]), "keys": keys}, bounds

    def partial_sums(self, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Pre-aggregate one block's values by key for `merge_partial_sums`."""
        return self.first_hop.sums(keys, values)

    def sums(self, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Sum `values` by key, returning one `ENTRY_COLUMNS` row per shard."""
        distinct = SortedKeys(keys)
        columns, bounds = self.addressed(distinct)
        return pa.table(columns | {"values": pack(distinct.sums(values), bounds)})


@dataclass(frozen=True)
class ShardedTable:
    """A table with one `ENTRY_COLUMNS` row per shard and keys sorted by hash."""

    rows: DataFrame
    layout: TableLayout


@dataclass(frozen=True)
class LookupRequest:
    """A request to look up `column` in `table` for the keys `keys_of` extracts from each block."""

    table: ShardedTable
    column: int | slice
    keys_of: KeyExtractor
    from_relays: bool = False


def shard_count(spark: SparkSession, keys: int) -> int:
    """Return a shard count that bounds shard size and keeps all cores busy."""
    return max(math.ceil(keys / KEYS_PER_SHARD), spark.sparkContext.defaultParallelism)


def map_blocks(
    blocks_df: DataFrame, func: Callable[[Block], pa.Table], columns: str
) -> DataFrame:
    """Apply `func` to each row as a single-row Arrow batch."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from func(batch.slice(row_index, 1)).to_batches()

    return blocks_df.mapInArrow(map_batches, columns)


def merge_partial_sums(
    partial_sums_df: DataFrame, layout: TableLayout, least: float | None = None
) -> DataFrame:
    """Merge the `TableLayout.partial_sums` of all blocks into one row per shard.

    If `least` is given, keep only keys whose first summed value is at or above that threshold.
    """

    def sum_by_key(rows: pa.Table) -> pa.Table:
        return layout.sums(layout.keys(rows), layout.values(rows))

    def sum_and_filter(rows: pa.Table) -> pa.Table:
        distinct = SortedKeys(layout.keys(rows))
        sums = distinct.sums(layout.values(rows))
        meets_threshold = sums[:, 0] >= least
        return layout.sums(distinct.keys[meets_threshold], sums[meets_threshold])

    if layout.first_hop != layout:
        relay_id = F.spark_partition_id() % (layout.shards // layout.first_hop.shards)
        by_relay = partial_sums_df.withColumn("relay", relay_id).groupBy(
            "shard", "relay"
        )
        partial_sums_df = by_relay.applyInArrow(sum_by_key, ENTRY_COLUMNS)
    merge_func = sum_by_key if least is None else sum_and_filter
    return partial_sums_df.groupBy("shard").applyInArrow(merge_func, ENTRY_COLUMNS)


def look_up(
    blocks_df: DataFrame,
    key_count: int,
    requests: Sequence[LookupRequest | float],
    func: Callable[..., pa.Table],
    columns: str,
) -> MaterializedResult:
    """Run the lookups and materialize `func(block, *values)` for each row of `blocks_df`.

    The `block` column must be unique. Each request yields one value per key, or 0 for a missing
    key. A number given in place of a request is passed through unchanged. `key_count` is the
    estimated number of keys across all blocks, used to size the tasks.
    """
    lookups = {
        i: request
        for i, request in enumerate(requests)
        if isinstance(request, LookupRequest)
    }
    if not lookups:
        return store(
            map_blocks(blocks_df, lambda block: func(block, *requests), columns)
        )
    responses = [
        _fetch_responses(blocks_df, key_count, request, i)
        for i, request in lookups.items()
    ]
    lookup_specs = {
        i: (request.keys_of, _value_shape(request)) for i, request in lookups.items()
    }
    constants = [
        None if i in lookups else request for i, request in enumerate(requests)
    ]

    def process_block(block: pa.Table, response_rows: pa.Table) -> pa.Table:
        values = list(constants)
        response_rows = response_rows.sort_by("shard")
        for i, (extract_keys, shape) in lookup_specs.items():
            fetched_values, _ = unpack(
                response_rows["values"].filter(response_rows["ask"].to_numpy() == i),
                float,
            )
            values[i] = fetched_values.reshape(-1, *shape)[
                SortedKeys(extract_keys(block)).places
            ]
        return func(block, *values)

    by_block = blocks_df.groupBy("block").cogroup(
        read_materialized_results(responses).groupBy("block")
    )
    result = store(by_block.applyInArrow(process_block, columns))
    for response in responses:
        response.discard()
    return result


def _value_shape(ask: LookupRequest) -> tuple[int, ...]:
    return np.shape(range(ask.table.layout.columns)[ask.column])


def _fetch_responses(
    blocks_df: DataFrame, key_count: int, ask: LookupRequest, request_id: int
) -> MaterializedResult:
    layout = ask.table.layout
    column = ask.column
    extract_keys = ask.keys_of
    hop_layout = layout if ask.from_relays else layout.first_hop
    # Salt destinations that would receive too many keys across several relays or shard replicas.
    num_replicas = math.ceil(key_count / (hop_layout.shards * 2 * KEYS_PER_SHARD)) or 1

    def build_requests(block: Block) -> pa.Table:
        columns, bounds = hop_layout.addressed(SortedKeys(extract_keys(block)))
        block_ids = np.full(len(bounds) - 1, block["block"][0].as_py())
        replica_ids = (splitmix64_mix(block_ids.view(np.uint64)) % num_replicas).view(
            np.int64
        )
        return pa.table(columns | {"copy": replica_ids, "block": block_ids})

    def build_responses(request_rows: pa.Table, fetched_values: np.ndarray) -> pa.Table:
        bounds = unpack(request_rows["keys"], np.uint8)[1] // layout.key_bytes
        return pa.table(
            {
                "block": request_rows["block"],
                "shard": request_rows["shard"],
                "ask": np.full(request_rows.num_rows, request_id),
                "values": pack(fetched_values, bounds),
            }
        )

    def probe_shard(request_rows: pa.Table, shard: pa.Table) -> pa.Table:
        shard_hashes = hash_keys(layout.keys(shard))
        request_hashes = hash_keys(layout.keys(request_rows))
        indices = shard_hashes.searchsorted(request_hashes)
        indices[np.append(shard_hashes, np.uint64(0))[indices] != request_hashes] = len(
            shard_hashes
        )
        values = np.vstack([layout.values(shard), np.zeros(layout.columns)])
        return build_responses(request_rows, values[:, column][indices])

    requests_df = map_blocks(
        blocks_df, build_requests, "shard long, keys binary, copy long, block long"
    )
    if hop_layout != layout:
        return _fetch_via_relays(requests_df, key_count, ask, build_responses)
    replicas_df = ask.table.rows.selectExpr(
        "*", f"explode(sequence(0L, {num_replicas - 1})) AS copy"
    )
    by_shard = requests_df.groupBy("shard", "copy").cogroup(
        replicas_df.groupBy("shard", "copy")
    )
    return store(by_shard.applyInArrow(probe_shard, _RESPONSE_COLUMNS))


def _fetch_via_relays(
    requests_df: DataFrame,
    key_count: int,
    ask: LookupRequest,
    build_responses: Callable[[pa.Table, np.ndarray], pa.Table],
) -> MaterializedResult:
    """Look up each relay's combined requests as one block, then split the results by request."""
    layout = ask.table.layout

    def unpack_requests(relay: Block) -> pa.Table:
        return pa.Table.from_struct_array(relay["mail"][0].values)

    def build_relay_responses(relay: Block, fetched_values: np.ndarray) -> pa.Table:
        return build_responses(unpack_requests(relay), fetched_values)

    request_list = F.collect_list(F.struct("block", "shard", "keys")).alias("mail")
    batched_df = requests_df.groupBy("shard", "copy").agg(request_list)
    relays = store(
        batched_df.select("mail", F.monotonically_increasing_id().alias("block"))
    )
    relay_request = replace(
        ask, keys_of=lambda relay: layout.keys(unpack_requests(relay)), from_relays=True
    )
    responses = look_up(
        relays.frame,
        key_count,
        [relay_request],
        build_relay_responses,
        _RESPONSE_COLUMNS,
    )
    relays.discard()
    return responses

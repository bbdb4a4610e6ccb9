"""Batched processing of sorted groups with Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func(table, offsets)` to batches of complete groups, each sorted by `order_by`.

    Rows are grouped by `keys`, which must be non-null. Group n is the slice
    `table[offsets[n]:offsets[n + 1]]`. Use this for recurrences that window functions cannot
    express. Unlike `applyInPandas`, it has no per-group overhead.
    """

    def find_group_offsets(table: pa.Table) -> np.ndarray:
        key_changes = [
            pc.not_equal(table[key][1:], table[key][:-1]).to_numpy() for key in keys
        ]
        return np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            offsets = find_group_offsets(table)
            if offsets[-1]:
                yield from func(table[: offsets[-1]], offsets).to_batches()
            buffered = table[offsets[-1] :].to_batches()
        if buffered:
            table = pa.Table.from_batches(buffered)
            yield from func(table, np.array([0, table.num_rows])).to_batches()

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )

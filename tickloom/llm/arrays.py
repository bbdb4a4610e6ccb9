"""Moving between Arrow batches and flat NumPy arrays inside a task, without a loop per value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

_SLICE_BYTES = 2 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 512


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers: the finalizer of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by the total."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all ranges [start, start + length), one range after the other."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: DTypeLike = np.int64
) -> np.ndarray:
    """The sum of each run; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=starts[1:])
    return starts


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and the place of each value among them."""
    coded = pa.array(values).dictionary_encode()
    distinct = coded.dictionary.to_numpy()
    order = np.argsort(distinct)
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return distinct[order], places.take(coded.indices.to_numpy())


def bytes_to_uint64_rows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """The `length` bytes from each start, as a row of 64-bit cells that is padded with zeros."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    cells = np.column_stack([windows[skip:][starts] for skip in range(0, length, 8)])
    cells[:, -1] &= 2 ** (8 * (length % 8 or 8)) - 1
    return cells


def uint64_rows_to_bytes(cells: np.ndarray, length: int) -> np.ndarray:
    """The first `length` bytes of each row of cells as one opaque value; undoes `read_cells`."""
    cells = np.ascontiguousarray(cells)
    return np.ndarray(len(cells), f"V{length}", cells, strides=cells.strides[:1]).copy()


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """A binary column with the raw bytes of each run of `values`; one run without `bounds`."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    offsets = bounds.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel().view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a binary or string column without nulls; undoes `pack`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize


def iter_bounded_slices(column: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Cut a string or binary column into runs of about `size` bytes, to bound working memory."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    cuts = np.flatnonzero(
        run_start_mask(lengths_to_bounds(lengths)[:-1] // size)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(column)])


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that are `small_slices` of `column`."""
    return (
        batch[part] for batch in batches for part in iter_bounded_slices(batch[column])
    )

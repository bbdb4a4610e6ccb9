"""Exactly-once file sink that writes a feed batch to hourly partitions directly from the tasks.

File names and contents are a deterministic function of the batch's rows, so writes are idempotent:
retrying a batch after a failure at any point only adds the missing files. Spark's built-in file
sink is unsuitable because it supports only key=value directories and one stream per output root.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import wall_literal
from tickloom.session import get_shuffle_partitions
from tickloom.sources.task_files import resolve_filesystem, write_if_absent

# Target input bytes per output file in an hourly partition. Each file is written by one task.
FILE_BYTES = 32 * 1024 * 1024

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Delivery:
    """Batch writer that assigns each row an output `file` in its `hour_start` partition.

    `rows` is repartitioned by file before any parsing or exploding, so ticks derived from it
    and passed to `write_ticks` need no further shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        size: Column,
        root: str,
        folder: Callable[[str], Column],
        name: str,
    ):
        bytes_by_hour = dict(
            rows.groupBy("hour_start").agg(F.sum(F.coalesce(size, F.lit(0)))).collect()
        )
        file_counts = {
            hour: math.ceil(total / FILE_BYTES) or 1
            for hour, total in bytes_by_hour.items()
        }
        row_hash = F.xxhash64(*rows.columns)
        bucket = F.when(F.lit(False), 0)
        for hour, count in file_counts.items():
            if count > 1:
                bucket = bucket.when(
                    F.col("hour_start") == wall_literal(hour), F.pmod(row_hash, count)
                )
        file_path = F.format_string(
            f"%s/part-{name}-%d.json", folder("hour_start"), bucket.otherwise(0)
        )
        num_partitions = (
            min(sum(file_counts.values()), get_shuffle_partitions(rows.sparkSession))
            or 1
        )

        self._root = root
        self.first_hour: datetime | None = min(file_counts, default=None)
        repartitioned_df = rows.withColumn("file", file_path).repartition(
            num_partitions, "file"
        )
        self.rows = repartitioned_df.sortWithinPartitions("file")

    def write_ticks(
        self, ticks: DataFrame, line_counts: DataFrame | None = None
    ) -> None:
        """Write (file, currency, rate, ts) as JSON lines.

        A task holds each file's ticks in order to count them. Given one (file, line_count) per file
        in `line_counts`, it streams them out instead; they must then be in the order of `rows`.
        """
        line = F.to_json(F.struct("currency", "rate", "ts"), _JSON_OPTIONS)
        self._write(ticks, line, line_counts)

    def write_lines(self, lines: DataFrame) -> None:
        """Write already serialized (file, line_text) rows."""
        self._write(lines, F.col("line_text"))

    def _write(
        self, rows: DataFrame, line: Column, line_counts: DataFrame | None = None
    ) -> None:
        if line_counts is None:
            counted_df = rows.withColumn(
                "line_count", F.count("*").over(Window.partitionBy("file"))
            )
        else:
            counted_df = rows.join(F.broadcast(line_counts), "file")
        encoded_line = F.concat(line, F.lit("\n")).cast("binary").alias("line")
        lines = counted_df.select("file", "line_count", encoded_line)
        sink_df = lines.mapInArrow(partial(write_files, self._root), "file string")
        sink_df.write.format("noop").mode("append").save()


def write_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write (file, line_count, line) rows, contiguous by file, to their files under `root`.

    When a task is killed, its input can be truncated without an error. A file is therefore
    committed only after all `line_count` lines have been received.
    """
    fs, root_path = resolve_filesystem(root)
    for (file_path, line_count), chunks in groupby(
        _iter_file_chunks(batches), itemgetter(0)
    ):
        write_if_absent(
            fs,
            f"{root_path}/{file_path}",
            _iter_file_buffers(map(itemgetter(1), chunks), line_count),
        )
    return iter(())


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
        ):
            file_key = batch["file"][start].as_py(), batch["line_count"][start].as_py()
            yield file_key, batch["line"][start:end]


def _iter_file_buffers(
    chunks: Iterable[pa.Array], line_count: int
) -> Iterator[pa.Buffer]:
    for lines in chunks:
        line_count -= len(lines)
        list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
        yield pc.binary_join(list_array, pa.scalar(b"", lines.type))[0].as_buffer()
    if line_count:
        raise EOFError(f"{line_count} lines of a file did not arrive")

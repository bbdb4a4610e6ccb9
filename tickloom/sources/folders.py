"""Tables stored as plain Parquet directories that any engine can read."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_lookup
from tickloom.scratch import MaterializedResult, observe, scratch_path, store
from tickloom.sources.files import empty_frame, load, write_parquet, write_partitioned
from tickloom.sources.filesystem import FileSystem, MarkerFile, ManagedFolder, is_hidden
from tickloom.sources.tables import TimeRange, Table, TableSpec

_COMPLETE = "_COMPLETE"
_APPLIED = "_APPLIED"


class FolderTable(Table):
    """A Parquet table, partitioned according to its spec."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        super().__init__(spark, spec)
        self.path = path
        self._files = FileSystem(spark, path)
        self._greatest_id = MarkerFile(self._files, f"{path}/_marks", "greatest_id")

    def create(self) -> None:
        self._files.make_folder(self.path)

    def is_empty(self) -> bool:
        """Return whether the table has no partitions or data files, without scanning it."""
        return not self._entries()

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        entries = self._entries()
        scheme = self.spec.partitioning
        if time_range and scheme and scheme.column == time_range.column:
            entries = [
                e
                for e in entries
                if time_range.meets(e.removeprefix(f"{scheme.name}="))
            ]
        df = self._read_entries(entries)
        return time_range.select(df) if time_range else df

    def append(self, rows: DataFrame) -> None:
        if not self.spec.identity:
            self._write(rows)
            return
        # Invalidate the high-water mark during the write so a crash cannot leave it too low.
        prev_max = self.greatest(self.spec.identity)
        self._greatest_id.set(None)
        metrics = observe(
            rows, self._write, F.greatest(F.max(self.spec.identity), F.lit(prev_max))
        )
        self._greatest_id.set(*(metrics.values() if metrics else [None]))

    def greatest(self, column: str) -> Any:
        """Return the column's maximum, using the identity high-water mark to skip a scan if set."""
        if column == self.spec.identity and (
            high_water_mark := self._greatest_id.get()
        ):
            return int(high_water_mark)
        return super().greatest(column) if self._entries() else None

    def replace(self, rows: DataFrame, max_task_bytes: int | None = None) -> None:
        """Overwrite only the partitions present in `rows`."""
        if self.spec.identity:
            self._greatest_id.set(None)
        rows = self.laid_out(rows)
        columns = [self.spec.partitioning.name]
        write_partitioned(
            rows, self.path, columns, replace=True, max_task_bytes=max_task_bytes
        )

    def replace_groups(self, groups: DataFrame, rows: DataFrame, column: str) -> None:
        self.recover()
        scheme = self.spec.partitioning
        group_keys, updates = (
            store(df, self.spark, partitions=F.collect_set(scheme.folder(df)))
            for df in (groups, self.spec.conform(rows))
        )
        affected = {*group_keys.metrics["partitions"], *updates.metrics["partitions"]}
        existing_df = self._read_entries(affected.intersection(self._entries()))
        unchanged_df = join_lookup(
            existing_df, group_keys.select(column), [column], "left_anti"
        )
        if affected:
            self._swap(
                unchanged_df.unionByName(updates.frame),
                affected.difference(updates.metrics["partitions"]),
            )

    def upsert(self, changes: DataFrame) -> None:
        """Insert `changes`, replacing existing rows that have the same key."""
        keys = list(self.spec.key)
        self.merge(
            changes, lambda old, new: old.join(new, keys, "left_anti").unionByName(new)
        )

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in `changes` with `merge_fn(existing, changes)`."""
        self.recover()
        if self.is_empty():
            self.replace(merge_fn(self.read(), self.spec.conform(changes)))
        else:
            self.merge_staged(self.stage(changes), merge_fn)

    def stage(self, changes: DataFrame) -> MaterializedResult:
        """Materialize `changes` in scratch storage, where the caller can also read them."""
        changes = self.spec.conform(changes)
        scheme = self.spec.partitioning
        return store(
            changes, self.spark, partitions=F.collect_set(scheme.folder(changes))
        )

    def merge_staged(
        self,
        changes: MaterializedResult,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Like `merge`, but for changes already materialized by `stage`."""
        self.recover()
        if changes.row_count:
            affected = set(changes.metrics["partitions"]).intersection(self._entries())
            self._swap(merge_fn(self._read_entries(affected), changes.frame))

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the table spec and add the partition column, if any."""
        rows = self.spec.conform(rows)
        scheme = self.spec.partitioning
        return rows.withColumn(scheme.name, scheme.value(rows)) if scheme else rows

    def recover(self) -> None:
        for name in self._files.names(f"{self.path}/_merges"):
            staging_path = f"{self.path}/_merges/{name}"
            markers = self._files.names(staging_path)
            if _COMPLETE in markers and _APPLIED not in markers:
                self._apply(staging_path)

    def _write(self, rows: DataFrame) -> None:
        if scheme := self.spec.partitioning:
            write_partitioned(self.laid_out(rows), self.path, [scheme.name])
        else:
            write_parquet(self.laid_out(rows), self.path)

    def _swap(self, merged_df: DataFrame, drop_if_empty: Iterable[str] = ()) -> None:
        """Stage the merged rows, then overwrite their partitions.

        The overwrite is not atomic and replaces the only copy, so staging lets `recover` finish it.
        """
        staging_dir = ManagedFolder(self.spark, f"{self.path}/_merges", "merge")
        write_parquet(self.spec.conform(merged_df), f"{staging_dir.path}/rows")
        if drop_candidates := set(drop_if_empty):
            df = self._saved_rows(staging_dir.path)
            [non_empty] = df.agg(
                F.collect_set(self.spec.partitioning.folder(df))
            ).first()
            for partition in drop_candidates.difference(non_empty):
                staging_dir.make_folder(f"{staging_dir.path}/emptied/{partition}")
        staging_dir.touch(f"{staging_dir.path}/{_COMPLETE}")
        self._apply(staging_dir.path)
        staging_dir.remove()

    def _apply(self, staging_path: str) -> None:
        self.replace(self._saved_rows(staging_path))
        for partition in self._files.names(f"{staging_path}/emptied"):
            self._files.supersede(self.path, partition)
        self._files.touch(f"{staging_path}/{_APPLIED}")

    def _saved_rows(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(f"{staging_path}/rows")

    def _entries(self) -> list[str]:
        """List the partition directory names, or the file names of an unpartitioned table."""
        return [name for name in self._files.names(self.path) if not is_hidden(name)]

    def _read_entries(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        if not paths:
            return empty_frame(self.spark, self.spec.schema)
        reader = self.spark.read.schema(self.spec.schema).format("parquet")
        return load(self.spark, reader, paths).select(*self.spec.schema.names)


class BatchTable:
    """A Parquet table with one directory per named batch. Rewriting a batch overwrites it.

    This makes retries idempotent for rows without a key, such as quarantined input.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self._table = FolderTable(spark, spec, path)
        self._files = FileSystem(spark, path)

    def write(self, rows: DataFrame, batch_id: str) -> None:
        table = self._table
        partition = f"batch={batch_id}"
        self._files.supersede(table.path, partition)
        write_parquet(table.spec.conform(rows), f"{table.path}/{partition}")

    def has(self, batch_id: str) -> bool:
        """Return whether the batch was written successfully."""
        return self._files.exists(f"{self._table.path}/batch={batch_id}/_SUCCESS")

    def read(self) -> DataFrame:
        return self._table.read()


class Warehouse:
    """A root directory with one subdirectory per table, topic or checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in shared scratch storage."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec, name: str | None = None) -> FolderTable:
        return FolderTable(self.spark, spec, self.path(name or spec.name))

    def batch_table(self, spec: TableSpec, name: str | None = None) -> BatchTable:
        return BatchTable(self.spark, spec, self.path(name or spec.name))

"""Storage-independent table specifications and interfaces."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from tickloom.functions.times import instant_literal, to_utc_ntz, wall_literal


def _is_timestamp_ntz(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType, TimestampNTZType)


def _to_wall_time(rows: DataFrame, column: str) -> Column:
    return F.col(column) if _is_timestamp_ntz(rows, column) else to_utc_ntz(column)


def hour_label(rows: DataFrame, column: str) -> Column:
    """Format a timestamp as an hour label such as 2024-01-05T07, in UTC if timezone-aware."""
    timestamp = _to_wall_time(rows, column)
    hour = F.lpad(F.hour(timestamp).cast("string"), 2, "0")
    return F.concat(timestamp.cast("date").cast("string"), F.lit("T"), hour)


class TimeRange(NamedTuple):
    """An inclusive range on a timestamp column. Bounds are in UTC for timezone-aware columns.

    If `periods` is set, readers may prune any day or hour not listed in it, even within the range.
    """

    column: str
    first: datetime = datetime.min
    last: datetime = datetime.max
    periods: frozenset[str] | None = None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> TimeRange | None:
        """Return the range covering the hours in `rows`, or None if there are no timestamps."""
        return cls.of_hours(
            column, rows.agg(F.collect_set(hour_label(rows, column))).first()[0]
        )

    @classmethod
    def of_hours(cls, column: str, labels: Iterable[str]) -> TimeRange | None:
        hours = sorted(labels)
        if not hours:
            return None
        bounds = map(datetime.fromisoformat, (hours[0], f"{hours[-1]}:59:59.999999"))
        return cls(
            column, *bounds, frozenset(hours).union(h.partition("T")[0] for h in hours)
        )

    def meets(self, period: str) -> bool:
        """Return whether the day or hour partition labelled `period` must be read."""
        if self.periods is not None:
            return period in self.periods
        return self.first.isoformat()[: len(period)] <= period <= self.last.isoformat()

    def select(self, rows: DataFrame) -> DataFrame:
        to_literal = (
            wall_literal if _is_timestamp_ntz(rows, self.column) else instant_literal
        )
        return rows.where(
            F.col(self.column).between(to_literal(self.first), to_literal(self.last))
        )


class PartitionScheme(ABC):
    """A strategy for partitioning a table into Hive-style `name=value` directories."""

    name: str
    column: str

    @abstractmethod
    def value(self, rows: DataFrame) -> Column:
        """Return the partition value for each row."""

    def folder(self, rows: DataFrame) -> Column:
        value = F.coalesce(self.value(rows), F.lit("__HIVE_DEFAULT_PARTITION__"))
        return F.concat(F.lit(f"{self.name}="), value)


@dataclass(frozen=True)
class DayPartitioning(PartitionScheme):
    """One folder per day of a time column, such as `day=2024-01-05`."""

    column: str
    name = "day"

    def value(self, rows: DataFrame) -> Column:
        return _to_wall_time(rows, self.column).cast("date").cast("string")


@dataclass(frozen=True)
class HourPartitioning(PartitionScheme):
    """Hourly partitioning on a timestamp column, such as `hour=2024-01-05T07`."""

    column: str
    name = "hour"

    def value(self, rows: DataFrame) -> Column:
        return hour_label(rows, self.column)


@dataclass(frozen=True)
class HashPartitioning(PartitionScheme):
    """Hash partitioning into a fixed number of buckets, for tables whose key has no timestamp."""

    column: str
    buckets: int
    name = "bucket"

    def value(self, rows: DataFrame) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets)).cast("string")


@dataclass(frozen=True)
class TableSpec:
    """A table's default name, DDL schema, primary key, and partitioning for file-based storage.

    `NOT NULL` and `VARCHAR(n)` in `columns` are enforced on every write. If an insert omits them,
    a database auto-increments the `identity` column and sets `stamped` to the current timestamp.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partitioning: PartitionScheme | None = None
    identity: str | None = None
    stamped: str | None = None

    @cached_property
    def declared(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def schema(self) -> StructType:
        """The DataFrame schema, with all columns nullable and VARCHAR mapped to string."""
        return StructType(
            [
                StructField(
                    field.name, StringType() if _max_length(field) else field.dataType
                )
                for field in self.declared
            ]
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the table's columns from `rows`. A constraint violation fails the job."""
        return rows.select(
            *(self._checked(field).alias(field.name) for field in self.declared)
        )

    def _checked(self, field: StructField) -> Column:
        value = F.col(field.name).cast(self.schema[field.name].dataType)
        violations = {}
        if not field.nullable:
            violations["is null"] = value.isNull()
        if max_length := _max_length(field):
            violations[f"is longer than {max_length} characters"] = (
                F.length(value) > max_length
            )
        for message, condition in violations.items():
            error = F.raise_error(f"{self.name}.{field.name} {message}")
            value = F.when(condition, error).otherwise(value)
        return value


def _max_length(field: StructField) -> int | None:
    return field.dataType.length if isinstance(field.dataType, VarcharType) else None


class Table(ABC):
    """An appendable table backed by files or a database. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""

    @abstractmethod
    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Read the table, optionally filtered by `time_range`. A missing table reads as empty."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append `rows`, creating the table if needed."""

    @abstractmethod
    def replace_groups(self, groups: DataFrame, rows: DataFrame, column: str) -> None:
        """Delete existing rows whose `column` value appears in `groups`, then insert `rows`.

        `groups` must have one row per value and include the column the table is partitioned by. A
        crash loses no data: the change is applied in full (by `recover` if needed) or not at all.
        """

    def recover(self) -> None:
        """Complete an interrupted write. Writers call this before relying on `read`."""

    def append_unseen(
        self, rows: DataFrame, time_range: TimeRange | None = None
    ) -> None:
        """Like `append_new`, but for rows known to be new, so the anti join is normally skipped."""
        self.append(rows)

    def append_new(self, rows: DataFrame, time_range: TimeRange | None = None) -> None:
        """Append the rows whose key is not already in the table.

        This is idempotent, and a retry completes a partial write. Pass a `time_range` that covers
        `rows` to limit the anti join to that part of the table.
        """
        keys = list(self.spec.key)
        self.append(rows.join(self.read(time_range).select(*keys), keys, "left_anti"))

    def greatest(self, column: str) -> Any:
        """Return the column's maximum, or None if the table is empty."""
        return self.read().agg(F.max(column)).first()[0]

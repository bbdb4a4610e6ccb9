"""Relational database tables accessed through Spark's JDBC data source."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.rates import is_finite
from tickloom.sources.files import empty_frame
from tickloom.sources.tables import TimeRange, Table, TableSpec

# Standard SQL column types and defaults, followed by the overrides for MySQL and MariaDB.
_STANDARD_TYPES = {
    "string": "VARCHAR(32672)",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
    "identity": "GENERATED BY DEFAULT AS IDENTITY",
    "stamped": "DEFAULT CURRENT_TIMESTAMP",
}
_MYSQL_TYPES = {
    **_STANDARD_TYPES,
    "string": "MEDIUMTEXT",
    "float": "FLOAT",
    "timestamp": "DATETIME(6)",
    "timestamp_ntz": "DATETIME(6)",
    "identity": "AUTO_INCREMENT",
    "stamped": "DEFAULT CURRENT_TIMESTAMP(6)",
}

# SQLSTATE codes that MySQL, PostgreSQL and Derby return for an unknown table or schema.
_TABLE_NOT_FOUND_SQL_STATES = ("42S02", "42P01", "42X05", "42Y07")

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?")
_ROW_KEY = "row_key"
_NON_FINITE = "non_finite"
_NON_FINITE_TYPE = "VARCHAR(1000)"
_MAX_APPEND_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as `user` and `password`."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def table(self, spec: TableSpec, name: str | None = None) -> JdbcTable:
        return JdbcTable(self, spec, name or spec.name)

    def reader(self, table: str) -> DataFrameReader:
        options = {**self.properties, "url": self.url, "dbtable": table}
        return self.spark.read.format("jdbc").options(**options)

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        with self.connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def connect(self) -> Iterator[Any]:
        """Yield a java.sql.Connection from Spark's connection factory, which honours --jars."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()


class JdbcTable(Table):
    """A database table whose primary key prevents retries from inserting duplicates.

    Database collations often ignore case or trailing spaces, but currency codes must match
    exactly. A key that includes a string column is therefore enforced through its hash, stored in
    the extra column `row_key`.

    Most databases cannot store NaN or infinity. These values are written as null and recorded as
    JSON in the extra column `non_finite`, from which `read` restores them. The column is added to
    externally created tables on first write.
    """

    def __init__(self, database: Database, spec: TableSpec, name: str):
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"not a plain table name: {name!r}")
        super().__init__(database.spark, spec)
        self.database = database
        self.name = name
        self._hashes_key = any(
            isinstance(spec.schema[k].dataType, StringType) for k in spec.key
        )
        self._is_mysql = database.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
        floats = (
            column
            for column in spec.declared
            if isinstance(column.dataType, FractionalType)
        )
        self._floats = StructType([column for column in floats if column.nullable])

    def definition(self) -> str:
        """Build the CREATE TABLE statement in this database's dialect."""
        type_map = _MYSQL_TYPES if self._is_mysql else _STANDARD_TYPES
        clauses = [
            _column_definition(column, self.spec, type_map)
            for column in self.spec.declared
        ]
        if self._floats:
            clauses.append(f"{_NON_FINITE} {_NON_FINITE_TYPE}")
        if self._hashes_key:
            clauses.append(f"{_ROW_KEY} CHAR(64) NOT NULL PRIMARY KEY")
        elif self.spec.key:
            clauses.append(f"PRIMARY KEY ({', '.join(self.spec.key)})")
        return f"CREATE TABLE {self.name} ({', '.join(clauses)})"

    def stored_columns(self) -> list[str]:
        """Return the database table's lowercase column names, or [] if it does not exist."""
        with self.database.connect() as connection:
            try:
                query = f"SELECT * FROM {self.name} WHERE 1 = 0"
                metadata = (
                    connection.createStatement().executeQuery(query).getMetaData()
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQL_STATES:
                    return []
                raise
            return [
                metadata.getColumnName(i + 1).lower()
                for i in range(metadata.getColumnCount())
            ]

    def create(self) -> None:
        if not (columns := self.stored_columns()):
            self.database.execute(self.definition())
        elif self._floats and _NON_FINITE not in columns:
            self.database.execute(
                f"ALTER TABLE {self.name} ADD {_NON_FINITE} {_NON_FINITE_TYPE}"
            )

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        schema = self.spec.schema
        if not (columns := self.stored_columns()):
            return empty_frame(self.spark, schema)
        ddl = ", ".join(
            f"{column.name} {column.dataType.simpleString()}" for column in schema
        )
        reader = self.database.reader(self.name).options(
            customSchema=ddl, fetchsize=10_000
        )
        df = reader.options(**self._read_splits()).load()
        if _NON_FINITE in columns:
            non_finite = F.from_json(_NON_FINITE, self._floats)
            df = df.withColumns(
                {c: F.coalesce(c, non_finite[c]) for c in self._floats.names}
            )
        df = df.select(*schema.names)
        return time_range.select(df) if time_range else df

    def append(self, rows: DataFrame) -> None:
        self.create()
        rows = self.spec.conform(rows)
        if cols := self._floats.names:
            encoded = F.to_json(
                F.struct(*(F.when(~is_finite(c), F.col(c)).alias(c) for c in cols))
            )
            finite_values = {c: F.when(is_finite(c), F.col(c)) for c in cols}
            rows = rows.withColumns({_NON_FINITE: encoded, **finite_values})
        if _ROW_KEY in self.stored_columns():
            key_json = F.to_json(F.struct(*self.spec.key), {"timeZone": "UTC"})
            rows = rows.withColumn(_ROW_KEY, F.sha2(key_json, 256))
        writer = rows.write.options(
            numPartitions=self.database.max_connections, batchsize=10_000
        )
        writer.jdbc(
            self.database.url, self.name, "append", dict(self.database.properties)
        )
        self._advance_identity()

    def append_unseen(
        self, rows: DataFrame, time_range: TimeRange | None = None
    ) -> None:
        try:
            self.append(rows)
        except Py4JJavaError as error:
            if not _is_duplicate_key(error):
                raise
            self.append_new(rows, time_range)

    def append_new(self, rows: DataFrame, time_range: TimeRange | None = None) -> None:
        # Each task commits its own transaction. If its executor is lost just after the commit,
        # Spark's task retry violates the primary key. Rerunning the anti join skips those rows.
        for attempt in range(1, _MAX_APPEND_ATTEMPTS + 1):
            try:
                return super().append_new(rows, time_range)
            except Py4JJavaError as error:
                if attempt == _MAX_APPEND_ATTEMPTS or not _is_duplicate_key(error):
                    raise

    def replace_groups(self, groups: DataFrame, rows: DataFrame, column: str) -> None:
        """Load two staging tables, then delete and insert the groups in a single transaction."""
        self.create()
        target_cols = self.stored_columns()
        data_type = self.spec.schema[column].dataType.simpleString()
        spec = replace(
            self.spec, key=self.spec.key * (_ROW_KEY in target_cols), identity=None
        )
        with (
            self._staged(groups, TableSpec("groups", f"{column} {data_type}")) as keys,
            self._staged(rows, spec) as updates,
        ):
            columns = ", ".join(
                name for name in updates.stored_columns() if name in target_cols
            )
            self.database.execute(
                f"DELETE FROM {self.name} WHERE {column} IN (SELECT {column} FROM {keys.name})",
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {updates.name}",
            )

    def greatest(self, column: str) -> Any:
        """Return the column's maximum, pushing the aggregation down to the database."""
        return self._bounds(column)[1] if self.stored_columns() else None

    @contextmanager
    def _staged(self, rows: DataFrame, spec: TableSpec) -> Iterator[JdbcTable]:
        staging_table = self.database.table(
            spec, f"{self.name}_{uuid.uuid4().hex[:12]}"
        )
        self.database.execute(staging_table.definition())
        try:
            staging_table.append(rows)
            yield staging_table
        finally:
            self.database.execute(f"DROP TABLE {staging_table.name}")

    def _advance_identity(self) -> None:
        """Advance the identity sequence past explicitly inserted IDs; only MySQL does so itself."""
        col = self.spec.identity
        if col and not self._is_mysql and (max_id := self.greatest(col)) is not None:
            self.database.execute(
                f"ALTER TABLE {self.name} ALTER {col} RESTART WITH {max_id + 1}"
            )

    def _bounds(self, column: str) -> tuple[Any, Any]:
        query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self.name}) bounds"
        dtype = self.spec.schema[column].dataType.simpleString()
        reader = self.database.reader(query).option(
            "customSchema", f"low {dtype}, high {dtype}"
        )
        return tuple(reader.load().first())

    def _read_splits(self) -> dict[str, str | int]:
        """Return JDBC options for a parallel read partitioned on an integer key column."""
        for column in self.spec.key:
            if isinstance(self.spec.schema[column].dataType, IntegralType):
                lower_bound, upper_bound = self._bounds(column)
                if lower_bound != upper_bound:
                    return {
                        "partitionColumn": column,
                        "lowerBound": lower_bound,
                        "upperBound": upper_bound,
                        "numPartitions": self.database.max_connections,
                    }
        return {}


def _column_definition(
    col: StructField, spec: TableSpec, types: Mapping[str, str]
) -> str:
    dtype = col.dataType.simpleString()
    default = {spec.identity: types["identity"], spec.stamped: types["stamped"]}.get(
        col.name
    )
    constraint = None if col.nullable else "NOT NULL"
    return " ".join(
        filter(None, (col.name, types.get(dtype, dtype.upper()), constraint, default))
    )


def _is_duplicate_key(error: Py4JJavaError) -> bool:
    return "duplicate" in str(error).lower()

"""Unkeyed message topics backed by Kafka or a Parquet directory.

Both backends return (msg_offset, msg_partition, sent_at, msg_value, origin) rows. `origin`
identifies a message's source and serves as the publisher's idempotency key.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.binding import array_literal
from tickloom.functions.times import instant_literal
from tickloom.session import get_shuffle_partitions
from tickloom.sources.files import Intake
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.recording import MESSAGE_COLUMNS
from tickloom.sources.tables import TimeRange

# Starting position for a new consumer. Naive datetimes are interpreted as UTC.
StartPosition = Literal["earliest", "latest"] | datetime

# Starting offset per partition. Unlisted partitions are read from the beginning.
Offsets = Mapping[int, int]

_STORED_COLUMNS = f"{MESSAGE_COLUMNS}, origin string"
_KAFKA_EARLIEST = -2


class Topic(ABC):
    """Backend-independent interface for publishing to and consuming from a topic."""

    spark: SparkSession

    @abstractmethod
    def read(self, since: datetime | None = None) -> DataFrame:
        """Batch-read all available messages, or only those sent at or after `since`."""

    @abstractmethod
    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        """Stream messages from `offsets`, or from the beginning if omitted."""

    def follow(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream messages from `start`, as resolved when `checkpoint` was first used."""
        return self.stream(self.pin(start, checkpoint))

    def pin(self, start: StartPosition, checkpoint: str) -> Offsets:
        """Resolve `start` to offsets once per `checkpoint` and reuse them on later calls."""
        path = f"{checkpoint}/start_offsets"
        if not FileSystem(self.spark, path).exists(f"{path}/_SUCCESS"):
            if start == "earliest":
                return {}
            get_starting_offsets(self.read(), start).repartition(1).write.parquet(
                path, "append"
            )
        offsets_df = self.spark.read.schema(
            "msg_partition bigint, msg_offset bigint"
        ).parquet(path)
        return dict(sorted(offsets_df.collect()))

    @abstractmethod
    def send(self, messages: DataFrame) -> None:
        """Append (sent_at, msg_value, origin) rows to the topic."""

    def publish(self, messages: DataFrame) -> None:
        """Send only the messages whose `origin` is not already in the topic."""
        if time_range := TimeRange.of(messages, "sent_at"):
            sent_origins = self.read(since=time_range.first).select("origin")
            self.send(messages.join(sent_origins, "origin", "left_anti"))


class FolderTopic(Topic):
    """A Parquet-backed topic for replays and deployments without a broker."""

    def __init__(self, spark: SparkSession, path: str, intake: Intake = Intake()):
        self.spark = spark
        self.path = path
        self._intake = intake
        FileSystem(spark, path).make_folder(path)

    def read(self, since: datetime | None = None) -> DataFrame:
        return _filter_sent_since(
            self.spark.read.schema(_STORED_COLUMNS).parquet(self.path), since
        )

    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        messages = (
            self._intake.file_reader(self.spark)
            .schema(_STORED_COLUMNS)
            .parquet(self.path)
        )
        return messages.where(is_at_or_after_offsets(offsets)) if offsets else messages

    def send(self, messages: DataFrame) -> None:
        partition = F.pmod(
            F.xxhash64("origin"), F.lit(get_shuffle_partitions(self.spark))
        )
        last_offsets = (
            self.read()
            .groupBy("msg_partition")
            .agg(F.max("msg_offset").alias("last_offset"))
        )
        window = Window.partitionBy("msg_partition").orderBy("sent_at", "origin")
        row_number = F.row_number().over(window)
        self.deliver(
            messages.withColumn("msg_partition", partition)
            .join(last_offsets, "msg_partition", "left")
            .withColumn("msg_offset", F.coalesce("last_offset", F.lit(-1)) + row_number)
            .drop("last_offset")
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset assigned."""
        messages.write.mode("append").parquet(self.path)


class KafkaTopic(Topic):
    """A Kafka topic. Requires the spark-sql-kafka-0-10 package on the classpath.

    `options`, such as authentication settings, are passed through to the connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        intake: Intake = Intake(),
    ):
        self.spark = spark
        self.name = name
        self._intake = intake
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def source_options(
        self, start: StartPosition | Offsets = "earliest"
    ) -> dict[str, str]:
        options = {**self._options, "subscribe": self.name, "includeHeaders": "true"}
        if isinstance(start, Mapping):
            offsets = {p: start.get(p, _KAFKA_EARLIEST) for p in range(max(start) + 1)}
            return {**options, "startingOffsets": json.dumps({self.name: offsets})}
        if not isinstance(start, datetime):
            return {**options, "startingOffsets": start}
        start_time = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
        return {
            **options,
            "startingTimestamp": str(int(start_time.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def read(self, since: datetime | None = None) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.source_options(since or "earliest")
        )
        return _filter_sent_since(from_kafka(reader.load()), since)

    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        return self._stream(offsets or "earliest")

    def follow(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream from `start`, which the connector resolves and checkpoints without a scan."""
        return self._stream(start)

    def send(self, messages: DataFrame) -> None:
        to_kafka(messages).write.format("kafka").options(
            topic=self.name, **self._options
        ).save()

    def _stream(self, start: StartPosition | Offsets) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(start)
        )
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self._intake.batch_messages).load()
        )


def get_starting_offsets(
    messages: DataFrame, start: Literal["latest"] | datetime
) -> DataFrame:
    """Return (msg_partition, msg_offset) of each partition's first message at or after `start`.

    Falls back to the partition's end offset if no message qualifies or `start` is "latest".
    """
    in_range = (
        F.lit(False)
        if start == "latest"
        else F.col("sent_at") >= instant_literal(start)
    )
    start_offset = F.coalesce(
        F.min(F.when(in_range, F.col("msg_offset"))), F.max("msg_offset") + 1
    )
    return messages.groupBy("msg_partition").agg(start_offset.alias("msg_offset"))


def is_at_or_after_offsets(offsets: Offsets) -> Column:
    """Return a predicate for messages at or after their partition's starting offset."""
    partitions, values = (
        array_literal(items, "long") for items in (offsets, offsets.values())
    )
    offset_map = F.map_from_arrays(partitions, values)
    return F.coalesce(
        F.col("msg_offset") >= offset_map[F.col("msg_partition")], F.lit(True)
    )


def _filter_sent_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return TimeRange("sent_at", since).select(messages) if since else messages


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records.

    Spark's Kafka sink cannot set the record timestamp, so `sent_at` is stored in a header.
    """
    headers = {
        "origin": F.col("origin"),
        "sent_at": F.unix_micros("sent_at").cast("string"),
    }
    entries = (
        F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))
        for name, value in headers.items()
    )
    return messages.select(
        F.col("msg_value").alias("value"), F.array(*entries).alias("headers")
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records without a valid `sent_at` header (e.g. from other producers) use the record timestamp.
    """

    def get_header(name: str) -> Column:
        matches = F.filter("headers", lambda entry: entry["key"] == name)
        return F.get(matches, 0)["value"].cast("string")

    sent_at = F.timestamp_micros(get_header("sent_at").try_cast("long"))
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        F.coalesce(sent_at, "timestamp").alias("sent_at"),
        F.col("value").alias("msg_value"),
        get_header("origin").alias("origin"),
    )


def open_topic(spark: SparkSession, uri: str, intake: Intake = Intake()) -> Topic:
    """Open `kafka://host:port[,host:port]/name` as a KafkaTopic, other URIs as a FolderTopic."""
    if uri.startswith("kafka://"):
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, name, intake=intake)
    return FolderTopic(spark, uri, intake)

"""Test scratch storage, file-based and JDBC tables, topics and the landing zone."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    at,
    data_files,
    frame,
    collect_rows,
    stop_after,
    write_lines,
)
from tickloom.plans.catch_up import SUMMARY
from tickloom.scratch import scratch_scope, shared_folder, store
from tickloom.session import session_settings
from tickloom.sources import delivery
from tickloom.sources.files import input_bytes, write_partitioned
from tickloom.sources.filesystem import FileSystem, MarkerFile, ManagedFolder
from tickloom.sources.folders import FolderTable
from tickloom.sources.jdbc import Database, JdbcTable
from tickloom.sources.landing import TICK_COLUMNS, LandingZone
from tickloom.sources.recording import SCHEMAS
from tickloom.sources.tables import TimeRange, TableSpec
from tickloom.sources.topics import KafkaTopic, from_kafka, open_topic, to_kafka
from tickloom.streaming.spot_ingest import RAW_QUOTES

pytestmark = pytest.mark.usefixtures("spark")

QUOTES = [
    (1, "A", 1.5, at(microseconds=1)),
    (2, "a ", 2.0, at(days=1)),
    (9, "", 0.0, None),
]
OUTGOING_MESSAGE_COLUMNS = "sent_at timestamp, msg_value binary, origin string"
PARTITIONED_TICK_COLUMNS = f"{TICK_COLUMNS}, hour_start timestamp_ntz"


def quotes(rows: list[tuple]):
    return frame(rows, SCHEMAS["raw_rates"])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_has_default_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(shared_folder(SimpleNamespace(sparkContext=context, conf={}))).is_dir()


def test_scratch_data_reports_metrics_and_is_deleted_on_scope_exit(spark):
    outer_stored = store(spark.range(0))
    with scratch_scope(spark):
        stored = store(
            spark.range(1000).withColumn("text", F.lit("x" * 500)), top=F.max("id")
        )
        assert (stored.row_count, stored.metrics) == (1000, {"top": 999})
        assert stored.byte_count > 500_000
    fs = FileSystem(spark, outer_stored.path)
    assert fs.exists(outer_stored.path) and not fs.exists(stored.path)


def test_store_computes_metrics_when_observation_is_missing(spark, monkeypatch):
    df = spark.range(5)
    observe = type(spark.range(0)).observe

    def observe_unexecuted_df(self, *args):
        observe(spark.range(1), *args)
        return self

    monkeypatch.setattr(type(df), "observe", observe_unexecuted_df)
    stored = store(df, top=F.max("id"))
    assert (stored.row_count, stored.byte_count, stored.metrics) == (5, 40, {"top": 4})


def test_managed_folder_rejects_path_traversal(spark, tmp_path):
    write_lines(tmp_path / "theirs", "keep")
    managed_folder = ManagedFolder(spark, str(tmp_path), "work")
    with pytest.raises(ValueError):
        managed_folder.remove("../theirs")
    managed_folder.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_session_settings_are_restored_on_exit(spark):
    original_conf = spark.conf.getAll
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "tickloom.trial": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_overlapping_session_settings_can_exit_in_any_order(spark):
    first, second = (
        session_settings(spark, {"tickloom.trial": value}) for value in "12"
    )
    with ExitStack() as outer:
        with first:
            outer.enter_context(second)
        assert spark.conf.get("tickloom.trial") == "2"
    assert spark.conf.get("tickloom.trial", None) is None


def test_append_new_inserts_only_missing_keys(tables):
    table = tables.table(RAW_QUOTES)
    assert table.read().isEmpty() and table.greatest("id") is None
    table.append(quotes(QUOTES[:1]))
    for _ in range(2):
        table.append_new(quotes(QUOTES))
    assert_rows(table.read(), QUOTES)
    assert table.read().dtypes == quotes([]).dtypes and table.greatest("id") == 9
    assert_rows(table.read(TimeRange.of(quotes(QUOTES[:1]), "ts")), QUOTES[:1])


@pytest.mark.parametrize(
    ("row", "message"),
    [((1, "A", None), "rate is null"), ((1, "ELEVENCHARS", 1.0), "longer than")],
)
def test_constraints_are_enforced(tables, row, message):
    table = tables.table(RAW_QUOTES)
    with pytest.raises(Exception, match=message):
        table.append(quotes([row]))
    assert table.read().isEmpty()


def test_database_compares_codes_exactly_and_rejects_duplicate_keys(database):
    rows = [
        (datetime(2024, 3, 10, 2), code, None, 1.0, 2.0) for code in ("A", "a", "A ")
    ]
    table = database.table(SUMMARY)
    table.append(frame(rows, SUMMARY.columns))
    with pytest.raises(Exception, match="duplicate"):
        table.append(frame(rows[:1], SUMMARY.columns))
    assert_rows(table.read(), rows)


def test_nan_and_infinity_round_trip(tables):
    table = tables.table(SUMMARY)
    hour = datetime(2024, 1, 5)
    rows = [
        (hour, "A", math.nan, 1.0, math.inf),
        (hour, "B", None, -math.inf, math.nan),
    ]
    table.append(frame(rows, SUMMARY.columns))
    assert repr(collect_rows(table.read().orderBy("currency"))) == repr(rows)


def test_database_generates_default_quote_id_and_timestamp(database):
    table = database.table(RAW_QUOTES)
    table.append(quotes(QUOTES))
    database.execute("INSERT INTO raw_rates (currency, rate) VALUES ('NEW', 4)")
    assert_rows(
        table.read().where("rate = 4").selectExpr("id", "ts IS NOT NULL"), [(10, True)]
    )


def test_database_write_recovers_from_duplicate_task_commit(database, monkeypatch):
    table = database.table(RAW_QUOTES)
    append = JdbcTable.append

    def append_with_task_retry(self, rows):
        monkeypatch.undo()
        append(self, quotes(QUOTES[:1]))
        append(self, quotes(QUOTES))

    monkeypatch.setattr(JdbcTable, "append", append_with_task_retry)
    table.append_new(quotes(QUOTES))
    assert_rows(table.read(), QUOTES)


def test_ddl_matches_dialect_and_repr_hides_credentials(spark):
    # The URL and password are dummy test values.
    database = Database(spark, "jdbc:mysql://db.example/rates", {"password": "made-up"})
    assert database.table(RAW_QUOTES).definition() == (
        "CREATE TABLE raw_rates (id BIGINT NOT NULL AUTO_INCREMENT, currency VARCHAR(10) NOT NULL,"
        " rate FLOAT NOT NULL, ts DATETIME(6) DEFAULT CURRENT_TIMESTAMP(6), PRIMARY KEY (id))"
    )
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError):
        database.table(RAW_QUOTES, "rates; DROP TABLE rates")


def test_upsert_rewrites_only_affected_partitions(warehouse):
    table = warehouse.table(RAW_QUOTES)
    table.upsert(quotes(QUOTES))
    original_files = data_files(table.path)
    changes = [(1, "A", 7.0, at()), (3, "B", 8.0, at())]
    table.upsert(quotes(changes))
    assert_rows(table.read(), [*changes, *QUOTES[1:]])
    assert {path.parts[0] for path in original_files - data_files(table.path)} == {
        "day=2024-01-05"
    }
    assert len(table.read(TimeRange.of(quotes(changes), "ts")).inputFiles()) == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    day = F.when(F.col("id") < 1000, F.lit(at(days=1))).otherwise(F.lit(at()))
    columns = {"currency": F.lit("A"), "rate": F.rand(0), "ts": day}
    table = warehouse.table(RAW_QUOTES)
    table.append(spark.range(0, 1_000_000, numPartitions=8).withColumns(columns))
    file_counts = Counter(path.parts[0] for path in data_files(table.path))
    assert file_counts["day=2024-01-06"] == 1 and file_counts["day=2024-01-05"] > 1


def test_skewed_partition_from_unsplittable_file_is_salted(
    spark, tmp_path, monkeypatch
):
    source = str(tmp_path / "source")
    target = tmp_path / "target"
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "if(id < 10, 1, 2) AS day"
    )
    df.write.json(source, compression="gzip")
    input_df = spark.read.schema(df.schema).json(source)
    monkeypatch.setattr(
        "tickloom.sources.files._MAX_TASK_BYTES", input_bytes(input_df) // 16
    )

    write_partitioned(input_df, str(target), ["day"])
    output_df = spark.read.parquet(str(target))
    assert sorted(collect_rows(output_df)) == collect_rows(df)
    assert (
        output_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        < 8_000
    )


def test_merge_interrupted_during_partition_overwrite_recovers_all_rows(
    warehouse, monkeypatch
):
    table = warehouse.table(RAW_QUOTES)
    replace = FolderTable.replace
    table.append(quotes(QUOTES))
    inserted_row = (3, "B", 8.0, at())
    updated_row = (1, "A", 7.0, at())

    monkeypatch.setattr(
        FolderTable, "replace", lambda self, _: replace(self, quotes([inserted_row]))
    )
    with stop_after(FolderTable, "replace"):
        table.upsert(quotes([inserted_row]))
    monkeypatch.undo()
    assert QUOTES[0] not in collect_rows(table.read())

    table.recover()
    assert_rows(table.read(), [*QUOTES, inserted_row])
    table.upsert(quotes([updated_row]))
    table.recover()
    assert_rows(table.read(), [updated_row, *QUOTES[1:], inserted_row])


def test_batch_table_overwrites_existing_batch(warehouse):
    table = warehouse.batch_table(TableSpec("notes", "n int"))
    for batch_id, numbers in [
        ("a", [1, 1]),
        ("b", [2]),
        ("c", [3]),
        ("c", []),
        ("a", [1, 1]),
    ]:
        table.write(frame(zip(numbers), "n int"), batch_id)
    assert_rows(table.read(), [(1,), (1,), (2,)])


def test_folder_topic_deduplicates_by_origin_and_assigns_contiguous_offsets(topic):
    messages = [(at(), b"{}", f"poll-{number}") for number in range(60)]
    topic.publish(frame(messages[:40], OUTGOING_MESSAGE_COLUMNS))
    topic.publish(frame(messages[20:], OUTGOING_MESSAGE_COLUMNS))
    assert_rows(topic.read().select("sent_at", "msg_value", "origin"), messages)
    partition_offsets_df = (
        topic.read().groupBy("msg_partition").agg(F.collect_list("msg_offset"))
    )
    for _, offsets in collect_rows(partition_offsets_df):
        assert sorted(offsets) == list(range(len(offsets)))


def test_kafka_records_have_no_key_and_preserve_sent_at():
    records_df = to_kafka(
        frame([(at(microseconds=1), b"{}", "poll-1")], OUTGOING_MESSAGE_COLUMNS)
    )
    assert records_df.columns == ["value", "headers"]
    kafka_metadata = {
        "partition": F.lit(2),
        "offset": F.lit(5),
        "timestamp": F.lit(at(9)),
    }
    consumed_df = records_df.withColumns(kafka_metadata)
    assert_rows(from_kafka(consumed_df), [(5, 2, at(microseconds=1), b"{}", "poll-1")])
    no_headers_df = consumed_df.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert_rows(from_kafka(no_headers_df), [(5, 2, at(9), b"{}", None)])


def test_kafka_source_options_support_starting_offsets_or_timestamp(spark):
    topic = open_topic(spark, "kafka://a.example:9092,b.example:9092/rates")
    assert isinstance(topic, KafkaTopic)
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "rates",
        "includeHeaders": "true",
        "startingOffsets": "latest",
    }
    assert (
        topic.source_options(datetime(2024, 1, 1))["startingTimestamp"]
        == "1704067200000"
    )
    assert (
        topic.source_options({1: 7})["startingOffsets"]
        == '{"rates": {"0": -2, "1": 7}}'
    )


@pytest.mark.parametrize(
    ("keyed", "folder"),
    [(False, "2024/1/5/7"), (True, "year=2024/month=1/day=5/hour=7")],
)
def test_ticks_land_as_json_lines_with_microsecond_precision(
    spark, tmp_path, keyed, folder
):
    landing = LandingZone(spark, str(tmp_path / "landing zone"), keyed)
    tick = ("Ð\n", None, at(microseconds=7))
    landing.land(
        frame([(*tick, datetime(2024, 1, 5, 7))], PARTITIONED_TICK_COLUMNS), "feed", 0
    )
    [file] = data_files(landing.root)
    assert file.parent == Path(folder)
    record = json.loads((landing.root / file).read_text())
    assert record == {"currency": "Ð\n", "ts": "2024-01-05T10:00:00.000007Z"}
    assert_rows(landing.read_ticks(), [(*tick, "2024/1/5/7")])


@pytest.mark.parametrize(
    "step", [(MarkerFile, "set"), (delivery.Delivery, "write_ticks")]
)
def test_interrupted_batch_lands_exactly_once(spark, landing, step):
    ticks = [("A", "1", at(), datetime(2024, 1, 5, hour)) for hour in range(20)]
    with stop_after(*step):
        landing.land(frame(ticks[:9], PARTITIONED_TICK_COLUMNS), "feed", 1)
    assert landing.first_unfinished() == datetime(2024, 1, 5)
    restarted = LandingZone(spark, landing.root)
    for feed, batch_id in [("feed", 1), ("feed", 1), ("feed", 10), ("other", 1)]:
        restarted.land(frame(ticks, PARTITIONED_TICK_COLUMNS), feed, batch_id)
    assert restarted.read_ticks().count() == 3 * len(ticks)
    assert landing.first_unfinished() is None


def test_file_is_not_committed_when_task_input_is_truncated(tmp_path):
    truncated_batch = {
        "file": ["part-a", "part-b"],
        "line_count": [1, 2],
        "line": [b"1\n", b"2\n"],
    }
    with pytest.raises(EOFError):
        delivery.write_files(str(tmp_path), [pa.record_batch(truncated_batch)])
    assert data_files(tmp_path) == {Path("part-a")}


def test_skewed_hour_from_single_input_split_is_written_by_multiple_tasks(
    landing, monkeypatch
):
    monkeypatch.setattr(delivery, "FILE_BYTES", 1000)
    ticks_df = frame(
        [("A", str(n), at(), datetime(2024, 1, 5)) for n in range(800)],
        PARTITIONED_TICK_COLUMNS,
    )
    for num_partitions in (1, 5):
        with landing.receive(
            ticks_df.repartition(num_partitions), F.lit(10), "feed", 0
        ) as batch:
            assert batch.rows.select(F.spark_partition_id()).distinct().count() > 3
            batch.write_ticks(batch.rows)
    assert len(data_files(landing.root)) == 8 and landing.read_ticks().count() == 800


def test_plain_and_hive_style_partitions_are_listed_chronologically(landing):
    names = [
        "2023/12/31/23",
        "2024/1/1/2",
        "year=2024/month=1/day=1/hour=9",
        "2024/1/1/10",
    ]
    for name in [*names, "metadata/1/1/1"]:
        write_lines(Path(landing.root, name, "ticks.json"), name)
    assert [folder.name for folder in landing.folders()] == names
    folders_in_range = landing.folders(
        datetime(2024, 1, 1, 2), datetime(2024, 1, 1, 10)
    )
    assert_rows(
        landing.read_lines(folders_in_range),
        [(names[1], "2024/1/1/2"), (names[2], "2024/1/1/9")],
    )

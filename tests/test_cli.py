"""End-to-end tests that run every CLI command on a small dataset."""

from __future__ import annotations

import json
import shlex
from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import (
    assert_rows,
    at,
    data_files,
    make_messages_df,
    spot,
    write_lines,
)
from tests.odd_recording import write_recording
from tickloom.cli import build_parser, main
from tickloom.plans.catch_up import MALFORMED_LINES, SUMMARY
from tickloom.plans.wide_table import WIDE_QUOTES
from tickloom.sources.folders import Warehouse
from tickloom.sources.topics import FolderTopic

ARRIVAL_PARTITION = f"arrived={int(at().timestamp()) * 10**6}"
RESPONSES_ARGS = "--responses @/data/api_responses.parquet"
TICKS_ARGS = "--ticks @/data/landed_ticks.parquet"


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs to tmp_path and return a CLI runner that expands @ to that path."""
    bodies = [json.dumps({"data": {"rates": {"A": rate}}}) for rate in "13"]
    write_recording(
        tmp_path / "data",
        api_responses=[(n, at(n), 200, body) for n, body in enumerate(bodies)],
        landed_ticks=[("A", "1", at(), "2024/1/5/12", 1, at())],
        raw_rates=[(1, "A", 1.0, at())],
    )
    write_lines(
        tmp_path / "in" / ARRIVAL_PARTITION / "a.csv", "A,5,2024-01-05 10:00:00"
    )
    snapshots = make_messages_df((0, at(), {"A": "1"}), (1, at(days=1), {"A": "2"}))
    FolderTopic(spark, str(tmp_path / "snapshots")).deliver(snapshots)
    spot_quotes = make_messages_df(
        (0, at(), spot("A", "1")), (1, at(days=1), spot("A", "2"))
    )
    FolderTopic(spark, str(tmp_path / "spots")).deliver(spot_quotes)
    return lambda command: main(shlex.split(command.replace("@", str(tmp_path))))


def test_streaming_trigger_interval_and_time_zone_defaults():
    args = build_parser().parse_args(
        "ingest-text --folder a --landing b --warehouse c".split()
    )
    assert args.interval == "5 seconds" and not args.drain
    assert args.zone == "Asia/Jerusalem"


def test_pipeline_runs_from_api_responses_to_database(run, database, tmp_path, capsys):
    # Dummy credentials; the embedded database does not validate them.
    write_lines(
        tmp_path / "db.properties", "# comment", "user = APP", "password=made=up"
    )
    common_args = "--landing @/landing --warehouse @/w"
    run(
        "publish --responses @/data/api_responses.parquet --topic @/topic --warehouse @/w"
    )
    run(f"ingest-snapshots --topic @/topic --clock message --drain {common_args}")
    run(f"ingest-text --folder @/in --clock folder --keyed --drain {common_args}")
    run(
        f"catch-up --now 2024-01-05T13:00 --jdbc-url {database.url} --summary-table rates"
        f" --jdbc-properties @/db.properties {common_args}"
    )
    assert_rows(
        database.table(SUMMARY, "rates").read(),
        [(datetime(2024, 1, 5, 12), "A", 3, 1, 5)],
    )
    run(f"compact {common_args}")
    assert len(data_files(tmp_path / "w/compacted_ticks")) == 1

    run(f"list-expired --jdbc-url {database.url} {common_args}")
    expired = [
        line.split("/landing/")[1] for line in capsys.readouterr().out.splitlines()
    ]
    assert expired == ["2024/1/5/12", "year=2024/month=1/day=5/hour=12"]


def test_late_files_are_merged_into_hourly_summary_once(spark, run, database, tmp_path):
    hour_dir = tmp_path / "landing/2024/1/5/12"
    common_args = f"--jdbc-url {database.url} --warehouse @/w"
    ticks_args = "--ticks @/landing --from-landing"
    steps = [
        ("catch-up --landing @/landing", 1, 1),
        (f"merge-files {ticks_args}", 7, 4),
        (f"merge-files {ticks_args}", 7, 5),
        (f"recompute {ticks_args} --start 2024-01-05 --end 2024-01-06", 1, 4),
        ("repair --landing @/landing", 9, 5),
    ]
    for step_index, (command, rate, expected_average) in enumerate(steps):
        line = json.dumps({"currency": "A", "rate": str(rate), "ts": "unreadable"})
        write_lines(hour_dir / f"{step_index}.json", line, '{"torn')
        (hour_dir / "0.json").touch()
        run(f"{command} {common_args}")
        assert_rows(
            database.table(SUMMARY).read().select("average_rate"), [(expected_average,)]
        )
    assert (
        Warehouse(spark, str(tmp_path / "w")).table(MALFORMED_LINES).read().count() == 1
    )


def test_stream_started_at_latest_offset_resumes_from_checkpoint(spark, run, tmp_path):
    for offset in (2, 3, 4):
        run("ingest-spot --topic @/spots --start latest --drain --warehouse @/w")
        FolderTopic(spark, str(tmp_path / "spots")).deliver(
            make_messages_df((offset, at(), spot("A", offset)))
        )
    assert_rows(
        spark.read.parquet(str(tmp_path / "w/raw_rates")).select("rate"), [(2,), (3,)]
    )


def test_spot_quotes_populate_wide_table_and_range_alerts(
    spark, run, database, tmp_path
):
    common_args = f"--jdbc-url {database.url} --warehouse @/w"
    run(f"ingest-spot --topic @/spots --clock message --drain {common_args}")
    run(f"load-wide {common_args}")
    assert_rows(
        database.table(WIDE_QUOTES).read().select("rate", "max_rate"), [(1, 1), (2, 2)]
    )
    run(f"watch-ranges --topic @/spots --drain {common_args}")
    assert spark.read.parquet(str(tmp_path / "w/range_breakouts")).count() == 1


@pytest.mark.parametrize(
    ("line", "table", "count"),
    [
        (f"run-all {RESPONSES_ARGS} --folder @/in --clock folder", "hourly_summary", 1),
        (
            "reingest --topic @/snapshots --start 2024-01-06 --landing @/l --drain",
            "read_messages",
            1,
        ),
        (f"merge-files {TICKS_ARGS}", "revisable_summary", 1),
        (
            f"recompute {TICKS_ARGS} --start 2024-01-05 --end 2024-01-06",
            "revisable_summary",
            1,
        ),
        ("merge-history --quotes @/data/raw_rates.parquet", "rate_history", 1),
        (
            "go-live --topic @/snapshots --spot-topic @/spots --landing @/l --drain",
            "raw_rates",
            2,
        ),
        ("watch hours --topic @/snapshots --delay 400 --drain", "closed_hours", 1),
        ("watch-lines --folder @/in --drain", "line_summary", 1),
        ("watch-rates --topic @/snapshots --folder @/in --drain", "current_rates", 1),
        (
            "watch-spreads --topic @/snapshots --spot-topic @/spots --drain",
            "feed_spreads",
            2,
        ),
        ("watch-jumps --topic @/snapshots --drain", "jump_alerts", 1),
    ],
)
def test_commands_write_plain_parquet_tables(spark, run, tmp_path, line, table, count):
    run(f"{line} --warehouse @/w")
    assert spark.read.parquet(str(tmp_path / "w" / table)).count() == count


def test_retain_preview_republish_and_query_produce_output(
    spark, run, tmp_path, capsys
):
    run("retain --ticks @/data/landed_ticks.parquet --warehouse @/w")
    copy_path = Path(capsys.readouterr().out.strip().removeprefix("file:"))
    assert len(data_files(copy_path)) == 1
    run(f"preview {copy_path}")
    assert "row_no" in capsys.readouterr().out
    run("republish --ticks @/data/landed_ticks.parquet --topic @/topic")
    run("query hourly_candles --data @/data --output @/candles")
    for output_dir in ("topic", "candles"):
        assert spark.read.parquet(str(tmp_path / output_dir)).count() == 1

"""Shared CLI options and helpers that build job dependencies from the parsed arguments."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import HOME_CURRENCY, LOCAL_ZONE
from tickloom.functions.times import MINUTE, local_now
from tickloom.plans.catch_up import MALFORMED_LINES
from tickloom.sources.files import Intake
from tickloom.sources.folders import Warehouse
from tickloom.sources.jdbc import Database
from tickloom.sources.landing import LandingZone
from tickloom.sources.recording import SCHEMAS
from tickloom.sources.tables import TableSpec
from tickloom.sources.topics import StartPosition
from tickloom.streaming.runner import Schedule

CommandHandler = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict[str, Any]]


def option(flag: str, text: str, **kwargs: Any) -> Option:
    suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return flag, {"help": text + suffix, **kwargs}


@dataclass(frozen=True)
class Command:
    """A subcommand named after its handler, with the handler's docstring as help text."""

    run: CommandHandler
    options: tuple[Option, ...]

    def add_to(self, subparsers: Any) -> None:
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    return lambda handler: Command(handler, options)


def wall_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise ValueError("a wall time has no offset")
    return timestamp


def start_position(text: str) -> StartPosition:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def table_name_option(flag: str, spec: TableSpec) -> Option:
    return option(flag, "name of the table", default=spec.name)


WAREHOUSE = option(
    "--warehouse", "folder for tables, quarantines and checkpoints", required=True
)
LANDING = option("--landing", "root of the year/month/day/hour folders", required=True)
KEYED = option("--keyed", "name new folders year=2024/month=1/...", action="store_true")
TOPIC = option(
    "--topic", "kafka://SERVERS/NAME, or a folder that stands in", required=True
)
TEXT_FOLDER = option(
    "--folder", "folder that text files are dropped into", required=True
)
RESPONSES = option("--responses", "Parquet with polled API responses", required=True)
HOME = option("--home", "currency that prices are in", default=HOME_CURRENCY)
TICKS = (
    option(
        "--ticks", "Parquet with landed ticks and their folder and file", required=True
    ),
    option(
        "--from-landing",
        "--ticks is the root of a JSON landing zone",
        action="store_true",
    ),
)
ZONE = option("--zone", "time zone of the hour folders", default=LOCAL_ZONE)
NOW = option("--now", "local time to take for the present", type=wall_time)
ARRIVAL_CLOCK = option(
    "--clock",
    "what times a file's arrival",
    choices=("batch", "file", "folder"),
    default="batch",
)
START = option(
    "--start", "earliest, latest or a UTC time", type=start_position, default="earliest"
)
DELAY = option("--delay", "minutes that a message may trail the newest one", type=float)
DATABASE = (
    option(
        "--jdbc-url", "keep the job's tables in this database instead of the warehouse"
    ),
    option(
        "--jdbc-properties",
        "file of key=value lines, such as user and password",
        type=Path,
    ),
)


def message_clock_option(default: str, flag: str = "--clock") -> Option:
    return option(
        flag, "what times the ticks", choices=("batch", "message"), default=default
    )


def schedule_options(default_interval: str) -> tuple[Option, ...]:
    return (
        option(
            "--checkpoint", "checkpoint folder, if not the job's own in the warehouse"
        ),
        option("--interval", "time between batches", default=default_interval),
        option("--drain", "process what is there and stop", action="store_true"),
        option(
            "--batch-messages",
            "limit of a batch",
            type=int,
            default=Intake.batch_messages,
        ),
        option(
            "--batch-bytes",
            "limit of a batch of files",
            type=int,
            default=Intake.batch_bytes,
        ),
        option(
            "--max-file-days",
            "skip older files",
            type=int,
            default=Intake.max_file_days,
        ),
    )


def build_source_limits(settings: Namespace) -> Intake:
    return Intake(settings.batch_messages, settings.batch_bytes, settings.max_file_days)


def delay(settings: Namespace) -> dict[str, int]:
    """Return kwargs that override a job's default watermark delay, if `--delay` is set."""
    return {} if settings.delay is None else {"delay": round(settings.delay * MINUTE)}


def warehouse(spark: SparkSession, settings: Namespace) -> Warehouse:
    return Warehouse(spark, settings.warehouse)


def database(spark: SparkSession, settings: Namespace) -> Database | None:
    """Return the JDBC database, or None if no URL is configured.

    Credentials are read from a file to keep them out of process lists and shell history.
    """
    if not settings.jdbc_url:
        return None
    lines = (
        settings.jdbc_properties.read_text().splitlines()
        if settings.jdbc_properties
        else []
    )
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return Database(
        spark, settings.jdbc_url, {key.strip(): value.strip() for key, value in pairs}
    )


def tables(spark: SparkSession, settings: Namespace) -> Database | Warehouse:
    return database(spark, settings) or warehouse(spark, settings)


def build_schedule(settings: Namespace, job_name: str | None = None) -> Schedule:
    default_checkpoint = (
        f"{settings.warehouse}/checkpoints/{job_name or settings.command}"
    )
    trigger_interval = None if settings.drain else settings.interval
    return Schedule(settings.checkpoint or default_checkpoint, trigger_interval)


def now(settings: Namespace) -> datetime:
    return settings.now or local_now(settings.zone)


def responses(spark: SparkSession, settings: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["api_responses"]).parquet(settings.responses)


def ticks(spark: SparkSession, settings: Namespace, *hour_range: datetime) -> DataFrame:
    """Read landed ticks from Parquet or a JSON landing zone.

    For a landing zone, only partitions in `hour_range` are read, and their malformed lines are
    quarantined if the command has a warehouse.
    """
    if settings.from_landing:
        landing = LandingZone(spark, settings.ticks)
        partitions = landing.folders(*hour_range)
        if "warehouse" in settings:
            warehouse(spark, settings).table(MALFORMED_LINES).append_new(
                landing.read_broken(partitions)
            )
        return landing.read_landed(partitions)
    return spark.read.parquet(settings.ticks)

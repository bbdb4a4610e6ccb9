from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tickloom.operators import lookup
from tickloom.session import LEAN_SETTINGS
from tickloom.sources.folders import Warehouse
from tickloom.sources.jdbc import Database
from tickloom.sources.landing import LandingZone
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.runner import Schedule


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with its own DST rules, which must not affect results.

    Checksum files are disabled because creating them takes longer than the tests themselves.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=LEAN_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "5000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force even the smallest lookups to use the non-broadcast code path."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Database:
    """Provide an in-memory Derby database embedded in the driver JVM; it opens no port."""
    return Database(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")


@pytest.fixture(params=["warehouse", "database"])
def tables(request: pytest.FixtureRequest) -> Warehouse | Database:
    return request.getfixturevalue(request.param)


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"))


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def schedule(tmp_path: Path) -> Schedule:
    return Schedule.drain(str(tmp_path / "checkpoint"))

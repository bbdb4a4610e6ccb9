"""File and directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at `location`: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return `path` with its scheme and authority, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as file:
            return bytes(file.readAllBytes()).decode()

    def names(self, folder: str) -> list[str]:
        """Return sorted entry names in `folder`, or [] if it is missing. Other errors propagate."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        return [
            entry.rpartition("/")[2] for entry in self._texts(self._fs.listStatus(path))
        ]

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def supersede(self, folder: str, name: str) -> None:
        """Soft-delete `folder/name`, if present, by moving it to the hidden `_superseded` folder."""
        if self.exists(f"{folder}/{name}"):
            self.make_folder(f"{folder}/_superseded")
            self.move(
                f"{folder}/{name}", f"{folder}/_superseded/{name}.{uuid.uuid4().hex}"
            )

    def _texts(self, statuses: JavaArray | None) -> list[str]:
        """Return the sorted paths of `statuses`, fetched in bulk to avoid per-entry Py4J calls."""
        if not statuses:
            return []
        return sorted(
            self._as_sequence(self._paths_of(statuses)).mkString("\0").split("\0")
        )


class ManagedFolder(FileSystem):
    """A uniquely named directory created and owned by this run.

    All deletion goes through this class. An instance can delete only the directory it created,
    or paths within it, and cannot target a pre-existing directory.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self._root = f"{parent.rstrip('/')}/{label}.{uuid.uuid4().hex}"
        self.make_folder(self._root)

    @property
    def path(self) -> str:
        return self._root

    def remove(self, relative_path: str = "") -> None:
        """Recursively delete the directory, or only `relative_path` within it."""
        if ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path} lies outside {self._root}")
        self._fs.delete(self._path(f"{self._root}/{relative_path}"), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path(self._root))


class MarkerFile:
    """A short value stored in the name of an empty file, so a rename updates it atomically."""

    def __init__(self, fs: FileSystem, folder: str, name: str):
        self._files = fs
        self._folder = folder
        self._name = name

    @staticmethod
    def values(fs: FileSystem, folder: str) -> dict[str, str]:
        """Return all marker values in `folder` by name. Cleared markers map to an empty string."""
        return dict(name.split("@") for name in fs.names(folder) if not is_hidden(name))

    def get(self) -> str | None:
        return self.values(self._files, self._folder).get(self._name)

    def set(self, value: object) -> None:
        prefix = f"{self._folder}/{self._name}@"
        old_value = self.get()
        new_value = "" if value is None else str(value)
        if old_value is None:
            self._files.touch(prefix + new_value)
        elif old_value != new_value:
            self._files.move(prefix + old_value, prefix + new_value)


def is_hidden(name: str) -> bool:
    """Return whether Spark's file readers skip a file or directory with this name."""
    return name.startswith(("_", "."))

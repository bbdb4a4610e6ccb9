"""Single-file I/O from within a Spark task, where the JVM gateway is unavailable.

Use this for file names or locations that Spark's writers cannot produce. It supports any storage
that executors can access through `pyarrow.fs`: a shared mount, HDFS via libhdfs or an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1024 * 1024


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a literal (not percent-encoded) Hadoop location to a PyArrow filesystem and path."""
    if urlparse(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), location.removeprefix("file:").removeprefix("//")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def write_if_absent(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[pa.Buffer]
) -> None:
    """Write the file atomically, skipping the write if it already exists."""
    if filesystem.get_file_info(path).is_file:
        return
    parent_dir, _, filename = path.rpartition("/")
    filesystem.create_dir(parent_dir)
    tmp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        tmp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as f:
        for chunk in chunks:
            f.write(chunk)
    filesystem.move(tmp_path, path)

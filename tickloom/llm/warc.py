"""Write WARC archives and read them through an index.

Writing produces an index with every record's file, offset, length, URL and digest. Readers filter
that small table and fetch only the matching byte ranges, which are sorted so that nearby ranges
can be coalesced into one request. Archives can be stored on any filesystem that executors can
access through `pyarrow.fs`: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, islice
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.arrays import iter_bounded_batches
from tickloom.llm.warc_records import (
    Record,
    encode_record,
    build_http_headers,
    scan_records,
    sha1_base32,
)
from tickloom.llm.workspace import workspace
from tickloom.operators.lookup import join_lookup
from tickloom.session import get_shuffle_partitions
from tickloom.sources.filesystem import FileSystem
from tickloom.sources.task_files import resolve_filesystem

RESPONSE, REVISIT = "response", "revisit"

INDEX_COLUMNS = (
    "file string, offset long, length long, url string, payload_digest string,"
    " record_type string, record_id string"
)
RECORD_COLUMNS = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string,"
    " payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TASK_WINDOW_BYTES = 32 * 1024 * 1024
_BATCH_ROWS = 256

Row = dict[str, Any]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 256 * 1024 * 1024,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new `output_dir` and return the index.

    Payloads of at least `revisit_from_bytes` are deduplicated: the row with the largest page_id is
    stored as the response and the others as revisit records. A task rolls over to a new archive
    after `archive_bytes`. Each archive is renamed to its final path once complete, and the index
    lists only archives from successful tasks. All records are dated `captured_at` (default: now).

    Null html is written as an empty payload and a null URL as `about:blank`. Invalid URL characters
    are percent-encoded. A null page_id sorts lowest. Duplicate rows each get a record, so exact
    duplicates of a response row are also responses. Other columns are ignored, and empty input
    produces an empty index.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    output_dir = FileSystem(pages.sparkSession, output_dir).qualified(output_dir)
    schema = _arrow_schema(INDEX_COLUMNS)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in iter_bounded_batches(batches, "payload")
        )
        members = (_encode_page(page, date, compression_level) for page in rows)
        for file_number, first_member in enumerate(members):
            stem = f"{output_dir}/part-{TaskContext.get().partitionId():05}-{file_number:03}"
            entries = _write_archive(
                stem, chain([first_member], members), archive_bytes
            )
            yield from _to_record_batches(entries, schema)

    with workspace(pages.sparkSession):
        deduplicated = _deduplicate_payloads(pages, revisit_from_bytes)
        deduplicated.mapInArrow(write_partition, INDEX_COLUMNS).write.parquet(
            f"{output_dir}/index"
        )
    return pages.sparkSession.read.schema(INDEX_COLUMNS).parquet(f"{output_dir}/index")


def index_archives(files: DataFrame) -> DataFrame:
    """Build an index of the existing `.warc.gz` archives listed in the `file` column."""
    schema = _arrow_schema(INDEX_COLUMNS)

    def iter_index_entries(file: str) -> Iterator[Row]:
        fs, path = resolve_filesystem(file)
        with fs.open_input_stream(path, compression=None) as archive:
            for offset, length, record in scan_records(archive):
                yield _extract_record_metadata(record) | {
                    "file": file,
                    "offset": offset,
                    "length": length,
                }

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            yield from _to_record_batches(iter_index_entries(file), schema)

    repartitioned = (
        files.select("file")
        .dropna()
        .repartition(get_shuffle_partitions(files.sparkSession), "file")
    )
    return repartitioned.mapInArrow(index_partition, INDEX_COLUMNS)


def read_records(
    index_rows: DataFrame,
    gap_bytes: int = 64 * 1024,
    request_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Fetch the records referenced by `index_rows`, using the `RECORD_COLUMNS` schema.

    Records up to `gap_bytes` apart are fetched together, in requests of up to `request_bytes`.
    Revisits have a null payload. A response that does not match its indexed digest fails the job.
    """
    schema = _arrow_schema(RECORD_COLUMNS)

    def read_range(entries: list[Row]) -> Iterator[Row]:
        fs, path = resolve_filesystem(entries[0]["file"])
        start = entries[0]["offset"]
        with fs.open_input_file(path) as archive:
            data = memoryview(archive.read_at(_end_offset(entries[-1]) - start, start))
        for entry in entries:
            yield _decode_page(
                data[entry["offset"] - start : _end_offset(entry) - start], entry
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        requests = coalesce_ranges(entries, gap_bytes, request_bytes)
        return _to_record_batches(
            chain.from_iterable(map(read_range, requests)), schema
        )

    offset_bucket = F.floor(F.col("offset") / _TASK_WINDOW_BYTES)
    return (
        index_rows.select("file", "offset", "length", "payload_digest")
        .repartition(
            get_shuffle_partitions(index_rows.sparkSession), "file", offset_bucket
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, RECORD_COLUMNS)
    )


def coalesce_ranges(
    entries: Iterable[Row], gap_bytes: int, request_bytes: int
) -> Iterator[list]:
    """Group index entries into range requests. Entries must be sorted by file and offset."""
    group: list[Row] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - _end_offset(group[-1]) > gap_bytes
            or _end_offset(entry) - group[0]["offset"] > request_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _deduplicate_payloads(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Replace each duplicate payload with a reference to the `original` page that stores it."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    ).select(
        "*",
        F.sha2("payload", 256).alias("sha256"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.octet_length("payload").alias("payload_bytes"),
    )
    page_key = F.struct("page_id", "url")
    duplicates = (
        hashed.where(F.col("payload_bytes") >= revisit_from_bytes)
        .groupBy("sha256")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    return (
        join_lookup(hashed, duplicates, ["sha256"], "left", key_rows="pages")
        .withColumn(
            "original", F.when(F.col("original") != page_key, F.col("original"))
        )
        .withColumn("payload", F.when(F.isnull("original"), F.col("payload")))
        .drop("pages")
    )


def _get_record_id_and_url(page: Row, sha256: str, date: str) -> tuple[str, str]:
    """Return a page's record id and URL.

    Both are deterministic, so any task can derive them for the response that a revisit refers to.
    """
    url = quote(page["url"] or "about:blank", safe=string.punctuation)
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {date} {page['page_id']} {sha256}"
    )
    return f"<{record_uuid.urn}>", url


def _encode_page(page: Row, date: str, compression_level: int) -> tuple[Row, bytes]:
    record_id, url = _get_record_id_and_url(page, page["sha256"], date)
    record_type = REVISIT if page["original"] else RESPONSE
    digest = base64.b32encode(page["sha1"]).decode()
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if record_type == REVISIT:
        original_id, original_url = _get_record_id_and_url(
            page["original"], page["sha256"], date
        )
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": date,
        }
    block = build_http_headers(page["payload_bytes"]) + (page["payload"] or b"")
    entry = {
        "url": url,
        "payload_digest": digest,
        "record_type": record_type,
        "record_id": record_id,
    }
    return entry, encode_record(fields, block, compression_level)


def _write_archive(
    stem: str, members: Iterator[tuple[Row, bytes]], target_bytes: int
) -> Iterator[Row]:
    """Write gzip members until `target_bytes` is reached and return their index entries.

    The final file name is deterministic, so a retry with the same records uses the same path.
    """
    fs, path = resolve_filesystem(stem)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}-{uuid.uuid4().hex}.open"
    record_ids_hash = hashlib.sha1()
    entries, offset = [], 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        for entry, member in members:
            archive.write(member)
            record_ids_hash.update(entry["record_id"].encode())
            entries.append(entry | {"offset": offset, "length": len(member)})
            offset += len(member)
            if offset >= target_bytes:
                break
    suffix = f"-{record_ids_hash.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, path + suffix)
    return (entry | {"file": stem + suffix} for entry in entries)


def _extract_record_metadata(record: Record) -> Row:
    return {
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "url": record.fields.get("warc-target-uri"),
        "payload_digest": record.stated_digest,
    }


def _decode_page(member: memoryview, entry: Row) -> Row:
    record = Record.decode(member)
    row = _extract_record_metadata(record)
    payload = record.payload
    digest = entry["payload_digest"]
    is_sha1 = digest and ":" not in digest
    if row["record_type"] == RESPONSE and is_sha1 and sha1_base32(payload) != digest:
        raise ValueError(
            f"wrong payload digest in {entry['file']} at {entry['offset']}"
        )
    return row | {
        "page_id": (
            int(record.fields["page-id"]) if "page-id" in record.fields else None
        ),
        "refers_to_record": record.fields.get("warc-refers-to"),
        "payload": None if row["record_type"] == REVISIT else payload,
    }


def _end_offset(entry: Row) -> int:
    return entry["offset"] + entry["length"]


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batches(
    rows: Iterator[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)

"""Write pages as WARC 1.1 archives (ISO 28500), with one gzip member per record.

Duplicate payloads are stored once, in a ``response`` record. The other pages get a ``revisit`` record that
references it. :mod:`meetmill.llm.warc_reading` reads these archives in parallel.
"""

import posixpath
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    nullif,
    pmod,
    regexp_replace,
    sha2,
    to_json,
    when,
    xxhash64,
)

from meetmill.llm.frames import steps
from meetmill.session import PersistFn, materialize
from meetmill.sources.filesystem import Location
from meetmill.sources.whole_files import open_folder

SUFFIX = ".warc.gz"
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_ARCHIVE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "records": pa.int64()}
)


def _record_id(page: Column, digest: Column, date: str) -> Column:
    """Build a deterministic record ID, so revisits can reference their response and task retries are idempotent."""
    id_hash = sha2(concat(to_json(page), digest, lit(date)), 256)
    return regexp_replace(
        id_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _plan_records(
    pages: DataFrame, date: str, min_revisit_bytes: int, persist: PersistFn
) -> DataFrame:
    """Return one row per WARC record, deduplicating payloads by digest.

    Revisit records have no payload and reference their response through ``original_id`` and ``original_url``.
    """
    num_salts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    salted_pages = pages.select(
        expr(
            "struct(page_id IS NULL AS unnumbered, bigint(page_id) AS id, url) AS page"
        ),
        payload.alias("payload"),
        length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
        pmod(xxhash64("page_id", "url"), lit(num_salts)).alias("lane"),
    )
    # Salt the digest with "lane" to avoid skew on common payloads: only one row per digest and salt reaches the window.
    digest_window = Window.partitionBy("digest")
    duplicate_payloads = persist(
        salted_pages.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest", "lane")
        .agg(F.min("page").alias("original"), count("*").alias("pages"))
        .withColumns(
            {
                "original": F.min("original").over(digest_window),
                "pages": F.sum("pages").over(digest_window),
            }
        )
        .filter("pages > 1")
    )
    original = nullif(col("original"), col("page"))
    return salted_pages.join(duplicate_payloads, ["digest", "lane"], "left").select(
        col("page.id").alias("page_id"),
        "page.url",
        "digest",
        "size",
        when(original.isNull(), col("payload")).alias("payload"),
        _record_id(col("page"), col("digest"), date).alias("record_id"),
        _record_id(original, col("digest"), date).alias("original_id"),
        original["url"].alias("original_url"),
    )


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(b"".join((header, block, b"\r\n\r\n")), wbits=GZIP_WBITS)


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _build_page_member(row: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["original_id"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        PAGE_ID_FIELD: row["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if row["original_id"]:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = row["original_id"]
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(row["original_url"])
        fields["WARC-Refers-To-Date"] = date
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return _build_gzip_member(fields, http_header.encode() + (row["payload"] or b""))


def _build_warcinfo_member(path: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, path + date).urn}>",
        "WARC-Date": date,
        "WARC-Filename": posixpath.basename(path),
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: meetmill\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_archive(
    filesystem: FileSystem,
    path: str,
    members: Iterable[bytes],
    date: str,
    target_bytes: int,
) -> dict:
    """Write members until the archive reaches ``target_bytes``.

    Writes to a temporary file and renames it on completion, so a failed task leaves no partial archive at ``path``.
    """
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        stream.write(_build_warcinfo_member(path, date))
        for record_count, member in enumerate(members, start=1):
            stream.write(member)
            if stream.tell() >= target_bytes:
                break
        size = stream.tell()
    filesystem.move(temp_path, path)
    return {
        "file_path": posixpath.basename(path),
        "size_bytes": size,
        "records": record_count,
    }


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 10**9,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` (string or binary) to a new directory.

    Returns one ``(file_path, size_bytes, records)`` row per archive. Each task writes its own archives, rolling over
    to a new file once the current one reaches ``archive_bytes``. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the first page by ID (nulls last), then URL, becomes the response record. Exact duplicates of
    that page are also written as responses.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``. Whitespace, control and
    non-ASCII characters in URLs are percent-encoded. Other columns are ignored. Empty input leaves the directory empty.
    """
    spark = pages.sparkSession
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    if Location(spark, output_dir).exists():
        raise FileExistsError(output_dir)
    filesystem, root = open_folder(spark, output_dir)
    filesystem.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_page_member(row, date)
            for batch in batches
            for row in batch.to_pylist()
        )
        for archive_index, first_member in enumerate(members):
            path = f"{root}/pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}{SUFFIX}"
            archive = _write_archive(
                filesystem, path, chain([first_member], members), date, archive_bytes
            )
            yield pa.RecordBatch.from_pylist([archive], _ARCHIVE_SCHEMA)

    with steps(spark) as persist:
        # Sort deterministically so that a retried task splits its archives at the same record boundaries.
        records = _plan_records(
            pages, date, min_revisit_bytes, persist
        ).sortWithinPartitions("page_id", "record_id")
        return materialize(
            records.mapInArrow(
                write_partition, "file_path string, size_bytes long, records long"
            ),
            "archive-list",
        )

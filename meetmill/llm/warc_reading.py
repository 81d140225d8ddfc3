"""Read gzipped WARC archives in parallel without an index, even when there are only a few large files.

Archives are split into byte ranges. A task scans its range for the gzip magic number, validates each candidate by
decoding its WARC header, and reads the records that start inside the range, going past its end to finish the last one.

A payload may itself contain gzipped records, which deflate can store verbatim, though only in blocks of under 64 KiB.
A candidate is therefore a *boundary* only if contiguous valid records extend from it across that distance or to the
end of the file. A task reads from the first boundary in its range to the first one after the range, so ranges neither
overlap nor leave gaps, even in a corrupt archive.
"""

import posixpath
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    try_to_timestamp,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meetmill.llm.frames import salted_left_join
from meetmill.llm.warc_writing import GZIP_WBITS, PAGE_ID_FIELD, SUFFIX
from meetmill.session import materialize
from meetmill.sources.whole_files import list_files, open_folder

DAMAGED = "damaged"
RANGE_BYTES, SMALLEST_RANGE_BYTES = 2**27, 2**20

_MAGIC, _BLANK_LINE = b"\x1f\x8b\x08", b"\r\n\r\n"
_STORED_BLOCK_BYTES = 2**16
_WINDOW_BYTES = 2**20
_STEP_BYTES = 2**13
_LONGEST_HEADER = 2**24
_BATCH_BYTES = 2**23

# Output columns copied directly from WARC header fields.
_HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": PAGE_ID_FIELD.lower(),
}
_RECORD_SCHEMA = pa.schema(
    {"file_path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys([*_HEADER_FIELDS, "http_header"], pa.string())
    | {"payload": pa.binary()}
)


class _Record(NamedTuple):
    start: int
    end: int
    fields: dict[str, str]
    block: bytes | None


def _parse_header(header: bytes) -> dict[str, str] | None:
    """Return the header fields keyed by lowercase name, or None if this is not a valid WARC record header."""
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    is_record = (
        version.startswith("WARC/")
        and "warc-type" in fields
        and fields.get("content-length", "").isdecimal()
    )
    return fields if is_record else None


class _ArchiveReader:
    """Reads an open archive through a buffer to reduce the number of requests to remote storage."""

    def __init__(self, stream: pa.NativeFile):
        self._stream, self.size = stream, stream.size()
        self._window_start, self._window = 0, b""

    def _bytes_at(self, position: int) -> bytes:
        window_end = self._window_start + len(self._window)
        if (
            position < self._window_start
            or min(position + _STEP_BYTES, self.size) > window_end
        ):
            self._window_start, self._window = position, self._stream.read_at(
                _WINDOW_BYTES, position
            )
        return self._window[
            position - self._window_start : position - self._window_start + _STEP_BYTES
        ]

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        while start < end:
            magic_offset = self._bytes_at(start).find(_MAGIC)
            if 0 <= magic_offset < end - start:
                yield start + magic_offset
            start += (
                magic_offset + 1 if magic_offset >= 0 else _STEP_BYTES - len(_MAGIC) + 1
            )

    def _record_at(self, start: int) -> _Record | None:
        """Read the record at ``start``, or return None unless it is a complete gzip member with exactly one record.

        False positives are rejected early.
        """
        decompressor = zlib.decompressobj(GZIP_WBITS)
        data = bytearray()
        position = start
        fields = None
        block_start = 0
        limit = _LONGEST_HEADER
        while not decompressor.eof:
            compressed = self._bytes_at(position)
            position += len(compressed)
            try:
                data += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not block_start and _BLANK_LINE in data:
                block_start = data.index(_BLANK_LINE) + len(_BLANK_LINE)
                fields = _parse_header(data[:block_start])
                limit = (
                    block_start + int(fields["content-length"]) + len(_BLANK_LINE)
                    if fields
                    else 0
                )
            if not compressed or len(data) > limit or not b"WARC/".startswith(data[:5]):
                return None
        block_end = limit - len(_BLANK_LINE)
        if not fields or len(data) < block_end:
            return None
        return _Record(
            start,
            position - len(decompressor.unused_data),
            fields,
            bytes(data[block_start:block_end]),
        )

    def _is_boundary(self, start: int) -> bool:
        position = start
        while position < min(start + _STORED_BLOCK_BYTES, self.size):
            if not (record := self._record_at(position)):
                return False
            position = record.end
        return True

    def records(self, start: int, end: int) -> Iterator[_Record]:
        """Yield the records that belong to a byte range, with a ``DAMAGED`` record for each unparseable span."""
        position = (
            next(filter(self._is_boundary, self._candidates(start, end)), self.size)
            if start
            else 0
        )
        while position < end or not self._is_boundary(position):
            record = self._record_at(position)
            if not record:
                next_start = next(
                    filter(self._record_at, self._candidates(position + 1, self.size)),
                    self.size,
                )
                record = _Record(position, next_start, {"warc-type": DAMAGED}, None)
            yield record
            position = record.end


def _record_to_row(file_path: str, record: _Record) -> tuple:
    http_header, payload = None, record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        header_bytes, _, payload = payload.partition(_BLANK_LINE)
        http_header = header_bytes.decode("latin-1")
    field_values = map(record.fields.get, _HEADER_FIELDS.values())
    return (
        file_path,
        record.start,
        record.end - record.start,
        *field_values,
        http_header,
        payload,
    )


def _to_record_batches(
    file_path: str, records: Iterator[_Record]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(_record_to_row(file_path, record))
        batch_bytes += record.end - record.start + len(record.block or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def _partition_byte_ranges(listing: DataFrame, range_bytes: int) -> DataFrame:
    """Split archives into byte ranges, with about ``range_bytes`` per partition, or less if cores would be idle."""
    archives = materialize(
        listing.select("file_path", "size_bytes").where("size_bytes > 0"),
        "archives-to-read",
    )
    [total_bytes] = archives.agg(zeroifnull(F.sum("size_bytes"))).first()
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    range_bytes = min(
        range_bytes, max(total_bytes // (2 * num_cores), SMALLEST_RANGE_BYTES)
    )
    ranges = archives.withColumn(
        "start", explode(sequence(lit(0), col("size_bytes") - 1, lit(range_bytes)))
    )
    ranges = ranges.select(
        "file_path",
        "start",
        least(col("start") + range_bytes, "size_bytes").alias("end"),
    )
    return ranges.repartition(total_bytes // max(range_bytes, SMALLEST_RANGE_BYTES) + 1)


def read_archives(
    spark: SparkSession,
    folder: str,
    listing: DataFrame | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read one row per record from the ``.warc.gz`` files under a folder, or from a ``listing`` of paths and sizes in it.

    Each row has the record's ``file_path``, ``offset`` and ``length``, its main header fields (null if absent), and its
    raw ``payload``, excluding the ``http_header`` if there is one. Each record must be a separate gzip member. Any
    other bytes, such as a truncated tail, produce a row with ``record_type`` ``damaged`` and a null payload, and
    reading resumes after them. Empty files produce no rows. The result does not depend on ``range_bytes``.
    """
    filesystem, root = open_folder(spark, folder)
    if listing is None:
        listing = list_files(spark, folder, recursive=True).where(
            col("file_path").endswith(SUFFIX)
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with filesystem.open_input_file(
                posixpath.join(root, split["file_path"])
            ) as stream:
                yield from _to_record_batches(
                    split["file_path"],
                    _ArchiveReader(stream).records(split["start"], split["end"]),
                )

    records = _partition_byte_ranges(listing, range_bytes).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumns(
        {"date": try_to_timestamp("date"), "page_id": col("page_id").try_cast("long")}
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Return the response and revisit records, filling each revisit's ``columns`` from the response it refers to.

    Adds that response's page id as ``original_page_id``. If the response is missing, all of these columns are null; if
    several share a record id, the first by file and offset is used. ``records`` is scanned several times, so pass a
    materialized table. To reduce shuffle size, use columns derived from the payload instead of the payload itself.
    """
    responses, revisits = (
        records.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    original_fields = struct(col("page_id").alias("original_page_id"), *columns)
    originals = (
        responses.join(
            revisits.select(col("refers_to").alias("record_id")).distinct(),
            "record_id",
            "left_semi",
        )
        .groupBy("record_id")
        .agg(min_by(original_fields, struct("file_path", "offset")).alias("taken"))
        .select(col("record_id").alias("refers_to"), "taken.*")
    )
    unresolved = revisits.drop("original_page_id", *columns)
    resolved = salted_left_join(
        unresolved, originals, "refers_to", ["file_path", "offset"]
    )
    return responses.withColumn("original_page_id", lit(None).cast("long")).unionByName(
        resolved
    )

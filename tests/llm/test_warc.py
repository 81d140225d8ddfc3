"""Test writing and reading WARC archives. All pages are synthetic, and some archives are deliberately corrupted."""

import gzip
import random
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from meetmill.llm.warc_reading import DAMAGED, read_archives, resolve_revisits
from meetmill.llm.warc_writing import write_archives
from meetmill.session import materialize, session_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_rows_equal

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a:\r\n b\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level, mtime=0)


def read_gzip_members(data: bytes):
    """Scan the data sequentially, yielding each gzip member's offset, compressed length and decompressed content."""
    offset = 0
    while offset < len(data):
        decompressor = zlib.decompressobj(31)
        content = decompressor.decompress(data[offset:])
        length = len(data) - offset - len(decompressor.unused_data)
        yield offset, length, content
        offset += length


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path, broadcast):
    rng = random.Random(1)
    common_body = generate_text(rng, 60)
    long_body = generate_text(rng, 400_000)
    warc_like_body = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    bodies = [
        *EDGE_CASE_TEXTS * 2,
        *["é" * 50, "x" * 99] * 2,
        long_body,
        warc_like_body,
        long_body,
        *[common_body] * 100,
    ]
    bodies += [generate_text(rng, 40) for _ in range(150)]
    rows = [
        (page_id, f"https://a.example/{page_id}", body)
        for page_id, body in zip(range(900, 0, -1), bodies)
    ]
    min_id_by_body = {
        body: page_id for page_id, _, body in rows if len((body or "").encode()) >= 100
    }
    pages = table(spark, rows, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "digest", "lane", "size"], lit(0))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        archives = write_archives(
            pages.repartition(3),
            str(tmp_path / "out"),
            CAPTURED_AT,
            archive_bytes=20_000,
        )
        records = materialize(
            read_archives(spark, str(tmp_path / "out"), range_bytes=5000), "records"
        )
        resolved = resolve_revisits(records).select(
            "page_id", "url", "date", "payload", "original_page_id"
        )
        original_ids = [
            None if min_id_by_body.get(body) == page_id else min_id_by_body.get(body)
            for page_id, _, body in rows
        ]
        assert_rows_equal(
            resolved,
            [
                (*row[:2], CAPTURED_AT, (row[2] or "").encode(), original_id)
                for row, original_id in zip(rows, original_ids)
            ],
        )
    assert (
        records.filter("record_type = 'revisit' AND length(payload) = 0").count() == 101
    )
    files = {path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()}
    assert len(files) > 3 and sum(row["records"] for row in archives.collect()) == len(
        rows
    )
    assert_rows_equal(
        archives.drop("records"), [(name, len(data)) for name, data in files.items()]
    )
    members = [
        (name, *member)
        for name, data in files.items()
        for member in read_gzip_members(data)
    ]
    assert_rows_equal(
        records.select("file_path", "offset", "length"),
        [member[:3] for member in members],
    )
    for _, offset, _, content in members:
        header, _, rest = content.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and (
            b"WARC-Type: warcinfo" in header
        ) == (offset == 0)
        assert (
            rest[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def test_edge_case_ids_and_urls(spark, tmp_path):
    body = "b" * 100
    rows = [
        (None, "a:1", body),
        (5, "a:x\r\nWARC-Type: é", body),
        (5, None, body),
        (5, None, body),
        (None, "", None),
    ]
    write_archives(table(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"), CAPTURED_AT)
    resolved = resolve_revisits(
        materialize(read_archives(spark, str(tmp_path / "out")), "records")
    )
    assert_rows_equal(
        resolved.selectExpr(
            "page_id", "url", "record_type", "original_page_id", "length(payload)"
        ),
        [
            (None, "a:1", "revisit", 5, 100),
            (5, "a:x%0D%0AWARC-Type:%20%C3%A9", "revisit", 5, 100),
            *[(5, "about:blank", "response", None, 100)] * 2,
            (None, "about:blank", "response", None, 0),
        ],
    )
    orphaned_revisits = resolve_revisits(resolved.filter("record_type = 'revisit'"))
    assert_rows_equal(
        orphaned_revisits.select("payload", "original_page_id"), [(None, None)] * 2
    )
    with pytest.raises(FileExistsError):
        write_archives(
            table(spark, rows, PAGES_SCHEMA), str(tmp_path / "out"), CAPTURED_AT
        )


def test_no_pages_and_empty_files(spark, tmp_path):
    assert write_archives(
        table(spark, [], PAGES_SCHEMA), str(tmp_path / "out"), CAPTURED_AT
    ).isEmpty()
    (tmp_path / "out" / "empty.warc.gz").touch()
    assert resolve_revisits(read_archives(spark, str(tmp_path / "out"))).isEmpty()


@pytest.mark.parametrize("range_bytes", [97, 4096, 10**9])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    rng = random.Random(2)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(50))
    blocks = [
        b"first",
        nested_archive,
        b"\x1f\x8b\x08" * 200,
        gzip.compress(b"no record"),
        b"",
        make_gzip_member(b"inner"),
        nested_archive[:7000],
    ]
    data = b"".join(make_gzip_member(block, level=0) for block in blocks)
    (tmp_path / "a.warc.gz").write_bytes(data)
    records = read_archives(spark, str(tmp_path), range_bytes=range_bytes).select(
        "offset", "length", "url", "payload"
    )
    assert_rows_equal(
        records,
        [
            (*member[:2], "a: b", block)
            for member, block in zip(read_gzip_members(data), blocks)
        ],
    )


@pytest.mark.parametrize("range_bytes", [1, 150, 10**9])
def test_reports_corruption_and_reads_intact_records_exactly_once(
    spark, tmp_path, range_bytes
):
    valid_members = [make_gzip_member(f"record {index}".encode()) for index in range(9)]
    wrong_checksum = valid_members[2][:-8] + bytes(8)
    multi_record_member = gzip.compress(
        gzip.decompress(valid_members[5] + valid_members[6])
    )
    parts = [
        b"junk",
        *valid_members[:2],
        wrong_checksum,
        *valid_members[3:5],
        multi_record_member,
        valid_members[7],
        valid_members[8][:-20],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(parts))
    records = (
        read_archives(spark, str(tmp_path), range_bytes=range_bytes)
        .orderBy("offset")
        .collect()
    )
    assert [(row["length"], row["record_type"]) for row in records] == [
        (len(part), "resource" if part in valid_members else DAMAGED) for part in parts
    ]

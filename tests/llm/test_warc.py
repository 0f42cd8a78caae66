import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from riskloom.llm.warc import (
    list_warc_files,
    read_warc,
    write_warc,
    list_committed_files,
)
from riskloom.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveScanner,
    CorruptArchiveError,
    encode_record,
)
from tests.helpers import assert_rows_equal
from tests.llm.corpus import generate_text, create_df_with_conflicts

PAGE_SCHEMA = "page_id long, url string, html string"
# The last URL simulates a CRLF header injection.
PAGES = [
    *(
        (i, f"https://example.org/{i}", generate_text(i if i % 3 else "common"))
        for i in range(30)
    ),
    (30, None, None),
    (31, "", ""),
    (32, "https://example.org/ü", "日本語\r\n\r\nWARC/1.1\r\n\r\n"),
    (33, "https://example.org/long", generate_text("long", 60_000)),
    (1, "https://example.org/1", generate_text(1)),
    (None, "https://example.org/unnamed", generate_text(2)),
    (34, "https://example.org/\r\nWARC-Type: revisit", "<p>"),
]
RECORD_COLUMNS = (
    "page_id",
    "payload",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages, min_revisit_bytes):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if page_id != canonical_id and len(payload) >= min_revisit_bytes:
            yield page_id, None, *size_and_digest, "revisit", canonical_id
        else:
            yield page_id, payload, *size_and_digest, "response", None


@pytest.mark.parametrize(("min_revisit_bytes", "split_bytes"), [(0, 333), (10, None)])
def test_round_trip_deduplicates_payloads(
    spark, tmp_path, min_revisit_bytes, split_bytes
):
    write_warc(
        create_df_with_conflicts(spark, PAGE_SCHEMA, PAGES),
        str(tmp_path),
        None,
        min_revisit_bytes,
        file_bytes=5_000,
    )
    files = (
        list_committed_files(spark, str(tmp_path))
        if split_bytes
        else list_warc_files(spark, str(tmp_path))
    )
    records = read_warc(files, split_bytes).collect()
    expected = list(expected_records(PAGES, min_revisit_bytes))
    assert_rows_equal(
        [tuple(row[name] for name in RECORD_COLUMNS) for row in records], expected
    )
    records_by_page_id = {row.page_id: row for row in records}
    assert all(
        row.refers_to_record == records_by_page_id[row.refers_to].record_id
        for row in records
        if row.refers_to
    )
    assert (
        records_by_page_id[34].url == "https://example.org/%0D%0AWARC-Type:%20revisit"
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")
        for file in tmp_path.glob("*.warc.gz")
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_warc(create_df_with_conflicts(spark, PAGE_SCHEMA, []), str(tmp_path))
    assert read_warc(list_committed_files(spark, str(tmp_path))).count() == 0


def make_gzip_member(record_id, block, level=6):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, level
    )


def scan_record_ids_by_split(archive, split_bytes):
    return [
        record.fields["warc-record-id"]
        for start in range(0, len(archive), split_bytes)
        for record in ArchiveScanner(pa.BufferReader(archive)).records(
            start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 50, 10_000])
def test_scanner_skips_gzip_members_embedded_in_a_record(split_bytes):
    embedded_members = (
        GZIP_MAGIC * 3
        + gzip.compress(b"not a record")
        + make_gzip_member("inner", b"x")
        + make_gzip_member("inner", b"y")
    )
    archive = (
        make_gzip_member("first", b"")
        + make_gzip_member("outer", embedded_members, level=0)
        + make_gzip_member("last", embedded_members, level=0)
    )
    assert scan_record_ids_by_split(archive, split_bytes) == ["first", "outer", "last"]


def test_nested_archive_is_read_as_a_single_record():
    rng = random.Random(1)
    nested_archive = b"".join(
        make_gzip_member("inner", rng.randbytes(3_000)) for _ in range(100)
    )
    archive = (
        make_gzip_member("first", b"a")
        + make_gzip_member("outer", nested_archive, level=0)
        + make_gzip_member("last", b"b")
    )
    assert archive.count(GZIP_MAGIC) > 50
    assert scan_record_ids_by_split(archive, 20_000) == ["first", "outer", "last"]


@pytest.mark.parametrize("split_bytes", [70, 100_000])
def test_corruption_is_detected_regardless_of_split_boundaries(split_bytes):
    members = [make_gzip_member(str(i), generate_text(i).encode()) for i in range(5)]
    corrupted_member = (
        members[2][:100] + bytes([members[2][100] ^ 1]) + members[2][101:]
    )
    for archive in (
        b"".join([*members[:2], corrupted_member, *members[3:]]),
        b"".join(members)[:-5],
        b"plain text",
    ):
        with pytest.raises(CorruptArchiveError):
            scan_record_ids_by_split(archive, split_bytes)

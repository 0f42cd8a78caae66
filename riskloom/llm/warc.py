"""WARC input and output: a writer that deduplicates payloads, and a reader that splits large files."""

import base64
import datetime
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha1,
    unhex,
    when,
)

from riskloom.llm import archives
from riskloom.llm.batches import map_to_rows, iter_rows
from riskloom.llm.frames import with_group_totals
from riskloom.llm.warc_format import (
    ArchiveScanner,
    WarcRecord,
    encode_record,
    split_message,
)

MANIFEST_SCHEMA = "file string, length long, n_records long"
RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, date string, page_id long, "
    "payload binary, payload_bytes long, payload_digest string, refers_to_record string, refers_to long"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records that refer to it. Rows tied for the largest id are all
    responses, and a null id sorts lowest. Null html is written as an empty payload, a null url omits the target
    URI, and spaces and control characters in a url are percent-encoded. Empty input produces no files. Pages are
    shuffled once.
    """
    folder = archives.create_archive_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    crawl_id = uuid.uuid4()
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    with_original_df = with_group_totals(
        captures_df, ["digest"], "page_id", original=("max", "page_id")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original")) & (
        octet_length("payload") >= min_revisit_bytes
    )
    records_df = with_original_df.select(
        "page_id",
        "url",
        "digest",
        octet_length("payload").alias("length"),
        when(is_revisit, col("original")).alias("refers_to"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        gzip_members = (
            _encode_page(page, crawl_id, date) for page in iter_rows(batches)
        )
        for first_member in gzip_members:
            file_name = archives.new_file_name(".warc.gz")
            length = 0
            n_records = 0
            with archives.create_file(f"{folder}/{file_name}") as file:
                for member in chain([first_member], gzip_members):
                    file.write(member)
                    length, n_records = length + len(member), n_records + 1
                    if length >= file_bytes:
                        break
            yield file_name, length, n_records

    return archives.commit_manifest(
        map_to_rows(records_df, write_partition, MANIFEST_SCHEMA), folder
    )


def _encode_page(page: dict, crawl_id: uuid.UUID, date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    is_revisit = page["refers_to"] is not None
    # Record ids are derived from the page id and digest, so a revisit can reference a response written by another task.
    record_id, original_record_id = (
        f"<{uuid.uuid5(crawl_id, f'{page[key]}/{digest}').urn}>"
        for key in ("page_id", "refers_to")
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page["url"]
        and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_record_id,
            "Refers-To-Page-ID": page["refers_to"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['length']}\r\n\r\n"
    return encode_record(fields, http_header.encode() + page["payload"])


def list_committed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of the files that ``write_warc`` committed to ``folder``."""
    path = concat(lit(f"{archives.qualify_path(spark, folder)}/"), "file")
    return archives.read_manifest(spark, folder).select(path.alias("path"), "length")


def list_warc_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``path`` and ``length`` of all ``.warc.gz`` files under the given folders or glob patterns."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(list(paths)).select("path", "length")


def read_warc(files_df: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Read one row per record from the given files, which must contain one record per gzip member.

    Files are divided into splits of ``split_bytes`` (by default Spark's own split size). No index is needed: each
    task scans for the first record in its split. A truncated or corrupt file fails the job.

    ``payload`` is the raw HTTP body, or the whole block for non-HTTP records. Its size and base32 SHA-1 are
    computed from the bytes read. A revisit record has a null payload, with the size and digest from its headers.
    """
    spark = files_df.sparkSession
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_offsets = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    splits_df = files_df.filter("length > 0").select(
        "path", explode(split_offsets).alias("start")
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // split_bytes
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for split in iter_rows(batches):
            with archives.open_file(split["path"]) as file:
                for record in ArchiveScanner(file).records(
                    split["start"], split["start"] + split_bytes
                ):
                    yield split["path"], record.offset, *_record_to_row(record)

    return map_to_rows(
        splits_df.repartition(n_partitions), read_partition, RECORDS_SCHEMA
    )


def _record_to_row(record: WarcRecord) -> tuple:
    get_field = record.fields.get
    is_http = get_field("content-type", "").startswith("application/http")
    headers, payload = split_message(record.block) if is_http else ({}, record.block)
    if get_field("warc-type") == "revisit":
        payload_values = (
            None,
            _parse_long(headers.get("content-length")),
            get_field("warc-payload-digest", "").rpartition(":")[2],
        )
    else:
        payload_values = (
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
    metadata = (
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-target-uri"),
        get_field("warc-date"),
    )
    return (
        *metadata,
        _parse_long(get_field("page-id")),
        *payload_values,
        get_field("warc-refers-to"),
        _parse_long(get_field("refers-to-page-id")),
    )


def _parse_long(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the value is missing, malformed or out of range."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(1 << 63) <= int(value) < 1 << 63
    ):
        return int(value)
    return None

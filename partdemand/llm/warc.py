"""Write pages to WARC archives with payload deduplication, and read archives into a DataFrame.

Tasks stream files through `pyarrow.fs`, so directories must be paths or URIs that every executor
can access: a shared mount, HDFS or an object store.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.llm.batches import map_to_rows, slice_batches, iter_tuples
from partdemand.llm.frames import pack_columns, stage, valid_text, unpack_columns
from partdemand.llm.warc_records import (
    HEADER_TERMINATOR,
    CorruptRecordError,
    Record,
    encode_record,
    parse_digest,
    read_records,
    parse_int64,
)
from partdemand.operators.joins import lookup

# Standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = """
    path string, offset bigint, length bigint, record_type string, record_id string, url string,
    page_id bigint, refers_to bigint, payload_bytes bigint, digest_algorithm string,
    payload_digest string, fields map<string, string>, payload binary, error string
"""

_BUFFER_BYTES = 1 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    max_archive_bytes: int = 10**9,
) -> DataFrame:
    """Eagerly write one record per row of `pages` (page_id, url, html) to a new `output_dir`.

    Returns one row per archive with `path`, `n_records` and `n_bytes`. The payload is the UTF-8
    encoded HTML, or empty if it is null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: rows with the smallest `page_id` (nulls last) become response records, and the rest
    become revisit records that refer to them.

    Duplicate rows are written again with the same record ID. Spaces and control characters in URLs
    are percent-encoded, null URLs are omitted, and other columns are ignored. Pages are never
    truncated, and empty input produces no archives.

    Files get their final names only once complete, and retried tasks reuse the same names, so
    losing an executor leaves no truncated or duplicate archives.
    """
    spark = pages.sparkSession
    output_path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    fs = output_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(output_path):
        raise FileExistsError(
            f"{output_dir} exists; archives are only written into a new folder."
        )
    output_uri = fs.makeQualified(output_path).toUri().toASCIIString()
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    warc_date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        members = (
            _encode_page_record(*row, warc_date)
            for row in iter_tuples(slice_batches(batches, "payload"))
        )
        partition_id = TaskContext.get().partitionId()
        for file_index, first_member in enumerate(members):
            filename = f"pages-{partition_id:06}-{file_index:03}.warc.gz"
            yield _write_archive(
                output_uri, filename, chain([first_member], members), max_archive_bytes
            )

    records = _with_revisit_originals(pages, min_revisit_bytes).sortWithinPartitions(
        "key", "url"
    )
    records = records.select("key.page_id", "url", "key.digest", "payload", "original")
    return stage(
        map_to_rows(
            records, write_partition, "path string, n_records bigint, n_bytes bigint"
        ),
        "archives",
    )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` record that each revisit refers to.

    The join key includes the page ID, so duplicate payloads do not cause partition skew.
    """
    payload = valid_text("html").cast("binary")
    join_key = F.struct(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.sha2(payload, 256).alias("digest"),
    )
    url = F.make_valid_utf8("url")
    records = pages.select(
        join_key.alias("key"), url.alias("url"), payload.alias("payload")
    )
    candidates = records.filter(F.octet_length("payload") >= min_revisit_bytes).select(
        "key.*", "url"
    )
    candidates = stage(candidates, "digests")
    sort_key = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url")
    originals = (
        candidates.groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits = (
        lookup(candidates, originals, "digest")
        .filter("NOT page_id <=> original.page_id")
        .select(F.struct("page_id", "digest").alias("key"), "original")
        .distinct()
    )
    return lookup(records, stage(revisits, "revisits"), "key", "left")


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    digest: str,
    payload: bytes,
    original: dict | None,
    warc_date: str,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = http_header % len(payload) + HEADER_TERMINATOR
    if not original:
        return encode_record(fields, block + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, warc_date
        ),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(fields, block)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path, mapping Hadoop's s3a and s3n schemes to Arrow's s3."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _write_archive(
    output_dir: str, filename: str, members: Iterator[bytes], max_bytes: int
) -> tuple[str, int, int]:
    """Write gzip members to one archive until it reaches `max_bytes` or the input is exhausted."""
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    n_records = n_bytes = 0
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
        for member in members:
            n_records += 1
            n_bytes += archive.write(member)
            if n_bytes >= max_bytes:
                break
    fs.move(temp_path, f"{path}/{filename}")
    return f"{output_dir}/{filename}", n_records, n_bytes


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` and `n_bytes` of every `.warc.gz` file under `input_dir`."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        input_dir, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files_df.selectExpr("_metadata.file_path AS path", "length AS n_bytes")


def read_warc(
    archives: DataFrame, with_content: bool = True, strict: bool = True
) -> DataFrame:
    """Read the files in the `path` column of `archives` into one `RECORD_SCHEMA` row per record.

    Each file is read sequentially by a single task, one record at a time. Gzip checksums, declared
    lengths, and block and payload digests are verified. In `strict` mode, corruption fails the job.
    Otherwise it produces a row with an `error`, and reading resumes at the next valid record.

    `payload_bytes` and `payload_digest` describe the full payload, even for revisit records, whose
    own `payload` is null. If `with_content` is false, `fields` and `payload` are always null.
    Null paths are skipped, duplicate paths are read each time, and empty input returns no rows.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (uri,) in iter_tuples(batches):
            fs, path = _resolve_filesystem(uri)
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
                for record in read_records(archive):
                    if strict and record.error:
                        raise CorruptRecordError(
                            f"{uri} at byte {record.offset}: {record.error}"
                        )
                    content = (
                        (record.fields, record.payload)
                        if with_content
                        else (None, None)
                    )
                    yield uri, *_record_to_row(record), *content, record.error

    paths = archives.select("path").filter("path IS NOT NULL")
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return map_to_rows(
        partitioned_paths,
        read_partition,
        RECORD_SCHEMA,
        rows_per_batch=64 if with_content else 4096,
    )


def _record_to_row(record: Record) -> tuple:
    get_field = record.fields.get
    content_length = parse_int64(record.http_fields.get("content-length"))
    return (
        record.offset,
        record.length,
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-target-uri"),
        parse_int64(get_field("warc-page-id")),
        parse_int64(get_field("warc-refers-to-page-id")),
        content_length if record.payload is None else len(record.payload),
        *parse_digest(get_field("warc-payload-digest", "")),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's `payload` from a response with the same digest, if one exists.

    All rows, including duplicates, and all other columns are preserved. Empty input returns an
    empty DataFrame.
    """
    response_payloads = (
        records.filter("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.first("payload").alias("stored"))
    )
    packed_df = pack_columns(records, payload_digest=F.col("payload_digest"))
    joined_df = lookup(packed_df, response_payloads, "payload_digest", "left")
    return unpack_columns(joined_df, {"payload": F.coalesce("row.payload", "stored")})

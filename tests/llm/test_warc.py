"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from partdemand.llm import warc
from partdemand.llm.warc_records import encode_record, read_records
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2021, 6, 30, 12)
FRAMING_LOOKALIKE = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
PAGES = [
    *(
        (page_id, f"https://a.example/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    *((page_id, None, "é" * 50) for page_id in (103, 101, 101, 102, 102, None)),
    *((page_id, "", "x" * 99) for page_id in (201, 202)),
    (None, "https://a.example/no-id", generate_text(1, 100)),
    (-7, "https://a.example/a b\r\nWARC-Type: revisit", FRAMING_LOOKALIKE),
    (300, "https://a.example/long", generate_text(2, 400_000)),
]


def member(block: bytes, *headers: str) -> bytes:
    return gzip.compress(
        "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "two words"
    pages_df = with_conflicting_columns(table(spark, PAGES, SCHEMA, parts=2))
    return output_dir, warc.write_warc(
        pages_df, str(output_dir), CAPTURED_AT, max_archive_bytes=4000
    )


def test_duplicate_payloads_are_revisits_of_smallest_page_id(written):
    records_df = warc.read_warc(written[1], with_content=False)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert to_multiset(records_df.select(*columns)) == to_multiset(
        brute_force.expected_warc_records(PAGES)
    )


def test_payloads_round_trip_through_output_directory(spark, written):
    records_df = warc.resolve_revisits(
        warc.read_warc(warc.list_archives(spark, str(written[0])))
    )
    rows = records_df.collect()
    assert to_multiset(
        (row.page_id, bytes(row.payload).decode()) for row in rows
    ) == to_multiset((page_id, html or "") for page_id, _, html in PAGES)
    response_ids = {row.record_id for row in rows if row.record_type == "response"}
    assert {row.fields.get("warc-refers-to") for row in rows} - {None} <= response_ids
    assert "https://a.example/a%20b%0D%0AWARC-Type:%20revisit" in {
        row.url for row in rows
    }


def test_archives_are_plain_gzip_files_that_roll_over(written):
    output_dir, archives_df = written
    files = list(output_dir.iterdir())
    assert len(files) == archives_df.count() > 2
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    assert sum(row.n_records for row in archives_df.collect()) == len(PAGES)


def test_write_rejects_existing_output_directory(spark, written):
    with pytest.raises(FileExistsError):
        warc.write_warc(table(spark, [], SCHEMA), str(written[0]), CAPTURED_AT)


def test_reads_records_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = [
        "warc-type: resource",
        "Note: two",
        "\tlines",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    (record,) = read_records(io.BytesIO(member(b"body", *headers, "content-length: 4")))
    assert (record.payload, record.fields["note"], record.error) == (
        b"body",
        "two lines",
        None,
    )


VALID_RECORD = encode_record(
    {"WARC-Type": "resource"}, random.Random(0).randbytes(100_000)
)
CORRUPT_RECORDS = {
    "cut off": VALID_RECORD[:40_000],
    "flipped byte": VALID_RECORD[:50_000]
    + bytes([VALID_RECORD[50_000] ^ 1])
    + VALID_RECORD[50_001:],
    "no gzip": b"plain text" * 5000,
    "no header": gzip.compress(b"plain text"),
    "no length": member(b"body"),
    "too short": member(b"body", "Content-Length: 5"),
    "too long": member(b"body" * 10**6, "Content-Length: 4"),
    "block digest": member(
        b"body", "Content-Length: 4", f"WARC-Block-Digest: sha256:{'0' * 64}"
    ),
    "payload digest": member(
        b"body", "Content-Length: 4", f"WARC-Payload-Digest: md5:{'0' * 32}"
    ),
}


@pytest.mark.parametrize("name", CORRUPT_RECORDS)
def test_reader_reports_corrupt_records_and_continues(name):
    corrupt_record = CORRUPT_RECORDS[name]
    records = list(
        read_records(
            io.BytesIO(VALID_RECORD + corrupt_record + VALID_RECORD + corrupt_record)
        )
    )
    assert [(record.length, bool(record.error)) for record in records] == 2 * [
        (len(VALID_RECORD), False),
        (len(corrupt_record), True),
    ]


def test_corrupt_record_fails_job_in_strict_mode(spark, tmp_path):
    (tmp_path / "bad.warc.gz").write_bytes(
        VALID_RECORD + CORRUPT_RECORDS["block digest"]
    )
    archives_df = warc.list_archives(spark, str(tmp_path))
    errors_df = warc.read_warc(archives_df, strict=False).select("error")
    assert to_multiset(errors_df) == {
        (None,): 1,
        ("warc-block-digest does not match",): 1,
    }
    with pytest.raises(PythonException, match="does not match"):
        warc.read_warc(archives_df).collect()


def test_readers_handle_duplicates_empty_input_and_conflicting_columns(written):
    duplicated_df = warc.read_warc(written[1].union(written[1])).selectExpr(
        "*", "'mine' AS stored"
    )
    rows = warc.resolve_revisits(duplicated_df).collect()
    assert to_multiset(
        (row.page_id, bytes(row.payload).decode(), row.stored) for row in rows
    ) == to_multiset((page_id, html or "", "mine") for page_id, _, html in PAGES * 2)
    assert warc.resolve_revisits(warc.read_warc(written[1].limit(0))).collect() == []

"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid WARC record."""


class Record(NamedTuple):
    """A WARC record with lowercase field names. Corrupt records have an `error` and no content."""

    offset: int
    length: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes | None
    error: str | None = None


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block digest and length.

    Fields set to None are omitted.
    """
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + HEADER_TERMINATOR + block + HEADER_TERMINATOR, wbits=_GZIP_WBITS
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Each corrupt region yields one record with an `error`, spanning up to the next readable member.
    """
    corrupt_record = None
    while archive.read(1):
        offset = archive.seek(-1, 1)
        try:
            content = _parse_and_verify_block(*_decompress_record(archive))
        except (CorruptRecordError, zlib.error) as error:
            corrupt_record = corrupt_record or Record(
                offset, 0, {}, {}, None, str(error)
            )
            _seek_member(archive, offset + 1)
            continue
        if corrupt_record:
            yield corrupt_record._replace(length=offset - corrupt_record.offset)
            corrupt_record = None
        yield Record(offset, archive.tell() - offset, *content)
    if corrupt_record:
        yield corrupt_record._replace(length=archive.tell() - corrupt_record.offset)


def _decompress_record(archive: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Decompress the next gzip member in chunks, never going far past its declared length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    data = bytearray()

    def decompress_chunk() -> None:
        compressed = decompressor.unconsumed_tail or archive.read(_READ_BYTES)
        if not compressed:
            raise CorruptRecordError("the file ends inside a record")
        data.extend(decompressor.decompress(compressed, 16 * _READ_BYTES))

    while (header_end := data.find(HEADER_TERMINATOR)) < 0:
        if decompressor.eof or len(data) > _MAX_HEADER_BYTES:
            raise CorruptRecordError("the header has no end")
        decompress_chunk()
    fields = _parse_fields(data[:header_end])
    length = parse_int64(fields.get("content-length"))
    if not data.startswith(b"WARC/") or length is None or length < 0:
        raise CorruptRecordError("the header lacks a version or a Content-Length")

    start = header_end + len(HEADER_TERMINATOR)
    end = start + length
    while not decompressor.eof and len(data) <= end + len(HEADER_TERMINATOR):
        decompress_chunk()
    if data[end:] != HEADER_TERMINATOR:
        raise CorruptRecordError("the block does not end where Content-Length says")
    archive.seek(-len(decompressor.unused_data), 1)
    return fields, bytes(memoryview(data)[start:end])


def _parse_and_verify_block(
    fields: dict[str, str], block: bytes
) -> tuple[dict[str, str], dict[str, str], bytes | None]:
    """Split a block into HTTP headers and payload, and verify the block and payload digests."""
    _check_digest(fields, "warc-block-digest", block)
    http_fields, payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        header, _, payload = block.partition(HEADER_TERMINATOR)
        http_fields = _parse_fields(header)
    if fields.get("warc-type") == "revisit":
        return fields, http_fields, None
    _check_digest(fields, "warc-payload-digest", payload)
    return fields, http_fields, payload


def _check_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    if field_name in fields:
        algorithm, expected = parse_digest(fields[field_name])
        if expected is None or hashlib.new(algorithm, content).hexdigest() != expected:
            raise CorruptRecordError(f"{field_name} does not match")


def parse_digest(labelled_digest: str) -> tuple[str | None, str | None]:
    """Parse a hex or Base32 digest into (algorithm, lowercase hex), or (None, None) if invalid."""
    label, _, value = labelled_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None, None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value).hex()
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError:
        return None, None


def parse_int64(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, malformed or out of range."""
    if value is None or not re.fullmatch("-?[0-9]{1,19}", value):
        return None
    return int(value) if -(1 << 63) <= int(value) < 1 << 63 else None


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _seek_member(archive: BinaryIO, position: int) -> None:
    """Seek to the first gzip header at or after `position`, or to EOF if there is none."""
    while True:
        archive.seek(position)
        chunk = archive.read(_READ_BYTES)
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            archive.seek(position + magic_offset)
        if magic_offset >= 0 or len(chunk) < _READ_BYTES:
            return
        position += len(chunk) - len(_GZIP_MAGIC) + 1

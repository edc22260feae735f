"""Reader for ARC files, the web archive format that preceded WARC.

A record consists of a header line, content of the declared length, and a line feed. The first record
in a file, 'filedesc', declares the format version, which determines the fields of subsequent headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from clickframe.llm.archive_files import read_records, read_up_to, split_http
from clickframe.llm.batches import CHUNK_BYTES

# Header patterns by ARC version. Old crawlers left spaces in URLs and content types, and truncated dates.
_CONTENT_TYPE = r"(?P<content_type>\S*(?:(?<=;) [^\s=]+=\S*)*)"
_HEADER_PREFIX = rf"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>[0-9]{{8,14}}) {_CONTENT_TYPE}"
_LENGTH = r"(?P<length>[0-9]{1,18})\r?\n"
_HEADERS = {
    1: re.compile(f"{_HEADER_PREFIX} {_LENGTH}"),
    2: re.compile(
        rf"{_HEADER_PREFIX} (?P<status>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) [0-9]+ \S+ {_LENGTH}"
    ),
}
_VERSIONS = {b"1 ": 1, b"2 ": 2}
_MAX_LINE_BYTES = 1 << 16

_SCHEMA = """archive string, offset long, record_id string, version int, url string, ip string, date string,
    content_type string, status string, checksum string, location string, problem string,
    http_head binary, payload binary, head_digest string, payload_digest string, block_digest string"""


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all `.arc` and `.arc.gz` files under `path`.

    Each row has the header fields, the content split into `http_head` and `payload`, base32 SHA-1
    digests of both parts and the full block, and a `record_id` derived from its location and content.
    Corrupt data does not fail the read and is flagged in `problem`: 'truncated' for incomplete content,
    'unparsed' for bytes up to the next header, or 'unreadable' for corrupt gzip data up to the next member.
    `offset` counts only the decompressed bytes that were read successfully.
    """
    return read_records(spark, path, "arc", _parse_records_with_ids, _SCHEMA)


def parse_arc(stream: BinaryIO) -> Iterator[tuple[int, dict, bytes]]:
    """Yield each record's offset, header fields and content from a stream such as `open_archive` returns."""
    version = None
    offset = 0
    unparsed = bytearray()
    last_error_offset = None
    while True:
        try:
            line = stream.readline(_MAX_LINE_BYTES)
            is_file_header = line.startswith(b"filedesc:")
            fields = _parse_header(line, None if is_file_header else version)
            length = int(fields.pop("length")) if fields else 0
            content = read_up_to(stream, length)
        except zlib.error:
            if offset != last_error_offset:
                yield offset - len(unparsed), {"problem": "unreadable"}, bytes(unparsed)
            unparsed, last_error_offset = bytearray(), offset
            continue
        if unparsed and (fields or not line or len(unparsed) > CHUNK_BYTES):
            yield offset - len(unparsed), {"problem": "unparsed"}, bytes(unparsed)
            unparsed.clear()
        if not line:
            return
        if fields:
            version = _VERSIONS.get(content[:2]) if is_file_header else version
            yield offset, fields | {
                "problem": "truncated" if len(content) < length else None
            }, content
        elif unparsed or line.strip():
            unparsed += line
        offset += len(line) + len(content)


def _parse_header(line: bytes, version: int | None) -> dict | None:
    """Parse a header line, trying both formats if the version is unknown. Return None if it is invalid."""
    text = line.decode(errors="replace")
    for candidate_version in [version] if version else (2, 1):
        if header := _HEADERS[candidate_version].fullmatch(text):
            return header.groupdict() | {"version": candidate_version}
    return None


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_records_with_ids(archive: str, stream: BinaryIO) -> Iterator[dict]:
    for offset, fields, content in parse_arc(stream):
        is_http = fields.get("url", "").lower().startswith(("http:", "https:"))
        http_head, payload = split_http(content) if is_http else (b"", content)
        block_digest = _digest(content)
        record_key = f"{archive}#{offset}-{block_digest}{fields['problem'] or ''}"
        yield fields | {
            "archive": archive,
            "offset": offset,
            "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
            "http_head": http_head,
            "payload": payload,
            "head_digest": _digest(http_head),
            "payload_digest": _digest(payload),
            "block_digest": block_digest,
        }

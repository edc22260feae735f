"""Convert ARC archives to WARC 1.1 and read WARC files."""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.llm.arc import read_arc
from clickframe.llm.archive_files import (
    read_records,
    read_up_to,
    split_http,
    write_records,
)
from clickframe.operators.lookup import Lookup
from clickframe.runtime import materialize_as_parquet

COMPRESSION_LEVEL = 3

# Keeps files of typical web pages below the conventional 1 GB WARC size limit.
RECORDS_PER_FILE = 20_000

_RECORD_TYPE = """CASE
    WHEN url IS NULL THEN 'metadata'
    WHEN startswith(url, 'filedesc:') THEN 'warcinfo'
    WHEN is_revisit THEN 'revisit'
    WHEN length(http_head) > 0 OR startswith(url, 'dns:') THEN 'response'
    ELSE 'resource' END"""

# ARC dates are in UTC. TIMESTAMP_NTZ makes the conversion independent of the session time zone.
_ISO_DATE = "regexp_replace(rpad(date, 14, '0'), '(....)(..)(..)(..)(..)(..)', '$1-$2-$3T$4:$5:$6')"
_DATE = f"IF(try_cast({_ISO_DATE} AS TIMESTAMP_NTZ) IS NULL, '1970-01-01T00:00:00', {_ISO_DATE}) || 'Z'"

_CONTENT_TYPE = """CASE
    WHEN length(http_head) > 0 THEN 'application/http; msgtype=response'
    WHEN contains(content_type, '/') THEN content_type
    ELSE 'application/octet-stream' END"""

# WARC header fields and their SQL expressions. Fields with null values are omitted.
_FIELDS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Date": "date",
    "WARC-Target-URI": "IF(record_type = 'warcinfo', NULL, url)",
    "WARC-IP-Address": "IF(record_type = 'warcinfo' OR ip IN ('0', '0.0.0.0', '-'), NULL, ip)",
    "WARC-Profile": "IF(is_revisit, 'http://netpreserve.org/warc/1.1/revisit/identical-payload-digest', NULL)",
    "WARC-Refers-To": "IF(is_revisit, original.record_id, NULL)",
    "WARC-Refers-To-Target-URI": "IF(is_revisit, original.url, NULL)",
    "WARC-Refers-To-Date": "IF(is_revisit, original.date, NULL)",
    "WARC-Truncated": "IF(problem = 'truncated', 'unspecified', NULL)",
    "WARC-Payload-Digest": "IF(record_type IN ('warcinfo', 'metadata'), NULL, 'sha1:' || payload_digest)",
    "WARC-Block-Digest": "'sha1:' || IF(is_revisit, head_digest, block_digest)",
    "ARC-Source": "archive || '#' || offset",
    "ARC-Checksum": "nullif(checksum, '-')",
    "ARC-Location": "nullif(location, '-')",
    "ARC-Problem": "problem",
    "Content-Type": _CONTENT_TYPE,
    "Content-Length": "length(http_head) + IF(is_revisit, 0, length(payload))",
}

_SCHEMA = "archive string, fields map<string, string>, http_head binary, payload binary"


def convert_arc(
    spark: SparkSession,
    source: str,
    output: str,
    min_revisit_bytes: int = 0,
    precedence: str = "date",
    compression_level: int = COMPRESSION_LEVEL,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Convert the ARC files under `source` to WARC files in the new directory `output`, and read them back.

    A file's version block becomes a 'warcinfo' record, an HTTP or DNS capture a 'response', and any
    other content a 'resource'. Bytes outside any record are preserved in 'metadata' records. Invalid
    dates default to the Unix epoch. Record ids are deterministic across runs. Each file holds at most
    `records_per_file` records, regardless of partition size.

    Complete HTTP captures with identical payloads of at least `min_revisit_bytes` are deduplicated.
    The first by the SQL expression `precedence` (nulls last, ties broken by file and offset) keeps its
    payload, and the rest become 'revisit' records that reference it. Grouping uses only digests;
    payloads are shuffled only if there are too many duplicate digests to broadcast.
    """
    is_dedup_candidate = f"length(http_head) > 0 AND problem IS NULL AND length(payload) >= {min_revisit_bytes}"
    records = read_arc(spark, source).selectExpr(
        "* EXCEPT (date, url)",
        f"{_DATE} AS date",
        "replace(url, ' ', '%20') AS url",
        f"{is_dedup_candidate} AS comparable",
    )
    sort_key = f"struct(({precedence}) IS NULL AS is_last, {precedence} AS rank, archive, offset, record_id, url, date)"
    captures = materialize_as_parquet(
        records.where("comparable").selectExpr(
            "payload_digest", f"{sort_key} AS capture"
        )
    )
    digest_groups = captures.groupBy("payload_digest").agg(
        F.count("*").alias("n"), F.min("capture").alias("first")
    )
    originals = Lookup.of(
        digest_groups.where("n > 1"),
        "payload_digest",
        "struct(first.record_id, first.url, first.date)",
    )

    with_original = originals.attach(
        records, "payload_digest", "original", spread_by="record_id", keys_from=captures
    )
    flagged = with_original.selectExpr(
        "*",
        "comparable AND coalesce(original.record_id <> record_id, false) AS is_revisit",
    )
    header_lines = ", ".join(
        f"'{name}: ' || ({value})" for name, value in _FIELDS.items()
    )
    header_expr = rf"binary(concat_ws('\r\n', 'WARC/1.1', {header_lines}, '\r\n'))"
    record_expr = rf"concat({header_expr}, http_head, IF(is_revisit, X'', payload), binary('\r\n\r\n')) AS record"
    with_record_type = flagged.selectExpr("*", f"{_RECORD_TYPE} AS record_type")
    write_records(
        with_record_type.selectExpr(record_expr),
        output,
        "warc",
        compression_level,
        records_per_file,
    )
    return read_warc(spark, output)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all `.warc` and `.warc.gz` files under `path`. Malformed files raise an error.

    `fields` holds all header fields, keyed by lowercase name. Common fields are also exposed as columns.
    """
    return read_records(spark, path, "warc", _parse_warc, _SCHEMA).selectExpr(
        "archive",
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-target-uri'] AS url",
        "try_to_timestamp(fields['warc-date']) AS date",
        "fields['warc-payload-digest'] AS payload_digest",
        "* EXCEPT (archive)",
    )


def _parse_warc(archive: str, stream: BinaryIO) -> Iterator[dict]:
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"{archive} has {version_line[:40]!r} where a record should start"
            )
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        content_length = int(fields["content-length"])
        block = read_up_to(stream, content_length)
        if len(block) < content_length:
            raise ValueError(f"{archive} ends inside a record")
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, payload = split_http(block) if is_http else (b"", block)
        yield {
            "archive": archive,
            "fields": fields,
            "http_head": http_head,
            "payload": payload,
        }

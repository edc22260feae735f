"""Read and write web archive files on any Hadoop file system using Spark's built-in file sources."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickframe.llm.batches import CHUNK_BYTES, iter_chunk_slices
from clickframe.runtime import parallel_map
from clickframe.sources.storage import StoragePath

_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_PADDING = re.compile(b"\0*")
_DECOMPRESS_CHUNK_BYTES = 1 << 13
_BLANK_LINE = re.compile(rb"\n\r?\n")


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. A member that fits in one read is returned only if its checksum is valid."""

    def __init__(self, compressed: memoryview):
        self._stored = compressed
        self._open_member(0)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = 0
        try:
            while not bytes_read and self._start < len(self._stored):
                bytes_read = self._inflate(buffer)
        except zlib.error:
            next_header = _GZIP_MAGIC.search(self._stored, self._start + 1)
            self._open_member(next_header.start() if next_header else len(self._stored))
            raise
        return bytes_read

    def _open_member(self, offset: int) -> None:
        self._start = self._place = _PADDING.match(self._stored, offset).end()
        self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def _inflate(self, buffer: memoryview) -> int:
        decompressor, bytes_read = self._member, 0
        while bytes_read < len(buffer) and not decompressor.eof:
            chunk = self._stored[self._place : self._place + _DECOMPRESS_CHUNK_BYTES]
            content = decompressor.decompress(chunk, len(buffer) - bytes_read)
            if not chunk and not content:
                break
            buffer[bytes_read : bytes_read + len(content)] = content
            bytes_read += len(content)
            self._place += len(chunk) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        if decompressor.eof:
            self._open_member(self._place)
        elif not bytes_read or bytes_read < len(buffer) and self._start:
            # A truncated first member may hold the entire archive, so its partial content is returned before raising.
            raise zlib.error("the file ends inside a gzip member")
        return bytes_read


def open_archive(data: bytes | pa.Buffer) -> BinaryIO:
    """Open plain or gzipped bytes as a stream. A corrupt member raises `zlib.error`, and reading resumes after it."""
    view = memoryview(data)
    return io.BufferedReader(
        _GzipMemberReader(view) if _GZIP_MAGIC.match(view) else pa.BufferReader(data),
        CHUNK_BYTES,
    )


def read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to `size` bytes in chunks, so a corrupt `size` cannot cause an oversized allocation."""
    chunks = []
    while size and (chunk := stream.read(min(size, CHUNK_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP head (status line, headers and blank line; empty if absent) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def read_records(
    spark: SparkSession,
    path: str,
    extension: str,
    parse: Callable[[str, BinaryIO], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Read each plain or gzipped file under `path` by calling `parse` with its relative path and stream.

    Each file is processed by one task and held in memory as stored, which suits typical sizes of 100 MB to 1 GB.
    Records are decompressed and emitted in small batches.
    """
    root = StoragePath(spark, path).uri().rstrip("/") + "/"
    record_type = to_arrow_type(StructType.fromDDL(schema))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            records, batch_bytes = [], 0
            for record in parse(
                file_path.as_py().removeprefix(root), open_archive(content.as_buffer())
            ):
                records.append(record)
                if (
                    batch_bytes := batch_bytes + 500 + len(record["payload"])
                ) > CHUNK_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(records, record_type)
                    )
                    records, batch_bytes = [], 0
            yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", f"*.{{{extension},{extension}.gz}}").load(
        path
    )
    return files.select("path", "content").mapInArrow(parse_files, schema)


def write_records(
    records: DataFrame,
    output_dir: str,
    extension: str,
    compression_level: int,
    records_per_file: int = 0,
) -> None:
    """Write the binary `record` column to a new directory, one gzip member per record.

    Each file holds at most `records_per_file` records; 0 means no limit.

    Spark's text writer preserves raw bytes and commits each task's output exactly once, even on
    retries. It appends a separator to every row, which supplies each member's trailing zero byte.
    """

    def compress_without_trailing_zero(record: bytes) -> bytes:
        member = gzip.compress(record, compression_level, mtime=0)
        # The last byte is the high byte of the record size. It is nonzero from 16 MB, so append an empty member then.
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["record"]):
                yield pa.record_batch(
                    {
                        "member": list(
                            map(
                                compress_without_trailing_zero,
                                batch["record"][chunk].to_pylist(),
                            )
                        )
                    }
                )

    def rename_part_file(name: str) -> None:
        archive_path = StoragePath(
            spark, f"{output_dir}/{name.removesuffix('.txt')}.{extension}.gz"
        )
        StoragePath(spark, f"{output_dir}/{name}").move_to(archive_path)

    spark = records.sparkSession
    members = records.select("record").mapInArrow(compress_batches, "member binary")
    writer = members.selectExpr("CAST(member AS STRING)").write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    parallel_map(
        spark,
        rename_part_file,
        [
            name
            for name in StoragePath(spark, output_dir).names()
            if name.endswith(".txt")
        ],
    )

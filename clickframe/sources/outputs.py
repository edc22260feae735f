"""Output directory for a job's tables, reports and fitted state."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickframe.runtime import parquet_writer
from clickframe.sources.storage import StoragePath

log = logging.getLogger(__name__)

OWNERSHIP_MARKER = "_clickframe"
ARCHIVE_DIR = "_earlier"


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


class OutputFolder:
    """Named outputs under a root directory.

    Writing to an existing name replaces that output. Replaced tables are never deleted: they are
    archived under `_earlier`, where the user can restore or remove them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = str(path).rstrip("/")

    @classmethod
    def claim(cls, spark: SparkSession, path: str) -> OutputFolder:
        """Open a directory for writing. It must be new, be empty or contain the ownership marker.

        This ensures that a rerun only overwrites this library's own output, never unrelated files.
        """
        folder = cls(spark, path)
        if not folder.has(OWNERSHIP_MARKER):
            if not StoragePath(spark, path).is_vacant():
                raise FileExistsError(
                    f"{path} holds other files; choose a new or empty folder"
                )
            folder.write_text(OWNERSHIP_MARKER, "")
        return folder

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return StoragePath(self.spark, self.path(name)).exists()

    def free_path(self, name: str) -> str:
        """Return the output path for `name`, archiving any existing output first."""
        if self.has(name):
            archive_path = StoragePath(
                self.spark, self.path(f"{ARCHIVE_DIR}/{name}-{generate_run_id()}")
            )
            StoragePath(self.spark, self.path(name)).move_to(archive_path)
        return self.path(name)

    def has_tables(self, *names: str) -> bool:
        """Return True if every named table has a `_SUCCESS` marker from a completed write."""
        return all(self.has(f"{name}/_SUCCESS") for name in names)

    def write_table(
        self,
        name: str,
        df: DataFrame,
        compression: str = "zstd",
        rows_per_file: int = 0,
        dictionaries: bool = True,
    ) -> DataFrame:
        """Write `df` as Parquet part files and read it back. A `rows_per_file` of 0 means no limit."""
        writer = parquet_writer(df, dictionaries).option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(self.free_path(name), compression=compression)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 CSV part files, each with a header. Reading them in file name order preserves any sort."""
        df.write.csv(
            self.free_path(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_text(self, name: str, text: str) -> None:
        StoragePath(self.spark, self.path(name)).write_text(text)

    def write_json(self, name: str, content: Mapping[str, Any]) -> None:
        self.write_text(name, json.dumps(content, indent=2, ensure_ascii=False) + "\n")

    def read_json(self, name: str) -> dict[str, Any]:
        return json.loads(StoragePath(self.spark, self.path(name)).read_text())

    def read_json_if_complete(self, name: str) -> dict[str, Any] | None:
        """Read a JSON file, returning None if it is missing or invalid (e.g. after an interrupted write)."""
        try:
            return self.read_json(name) if self.has(name) else None
        except json.JSONDecodeError:
            return None

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log a job's metrics and write them to `<name>.json`."""
        log.info("%s: %s", name, json.dumps(metrics, ensure_ascii=False))
        self.write_json(f"{name}.json", metrics)

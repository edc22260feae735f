"""Small-file I/O and directory listings through the session's Hadoop FileSystem API."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


class StoragePath:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI in the format Spark uses for input files."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def is_vacant(self) -> bool:
        """Return True if the path does not exist or is an empty directory."""
        return (
            not self.exists()
            or not self._files.listStatusIterator(self._path).hasNext()
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a file under this path, at any depth, is added, removed or modified."""
        file_iterator = self._files.listFiles(self._path, True)
        digest = 0
        while file_iterator.hasNext():
            status = file_iterator.next()
            metadata = f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
            digest ^= int.from_bytes(hashlib.sha256(metadata.encode()).digest())
        return f"{self.uri()} {digest:064x}"

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def move_to(self, target: StoragePath) -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri()} to {target.uri()}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

"""File utilities for any file system that Spark is configured to access."""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 8 * 2**20

_RENAME_LOCK = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def compute_checksums(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return SHA-256 hex digests keyed by absolute path. Each file is streamed in its own task, so any size works.

    Tasks read through Arrow, falling back to `Location.sha256` on the driver for files that Arrow cannot access.
    """

    def compute_checksum(index: int) -> str | None:
        digest = hashlib.sha256()
        try:
            fs, path = FileSystem.from_uri(quote(paths[index], safe="/:@"))
            with fs.open_input_stream(path, compression=None) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    digest.update(chunk)
        except (OSError, pa.ArrowException):
            return None
        return digest.hexdigest()

    indices_df = spark.range(0, len(paths), numPartitions=max(len(paths), 1))
    checksums = indices_df.select(
        "id", F.udf(compute_checksum, "string", useArrow=False)("id")
    ).collect()
    return {
        paths[index]: digest or Location(spark, paths[index]).sha256()
        for index, digest in checksums
    }


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._named = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._named(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> set[str]:
        """Return the names of the directory's entries."""
        return {
            status.getPath().getName() for status in self._files.listStatus(self._path)
        }

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def hidden(self) -> Iterator[tuple[str, bool]]:
        """Recursively yield `(path, is_dir)` for entries that Spark ignores because they start with `_` or `.`."""
        pattern = escape_glob(self.absolute())
        while self._files.globStatus(self._named(f"{pattern}/*")):
            for status in self._files.globStatus(self._named(f"{pattern}/[_.]*")):
                yield status.getPath().toString(), status.isDirectory()
            pattern += "/*"

    def read_start(self, length: int) -> bytes:
        """Read up to `length` bytes from the start of the file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        return self.read_start(2**31 - 1).decode()

    def sha256(self) -> str:
        """Stream a file of any size and return its SHA-256 hex digest."""
        stream = self._files.open(self._path)
        try:
            return getattr(
                self._jvm, "org.apache.commons.codec.digest.DigestUtils"
            ).sha256Hex(stream)
        finally:
            stream.close()

    def write_new(self, content: str | bytes) -> None:
        """Create a small file, encoding text as UTF-8. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def rename_if_free(self, target: Location) -> bool:
        """Rename the file to `target` unless `target` exists, and return whether it was renamed."""
        # Some file systems overwrite on rename. The lock prevents that race, but only within this process.
        with _RENAME_LOCK:
            return not target.exists() and self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)

"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import posixpath
import re
import uuid

from pyspark.sql import SparkSession

from spendscope.errors import ConfigurationError


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a directory."""
        return self._files.isFile(self._entry(""))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names` without fetching the others, or None if none match."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def fingerprint(self) -> str:
        """Return a metadata string that changes when files are added, removed or replaced."""
        if not self.exists():
            return self.path
        status = self._files.getFileStatus(self._entry(""))
        summary = self._files.getContentSummary(status.getPath())
        metadata = (
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )
        return f"{status.getPath().toString()} {metadata}"

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically. Return False if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _entry(self, name: str):
        return self._hadoop_path(posixpath.join(self.path, name))

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        glob = self._hadoop_path(posixpath.join(escaped_path, pattern))
        return self._files.globStatus(glob) or []


def resolve_overwrite_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return a table's output path after checking that it is safe to overwrite.

    Raises:
        ConfigurationError: if the path holds something other than a complete or partial table.
    """
    folder = Folder(spark, posixpath.join(output_dir, name))
    table_marker = folder.last_name("{_SUCCESS,_temporary,part-*,*=*}")
    if folder.is_file() or (folder.last_name("*") and not table_marker):
        raise ConfigurationError(
            f"Will not replace {folder.path}, which does not hold a table"
        )
    return folder.path

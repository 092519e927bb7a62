"""File operations for tables on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Paths created by this process. No other path is ever deleted.
_owned_paths: set[str] = set()
# Spark's readers skip names that start with a dot or underscore, except for partition directories.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^=/]*(/|$))")


class StorageUsage(NamedTuple):
    """File count and total size of a file or folder."""

    files: int
    bytes: int


class DataFile(NamedTuple):
    """A file's size and its modification time in epoch milliseconds."""

    bytes: int
    modified_at: int


class Files:
    """Client for the file system containing ``root``. ``address`` and ``data_files`` work on any file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._system_of(root)

    def _system_of(self, path: str):
        return self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``folder`` that matches a glob, without fetching the others."""
        matches = self._system.globStatus(self._path(f"{folder}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def usage(self, path: str) -> StorageUsage:
        """Return the file count and total bytes at or under ``path``."""
        summary = self._system.getContentSummary(self._path(path))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def address(self, path: str) -> str:
        """Return ``path`` as the fully qualified URI that Spark reports in ``_metadata.file_path``."""
        return (
            self._path(self._system_of(path).makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def data_files(self, path: str) -> dict[str, DataFile]:
        """List the files that Spark reads at or under ``path``, keyed by their URI suffix after ``address(path)``."""
        fs = self._system_of(path)
        prefix_len = len(fs.makeQualified(self._path(path)).toUri().getRawPath())
        files, pending = {}, [self._path(path)]
        while pending:
            for status in fs.listStatus(pending.pop()):
                entry = status.getPath()
                if _HIDDEN_PATH_PATTERN.search(
                    name := entry.toUri().getRawPath()[prefix_len:]
                ):
                    continue
                if status.isDirectory():
                    pending.append(entry)
                else:
                    files[name] = DataFile(
                        status.getLen(), status.getModificationTime()
                    )
        return files

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if ``path`` already exists."""
        temp_path = allocate_path(posixpath.dirname(path), "_draft-")
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            self.release(temp_path)
            raise FileExistsError(path)
        _owned_paths.discard(temp_path)
        _owned_paths.add(path)

    def claim(self, folder: str) -> dict[str, DataFile]:
        """List the data files just written to ``folder``. If this process owns it, register each for ``release``."""
        written_files = self.data_files(folder)
        if folder in _owned_paths:
            _owned_paths.update(folder + name for name in written_files)
        return written_files

    def release(self, path: str) -> bool:
        """Delete ``path`` if this process created it, and return whether it was deleted."""
        if path not in _owned_paths:
            return False
        self._system.delete(self._path(path), True)
        _owned_paths.discard(path)
        return True


def allocate_path(parent: str, prefix: str, children: Iterable[str] = ()) -> str:
    """Return a unique path under ``parent``. ``Files.release`` may delete it and its ``children``."""
    path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
    _owned_paths.update([path], (f"{path}/{child}" for child in children))
    return path


def read_files(reader: DataFrameReader, path: str, names: Collection[str]) -> DataFrame:
    """Read a non-empty subset of the ``data_files`` of ``path``, including any partition columns."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path.rstrip("/") + unquote(name))
        for name in names
    ]
    return (reader.option("basePath", path) if any(names) else reader).parquet(
        *escaped_paths
    )

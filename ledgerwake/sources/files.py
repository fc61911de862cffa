"""File operations on any file system accessible through the cluster's Hadoop configuration."""

import re
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._settings)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> int:
        """Return a fingerprint that changes when a file under the path is added or removed.

        Uses summary metadata provided by the file system instead of listing the files.
        """
        summary = self._fs.getContentSummary(self._path(path))
        mtime = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return zlib.crc32(
            f"{summary.getFileCount()} {summary.getLength()} {mtime}".encode()
        )

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        return [path.rpartition("/")[2] for path in self.paths(directory, pattern)]

    def paths(self, directory: str, pattern: str) -> list[str]:
        """Like ``names``, but return full paths, so the pattern can include subdirectories."""
        return self._spelled(self._matches(directory, pattern))

    def children(self, path: str) -> list[str]:
        """Return all child paths, unfiltered, or an empty list if the directory is missing."""
        return (
            self._spelled(self._fs.listStatus(self._path(path)))
            if self.exists(path)
            else []
        )

    def files_below(self, path: str) -> Iterator[str]:
        """Recursively yield the path of every file at or under ``path``, regardless of name."""
        for status in self._fs.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            yield from (
                self.files_below(entry_path) if status.isDirectory() else [entry_path]
            )

    def last_name(self, directory: str, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        matches = self._matches(directory, pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists already")
        if not self._fs.exists(parent := self._path(target).getParent()):
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def copy_to(self, target_fs: "FileSystem", source: str, target: str) -> None:
        """Copy a file, bypassing checksums for local sources since they fail on some file names."""
        source_fs = (
            self._fs.getRawFileSystem() if source.startswith("file:") else self._fs
        )
        copy_args = source_fs, self._path(source), target_fs._fs, self._path(target)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            *copy_args, False, self._settings
        )

    def delete(self, directory: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created."""
        self._fs.delete(self._path(directory), True)

    def _spelled(self, statuses) -> list[str]:
        return [status.getPath().toString() for status in statuses]

    def _matches(self, directory: str, pattern: str):
        return (
            self._fs.globStatus(self._path(f"{escape_glob(directory)}/{pattern}")) or []
        )

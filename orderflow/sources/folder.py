"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def is_mounted(self) -> bool:
        """Return whether the directory is on a local or mounted file system (the ``file`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def create(self, name: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._at(name))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def date_by_name(self, pattern: str, after: int = 0) -> int:
        """Set increasing modification times on matching files in name order and return the last, in milliseconds.

        A streaming file source processes files by modification time, but write tasks can finish in any order.
        """
        paths = [
            status.getPath()
            for status in self._files.globStatus(self._at(pattern)) or ()
        ]
        mtime_ms = max(time.time_ns() // 10**6, after)
        for path in sorted(paths, key=lambda path: path.getName()):
            mtime_ms += 1
            self._files.setTimes(path, mtime_ms, -1)
        if paths and self._files.getFileStatus(path).getModificationTime() != mtime_ms:
            raise OSError(
                f"the file system of {self.path} does not keep the times that files are given"
            )
        return mtime_ms

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._files.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename a directory atomically. Return ``False`` if the target already exists."""
        if self.exists(target):
            return False
        if not self._files.rename(self._at(source), self._at(target)):
            if self.exists(target):
                return False
            raise OSError(f"cannot rename {source} to {target} in {self.path}")
        # If the target was created concurrently, Hadoop moved the source inside it, so undo the move.
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        if self.exists(nested_path):
            self._files.rename(self._at(nested_path), self._at(source))
            return False
        return True

    def delete(self, name: str) -> None:
        """Recursively delete a directory. Intended only for directories the caller created during this run."""
        self._files.delete(self._at(name), True)

"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self._new_path(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.file_system.exists(self.path):
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        ]

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file rather than a directory."""
        return self.file_system.isFile(self._new_path(self.path, name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None``."""
        matches = self.file_system.globStatus(self._new_path(self.path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self.file_system.getContentSummary(
            self._new_path(self.path, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self.file_system.open(self._new_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self.path, f"_draft-{uuid4().hex}")
        target = self._new_path(self.path, name)
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.file_system.getScheme() == "file":
            # A local rename would overwrite a concurrent writer's file; a hard link fails instead.
            paths = map(self.file_system.makeQualified, (temp_path, target))
            os.link(*(path.toUri().getPath() for path in paths))
            self.file_system.delete(temp_path, False)
        else:
            self.move(temp_path.getName(), name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, or raise ``FileExistsError`` if the target already exists."""
        source, target = (
            self._new_path(self.path, entry) for entry in (name, new_name)
        )
        self.file_system.mkdirs(target.getParent())
        if self.file_system.exists(target) or not self.file_system.rename(
            source, target
        ):
            raise FileExistsError(target.toString())

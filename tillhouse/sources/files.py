"""File operations for jobs, using the Hadoop file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class StorageDirectory:
    """A directory on HDFS, an object store or a shared disk. It does not have to exist yet.

    ``path`` is absolute, so later jobs resolve it to the same location regardless of their working directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        input_path = self._hadoop_path(str(path))
        self._files = input_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        abs_path = (
            str(path)
            if input_path.isAbsolute()
            else self._files.makeQualified(input_path).toUri().getPath()
        )
        self.path = abs_path.rstrip("/")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def make(self, name: str) -> str:
        """Create a subdirectory if it doesn't exist and return its path."""
        self._files.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def make_until_exit(self, name: str) -> str:
        """Like ``make``, but delete the subdirectory on application exit if this call created it."""
        if not self.exists(name):
            self.make(name)
            self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a unique temporary path in this directory and delete it recursively when the context exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._child(pattern)) or []
        )

    def size_of(self, paths: Iterable[str]) -> int:
        """Return the total size in bytes of the given directories, which must be on this file system."""
        return sum(
            self._files.getContentSummary(self._hadoop_path(path)).getLength()
            for path in paths
        )

    def stamp(self, name: str) -> str:
        """Return a version token that changes when a file is modified or a directory's files are added or replaced."""
        status = self._files.getFileStatus(self._child(name))
        summary = self._files.getContentSummary(self._child(name))
        return f"{self.path}/{name} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file by renaming a temporary file. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name} exists already")

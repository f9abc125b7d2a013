"""File operations used by tables, backed by Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from parcelhouse.workspace import new_work_folder, steps_in


class Folder:
    """A folder on any file system accessible to the session. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so that other libraries resolve the same location as Spark."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Raises if the target already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def set_modified(self, name: str, epoch_ms: int) -> None:
        self._system.setTimes(self._at(name), epoch_ms, -1)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a new work folder and delete it recursively on exit."""
    folder = Folder(spark, new_work_folder(spark, label))
    try:
        yield folder.path
    finally:
        folder._system.delete(folder._hadoop_path(folder.path), True)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the steps materialized in this context on exit. DataFrames that read them must not be used afterwards."""
    with temporary_folder(spark, "steps") as folder, steps_in(folder):
        yield

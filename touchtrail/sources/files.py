"""File utilities for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import bisect
import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self._files.exists(self._root):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def fingerprint(self) -> dict[str, int]:
        """Return metadata for detecting added, removed or rewritten files without reading their contents."""
        summary = self._files.getContentSummary(self._root)
        return {
            "files": summary.getFileCount(),
            "bytes": summary.getLength(),
            "modified": self._files.getFileStatus(self._root).getModificationTime(),
        }

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._path_type(self._root, name))
        try:
            return json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            )
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Write a new JSON file atomically. Raise `FileExistsError` if an existing file is detected."""
        temp_path = self._path_type(self._root, f"_{uuid.uuid4().hex}")
        target_path = self._path_type(self._root, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class Journal:
    """An append-only log stored as a directory of JSON records, with sequence numbers starting at 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Uses binary search because streams write many records."""

        def is_missing(number: int) -> bool:
            return not self._folder.has(_file_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self, number: int) -> dict:
        return self._folder.read_json(_file_name(number))

    def add(self, number: int, record: dict) -> None:
        self._folder.create_json(_file_name(number), record)


def _file_name(number: int) -> str:
    return f"{number:010d}.json"

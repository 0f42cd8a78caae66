"""Directory operations and small JSON logs on any Hadoop-compatible file system."""

import json
import time
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._make_uri = spark._jvm.java.net.URI
        self._system = self._make_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        return self._system.makeQualified(self._child("")).toUri().getPath()

    def has(self, name: str = "") -> bool:
        """Return whether the child ``name`` exists, or the directory itself if no name is given."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted child names, excluding those that Spark treats as hidden."""
        statuses = self._system.listStatus(self._child("")) if self.has() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        if not self.has():
            self._system.mkdirs(self._child(""))

    def publish(self, source_path: str, name: str) -> None:
        """Atomically move a fully written file or directory into this directory as ``name``."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name} exists already")
        if not self._system.rename(self._make_path(source_path), self._child(name)):
            raise OSError(f"Could not move {source_path} to {self.path}/{name}")

    def take(self, uris: Iterable[str], source_dir: "Folder") -> None:
        """Move files into this directory, preserving their paths relative to ``source_dir``. Skip missing files."""
        source_prefix = f"{source_dir.absolute_path()}/"
        for file_path in (self._make_path(self._make_uri(uri)) for uri in uris):
            if self._system.exists(file_path):
                self._publish_nested(
                    file_path.toString(),
                    file_path.toUri().getPath().removeprefix(source_prefix),
                )

    def replace(self, source_path: str, name: str) -> None:
        """Publish a fully written directory as ``name``, archiving any previous one to ``_replaced/<name>/<time>``."""
        if self.has(name):
            self._publish_nested(
                f"{self.path}/{name}", f"_replaced/{name}/{time.time_ns()}"
            )
        self._publish_nested(source_path, name)

    def _publish_nested(self, source_path: str, name: str) -> None:
        parent = self._child(name).getParent()
        if not self._system.exists(parent):
            self._system.mkdirs(parent)
        self.publish(source_path, name)

    def draft(self) -> str:
        """Return a hidden staging path in this directory to write to before publishing."""
        return f"{self.path}/_draft-{uuid.uuid4().hex}"

    def write(self, name: str, content: bytes) -> None:
        staging_path = self.draft()
        stream = self._system.create(self._make_path(staging_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_path, name)

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class Journal:
    """A sequentially numbered log of small JSON records, such as alias updates or job step results.

    The log is append-only, so it also serves as an audit trail that can be queried with ``spark.read.json``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def add(self, record: dict[str, Any]) -> None:
        name = f"{len(self._folder.names()):09d}.json"
        self._folder.write(name, json.dumps(record, default=str).encode())

    def records(self, last: int | None = None) -> list[dict[str, Any]]:
        """Return all records, or only the ``last`` most recent ones, oldest first."""
        names = self._folder.names()
        return [
            json.loads(self._folder.read(name))
            for name in (names[-last:] if last else names)
        ]

    def latest(self) -> dict[str, Any] | None:
        return next(iter(self.records(last=1)), None)

"""Directory and small metadata file operations on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on a shared file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._child(name))

    def names_in(self, name: str = "") -> list[str]:
        """List the entry names in this directory or a subdirectory (empty if it is missing)."""
        if not self.exists(name):
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per file.
        statuses = self._fs.listStatus(self._child(name))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java("scala.runtime.ScalaRunTime")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self, name: str = "") -> int:
        """Return the recursive size in bytes of this directory or a subdirectory."""
        return (
            self._fs.getContentSummary(self._child(name)).getLength()
            if self.exists(name)
            else 0
        )

    def make(self, name: str = "") -> None:
        """Create this directory or a subdirectory if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory, creating parents as needed."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not move {self.path}/{name} to {new_name}")

    def remove(self, name: str = "") -> None:
        """Delete a path recursively. Use only on paths created by this run."""
        self._fs.delete(self._child(name), True)

    def remove_on_exit(self) -> None:
        """Delete this directory when the application exits. Use only if this run created it."""
        self._fs.deleteOnExit(self._child(""))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> bool:
        """Create a JSON file atomically. Return False if it already exists."""
        if self.exists(name):
            return False
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)
        return True

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def _java(self, class_name: str) -> Any:
        return getattr(self._jvm, class_name)

"""Folder access on any file system Spark is configured for: local disk, HDFS or an object store."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """Directory listing and I/O for small files such as JSON metadata. Spark itself reads and writes all table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know Hadoop's default file system."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._hadoop_path(self.path)).isFile()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path_of(name)))

    def names(self) -> list[str]:
        """Return the sorted entry names, skipping hidden ones that start with `_` or `.` as Spark does."""
        path = self._hadoop_path(self.path)
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        if not statuses:
            return []
        # Fetch one "{path,path,...}" string: a JVM call per entry takes seconds for thousands of entries.
        entries = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            entries
        )
        names = f",{listing[1:-1]}".split(f",{entries[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._hadoop_path(self.path_of(name)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create_file(name, json.dumps(content).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._hadoop_path(self.path_of(f".{uuid.uuid4().hex}"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.path_of(name))
        ):
            raise FileExistsError(self.path_of(name))

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)


class ManagedFolder(Folder):
    """A uniquely named folder created by this process. Only these folders support deletion."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent.path_of(self.name))
        self._files.mkdirs(self._hadoop_path(self.path))

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._hadoop_path(self.path))
        self._files.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path(self.path))

"""Small-file access to any storage that Spark can reach (local, HDFS, S3 and so on)."""

from __future__ import annotations

from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# NUL is a safe delimiter because it cannot appear in a path.
SEPARATOR = "\0"


def fetch_paths(spark: SparkSession, paths: Any) -> list[str]:
    """Convert a JVM path array to strings, joining in the JVM to avoid slow per-item Py4J calls."""
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString(SEPARATOR)
    return [path for path in joined.split(SEPARATOR) if path]


class Location:
    """A file or directory on a Hadoop file system. ``str()`` returns its fully qualified URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(uri))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        return sorted(
            path.rpartition("/")[2] for path in fetch_paths(self._spark, paths)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/_{uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            temp_file.move_to(self)
        except FileExistsError:
            self._system.delete(temp_file._path, False)
            raise

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` instead of overwriting."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(str(target))


class OwnedFolder(Location):
    """A uniquely named directory owned by this run. Only these directories support deletion."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def delete(self, child: str | None = None) -> None:
        """Recursively delete the directory, or only its entry ``child`` if given."""
        self._system.delete((self / child if child else self)._path, True)

    def delete_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._path)

"""Lightweight metadata operations using the Hadoop FileSystem API.

Paths resolve the same way as in Spark's readers and writers, regardless of URI scheme, and
credentials come from the cluster configuration.
"""

import re
import uuid

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Location:
    """A file or directory on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, _PATH_CLASS)(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def arrow_uri(self) -> str:
        """The ``pyarrow.fs`` URI that Python code on executors uses to access this location."""
        return re.sub(r"\As3[an]:", "s3:", self._path.toUri().toASCIIString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def require(self, description: str) -> None:
        """Raise ``FileNotFoundError`` unless the path, which may be a glob, matches a file or directory."""
        if not self._fs.globStatus(self._path):
            raise FileNotFoundError(f"there is no {description} at {self.path}")

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.path}/".startswith(f"{self.path.rstrip('/')}/")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, name: str) -> None:
        """Rename this file or directory within its parent directory."""
        if not self._fs.rename(self._path, self._path.getParent().suffix(f"/{name}")):
            raise OSError(f"{self.path} could not be renamed to {name}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. An existing file is never overwritten."""
        temp_path = self._path.getParent().suffix(f"/.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path)


class ManagedFolder(Location):
    """A uniquely named directory, and the only type of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

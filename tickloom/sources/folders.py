"""Directory operations on any file system Spark is configured for, such as HDFS, an object store or a local disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """Hadoop path wrapper providing the file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        sc = spark.sparkContext
        self._location = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(sc._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use on other nodes. It is not percent-encoded."""
        return self._files.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def make(self) -> None:
        """Create the directory and any missing parents, unless it already exists."""
        self._files.mkdirs(self._location)

    def make_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make()
        self._files.deleteOnExit(self._location)

    @contextmanager
    def made_for_block(self) -> Iterator["Folder"]:
        """Create a new directory and delete it when the context exits."""
        self.make_temporary()
        try:
            yield self
        finally:
            self._files.delete(self._location, True)
            self._files.cancelDeleteOnExit(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.create((self / name)._location, False).close()

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a new text file by renaming a temporary file."""
        temp_file = self / f"_{name}-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}.")

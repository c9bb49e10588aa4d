"""Direct file I/O from Spark tasks, on any file system supported by both Spark and Arrow."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Folder

_SUCCESS_MARKER = "_SUCCESS"


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the URI of an empty output folder, and write the success marker if the block completes without error."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty.")
    folder.make()
    yield folder.uri()
    folder.mark(_SUCCESS_MARKER)


def is_complete(spark: SparkSession, path: str) -> bool:
    return (Folder(spark, path) / _SUCCESS_MARKER).exists()


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so retries overwrite and crashes leave no partial file at ``uri``."""
    fs, path = _resolve_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file for streaming reads, detecting compression from its extension."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_stream(path)


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each matching file, partitioned by file size. File contents are not read."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(str(path)).select("path")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark URI, which is unescaped and uses the ``s3a`` scheme for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))

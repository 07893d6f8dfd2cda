"""Binary files in the shared store, by the same paths that Spark uses."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write(path: str, data: bytes) -> None:
    system, name = opened(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(name, compression=None) as out:
        out.write(data)


def read(path: str) -> bytes:
    system, name = opened(path)
    with system.open_input_file(name) as file:
        return file.read()


def discard(spark: SparkSession, folder: str) -> None:
    """Delete an intermediate table that the calling job has written and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored_bytes(spark: SparkSession, folder: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()

"""Small-file I/O and directory utilities for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

join = posixpath.join

SUCCESS_FILE = "_SUCCESS"


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on the local file system, not a distributed or object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including the file system scheme that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create_unique_folder(
    spark: SparkSession, parent: str, prefix: str, *, temporary: bool = False
) -> str:
    """Create a uniquely named folder. If `temporary`, it is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete it when the context exits."""
    path = create_unique_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


class FolderTracker:
    """Tracks the folders it creates and restricts deletion to those folders."""

    def __init__(self):
        self._paths: set[str] = set()

    def make(self, spark: SparkSession, path: str) -> None:
        """Create and track the folder if it does not already exist."""
        fs, hadoop_path = _get_fs_and_path(spark, path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            self._paths.add(path)

    def remove(self, spark: SparkSession, path: str) -> bool:
        """Delete the folder if this instance created it, and return whether it was deleted."""
        if path not in self._paths:
            return False
        self._paths.remove(path)
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. `target` must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file via a hidden temp file, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
        return
    rename_option = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, path, json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, or return None if it does not exist."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def write_small_table(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Write a bounded-size table, such as a vocabulary, to one Parquet file without a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, compression="zstd", use_dictionary=False)
    write_bytes(spark, path, buffer.getvalue().to_pybytes())


def read_small_table(spark: SparkSession, path: str) -> pa.Table:
    """Read a Parquet file written by `write_small_table`."""
    return pq.ParquetFile(pa.BufferReader(read_bytes(spark, path))).read()

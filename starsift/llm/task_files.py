"""Arrow-based file I/O within tasks, for formats that Spark has no writer for.

Arrow supports mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from starsift.sources import files


def resolve_empty_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified `output_dir` for tasks to write to. It must be absent or empty."""
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} already holds files")
    return files.qualify_path(spark, output_dir)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:"):
        return LocalFileSystem(use_mmap=True), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def part_name(prefix: str) -> str:
    """Return a file name for the current task, unique in its stage and stable across retries."""
    return f"{prefix}-{TaskContext.get().partitionId():06d}"


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites its previous output."""
    file_system, target = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(target)
    temp_path = posixpath.join(parent_dir, f".draft-{uuid.uuid4().hex}")
    file_system.create_dir(parent_dir)
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, target)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it based on its extension."""
    file_system, source = _resolve_filesystem(path)
    return file_system.open_input_stream(source)


def open_mapped(path: str) -> pa.NativeFile:
    """Open a file for random access, using mmap on mounted disks and range reads elsewhere."""
    file_system, source = _resolve_filesystem(path)
    return file_system.open_input_file(source)

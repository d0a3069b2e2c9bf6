from pathlib import Path

import pytest

from starsift.llm import tables
from starsift.llm.task_files import create


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with tables.scratch_tables(spark) as store:
        paths = [
            Path(path.removeprefix("file:"))
            for path in store(spark.range(3)).inputFiles()
        ]
        assert all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_failed_write_leaves_no_file_and_retry_overwrites(tmp_path):
    path = f"file:{tmp_path}/part"
    with pytest.raises(ConnectionError), create(path) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not list(tmp_path.iterdir())

    for content in (b"first", b"again"):
        with create(path) as stream:
            stream.write(content)
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"again"]

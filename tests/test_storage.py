from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.sources import files, layers, tables, workspace
from starsift.sources.change_log import ChangeLog
from tests.support import create_df, collect_sorted

KEYED_SCHEMA = "key string, version int, value string"


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = SimpleNamespace(get={"spark.checkpoint.dir": checkpoint_dir}.get)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        workspace.get_shared_folder(fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_session("yarn", None))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    shared_dir = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in name for name in materialized_df.inputFiles())


def test_write_json_overwrites_without_leaving_temp_files(spark, tmp_path):
    path = str(tmp_path / "notes" / "note.json")
    assert files.read_json(spark, path) is None
    for document in ({"text": "é" * 999}, {"n": 2}):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document
    assert not list(tmp_path.glob("notes/*draft*"))


def test_write_layer_overwrites_all_partitions_in_dynamic_mode(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path / "layer")
    for partition in ("01", "02"):
        df = create_df(spark, "id int, part string", [(1, partition), (2, partition)])
        metrics = layers.write_layer(
            df, path, partition_by="part", measures={"sum": F.sum("id")}
        )
        assert metrics == {"sum": 3}
    assert collect_sorted(layers.read_layer(spark, path)) == [(1, "02"), (2, "02")]


def test_read_layer_raises_without_success_marker(spark, tmp_path):
    path = str(tmp_path / "layer")
    spark.range(3).write.parquet(path)
    assert layers.read_layer(spark, path).count() == 3
    Path(path, "_SUCCESS").unlink()
    with pytest.raises(layers.IncompleteLayerError):
        layers.read_layer(spark, path)


@pytest.fixture
def log(spark, tmp_path):
    schema = StructType.fromDDL(KEYED_SCHEMA)
    return ChangeLog.create(
        spark, str(tmp_path / "log"), schema, ["key"], ["version"], 3
    )


def upsert_and_await_compaction(log, rows):
    if compaction := log.upsert(create_df(log.spark, KEYED_SCHEMA, rows)):
        compaction.join()


def test_upsert_keeps_highest_version_across_snapshots(spark, log):
    assert log.read().isEmpty()
    expected = {}
    for commit, version in enumerate([5, 2, 7, 1, 7, 3, 0, 4]):
        rows = [
            ("hot", version, f"commit {commit}"),
            (f"k{commit}", 0, None),
            (None, commit, ""),
        ]
        upsert_and_await_compaction(log, rows)
        expected |= {r[0]: r for r in rows if r[1] >= expected.get(r[0], r)[1]}
        assert set(collect_sorted(log.read())) == set(expected.values())
    reopened_df = ChangeLog.open(spark, log.path).read()
    input_dirs = {Path(name).parent.name for name in reopened_df.inputFiles()}
    assert input_dirs == {"snapshot=5", "commit=6", "commit=7"}


def test_commits_are_incremental_and_old_commits_expire(spark, log):
    for commit in range(10):
        upsert_and_await_compaction(log, [(f"k{commit}", 0, None)])
        assert spark.read.parquet(f"{log.path}/commit={commit}").count() == 1
    retained_dirs = [
        *(f"commit={number}" for number in (6, 7, 8, 9)),
        "snapshot=5",
        "snapshot=8",
    ]
    assert files.list_names(spark, log.path) == retained_dirs
    assert log.read().count() == 10


def test_compact_lists_expired_commits_from_another_run_without_deleting(spark, log):
    for commit in range(5):
        upsert_and_await_compaction(log, [("key", commit, None)])
    expired_dirs = ChangeLog.open(spark, log.path).compact()
    assert [Path(path).name for path in expired_dirs] == [
        "commit=0",
        "commit=1",
        "commit=2",
    ]
    assert all(Path(path).exists() for path in expired_dirs)
    assert collect_sorted(log.read()) == [("key", 4, None)]


def test_read_shuffles_only_changed_snapshot_keys(log, capsys):
    for commit in range(4):
        upsert_and_await_compaction(log, [(f"k{commit}", 0, None)])
    log.read().explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("Exchange hashpartitioning"),
    ) == (2, 1)


def test_bucketed_copy_is_reused_and_not_shuffled_on_join(
    spark, tmp_path, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    part_files = []
    for size in (100, 100, 101):
        bucketed_df = tables.get_or_create_bucketed_copy(
            spark.range(size), "id", str(tmp_path / "it's here")
        )
        joined_df = spark.range(0, 200, 2).join(bucketed_df, "id")
        joined_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert collect_sorted(joined_df) == [(key,) for key in range(0, size, 2)]
        part_files.append(set(tmp_path.rglob("part-*")))
    assert part_files[0] == part_files[1] < part_files[2]


def test_incomplete_commit_is_ignored_and_overwritten_on_retry(spark, log):
    log.upsert(
        create_df(spark, KEYED_SCHEMA, [("a", 0, "first"), ("b", 0, "first")]), 0
    )
    incomplete_dir = Path(log.path, "commit=1")
    create_df(spark, KEYED_SCHEMA, [("c", 0, "torn")]).write.parquet(
        str(incomplete_dir)
    )
    (incomplete_dir / "_SUCCESS").unlink()
    assert collect_sorted(log.read(), "key") == [("a",), ("b",)]

    log.upsert(create_df(spark, KEYED_SCHEMA, [("a", 0, "second")]), 1)

    keys_df = create_df(spark, "key string", [("a",)])
    assert collect_sorted(log.read(), "key", "value") == [
        ("a", "second"),
        ("b", "first"),
    ]
    assert collect_sorted(log.read(before=1, matching=keys_df), "key", "value") == [
        ("a", "first")
    ]

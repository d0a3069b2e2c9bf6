"""A merge-on-read table for frequent small upserts, such as streaming micro-batches."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.types import LongType, StructField, StructType

from starsift.operators.keys import first_per_key
from starsift.sources import files

# Optional boolean tombstone column: a true value marks the row's key as deleted.
IS_REMOVED_COL = "is_removed"

_DEFINITION_FILE = "_table.json"
_COMMIT, _SNAPSHOT = "commit", "snapshot"


def is_change_log(spark: SparkSession, path: str) -> bool:
    """Return whether a `ChangeLog` exists at `path`."""
    return files.exists(spark, files.join(path, _DEFINITION_FILE))


@dataclass(frozen=True)
class ChangeLog:
    """A table of sequentially numbered Parquet commits, merged on read to the latest row per key.

    Each commit writes only its changed rows, regardless of table size. It becomes visible once the
    write completes, and a retry overwrites it, so a restart neither loses nor duplicates rows. The
    latest row has the highest `version_columns` values, with ties resolved by the later commit.
    Tables without keys are not deduplicated.

    `compact` runs in the background every `snapshot_every` commits and does not block writes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    version_columns: Sequence[str]
    snapshot_every: int
    _made: files.FolderTracker = field(
        default_factory=files.FolderTracker, repr=False, compare=False
    )
    _compacting: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version_columns: Sequence[str] = (),
        snapshot_every: int = 100,
    ) -> "ChangeLog":
        """Create an empty table at `path`, or open it if it already exists."""
        if not is_change_log(spark, path):
            definition = {
                "schema": schema.toNullable().jsonValue(),
                "keys": keys,
                "version_columns": version_columns,
                "snapshot_every": snapshot_every,
            }
            files.write_json(spark, files.join(path, _DEFINITION_FILE), definition)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ChangeLog":
        """Open the table at `path`."""
        definition = files.read_json(spark, files.join(path, _DEFINITION_FILE))
        if definition is None:
            raise FileNotFoundError(f"No change log at {path}")
        return cls(
            spark, path, StructType.fromJson(definition.pop("schema")), **definition
        )

    def upsert(
        self, df: DataFrame, commit: int | None = None
    ) -> threading.Thread | None:
        """Write `df`, which must have unique keys, as `commit` (by default, the next commit).

        Returns the compaction thread if one was started, otherwise None.
        """
        if commit is None:
            commit = self._next_commit()
        self._write(df, _COMMIT, commit)
        if not commit or commit % self.snapshot_every or self._compacting.locked():
            return None
        compaction_thread = threading.Thread(
            target=self.compact, args=[commit], name="compaction"
        )
        compaction_thread.start()
        return compaction_thread

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table state, or its state prior to commit `before`.

        `matching` holds a subset of the key columns and filters the result with a semi join.
        """
        latest = self._newest(
            self._next_commit() if before is None else before, matching
        )
        return (
            latest.filter(~col(IS_REMOVED_COL)).drop(IS_REMOVED_COL)
            if IS_REMOVED_COL in latest.columns
            else latest
        )

    def compact(self, before: int | None = None) -> list[str]:
        """Compact the table state prior to commit `before` into a base snapshot for later reads.

        The last commit is excluded by default because a stream may replay it. Folders superseded
        by the previous snapshot are expired. Expired folders created by this instance are deleted,
        and the remaining paths are returned for the storage owner to clean up.
        """
        with self._compacting:
            before = self._next_commit() - 1 if before is None else before
            previous_snapshot, commits = self._live(before)
            if self.keys and commits:
                self._write(self._newest(before), _SNAPSHOT, before - 1)
            expired_folders = [
                self._folder(kind, commit)
                for kind, commit in self._listing()
                if previous_snapshot is not None
                and (commit, kind) < (previous_snapshot, _SNAPSHOT)
            ]
            return [
                folder
                for folder in expired_folders
                if not self._made.remove(self.spark, folder)
            ]

    def _folder(self, kind: str, commit: int) -> str:
        return files.join(self.path, f"{kind}={commit}")

    def _listing(self) -> list[tuple[str, int]]:
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        return [(kind, int(commit)) for kind, _, commit in name_parts]

    def _is_finished(self, kind: str, commit: int) -> bool:
        return files.exists(
            self.spark, files.join(self._folder(kind, commit), files.SUCCESS_FILE)
        )

    def _write(self, df: DataFrame, kind: str, commit: int) -> None:
        folder = self._folder(kind, commit)
        self._made.make(self.spark, folder)
        df.select(self.schema.names).write.parquet(folder, "overwrite")
        if not self._is_finished(kind, commit):
            files.write_bytes(self.spark, files.join(folder, files.SUCCESS_FILE), b"")

    def _next_commit(self) -> int:
        entries_desc = sorted(self._listing(), key=lambda entry: -entry[1])
        return next(
            (entry[1] + 1 for entry in entries_desc if self._is_finished(*entry)), 0
        )

    def _live(self, before: int) -> tuple[int | None, list[int]]:
        """Return the last snapshot and later completed commits. Avoids a full listing in streams."""
        commits = []
        for commit in reversed(range(before)):
            if self._is_finished(_SNAPSHOT, commit):
                return commit, commits
            if self._is_finished(_COMMIT, commit):
                commits.append(commit)
        return None, commits

    def _scan(
        self, kind: str, commits: Sequence[int], matching: DataFrame | None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(kind, LongType())])
        )
        folders = [self._folder(kind, commit) for commit in commits]
        df = reader.option("basePath", self.path).parquet(*folders)
        df = df.withColumnRenamed(kind, _COMMIT)
        return (
            df if matching is None else df.join(matching, matching.columns, "left_semi")
        )

    def _newest(self, before: int, matching: DataFrame | None = None) -> DataFrame:
        snapshot, commits = self._live(before)
        changes = self._scan(_COMMIT, commits, matching)
        order_by = [desc(name) for name in (*self.version_columns, _COMMIT)]
        if snapshot is None:
            needs_dedup = self.keys and len(commits) > 1
            latest = (
                first_per_key(changes, self.keys, order_by) if needs_dedup else changes
            )
            return latest.select(self.schema.names)

        # Only snapshot rows with changed keys need deduplication. Spark broadcasts those keys as
        # long as the commit files are small, so the rest of the snapshot avoids a shuffle.
        snapshot_df = self._scan(_SNAPSHOT, [snapshot], matching)
        changed_keys = changes.select(struct(*self.keys).alias("_changed"))
        join_condition = struct(*self.keys) == col("_changed")
        candidates = changes.unionByName(
            snapshot_df.join(changed_keys, join_condition, "left_semi")
        )
        unchanged = snapshot_df.join(changed_keys, join_condition, "left_anti")
        latest = unchanged.unionByName(first_per_key(candidates, self.keys, order_by))
        return latest.select(self.schema.names)

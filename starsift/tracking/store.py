"""Tracking store for the parameters and metrics of ingestion stages and model training runs."""

import secrets
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    max_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.sources import files

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "run_id": pa.int64(),
        "experiment": pa.string(),
        "run_name": pa.string(),
        "started_at": pa.timestamp("us", "UTC"),
        "kind": pa.string(),
        "entry_name": pa.string(),
        "num_value": pa.float64(),
        "str_value": pa.string(),
        "logged_at": pa.timestamp("us", "UTC"),
    }
)


def _new_id() -> int:
    return secrets.randbits(63)


@dataclass(frozen=True)
class Run:
    """A single stage execution or model fit. Params, metrics and tags are saved when it ends."""

    name: str
    run_id: int = field(default_factory=_new_id)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    params: dict[str, Any] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    tags: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class RunStore:
    """An append-only Parquet table of run status, param, metric and tag records.

    Starting and ending a run each write one small file atomically, so concurrent writers are safe
    and a run never appears finished without its metrics.
    """

    spark: SparkSession
    path: str
    experiment: str = "default"

    def start(
        self,
        name: str,
        params: Mapping[str, Any] | None = None,
        tags: Mapping[str, Any] | None = None,
    ) -> Run:
        """Start a run and log its initial parameters and tags."""
        run = Run(name)
        self._append(run, RUNNING, {"param": params or {}, "tag": tags or {}})
        return run

    def end(self, run: Run, status: str = FINISHED) -> None:
        """Log a run's final status, parameters, metrics and tags."""
        self._append(
            run, status, {"param": run.params, "metric": run.metrics, "tag": run.tags}
        )

    @contextmanager
    def ending(self, run: Run) -> Iterator[Run]:
        """Mark `run` as finished when the `with` block exits, or as failed if it raises."""
        try:
            yield run
        except Exception:
            self.end(run, FAILED)
            raise
        self.end(run)

    def track(self, name: str, params: Mapping[str, Any] | None = None):
        """Return a context manager that tracks a `with` block as one run."""
        return self.ending(self.start(name, params))

    def is_empty(self) -> bool:
        """Return True if nothing has been logged at this path."""
        return not files.exists(self.spark, self.path)

    def records(self, run_ids: Iterable[int] | None = None) -> DataFrame:
        """Return the records of all experiments, optionally filtered by `run_ids`."""
        paths = [] if self.is_empty() else [self.path]
        records_df = self.spark.read.schema(from_arrow_schema(_RECORD_SCHEMA)).parquet(
            *paths
        )
        return (
            records_df
            if run_ids is None
            else records_df.where(col("run_id").isin(list(run_ids)))
        )

    def runs(self, run_ids: Iterable[int] | None = None) -> DataFrame:
        """Return one row per run with its `run_status` and maps of its params, metrics and tags."""

        def collect_entries(kind: str, value_col: str) -> Column:
            entry = when(col("kind") == kind, struct("entry_name", value_col))
            return map_from_entries(collect_list(entry))

        run_keys = ["run_id", "experiment", "run_name", "started_at"]
        latest_values = [
            max_by(column, "logged_at").alias(column)
            for column in ("num_value", "str_value")
        ]
        return (
            self.records(run_ids)
            .groupBy(*run_keys, "kind", "entry_name")
            .agg(*latest_values)
            .groupBy(*run_keys)
            .agg(
                collect_entries("status", "str_value")["status"].alias("run_status"),
                collect_entries("param", "str_value").alias("params"),
                collect_entries("metric", "num_value").alias("metrics"),
                collect_entries("tag", "str_value").alias("tags"),
            )
        )

    def _append(
        self, run: Run, status: str, entries: Mapping[str, Mapping[str, Any]]
    ) -> None:
        common_fields = {
            "run_id": run.run_id,
            "experiment": self.experiment,
            "run_name": run.name,
            "started_at": run.started_at,
            "logged_at": datetime.now(UTC),
        }
        records = [
            {
                **common_fields,
                "record_id": _new_id(),
                "kind": kind,
                "entry_name": name,
                "num_value": value if kind == "metric" else None,
                "str_value": None if kind == "metric" or value is None else str(value),
            }
            for kind, values in {**entries, "status": {"status": status}}.items()
            for name, value in values.items()
        ]
        path = files.join(self.path, f"{run.run_id}-{status.lower()}.parquet")
        files.write_small_table(
            self.spark, path, pa.Table.from_pylist(records, _RECORD_SCHEMA)
        )

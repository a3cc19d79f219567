"""Parquet tables that use commit markers to distinguish complete writes from partial ones.

A write is committed only once a marker has been written after its data. Restartable jobs skip
committed output and rewrite the rest.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, xxhash64
from pyspark.sql.types import StructType

from reachwise.errors import InputError
from reachwise.frames import create_local_dataframe
from reachwise.sources import files

# Spark's _SUCCESS marker can be disabled in the cluster config, so use a separate marker.
COMMIT_MARKER = "_FINISHED"
FULL_TABLE_MARKER = "_WHOLE_TABLE"


@dataclass(frozen=True)
class _BaseTable:
    spark: SparkSession
    path: str
    fields: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.fields).names

    def _write(
        self, df: DataFrame, folder: str, marker: str = COMMIT_MARKER
    ) -> DataFrame:
        files.mark_managed_output(self.spark, self.path)
        df.select(*self.columns).write.mode("overwrite").parquet(folder)
        files.write_text(self.spark, f"{folder}/{marker}", "")
        return self._read(folder)

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.fields).parquet(folder)

    def _numbers(self, pattern: str, before: int | None) -> list[int]:
        """Return the sorted batch IDs matched by the last ``*`` in the glob ``pattern``."""
        prefix, suffix = pattern.rsplit("*", 1)
        id_regex = re.compile(rf"{re.escape(prefix[-1])}(\d+){re.escape(suffix)}$")
        paths = files.glob_paths(self.spark, f"{self.path}/{pattern}")
        batch_ids = sorted(
            int(match[1]) for match in map(id_regex.search, paths) if match
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]


class StageTable(_BaseTable):
    """The output of one job stage, treated as absent until it is committed."""

    def is_finished(self) -> bool:
        """Return whether a write has been committed."""
        return files.exists(self.spark, f"{self.path}/{COMMIT_MARKER}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df``, overwriting any earlier attempt, and return the stored rows."""
        return self._write(df, self.path)

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self._read(self.path)


class BatchTable(_BaseTable):
    """A table with one partition directory per batch ID.

    Rewriting a batch overwrites its partition, so a replay never duplicates rows.
    """

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and return its stored rows."""
        return self._write(df, f"{self.path}/batch={batch_id}")

    def started(self) -> list[int]:
        """Return the sorted IDs of all started batches, whether committed or not."""
        return self._numbers("batch=*", None)

    def finished(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of committed batches, optionally only those below ``before``."""
        return self._numbers(f"batch=*/{COMMIT_MARKER}", before)

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the rows of the committed batches, including the ``batch`` column."""
        return self._read_batches(self.finished(before))

    def _read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.fields}, batch bigint"
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        paths = (f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A keyed, merge-on-read table in which each batch stores only inserted or updated rows.

    Readers take the latest row for each key. To keep reads cheap, once ``max_batches`` batches
    accumulate, the next one compacts the table into a full snapshot, and readers start from there.
    """

    keys: Sequence[str]
    max_batches: int = 32

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert one batch of changes, which must have at most one row per key."""
        prior_ids = self._needed(before=batch_id)
        if len(prior_ids) < self.max_batches:
            self.write(batch_id, changes)
            return
        batch_df = changes.select(*self.columns, lit(batch_id).alias("batch"))
        self.write(
            batch_id, self._latest(self._read_batches(prior_ids).unionByName(batch_df))
        )
        files.write_text(
            self.spark, f"{self.path}/batch={batch_id}/{FULL_TABLE_MARKER}", ""
        )

    def current(self) -> DataFrame:
        """Return the table as of its last committed batch."""
        return self._latest(self._read_batches(self._needed()))

    def _needed(self, before: int | None = None) -> list[int]:
        snapshot_id = max(
            self._numbers(f"batch=*/{FULL_TABLE_MARKER}", before), default=0
        )
        return [
            batch_id for batch_id in self.finished(before) if batch_id >= snapshot_id
        ]

    def _latest(self, df: DataFrame) -> DataFrame:
        columns = self.columns
        latest_values = [
            max_by(name, "batch").alias(name)
            for name in columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_values).select(*columns)


class SnapshotTable(_BaseTable):
    """A small table that every batch replaces with a full snapshot.

    Snapshots rotate through a fixed set of directories. Storage stays bounded, readers never see
    a partially written snapshot, and a replayed batch can still read the snapshot it started from.
    """

    SLOTS = 3

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the snapshot as of ``batch_id``; batch IDs must be consecutive."""
        return self._write(df, self._slot(batch_id), f"{COMMIT_MARKER}-{batch_id}")

    def latest(self, before: int | None = None) -> DataFrame:
        """Return the latest committed snapshot, optionally the latest before a given batch."""
        batch_ids = self._numbers(f"slot-*/{COMMIT_MARKER}-*", before)
        if not batch_ids:
            return create_local_dataframe(self.spark, [], self.fields)
        return self._read(self._slot(batch_ids[-1]))

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % self.SLOTS}"


def record_or_validate_parameters(
    spark: SparkSession, folder: str, parameters: Mapping[str, Any]
) -> None:
    """Record the run parameters in ``folder``, or validate them against those already recorded.

    Raises:
        InputError: If ``folder`` holds a run with different parameters.
    """
    params_path = f"{folder}/parameters/values.json"
    marker_path = f"{folder}/parameters/{COMMIT_MARKER}"
    if not files.exists(spark, marker_path):
        files.write_text(spark, params_path, json.dumps(parameters))
        files.write_text(spark, marker_path, "")
        return
    recorded = json.loads(files.read_text(spark, params_path))
    changed = [
        name for name, value in parameters.items() if recorded.get(name) != value
    ]
    if changed:
        raise InputError(f"{folder} holds a run with another {', '.join(changed)}")


def fingerprint(df: DataFrame) -> str:
    """Return a digest of the rows in ``df`` that is independent of order and partitioning."""
    digest = F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    return "{} rows, {}".format(*df.agg(count("*"), digest).first())

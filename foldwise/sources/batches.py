"""Incremental Parquet tables with idempotent writes, keyed by batch ID.

Each batch is a partition directory that becomes visible once Spark has committed it. An
interrupted write leaves a directory that readers skip and the next attempt overwrites. Only one
job may write to a table at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from foldwise.operators.tables import latest_per_key, create_small_table
from foldwise.runtime import files
from foldwise.runtime.scratch import MaterializedTable, materialize

BATCH_COL = "batch"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that skips batches it has already committed."""

    spark: SparkSession
    folder: str
    schema: str

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        partition_dirs = files.list_committed_folders(
            self.spark, self.folder, f"{BATCH_COL}="
        )
        batch_ids = sorted(int(name.partition("=")[2]) for name in partition_dirs)
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return files.is_committed(self.spark, self._path(batch_id))

    def append(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if not self.has(batch_id):
            projected_df = df.select(*self._columns)
            projected_df.write.parquet(
                self._path(batch_id), "overwrite", list(partition_by)
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self._read(self.batches(before)).drop(BATCH_COL)

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([batch_id]).drop(BATCH_COL)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema}, {BATCH_COL} long"
        if not batch_ids:
            return create_small_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, batch_ids)).select(
            *self._columns, BATCH_COL
        )

    def _path(self, batch_id: int) -> str:
        return files.join(self.folder, f"{BATCH_COL}={batch_id}")


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key.

    A batch writes only its changes, so write cost scales with the batch rather than the table, and
    readers select the latest row per key. Every ``compact_every``-th batch compacts the table into
    a full snapshot, after which earlier batches are no longer read.

    Attributes:
        version: Ordering columns. The highest version wins regardless of arrival order, with ties
            going to the later batch.
    """

    keys: Sequence[str]
    version: Sequence[str] = ()
    compact_every: int = 32

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Insert or replace rows. ``changes`` must have at most one row per key."""
        if self._is_whole(batch_id):
            batch_df = changes.select(*self._columns, lit(batch_id).alias(BATCH_COL))
            changes = self._winners(
                self._read(self._live_batches(batch_id)).unionByName(batch_df)
            )
        self.append(batch_id, changes)

    def plus(self, batch_id: int, deltas: DataFrame) -> DataFrame:
        """For each key in ``deltas``, return its values plus those stored before ``batch_id``."""
        increments = materialize(deltas)
        previous_df = self.read(batch_id, among=increments).select(*deltas.columns)
        sums = [
            F.sum(name).alias(name) for name in deltas.columns if name not in self.keys
        ]
        return previous_df.unionByName(increments.frame).groupBy(*self.keys).agg(*sums)

    def read(
        self, before: int | None = None, among: MaterializedTable | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally ``before`` a batch or for keys in ``among``."""
        batch_ids = self._live_batches(before)
        df = self._read(batch_ids)
        if among is not None:
            df = df.join(among.for_join, list(self.keys), "left_semi")
        return (self._winners(df) if len(batch_ids) > 1 else df).select(*self._columns)

    def _is_whole(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.compact_every == 0

    def _live_batches(self, before: int | None) -> list[int]:
        batch_ids = self.batches(before)
        last_snapshot_id = max(filter(self._is_whole, batch_ids), default=0)
        return [batch_id for batch_id in batch_ids if batch_id >= last_snapshot_id]

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [*self.version, BATCH_COL])

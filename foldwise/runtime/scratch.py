"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table there truncates its lineage, lets it survive executor loss and measures its
actual size, which drives every broadcast decision.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, lit

from foldwise.functions.sizes import estimate_row_bytes
from foldwise.runtime import files
from foldwise.runtime.limits import BROADCAST_BYTES, TASK_ROWS

_lock = threading.RLock()
_local_roots: dict[str, str] = {}
_scratch_folders: dict[tuple[str, str], str] = {}
_scratch_tables: set[str] = set()
_scope: ContextVar[ScratchScope | None] = ContextVar("temporary_tables", default=None)


@dataclass(frozen=True)
class MaterializedTable:
    """A Parquet table with upper bounds on its row count and decoded size."""

    frame: DataFrame
    rows: int
    bytes: int
    scratch_folder: str | None = None

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        spark = self.frame.sparkSession
        return self.bytes <= BROADCAST_BYTES.of(spark) and self.rows <= TASK_ROWS.of(
            spark
        )

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if it is small, otherwise sort-merge.

        Without a hint Spark might broadcast either side, however large: its estimates use the
        compressed size and count an array as a single value.
        """
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")

    def view(self, df: DataFrame) -> MaterializedTable:
        """Reuse the size bounds for ``df``, a filter, projection or aggregate of this table."""
        return replace(self, frame=df)

    def release(self) -> None:
        """Delete a scratch table that is no longer needed. Tables at explicit paths are kept."""
        with _lock:
            is_tracked = self.scratch_folder in _scratch_tables
            _scratch_tables.discard(self.scratch_folder)
        if is_tracked:
            files.remove(self.frame.sparkSession, self.scratch_folder)


def materialize(df: DataFrame, path: str | None = None) -> MaterializedTable:
    """Compute ``df`` once and write it to a new directory: ``path``, or else a scratch path."""
    spark = df.sparkSession
    scratch_folder = None if path else _new_scratch_table(spark)
    metrics = Observation()
    df.observe(metrics, *_size_aggregates(df)).write.parquet(path or scratch_folder)
    stored_df = spark.read.schema(df.schema).parquet(path or scratch_folder)
    table = MaterializedTable(
        stored_df, metrics.get["rows"], metrics.get["bytes"], scratch_folder
    )
    if scope := _scope.get():
        scope.tables.append(table)
    return table


def extend(table: MaterializedTable, df: DataFrame) -> MaterializedTable:
    """Compute ``df`` once and append its rows to a scratch table as new files."""
    path = table.scratch_folder
    metrics = Observation()
    df.observe(metrics, *_size_aggregates(df)).write.parquet(path, mode="append")
    full_df = df.sparkSession.read.schema(df.schema).parquet(path)
    added = metrics.get
    return MaterializedTable(
        full_df, table.rows + added["rows"], table.bytes + added["bytes"], path
    )


def measure_table(df: DataFrame) -> MaterializedTable:
    """Wrap a file-backed DataFrame, measuring its row count and size in one scan."""
    return MaterializedTable(df, *df.agg(*_size_aggregates(df)).first())


class ScratchScope:
    """Tracks the scratch tables materialized inside a ``temporary_tables`` block."""

    def __init__(self, outer: ScratchScope | None) -> None:
        self.outer, self.tables = outer, []

    def keep(self, table: MaterializedTable) -> MaterializedTable:
        """Exclude a table from this scope's cleanup and move it to the outer scope, if any."""
        self.tables = [
            t for t in self.tables if t.scratch_folder != table.scratch_folder
        ]
        if self.outer:
            self.outer.tables.append(table)
        return table


@contextmanager
def temporary_tables() -> Iterator[ScratchScope]:
    """Track the scratch tables materialized inside the block and release them on exit."""
    scope = ScratchScope(_scope.get())
    _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.set(scope.outer)
        for table in scope.tables:
            table.release()


def with_scratch_cleanup(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and release its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        with temporary_tables() as scope:
            return scope.keep(materialize(job(*args, **kwargs))).frame

    return wrapper


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _lock:
        if sc.applicationId not in _local_roots:
            _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="foldwise-")
        return _local_roots[sc.applicationId]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory, which lasts until the application exits."""
    root = get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = files.make_temporary_folder(
                spark, root, "foldwise-scratch"
            )
    return files.join(_scratch_folders[cache_key], f"{prefix}-{uuid.uuid4().hex}")


def _new_scratch_table(spark: SparkSession) -> str:
    path = scratch_path(spark, "table")
    with _lock:
        _scratch_tables.add(path)
    return path


def _size_aggregates(df: DataFrame) -> list[Column]:
    total_bytes = coalesce(F.sum(estimate_row_bytes(df.schema)), lit(0))
    return [count("*").alias("rows"), total_bytes.alias("bytes")]

"""Iterative passes over cached NumPy blocks.

Training makes hundreds of short passes over the same rows. As in MLlib, these run on an RDD of
precomputed blocks, which avoids repeating query planning and row conversion on every pass.
This is the library's only use of RDDs.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from foldwise.runtime.groups import distribute_groups
from foldwise.runtime.scratch import scratch_path
from foldwise.runtime.tasks import freeze_worker_gc

_FAN_IN = 64
_CHECKPOINT_INTERVAL = 12

# Partial sums above this total size are reduced on the executors instead of being collected.
_FETCHED_BYTES = 32 << 20


@contextmanager
def cached_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    tasks: int,
    build: Callable[[pa.Table], Any],
    parts: int = 1,
) -> Iterator[RDD]:
    """Cache ``build(group)`` for each bounded-size group, in about ``tasks`` partitions.

    Blocks are ordered by key within each partition. Blocks lost to an executor failure are
    recomputed from the input rows. For ``parts``, see ``distribute_groups``.
    """

    def build_serialized_block(group: pa.Table) -> pa.Table:
        return pa.table({"block": [pickle.dumps(build(group))]})

    serialized_df = distribute_groups(rows, keys, tasks, parts).applyInArrow(
        build_serialized_block, "block binary"
    )
    blocks = serialized_df.rdd.map(lambda row: pickle.loads(row.block))
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


class IterativeStateCache:
    """Caches each iteration's state RDD and periodically checkpoints it to truncate lineage."""

    def __init__(self, spark: SparkSession) -> None:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(scratch_path(spark, "checkpoints"))
        self._cached: list[RDD] = []
        self._count = 0

    def __enter__(self) -> IterativeStateCache:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.keep_latest(0)

    def add(self, state: RDD) -> RDD:
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        if self._count and self._count % _CHECKPOINT_INTERVAL == 0:
            state.checkpoint()
        self._count += 1
        return state

    def keep_latest(self, count: int = 1) -> None:
        """Unpersist older states. Call this after a job has materialized the latest state."""
        while len(self._cached) > count:
            self._cached.pop(0).unpersist()


def with_worker_gc_freeze(rdd: RDD) -> RDD:
    """Return the same records, freezing worker GC to reduce the overhead of many short tasks."""

    def freeze_gc(partition: Iterator) -> Iterator:
        freeze_worker_gc()
        return partition

    return rdd.mapPartitions(freeze_gc, preservesPartitioning=True)


def sum_by_key(pairs: RDD) -> dict:
    """Sum arrays by key using a tree reduction across partitions. Assumes few distinct keys."""
    depth = max(1, math.ceil(math.log(pairs.getNumPartitions(), _FAN_IN)))
    partial_sums = with_worker_gc_freeze(pairs).mapPartitions(
        lambda partition: [_sums(partition)]
    )
    return partial_sums.treeReduce(
        lambda left, right: _sums([*left.items(), *right.items()]), depth
    )


def sum_large_by_key(
    pairs: RDD,
    partial_sum_bytes: int,
    finalize: Callable[
        [Any, np.ndarray, int], np.ndarray
    ] = lambda key, chunk, offset: chunk,
) -> dict:
    """Sum large arrays by key, limiting the size of the partial sums collected to the driver.

    Args:
        partial_sum_bytes: Total size of the partial sums across all partitions.
        finalize: Takes a key, a fully summed chunk of rows and its starting row offset, and
            returns the values to keep.
    """
    if partial_sum_bytes <= _FETCHED_BYTES:
        return {
            key: finalize(key, total, 0) for key, total in sum_by_key(pairs).items()
        }
    num_partitions = pairs.getNumPartitions()

    def split_partial_sums(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, total in _sums(partition).items():
            chunk_size = math.ceil(len(total) / num_partitions)
            for offset in range(0, len(total), chunk_size):
                yield (offset, key), total[offset : offset + chunk_size]

    def reduce_chunks(partition: Iterator[tuple]) -> Iterator[tuple]:
        for (offset, key), chunk in _sums(partition).items():
            yield (offset, key), finalize(key, chunk, offset)

    partial_chunks = (
        with_worker_gc_freeze(pairs)
        .mapPartitions(split_partial_sums)
        .partitionBy(num_partitions)
    )
    reduced_chunks = with_worker_gc_freeze(partial_chunks).mapPartitions(reduce_chunks)
    chunks_by_key: dict = {}
    for (_, key), chunk in sorted(
        reduced_chunks.collect(), key=lambda item: item[0][0]
    ):
        chunks_by_key.setdefault(key, []).append(chunk)
    # Without explicit cleanup, each pass's shuffle files stay on disk until garbage collection.
    reduced_chunks.cleanShuffleDependencies()
    return {key: np.concatenate(chunks) for key, chunks in chunks_by_key.items()}


def _sums(pairs: Iterable[tuple]) -> dict:
    sums: dict = {}
    for key, value in pairs:
        sums[key] = sums[key] + value if key in sums else value
    return sums

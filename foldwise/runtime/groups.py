"""Partitioning utilities for distributing bounded-size groups across Python tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod

from foldwise.functions.numeric import hash_bucket
from foldwise.runtime.scratch import materialize
from foldwise.runtime.tasks import ship_package, task_count

_MAX_TASKS_PER_CORE = 64

# A Parquet row group is the smallest unit a scan can be split into. Below this many bytes per
# core, most cores would be idle.
_BYTES_PER_CORE = 32 << 20


def ensure_parallelism(df: DataFrame, file_bytes: int, by: Sequence[str]) -> DataFrame:
    """Ensure a scanned table has enough partitions for all cores, shuffling only small tables."""
    num_cores = task_count(df.sparkSession)
    return (
        df
        if file_bytes >= num_cores * _BYTES_PER_CORE
        else df.repartition(num_cores, *by)
    )


def materialize_with_parallelism(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with at least one file per core, for reuse in expensive passes."""
    num_cores = task_count(df.sparkSession)
    materialized_df = materialize(df).frame
    return (
        materialized_df
        if len(materialized_df.inputFiles()) >= num_cores
        else materialize(materialized_df.repartition(num_cores)).frame
    )


def distribute_groups(
    df: DataFrame, keys: Sequence[str], num_groups: int, parts: int = 1
) -> GroupedData:
    """Group and repartition rows so that each of about ``num_groups`` groups gets its own task.

    Groups are compute-heavy for their size, so hash collisions and coalescing of small partitions
    would reduce parallelism. Tasks are assigned round-robin on the first key, a sequential index.
    Each task's groups are further split across ``parts`` partitions by that index.
    """
    spark = df.sparkSession
    ship_package(spark)
    num_tasks = max(1, min(num_groups, _MAX_TASKS_PER_CORE * task_count(spark)))
    index_key, *other_keys = keys
    partition_id = pmod(
        col(index_key) + hash_bucket(num_tasks, lit(0), *other_keys), lit(num_tasks)
    )
    if parts > 1:
        partition_id = partition_id * parts + pmod(index_key, lit(parts))
    partitioned_df = df.withColumn("_task", partition_id.cast("int")).repartitionById(
        num_tasks * parts, "_task"
    )
    return partitioned_df.groupBy("_task", *keys)

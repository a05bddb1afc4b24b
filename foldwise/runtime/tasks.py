"""Helpers for Python worker tasks and concurrent Spark jobs."""

from __future__ import annotations

import gc
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from foldwise.runtime import files
from foldwise.runtime.scratch import scratch_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to:
            return
        path = scratch_path(spark, "package") + ".zip"
        with files.open_atomic_write(spark, path) as handle, zipfile.ZipFile(
            handle, "w"
        ) as archive:
            _add_sources(archive, resources.files("foldwise"), "foldwise")
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Call ``func`` on each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use every core in the cluster."""
    return spark.sparkContext.defaultParallelism


@cache
def freeze_worker_gc() -> None:
    """Exclude this Python worker's existing objects from future garbage collections.

    PySpark runs a collection after every task, and scanning all imported libraries each time takes
    far longer than a short task itself.
    """
    gc.collect()
    gc.freeze()


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

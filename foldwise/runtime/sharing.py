"""Broadcast model parameters to the executors, subject to a size limit."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

from foldwise.runtime.limits import MODEL_BYTES
from foldwise.runtime.tasks import ship_package


def require_broadcastable(spark: SparkSession, size_bytes: int) -> None:
    """Raise ``ValueError`` if ``size_bytes`` exceeds the model broadcast limit."""
    limit = MODEL_BYTES.of(spark)
    if size_bytes > limit:
        raise ValueError(
            f"{size_bytes} bytes of parameters exceed {MODEL_BYTES.key} = {limit}"
        )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast ``value`` after checking its size. Python workers cache it between tasks."""
    require_broadcastable(spark, len(pickle.dumps(value)))
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


@contextmanager
def scoped_broadcast(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast ``value`` for the duration of the block and destroy the broadcast on exit."""
    broadcast = share(spark, value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()

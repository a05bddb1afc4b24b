"""Size limits for broadcasts and per-task data. Each can be overridden in the session config."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum decoded size of a broadcast lookup table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = IntSetting("spark.foldwise.broadcastBytes", 16 << 20)

# Maximum size of the model parameters sent to every executor. Larger models are rejected.
MODEL_BYTES = IntSetting("spark.foldwise.modelBytes", 256 << 20)

# Maximum narrow rows one JVM task may hold in a broadcast, a quantile buffer or for one join key.
TASK_ROWS = IntSetting("spark.foldwise.taskRows", 1_000_000)

# Maximum row and element counts of a feature matrix that one Python task processes at a time.
BLOCK_ROWS = IntSetting("spark.foldwise.blockRows", 65_536)
BLOCK_VALUES = IntSetting("spark.foldwise.blockValues", 8 << 20)

# Maximum total size of the input files in one streaming micro-batch.
STREAM_BATCH_BYTES = IntSetting("spark.foldwise.streamBatchBytes", 64 << 30)


def block_capacity(spark: SparkSession, num_features: int) -> int:
    """Return the maximum number of rows in a block with ``num_features`` features."""
    return max(
        2, min(BLOCK_ROWS.of(spark), BLOCK_VALUES.of(spark) // max(num_features, 1))
    )

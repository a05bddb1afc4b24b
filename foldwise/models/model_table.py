"""Scoring for models that are too large to broadcast and are stored as a table of shards."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, sequence

from foldwise.functions.numeric import hash_bucket
from foldwise.operators.lookup import lookup_join
from foldwise.runtime.groups import distribute_groups
from foldwise.runtime.scratch import materialize


def apply_model_table(
    model: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    apply: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup model shards and input rows by ``keys`` and call ``apply(shard, rows)`` per group.

    Each shard must be bounded in size, but the input need not be. Keys with more than
    ``rows_per_task`` rows are salted by hashing ``id``, and the shard is replicated to each bucket.
    """
    num_buckets = ceil(count("*") / rows_per_task).cast("int")
    bucket_counts = materialize(rows.groupBy(*keys).agg(num_buckets.alias("_parts")))
    num_groups = bucket_counts.frame.agg(F.sum("_parts")).first()[0] or 0

    def group_with_salt(df: DataFrame, salt: Column) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        salted_df = df.select(
            *[col(name).alias(name) for name in df.columns], salt.alias("_part")
        )
        return distribute_groups(salted_df, [*keys, "_part"], num_groups)

    all_salts = explode(sequence(lit(0), col("_parts") - 1))
    shards = group_with_salt(model.join(bucket_counts.for_join, list(keys)), all_salts)
    batches = group_with_salt(
        lookup_join(rows, bucket_counts, keys, "id"), hash_bucket(col("_parts"), "id")
    )
    return shards.cogroup(batches).applyInArrow(apply, schema)

"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    raise_error,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from foldwise.functions.numeric import hash_bucket
from foldwise.operators.stage import Stage
from foldwise.runtime.limits import TASK_ROWS
from foldwise.runtime.scratch import MaterializedTable, materialize

# Salt at most this many of the most frequent keys. The rest hold too few of the rows to need it.
MAX_HOT_KEYS = 100_000

# Number of sampled rows that represent one full task during hot key detection.
_SAMPLES_PER_TASK = 1000


def lookup_join(
    df: DataFrame,
    table: MaterializedTable,
    keys: Sequence[str],
    id_col: str | None = None,
) -> DataFrame:
    """Left join the non-key columns of ``table``, which must have unique keys, onto ``df``.

    Rows with a null or unmatched key get nulls. A small table is broadcast. A large one is
    shuffled, and each hot key is salted across as many tasks as its rows fill. The salt is a hash
    of ``id_col``, or else of the whole row, so it is deterministic across task retries.
    """
    value_cols = [name for name in table.frame.columns if name not in keys]
    if table.is_small or df.isStreaming:
        joined_df = df.join(table.for_join, list(keys), "left")
    else:
        joined_df = _salted_join(df, table.frame, keys, id_col)
    return joined_df.select(*df.columns, *value_cols)


def filter_new_keys(
    batch: MaterializedTable, existing_df: DataFrame, keys: Sequence[str]
) -> MaterializedTable:
    """Return the rows of ``batch`` whose keys are not in ``existing_df``.

    For a small batch, ``existing_df`` is only scanned, avoiding a full shuffle.
    """
    existing_df = existing_df.select(*keys)
    if batch.is_small:
        existing_df = existing_df.join(batch.for_join, list(keys), "left_semi")
    return batch.view(batch.frame.join(existing_df, list(keys), "left_anti"))


@dataclass
class Lookup(Stage, Transformer):
    """Adds the columns of a lookup table. If ``strict``, unmatched rows raise an error."""

    table: MaterializedTable
    keys: Sequence[str]
    strict: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.strict:
            return lookup_join(dataset, self.table, self.keys)
        flagged_table = self.table.view(
            self.table.frame.withColumn("_found", lit(True))
        )
        key_json = to_json(struct(*self.keys), {"ignoreNullFields": "false"})
        missing_key_error = raise_error(
            concat(lit("no dictionary entry for "), key_json)
        )
        validated_cols = {
            name: when(col("_found"), col(name)).otherwise(missing_key_error)
            for name in self.table.frame.columns
            if name not in self.keys
        }
        return (
            lookup_join(dataset, flagged_table, self.keys)
            .withColumns(validated_cols)
            .drop("_found")
        )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_col: str | None
) -> DataFrame:
    """Left join with hot keys salted. The result is exact; sampling only sets the salt counts."""
    rows_per_task = TASK_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    key_hash = xxhash64(*[col(key).try_cast(dict(df.dtypes)[key]) for key in keys])
    hot_keys = materialize(
        df.select(key_hash.alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .agg(ceil(count("*") / (rows_per_task * fraction)).cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    if hot_keys.rows == 0:
        return df.join(lookup_df.hint("merge"), list(keys), "left")

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            broadcast(hot_keys.frame), key_hash == col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    num_salts = coalesce("_salts", lit(1))
    hash_cols = (
        [id_col]
        if id_col
        else [name for name, dtype in df.dtypes if "map<" not in dtype]
    )
    salted_df = add_salt(df, hash_bucket(num_salts, *hash_cols))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], "left")

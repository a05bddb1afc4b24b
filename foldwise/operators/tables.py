"""Helpers to create, union, deduplicate and compare DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.numeric import nan_to_null


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small report DataFrame via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union named DataFrames, prepending a column with each row's source name."""
    tagged_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
    return union_all(tagged_dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by``. Nulls sort lowest.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def compare_tables(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return a one-row summary of whether two DataFrames are equal, ignoring row order.

    Rows are compared as multisets on the common columns, with NaN treated as null.
    ``only_left`` and ``only_right`` count the unmatched rows. Both are computed in one shuffle.
    """
    same_columns = lit(dict(left_df.dtypes) == dict(right_df.dtypes))
    common_cols = [name for name in left_df.columns if name in right_df.columns]
    signed_df = union_all(
        nan_to_null(df.select(*common_cols)).withColumn("_sign", lit(sign))
        for df, sign in ((left_df, 1), (right_df, -1))
    )
    count_diffs_df = signed_df.groupBy(*common_cols).agg(
        F.sum("_sign").alias("_surplus")
    )
    only_left, only_right = (
        coalesce(F.sum(greatest(sign * col("_surplus"), lit(0))), lit(0))
        for sign in (1, -1)
    )
    return count_diffs_df.agg(
        same_columns.alias("same_columns"),
        only_left.alias("only_left"),
        only_right.alias("only_right"),
        (same_columns & (only_left == 0) & (only_right == 0)).alias("is_equal"),
    )

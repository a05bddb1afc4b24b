"""Row numbering in sort order, without a window over an entire table or group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from foldwise.runtime.scratch import MaterializedTable, materialize

ROW_INDEX_COL = "_before"
GROUP_SIZE_COL = "_total"


def compute_row_positions(
    df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> MaterializedTable:
    """Add ``ROW_INDEX_COL``, the zero-based index within the group, and ``GROUP_SIZE_COL``.

    ``order_by`` must be unique within a group. One shuffle sorts the rows into range partitions of
    similar size, so a large group spans many tasks. Each task numbers its own rows, and only the
    per-partition row counts are combined to compute the offsets.
    """
    sorted_df = df.repartitionByRange(*partition_by, *order_by).sortWithinPartitions(
        *partition_by, *order_by
    )
    numbered = materialize(
        sorted_df.withColumns(
            {
                "_group": struct(*partition_by or [lit(0)]),
                "_range": spark_partition_id(),
                "_counter": monotonically_increasing_id(),
            }
        )
    )

    range_keys = ["_group", "_range"]
    group_window = Window.partitionBy("_group")
    range_sizes_df = numbered.frame.groupBy(*range_keys).agg(
        count("*").alias("length"), F.max("_counter").alias("last")
    )
    offset = F.sum("length").over(group_window.orderBy("_range")) - 1 - col("last")
    offsets_df = range_sizes_df.select(
        *range_keys,
        offset.alias("_shift"),
        F.sum("length").over(group_window).alias(GROUP_SIZE_COL),
    )
    row_index = (col("_counter") + col("_shift")).alias(ROW_INDEX_COL)
    joined_df = numbered.frame.join(materialize(offsets_df).for_join, range_keys)
    return numbered.view(joined_df.select(*df.columns, row_index, GROUP_SIZE_COL))


def with_positional_columns(
    df: DataFrame,
    columns: dict[str, Column],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns``, which are expressions over ``ROW_INDEX_COL`` and ``GROUP_SIZE_COL``.

    ``partition_by`` and ``order_by`` together must form a unique, non-null key. Only the key
    columns are sorted; the remaining columns are shuffled at most once, to join the new columns.
    """
    keys = [*partition_by, *order_by]
    positions = compute_row_positions(df.select(*keys), order_by, partition_by)
    derived = positions.view(
        positions.frame.withColumns(columns).drop(ROW_INDEX_COL, GROUP_SIZE_COL)
    )
    result_df = (
        derived.frame
        if set(df.columns) == set(keys)
        else df.join(derived.for_join, keys)
    )
    return result_df.select(*df.columns, *columns)


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_positional_columns(
        df, {output_col: col(ROW_INDEX_COL) + 1}, order_by, partition_by
    )


def take_top_n(
    df: DataFrame, n: int, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    sorted_rows = sort_array(
        collect_list(struct(struct(*order_by), struct("*").alias("row")))
    )
    numbered_df = top_df.agg(sorted_rows.alias("rows")).select(posexplode("rows"))
    return numbered_df.select((col("pos") + 1).alias(output_col), "col.row.*")

"""Partition an ordered table into contiguous shards, minimizing the maximum shard size.

Groups of rows are never split. Cumulative sizes are computed in Spark; the binary search on capacity
fetches only the boundaries near its split points, so driver memory does not grow with the table.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from foldwise.operators.lookup import lookup_join
from foldwise.operators.ordering import ROW_INDEX_COL, compute_row_positions
from foldwise.runtime.scratch import MaterializedTable, materialize, temporary_tables

# Maximum number of subranges that one lookup splits a range of groups into.
_FAN_OUT = 256


def with_shards(
    rows: DataFrame, num_shards: int, size_col: str, group_col: str, order_col: str
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (the row's position in its shard), both zero-based.

    Groups are sorted by their minimum ``order_col``, and each shard is a contiguous range of groups.
    A group that exceeds the capacity gets its own shard, so that it does not skew the others. No
    shard is empty unless there are fewer groups than shards.

    Rows with a null group key form one group, null sort keys come first, and null or negative sizes
    count as 0. Duplicate rows each get a slot. All columns are shuffled, so drop wide ones first.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    with temporary_tables() as scope:
        keyed_df = materialize(
            rows.select(
                struct("*").alias("row"),
                struct(col(group_col).alias("value")).alias("group"),
                col(order_col).alias("order"),
                greatest(col(size_col).cast("long"), lit(0)).alias("size"),
            )
        ).frame
        group_sizes_df = keyed_df.groupBy("group").agg(
            F.min("order").alias("first"), F.sum("size").alias("size")
        )
        ranked_groups = _with_cumulative_sizes(group_sizes_df)
        shard = _find_shard(
            col("rank"), find_minimax_boundaries(ranked_groups, num_shards)
        ).alias("shard")
        shard_lookup = ranked_groups.view(
            ranked_groups.frame.select("group", "rank", shard)
        )
        assigned_df = lookup_join(keyed_df, shard_lookup, ["group"]).drop("group")
        indexed_df = compute_row_positions(
            assigned_df, ["rank", "order"], ["shard"]
        ).frame
        output_row = (
            col("row")
            .withField("shard", col("shard"))
            .withField("slot", col(ROW_INDEX_COL))
        )
        return scope.keep(
            materialize(indexed_df.select(output_row.alias("row")).select("row.*"))
        ).frame


def write_shards(
    assigned_df: DataFrame, output_dir: str, file_rows: int = 100_000
) -> None:
    """Write a new Parquet table partitioned by shard, spreading each shard over multiple tasks."""
    repartitioned_df = assigned_df.repartition("shard", floor(col("slot") / file_rows))
    writer = repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", file_rows).parquet(output_dir)


def find_minimax_boundaries(
    ranked_groups: MaterializedTable, num_shards: int
) -> list[int]:
    """Return the group ranks to split after in order to minimize the maximum shard size.

    ``ranked_groups`` has a one-based ``rank``, a ``size`` and the cumulative size ``end``.

    The greedy feasibility check may split anywhere in a range whose boundaries are not cached, so it
    gives a lower bound on the capacity. The ranges it splits are then fetched at finer granularity.
    Once all splits fall on actual group boundaries, the capacity is feasible and therefore minimal.
    """
    if ranked_groups.rows <= num_shards:
        return list(range(1, ranked_groups.rows))
    cache = _BoundaryCache(ranked_groups)
    # Only the largest groups can exceed a feasible capacity, so the check needs their boundaries.
    largest_groups_df = ranked_groups.frame.orderBy(desc("size"), "rank").limit(
        num_shards
    )
    for rank, size, end in largest_groups_df.select("rank", "size", "end").collect():
        cache.add([(rank - 1, end - size), (rank, end)])

    while True:
        capacity = bisect.bisect_left(
            range(cache.total),
            True,
            key=lambda size: cache.greedy(size, num_shards)[-1] == cache.total,
        )
        split_offsets = cache.greedy(capacity, num_shards)[:-1]
        if not cache.look_up_around(split_offsets):
            ranks = (cache.ranks[cache.last_within(offset)] for offset in split_offsets)
            return [
                min(rank, ranked_groups.rows - (num_shards - 1 - index))
                for index, rank in enumerate(ranks)
            ]


class _BoundaryCache:
    """Driver-side cache of group boundaries, with the group count and cumulative size at each."""

    def __init__(self, ranked_groups: MaterializedTable) -> None:
        self._line = ranked_groups.frame.select("rank", "end")
        self.ranks, self.ends = (0,), (0,)
        self.add(self._line.filter(col("rank") == ranked_groups.rows).collect())
        self.total = self.ends[-1]

    def add(self, boundaries: Iterable[tuple[int, int]]) -> None:
        merged = {*zip(self.ranks, self.ends), *map(tuple, boundaries)}
        self.ranks, self.ends = zip(*sorted(merged))

    def last_within(self, size: int) -> int:
        return bisect.bisect_right(self.ends, size) - 1

    def greedy(self, capacity: int, num_shards: int) -> list[int]:
        """Fill shards greedily and return their end offsets. An oversized group gets its own shard."""
        split_offsets = [0]
        for _ in range(num_shards):
            offset = min(split_offsets[-1] + capacity, self.total)
            index = self.last_within(offset)
            if offset < self.total and self.ranks[index + 1] == self.ranks[index] + 1:
                offset = (
                    self.ends[index]
                    if self.ends[index] > split_offsets[-1]
                    else self.ends[index + 1]
                )
            split_offsets.append(offset)
        return split_offsets[1:]

    def look_up_around(self, split_offsets: Sequence[int]) -> bool:
        """Subdivide the ranges containing these offsets in one scan; return whether there were any."""
        range_indices = {
            index
            for offset in split_offsets
            if self.ends[index := self.last_within(offset)] < offset
        }
        sequence_exprs = []
        for low, high in (
            (self.ranks[index], self.ranks[index + 1]) for index in range_indices
        ):
            stride = 1
            while stride * _FAN_OUT < high - low:
                stride *= _FAN_OUT
            sequence_exprs.append(f"sequence({low}L, {high}L, {stride}L)")
        if sequence_exprs:
            ranks_df = self._line.sparkSession.sql(
                f"SELECT explode(concat({', '.join(sequence_exprs)})) rank"
            )
            self.add(self._line.join(broadcast(ranks_df), "rank").collect())
        return bool(sequence_exprs)


def _with_cumulative_sizes(group_sizes_df: DataFrame) -> MaterializedTable:
    """Add ``rank`` and cumulative size ``end``, using per-partition running totals plus offsets."""
    partitioned_df = group_sizes_df.repartitionByRange("first", "group").withColumn(
        "range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df).frame
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = partitioned_df.groupBy("range").agg(
        count("*").alias("groups"), F.sum("size").alias("size")
    )
    offsets_df = totals_df.select(
        "range",
        coalesce(F.sum("groups").over(preceding_window), lit(0)).alias("groups_before"),
        coalesce(F.sum("size").over(preceding_window), lit(0)).alias("size_before"),
    )
    partition_window = Window.partitionBy("range").orderBy("first", "group")
    return materialize(
        partitioned_df.join(materialize(offsets_df).for_join, "range").select(
            "group",
            "size",
            (col("groups_before") + row_number().over(partition_window)).alias("rank"),
            (col("size_before") + F.sum("size").over(partition_window)).alias("end"),
        )
    )


def _find_shard(rank: Column, boundaries: Sequence[int], first: int = 0) -> Column:
    """Return the shard index for ``rank`` by binary search over the sorted boundaries."""
    if not boundaries:
        return lit(first)
    middle = len(boundaries) // 2
    right_branch = _find_shard(rank, boundaries[middle + 1 :], first + middle + 1)
    return when(
        rank <= boundaries[middle], _find_shard(rank, boundaries[:middle], first)
    ).otherwise(right_branch)

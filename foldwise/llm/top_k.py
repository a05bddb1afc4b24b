"""Exact top-k inner product search using histogram-based radix selection.

Scores are computed tile by tile and never stored or shuffled. Each pass builds a per-query
histogram of the next bits of the scores that match the known prefix of the kth highest score. Once
that score is fully resolved, a final pass selects the scores above it and as many ties as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from foldwise.functions.numeric import hash_bucket
from foldwise.runtime.arrow import to_matrix
from foldwise.runtime.groups import distribute_groups
from foldwise.runtime.limits import block_capacity
from foldwise.runtime.scratch import MaterializedTable, materialize, temporary_tables
from foldwise.runtime.tasks import task_count

# Number of scores a task holds in memory at a time.
_SCORES_PER_BATCH = 1 << 20

# A double represents integers of up to this many bits exactly, so the faster float matmul is exact.
_EXACT_DOUBLE_BITS = 53

_Columns = dict[str, np.ndarray]


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, mapping non-finite values to null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
    bits_per_pass: int = 10,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``candidate_id`` and ``score``.

    Ids and vector components must be integers. Ties are broken by the smaller id, and a query with
    fewer than ``k`` candidates returns all of them. Rows with a null id, vector or component are
    dropped, and shorter vectors are zero-padded. Queries are deduplicated; duplicate candidates can
    occupy multiple ranks. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with temporary_tables() as scope:
        query_table = _store_with_row_ids(
            _filter_valid_vectors(queries, id_col, vector_col).distinct()
        )
        tiling = _Tiling.of(
            query_table,
            _store_with_row_ids(_filter_valid_vectors(candidates, id_col, vector_col)),
            skip_own_id,
        )

        # ``prefix`` holds the resolved leading bits of the kth score, and ``wanted`` is that
        # score's descending rank among the scores that share the prefix.
        state = query_table.frame.withColumns(
            {"prefix": lit(0).cast("long"), "wanted": lit(k)}
        )
        for unknown_bits in range(tiling.score_bits, 0, -bits_per_pass):
            bits = min(bits_per_pass, unknown_bits)
            counts = tiling.scan(
                state, partial(_histograms, unknown_bits, bits), "row", "bin", "n"
            )
            state = materialize(_narrow_score_range(state, counts, bits)).frame

        matches = tiling.scan(
            state, _winners, "row", "query_id", "candidate_id", "level"
        )
        rank_window = Window.partitionBy("row").orderBy(desc("level"), "candidate_id")
        rank = row_number().over(rank_window)
        score = col("level") - tiling.zero_level
        ranked = matches.select(
            "query_id", rank.alias("rank"), "candidate_id", score.alias("score")
        )
        return scope.keep(materialize(ranked.filter(col("rank") <= k))).frame


@dataclass(frozen=True)
class _Tiling:
    """A grid of query blocks by candidate blocks. Rows are hashed by row id to avoid data skew."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    width: int
    score_bits: int
    skip_own_id: bool

    @classmethod
    def of(
        cls,
        queries: MaterializedTable,
        candidates: MaterializedTable,
        skip_own_id: bool,
    ) -> _Tiling:
        spark = queries.frame.sparkSession
        (query_width, query_norm), (width, norm) = _max_dimension_and_norm(
            queries
        ), _max_dimension_and_norm(candidates)
        score_bits = math.ceil(1.001 * query_norm * norm).bit_length() + 1
        if score_bits > 63:
            raise ValueError(
                "inner products of these vectors may not fit 64-bit integers"
            )
        width = max(width, query_width)
        capacity = block_capacity(spark, width)
        query_blocks = max(1, math.ceil(queries.rows / capacity))
        candidate_blocks = math.ceil(
            max(candidates.rows / capacity, task_count(spark) / query_blocks)
        )
        return cls(
            candidates.frame,
            query_blocks,
            candidate_blocks,
            width,
            score_bits,
            skip_own_id,
        )

    @property
    def zero_level(self) -> int:
        """The offset added to a score to make it non-negative. The offset score is its level."""
        return 1 << (self.score_bits - 1)

    def scan(
        self, queries: DataFrame, summarize: Callable, *output_cols: str
    ) -> DataFrame:
        """Run ``summarize(queries, candidate ids, levels)`` per tile and return its long columns."""
        iter_levels = partial(_iter_score_levels, self.zero_level, self.skip_own_id)
        empty_table = pa.schema(
            [(name, pa.int64()) for name in output_cols]
        ).empty_table()

        def scan_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            summaries = [
                pa.table(summarize(*batch))
                for batch in iter_levels(query_block, candidate_block)
            ]
            return pa.concat_tables([empty_table, *summaries])

        grid_cols = self.candidate_blocks
        grid_rows = self.query_blocks
        query_groups = self._dealt(
            queries,
            grid_rows,
            grid_cols,
            lambda block, replica: block * grid_cols + replica,
        )
        candidate_groups = self._dealt(
            self.candidates,
            grid_cols,
            grid_rows,
            lambda block, replica: replica * grid_cols + block,
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            scan_tile, ", ".join(f"{n} long" for n in output_cols)
        )

    def _dealt(
        self, df: DataFrame, num_blocks: int, num_replicas: int, get_tile_id: Callable
    ) -> GroupedData:
        padding = array_repeat(lit(0).cast("long"), self.width - size("vector"))
        replicated = df.withColumn("vector", concat("vector", padding)).withColumn(
            "tile", explode(sequence(lit(0).cast("long"), lit(num_replicas - 1)))
        )
        block_id = hash_bucket(num_blocks, "row").cast("long")
        tiled = replicated.withColumn("tile", get_tile_id(block_id, col("tile")))
        return distribute_groups(tiled, ["tile"], num_blocks * num_replicas)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(col(id_col).cast("long"), col(vector_col).cast("array<long>"))
    return typed.toDF("id", "vector").filter(
        isnotnull("id") & forall("vector", isnotnull)
    )


def _store_with_row_ids(df: DataFrame) -> MaterializedTable:
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def _max_dimension_and_norm(vectors: MaterializedTable) -> tuple[int, float]:
    """Return the maximum dimension and maximum L2 norm across all vectors."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    width, max_norm = vectors.frame.agg(
        F.max(size("vector")), F.max(sqrt(squared_norm))
    ).first()
    return width or 1, max_norm or 0.0


def _iter_score_levels(
    zero_level: int, skip_own_id: bool, queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[_Columns, np.ndarray, np.ndarray]]:
    """Yield (query batch, sorted candidate ids, levels). Excluded pairs have level -1."""
    if not len(candidates):
        return
    dtype = np.float64 if zero_level.bit_length() <= _EXACT_DOUBLE_BITS else np.int64
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    matrix = to_matrix(candidates["vector"], dtype).T
    batch_size = max(1, _SCORES_PER_BATCH // max(len(ids), 1024))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        query_cols = {
            name: batch[name].to_numpy() for name in ("row", "id", "prefix", "wanted")
        }
        levels = (to_matrix(batch["vector"], dtype) @ matrix).astype(
            np.int64
        ) + zero_level
        if skip_own_id:
            levels[query_cols["id"][:, None] == ids] = -1
        yield query_cols, ids, levels


def _histograms(
    unknown: int, bits: int, queries: _Columns, ids: np.ndarray, levels: np.ndarray
) -> _Columns:
    """Return the non-empty histogram bins for each query.

    Bins below the tile's local top ``wanted`` are pruned, since they cannot contain the kth score.
    """
    matches_prefix = levels >> unknown == queries["prefix"][:, None]
    bins = levels[matches_prefix] >> (unknown - bits) & ((1 << bits) - 1)
    match_query_idx = np.repeat(np.arange(len(levels)), matches_prefix.sum(axis=1))
    counts = np.bincount(match_query_idx << bits | bins, minlength=len(levels) << bits)
    counts = counts.reshape(len(levels), -1)
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (count_above < queries["wanted"][:, None])
    )
    return {
        "row": queries["row"][query_idx],
        "bin": bin_idx,
        "n": counts[query_idx, bin_idx],
    }


def _narrow_score_range(state: DataFrame, counts: DataFrame, bits: int) -> DataFrame:
    """Narrow each query's search to the global histogram bin that contains its kth score."""
    totals = counts.groupBy("row", "bin").agg(F.sum("n").alias("n"))
    histograms = totals.groupBy("row").agg(
        sort_array(collect_list(struct("bin", "n")), asc=False).alias("bins")
    )

    def advance_bin(acc: Column, entry: Column) -> Column:
        count_above = acc.above + acc.n
        next_bin = struct(
            entry.bin.alias("bin"), count_above.alias("above"), entry.n.alias("n")
        )
        return when(count_above < col("wanted"), next_bin).otherwise(acc)

    initial = struct(
        *[lit(0).cast("long").alias(name) for name in ("bin", "above", "n")]
    )
    with_kth_bin = state.join(histograms, "row").withColumn(
        "place", aggregate("bins", initial, advance_bin)
    )
    updates = {
        "prefix": shiftleft("prefix", bits) + col("place.bin"),
        "wanted": col("wanted") - col("place.above"),
    }
    return with_kth_bin.withColumns(updates).select(*state.columns)


def _winners(queries: _Columns, ids: np.ndarray, levels: np.ndarray) -> _Columns:
    """Select candidates above the kth level, plus up to ``wanted`` ties with the smallest ids."""
    kth_level = queries["prefix"][:, None]
    is_tied = levels == kth_level
    is_selected = (levels > kth_level) | (
        is_tied & (is_tied.cumsum(axis=1) <= queries["wanted"][:, None])
    )
    query_idx, candidate_idx = np.nonzero(is_selected)
    return {
        "row": queries["row"][query_idx],
        "query_id": queries["id"][query_idx],
        "candidate_id": ids[candidate_idx],
        "level": levels[is_selected],
    }

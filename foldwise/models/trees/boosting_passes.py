"""Spark jobs that train boosted trees on binned row counts, using one code path at any scale.

The counts are partitioned into blocks of bounded size. For each tree level, one job aggregates the
blocks' gradient histograms for all folds and candidates. When there are fewer blocks than cores,
the blocks are replicated and the candidates are distributed across the replicas (column ``lane``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, explode, lit

from foldwise.functions.numeric import hash_bucket, integer_divide
from foldwise.models.base import TrainingShape
from foldwise.models.trees.binning import bin_matrix
from foldwise.models.trees.gradient_steps import (
    BinLayout,
    Block,
    Booster,
    BoostingParams,
    find_best_splits,
)
from foldwise.models.trees.nodes import Trees
from foldwise.operators.splits import SPLIT_COL
from foldwise.runtime.blocks import (
    IterativeStateCache,
    cached_blocks,
    with_worker_gc_freeze,
    sum_large_by_key,
)
from foldwise.runtime.limits import block_capacity
from foldwise.runtime.sharing import scoped_broadcast
from foldwise.runtime.tasks import task_count

# The number of tree levels between refreshes of the row scores cached with each block.
_LEVELS_PER_REFRESH = 18

# The number of full blocks whose histograms a task combines map-side before emitting them.
_BLOCKS_PER_TASK = 16

# ((split, replica), block, row scores)
_ScoredBlock = tuple[tuple[int, int], Block, np.ndarray | int]


def fit_boosted_trees(
    counts_df: DataFrame,
    shapes: dict[int, TrainingShape],
    layouts: dict[int, BinLayout],
    variants: Sequence[BoostingParams],
) -> dict[int, list[Trees]]:
    """Fit trees for each split and variant from the ``count`` per ``bins`` and ``label``."""
    spark = counts_df.sparkSession
    num_cores = task_count(counts_df.sparkSession)
    sizes_in_blocks = [
        shape.rows / block_capacity(spark, shape.width) for shape in shapes.values()
    ]
    num_blocks = math.ceil(max(sizes_in_blocks, default=1))
    num_replicas = max(
        1, min(len(variants), num_cores // (num_blocks * max(len(shapes), 1)))
    )
    target_tasks = max(num_cores, math.ceil(sum(sizes_in_blocks) / _BLOCKS_PER_TASK))
    num_tasks = min(num_blocks * len(shapes) * num_replicas, target_tasks)
    split_idx = array_position(lit(list(shapes)).cast("array<int>"), col(SPLIT_COL)) - 1
    block_id = (split_idx * num_replicas + col("lane")) * num_blocks + hash_bucket(
        num_blocks, "bins"
    )
    # A task emits one histogram per fit it holds blocks for, so assign it consecutive blocks.
    task_id = integer_divide(
        block_id * num_tasks, max(num_blocks * len(shapes) * num_replicas, 1)
    )
    blocks_df = counts_df.withColumn("lane", explode(lit(list(range(num_replicas)))))
    blocks_df = blocks_df.withColumn("block", block_id * num_tasks + task_id)
    depth_order = sorted(range(len(variants)), key=lambda i: variants[i].max_depth)
    variants_by_replica = [
        [variants[i] for i in depth_order[replica::num_replicas]]
        for replica in range(num_replicas)
    ]
    boosters = {
        (split, replica): Booster(replica_variants, layouts[split], len(shape.classes))
        for split, shape in shapes.items()
        for replica, replica_variants in enumerate(variants_by_replica)
    }

    with ExitStack() as stack, IterativeStateCache(spark) as state_cache:
        metadata_bc = stack.enter_context(scoped_broadcast(spark, (shapes, layouts)))
        build_block = partial(_block, metadata_bc)
        scored_rdd = stack.enter_context(
            cached_blocks(blocks_df, ["block"], num_tasks, build_block)
        )
        stage_offsets = dict.fromkeys(boosters, 0)
        while not all(booster.done for booster in boosters.values()):
            new_stages = {
                key: booster.stages[stage_offsets[key] :]
                for key, booster in boosters.items()
            }
            stage_offsets = {
                key: len(booster.stages) for key, booster in boosters.items()
            }
            rescore = partial(
                _update_scores, stack.enter_context(scoped_broadcast(spark, new_stages))
            )
            scored_rdd = state_cache.add(scored_rdd.map(rescore))
            for _ in range(_LEVELS_PER_REFRESH):
                updates = {
                    key: (
                        booster.stages[stage_offsets[key] :],
                        booster.growing,
                        booster.first_open,
                        booster.open_trees,
                    )
                    for key, booster in boosters.items()
                    if not booster.done
                }
                if not updates:
                    break
                size_bytes = min(num_blocks, num_tasks) * sum(
                    boosters[key].histogram_bytes for key in updates
                )
                histograms_rdd = scored_rdd.flatMap(partial(_histograms, updates))
                params = {key: boosters[key].open_rules for key in updates}
                for key, best_splits in _select_splits(
                    histograms_rdd, params, metadata_bc, num_blocks, size_bytes
                ).items():
                    boosters[key].extend(best_splits)
            state_cache.keep_latest()

    trees_by_split = {split: [None] * len(variants) for split in shapes}
    for (split, replica), booster in boosters.items():
        for i, trees in zip(depth_order[replica::num_replicas], booster.results()):
            trees_by_split[split][i] = trees
    return trees_by_split


def _select_splits(
    histograms_rdd: RDD, params: dict, problem: Broadcast, blocks: int, size: int
) -> dict:
    """Find the best splits for each fit's open nodes, skipping aggregation for a single block."""

    def find_splits(
        key: tuple[int, int], sums: np.ndarray, offset: int = 0
    ) -> np.ndarray:
        (split, _), (_, layouts) = key, problem.value
        return find_best_splits(
            sums, params[key][offset : offset + len(sums)], layouts[split]
        )

    if blocks > 1:
        return sum_large_by_key(histograms_rdd, size, find_splits)
    return dict(
        with_worker_gc_freeze(histograms_rdd)
        .map(lambda item: (item[0], find_splits(*item)))
        .collect()
    )


def _block(problem: Broadcast, rows: pa.Table) -> _ScoredBlock:
    """Build a block of class counts per bin combination, ordered deterministically for retries."""
    split = rows[SPLIT_COL][0].as_py()
    replica = rows["lane"][0].as_py()
    shape, layout = (by_split[split] for by_split in problem.value)
    packed_bins = bin_matrix(rows["bins"]).view(f"V{shape.width}").ravel()
    unique_bins, inverse_indices = np.unique(packed_bins, return_inverse=True)
    counts = np.zeros((len(shape.classes), len(unique_bins)))
    counts[np.searchsorted(shape.classes, rows["label"]), inverse_indices] = rows[
        "count"
    ]
    return (
        (split, replica),
        Block(unique_bins.view(np.uint8).reshape(-1, shape.width), counts, layout),
        0,
    )


def _update_scores(finished: Broadcast, item: _ScoredBlock) -> _ScoredBlock:
    key, block, scores = item
    return key, block, scores + block.scores(finished.value[key])


def _histograms(
    news: dict[tuple, tuple], item: _ScoredBlock
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield a block's gradient histograms for the open nodes of its fit.

    ``news`` maps each active fit to the stages completed since the last refresh, the stage in
    progress, and that stage's first open node and open trees.
    """
    key, block, scores = item
    if key in news:
        new_stages, current_stage, first_open, open_trees = news[key]
        *new_stages, current_stage = (
            replace(stage, roots=stage.roots[open_trees])
            for stage in (*new_stages, current_stage)
        )
        nodes = current_stage.leaves(block.bins)
        scores = scores[open_trees] if np.ndim(scores) else np.zeros(nodes.shape)
        gradients = block.gradients(scores + block.scores(new_stages))
        yield key, block.histograms(
            gradients, nodes, range(first_open, len(current_stage.left))
        )

"""Spark jobs that train a forest on a table of any size, one wave of trees at a time.

Binned rows stay in their blocks, which track each row's current node in every tree of the wave. In
each pass, blocks shuffle class histograms to the reducers for those nodes, which aggregate them,
select splits and return routing updates. Nodes small enough for a single task are deferred until
the passes end, then shuffled to the tasks that build their subtrees (see ``subtrees``).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.hashing import mix64
from foldwise.functions.numeric import hash_bucket
from foldwise.models.trees.binning import MAX_BIN_EDGES, bin_matrix
from foldwise.models.trees.histograms import (
    OPEN,
    SMALL,
    STUCK,
    RoutingUpdate,
    SplitDecisions,
    Frontier,
    NodeSplitter,
    child_keys,
    downcast_counts,
    start_offsets,
)
from foldwise.models.trees.nodes import Trees
from foldwise.models.trees.subtrees import SubtreeInputs, finish_subtrees
from foldwise.operators.splits import SPLIT_COL
from foldwise.runtime.blocks import (
    IterativeStateCache,
    cached_blocks,
    with_worker_gc_freeze,
)
from foldwise.runtime.limits import TASK_ROWS, block_capacity
from foldwise.runtime.parcels import deserialize_compressed, serialize_compressed
from foldwise.runtime.scratch import MaterializedTable, extend, materialize
from foldwise.runtime.sharing import scoped_broadcast
from foldwise.runtime.tasks import task_count

# Trees are batched to scan about this many table values per level, with at least one tree per
# batch. Each batch is assembled by one task and stored as one row.
_VALUES_AT_ONCE = 1 << 21

# Waves are sized to scan about this many values per block per level. This bounds each block's
# state and shuffle output regardless of the number of trees in the forest.
_VALUES_PER_WAVE = 1 << 24

# Approximate task input per tree, in full blocks of histograms or rows respectively.
_BLOCKS_PER_SPLIT_TASK = 32
_BLOCKS_PER_SUBTREE_TASK = 4

# A binned value takes one byte, so a subtree task may take more rows if they fit in this budget.
_BYTES_PER_SUBTREE_TASK = 96 << 20

# Passes per Spark job. The blocks from every pass stay cached until the job ends.
_PASSES_PER_JOB = 3

# The probability that a row's bootstrap weight exceeds this cap is below 1e-13.
_MAX_BOOTSTRAP_WEIGHT = 15

_SCHEMA = f"{SPLIT_COL} int, batch int, numbers array<long>, gains array<double>, trees binary"


def bootstrap_weights(
    row_seeds: np.ndarray, tree_ids: np.ndarray, rate: float | None
) -> np.ndarray:
    """Return deterministic Poisson weights per tree and row, or all ones if ``rate`` is None."""
    if rate is None:
        return np.ones((len(tree_ids), len(row_seeds)), np.int8)
    pmf = [
        math.exp(-rate) * rate**n / math.factorial(n)
        for n in range(_MAX_BOOTSTRAP_WEIGHT)
    ]
    hashes = mix64(
        row_seeds.view(np.uint64) + mix64(tree_ids.astype(np.uint64))[:, None]
    )
    return np.searchsorted(np.cumsum(pmf), hashes / 2.0**64).astype(np.int8)


@dataclass(frozen=True)
class _BlockState:
    """A block's rows and its open nodes, keyed by tree batch and reducer group.

    Odd groups hold stuck nodes. With few blocks, each is replicated into lanes that divide up the
    batches to keep all cores busy. ``small`` holds the nodes that need no further passes.
    """

    split: int
    bins: np.ndarray
    labels: np.ndarray
    frontiers: dict[int, dict[int, Frontier]]
    small: dict[int, list[Frontier]]


class _Block(NamedTuple):
    number: int
    empty_lane: _BlockState
    draws: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class ForestTrainer:
    """Trains one forest of ``trees`` trees per data split from a table of binned rows.

    Each row has ``bins``, a ``label``, a sampling seed (``draw``) and a frequency (``copies``).

    Attributes:
        rows: The number of rows in the largest split.
        share: The bootstrap sampling rate per tree, or None to disable bootstrapping.
    """

    rules: dict[int, NodeSplitter]
    classes: list[int]
    rows: int
    trees: int
    share: float | None
    seed: int
    small_rows: int = 1
    cores: int = 1
    blocks: int = 1
    lanes: int = 1
    batches: int = 1
    waves: int = 1

    def run(
        self, binned_df: DataFrame, edges: dict[int, list[np.ndarray]]
    ) -> MaterializedTable:
        """Train and return a row per batch: ``trees``, their ``numbers`` and feature ``gains``."""
        spark = binned_df.sparkSession
        plan = self._laid_out(spark)
        bucketed_df = binned_df.withColumn("block", hash_bucket(plan.blocks, "draw"))
        with (
            scoped_broadcast(spark, edges) as edges_bc,
            cached_blocks(
                bucketed_df, ["block", SPLIT_COL], plan._tasks, plan._block
            ) as blocks,
        ):
            forest = None
            for batches in np.array_split(np.arange(plan.batches), plan.waves):
                with plan._wave(spark, blocks, batches.tolist(), edges_bc) as wave_df:
                    forest = extend(forest, wave_df) if forest else materialize(wave_df)
        return forest

    @property
    def _tasks(self) -> int:
        return self.blocks * len(self.rules) * self.lanes

    @property
    def _finishers(self) -> int:
        """Number of subtree tasks across which one tree's small nodes are distributed."""
        return math.ceil(self.rows / self.small_rows)

    def _laid_out(self, spark: SparkSession) -> ForestTrainer:
        widest = max(self.rules.values(), key=lambda splitter: splitter.width)
        block_rows = block_capacity(spark, widest.width)
        blocks = math.ceil(self.rows / block_rows)
        num_values = self.trees * self.rows * widest.tries
        batches = min(self.trees, math.ceil(num_values / _VALUES_AT_ONCE))
        cores = task_count(spark)
        lanes = min(batches, max(1, cores // (blocks * len(self.rules))))
        batches = min(self.trees, math.ceil(batches / lanes) * lanes)
        row_budget = min(TASK_ROWS.of(spark), _BYTES_PER_SUBTREE_TASK // widest.width)
        max_subtree_rows = max(_BLOCKS_PER_SUBTREE_TASK * block_rows, row_budget)
        # Without passes, no histograms are shuffled and a block only stores row indices per tree.
        state_size = (
            num_values
            if self.rows > max_subtree_rows
            else self.trees * self.rows * min(widest.tries, 8)
        )
        waves = min(
            batches, math.ceil(state_size / (blocks * lanes * _VALUES_PER_WAVE))
        )
        plan = replace(self, small_rows=max_subtree_rows, cores=cores, blocks=blocks)
        return replace(plan, lanes=lanes, batches=batches, waves=waves)

    @contextmanager
    def _wave(
        self, spark: SparkSession, blocks: RDD, batches: list[int], edges: Broadcast
    ) -> Iterator[DataFrame]:
        """Yield the output rows for ``batches``, then release their cached and shuffle data."""
        max_tasks = self._tasks * math.ceil(_VALUES_PER_WAVE / _VALUES_AT_ONCE)
        num_rows = len(batches) * len(self.rules)
        split_index = {split: i for i, split in enumerate(self.rules)}
        # Trees with small roots need the same rows, so shuffle them once per bucket of batches.
        num_buckets = len(batches)
        if self._finishers == 1:
            num_buckets = min(
                num_buckets, math.lcm(self.cores, len(split_index)) // len(split_index)
            )
        batch_buckets = {batch: i % num_buckets for i, batch in enumerate(batches)}
        num_groups = num_buckets * len(split_index) * self._finishers

        def partition_by_batch(key: tuple) -> int:
            split, batch = key
            return split_index[split] * len(batches) + batch

        def partition_by_bucket(key: tuple) -> int:
            split, bucket, group = key
            return (
                group * len(split_index) + split_index[split]
            ) * num_buckets + bucket

        with IterativeStateCache(spark) as state_cache:
            replicas = (
                with_worker_gc_freeze(blocks)
                .flatMap(self._in_lanes)
                .partitionBy(self._tasks)
            )
            lanes, levels = (
                with_worker_gc_freeze(replicas).mapValues(
                    partial(self._planted, batches)
                ),
                [],
            )
            if self._finishers > 1:
                lanes, levels = self._passes(state_cache, lanes)
            subtree_inputs = with_worker_gc_freeze(lanes).flatMap(
                partial(self._handed_over, batch_buckets)
            )
            by_bucket = subtree_inputs.groupByKey(
                min(num_groups, max_tasks), partition_by_bucket
            )
            decisions = with_worker_gc_freeze(by_bucket).flatMap(self._finished)
            if levels:
                decisions += (
                    spark.sparkContext.union(levels).coalesce(self._tasks).keys()
                )
            num_partitions = min(
                num_rows, max_tasks, max(self.cores, self._finishers * num_rows // 4)
            )
            by_batch = with_worker_gc_freeze(
                decisions.groupByKey(num_partitions, partition_by_batch)
            )
            tree_rows = by_batch.map(
                lambda item: self._assembled(*item[0], item[1], edges.value)
            )
            yield spark.createDataFrame(tree_rows, _SCHEMA)
        for rdd in (tree_rows, *levels):
            rdd.cleanShuffleDependencies()
        for level in levels:
            level.unpersist()

    def _passes(
        self, state_cache: IterativeStateCache, initial_lanes: RDD
    ) -> tuple[RDD, list[RDD]]:
        """Run until no large node is open. Return the lanes and per-pass decisions and updates."""
        lanes = state_cache.add(initial_lanes)
        levels = []
        num_tasks = self._tasks
        while True:
            for _ in range(_PASSES_PER_JOB):
                histograms = with_worker_gc_freeze(lanes).flatMap(self._histograms)
                decisions = with_worker_gc_freeze(histograms.groupByKey(num_tasks)).map(
                    self._decide
                )
                levels.append(decisions.persist(StorageLevel.MEMORY_AND_DISK))
                updates = decisions.flatMap(lambda item: item[1]).partitionBy(num_tasks)
                cogrouped = with_worker_gc_freeze(lanes.cogroup(updates, num_tasks))
                lanes = state_cache.add(cogrouped.mapValues(self._advanced))
            num_active = lanes.filter(
                lambda item: any(item[1].frontiers.values())
            ).count()
            state_cache.keep_latest()
            if not num_active:
                return lanes, levels

    def _block(self, rows: pa.Table) -> _Block:
        split = rows[SPLIT_COL][0].as_py()
        block = rows["block"][0].as_py()
        block_id = list(self.rules).index(split) * self.blocks + block
        bins = bin_matrix(rows["bins"])
        labels = np.searchsorted(self.classes, rows["label"])
        row_seeds = rows["draw"].to_numpy()
        counts = downcast_counts(rows["copies"].to_numpy())
        return _Block(
            block_id,
            _BlockState(split, bins, downcast_counts(labels), {}, {}),
            row_seeds,
            counts,
        )

    def _in_lanes(self, block: _Block) -> list[tuple[int, tuple[int, _Block]]]:
        return [(block.number * self.lanes + i, (i, block)) for i in range(self.lanes)]

    def _roots(self, split: int, batch: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree IDs and root node keys for a batch."""
        tree_ids = np.arange(batch, self.trees, self.batches)
        forest_seed = np.random.SeedSequence([self.seed, split]).generate_state(
            1, np.uint64
        )
        return tree_ids, mix64(forest_seed + tree_ids.astype(np.uint64))

    def _planted(self, batches: list[int], replica: tuple[int, _Block]) -> _BlockState:
        """Initialize a lane with all sampled rows at the roots of its assigned batches."""
        lane_idx, block = replica
        lane = block.empty_lane
        state = OPEN if self._finishers > 1 else SMALL
        for batch in batches[lane_idx :: self.lanes]:
            tree_ids, keys = self._roots(lane.split, batch)
            weights = (
                bootstrap_weights(block.draws, tree_ids, self.share) * block.copies
            )
            tree, rows = np.nonzero(weights)
            sizes = np.bincount(tree, minlength=len(keys))
            depths = np.zeros(len(keys), np.int16)
            roots = Frontier(
                keys, depths, sizes, downcast_counts(rows), weights[tree, rows]
            )
            lane = self._with_nodes(lane, batch, roots, np.full(len(keys), state))
        return lane

    def _with_nodes(
        self, lane: _BlockState, batch: int, nodes: Frontier, states: np.ndarray
    ) -> _BlockState:
        """Return the lane with the batch's frontier replaced and any new small nodes appended."""
        groups = self._groups(
            nodes.keys, math.ceil(self.blocks / _BLOCKS_PER_SPLIT_TASK)
        )
        reducer_groups = 2 * groups + (states == STUCK)
        large = nodes.divided(
            np.where((states == OPEN) | (states == STUCK), reducer_groups, -1)
        )
        small = lane.small.get(batch, [])
        if (is_small := (states == SMALL) & (nodes.sizes > 0)).any():
            small = [*small, nodes.only(is_small)]
        return replace(
            lane,
            frontiers=lane.frontiers | {batch: large},
            small=lane.small | {batch: small},
        )

    def _groups(self, keys: np.ndarray, num_groups: int) -> np.ndarray:
        return ((keys >> 40) % num_groups).astype(np.int32)

    def _histograms(self, item: tuple[int, _BlockState]) -> Iterator[tuple]:
        lane_id, lane = item
        for batch, groups in lane.frontiers.items():
            for group, nodes in groups.items():
                histograms = self.rules[lane.split].count(
                    nodes, lane.bins, lane.labels, group % 2
                )
                yield (lane.split, batch, group), (lane_id, histograms, nodes.sizes)

    def _decide(self, item: tuple[tuple, Iterable[tuple]]) -> tuple:
        (split, batch, group), (lane_ids, parts, sizes) = item[0], zip(*item[1])
        splitter = self.rules[split]
        decisions = splitter.choose(parts, group % 2)
        node_indices = [np.searchsorted(decisions.keys, part.keys) for part in parts]
        routing = splitter.answer(decisions)
        row_counts = np.bincount(*map(np.concatenate, (node_indices, sizes)))
        # A child's row count is bounded by both its weight and its parent's row count.
        child_totals = decisions.totals - decisions.right, decisions.right
        for states, totals in zip((routing.left, routing.right), child_totals):
            is_small = np.minimum(totals.sum(axis=1), row_counts) <= self.small_rows
            states[(states == OPEN) & is_small] = SMALL
        updates = [
            (
                lane_id,
                ((batch, group), RoutingUpdate(*(field[idx] for field in routing))),
            )
            for lane_id, idx in zip(lane_ids, node_indices)
        ]
        return ((split, batch), decisions.lasting()), updates

    def _advanced(
        self, cogrouped: tuple[Iterable[_BlockState], Iterable[tuple]]
    ) -> _BlockState:
        """Apply routing updates to move a lane's rows to their child nodes."""
        (lane,), updates = cogrouped[0], dict(cogrouped[1])
        for batch, groups in filter(lambda item: item[1], lane.frontiers.items()):
            update = RoutingUpdate(
                *map(np.concatenate, zip(*(updates[batch, group] for group in groups)))
            )
            children, states = Frontier.joined(groups.values()).children(
                update, lane.bins
            )
            lane = self._with_nodes(lane, batch, children, states)
        return lane

    def _handed_over(
        self, batch_buckets: dict[int, int], item: tuple[int, _BlockState]
    ) -> Iterator[tuple]:
        """Serialize the lane's small-node rows, keyed by split, batch bucket and subtree group."""
        lane, nodes_by_key = item[1], defaultdict(dict)
        for batch, parts in filter(lambda item: item[1], lane.small.items()):
            nodes = Frontier.joined(parts)
            for group, frontier in nodes.divided(
                self._groups(nodes.keys, self._finishers)
            ).items():
                nodes_by_key[lane.split, batch_buckets[batch], group][batch] = frontier
        for key, nodes in nodes_by_key.items():
            yield key, serialize_compressed(
                SubtreeInputs.cut_out(nodes, lane.bins, lane.labels)
            )

    def _finished(
        self, item: tuple[tuple, Iterable[bytes]]
    ) -> Iterator[tuple[tuple, SplitDecisions]]:
        (split, *_), payloads = item
        for batch, decisions in finish_subtrees(
            map(deserialize_compressed, payloads), self.rules[split]
        ):
            yield (split, batch), decisions

    def _assembled(
        self, split: int, batch: int, levels: Iterable[SplitDecisions], edges: dict
    ) -> tuple:
        """Build a batch's output row, with nodes in level order and cuts as feature values."""
        splitter, (tree_ids, roots) = self.rules[split], self._roots(split, batch)
        decisions = SplitDecisions.joined(levels)
        internal = np.flatnonzero(decisions.cut < MAX_BIN_EDGES)
        internal = internal[
            np.lexsort((decisions.keys[internal], decisions.depths[internal]))
        ]
        keys = np.concatenate(
            [roots, np.column_stack(child_keys(decisions.keys[internal])).ravel()]
        )
        key_order = np.argsort(keys)
        node_idx = key_order[np.searchsorted(keys[key_order], decisions.keys)]

        left = len(roots) + 2 * np.arange(len(internal))
        value = np.zeros((len(keys), splitter.classes))
        value[node_idx], value[left + 1] = decisions.totals, decisions.right[internal]
        value[left] = decisions.totals[internal] - decisions.right[internal]
        feature = decisions.feature[internal]
        edge_offsets = start_offsets(list(map(len, edges[split])))
        threshold = np.concatenate(edges[split])[
            edge_offsets[feature] + decisions.cut[internal]
        ]
        trees = Trees.of_leaves(len(roots), value.astype(np.float32))
        trees.connect(node_idx[internal], feature, threshold, left)

        impurity = splitter.impurity(np.ascontiguousarray(value.T))
        impurity_decrease = (
            impurity[node_idx[internal]] - impurity[left] - impurity[left + 1]
        )
        gains = np.bincount(feature, impurity_decrease, splitter.width).astype(float)
        return split, batch, tree_ids.tolist(), gains.tolist(), trees.to_bytes()

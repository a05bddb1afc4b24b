"""Distributed scoring with a forest stored as a table."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
)

from foldwise.functions.arrays import elementwise_sum
from foldwise.models.model_table import apply_model_table
from foldwise.models.trees.levels import bootstrap_weights
from foldwise.models.trees.nodes import Trees
from foldwise.operators.splits import SPLIT_COL
from foldwise.runtime.arrow import from_matrix, map_matrices, to_matrix
from foldwise.runtime.groups import distribute_groups
from foldwise.runtime.limits import block_capacity
from foldwise.runtime.parcels import deserialize_compressed, serialize_compressed
from foldwise.runtime.scratch import MaterializedTable, materialize
from foldwise.runtime.tasks import ship_package, task_count

# Fixed-point scale for a tree's class probabilities. Integer sums do not depend on summation order.
_VOTE_SCALE = 1 << 14
_PATHS_PER_BATCH = 1 << 17
_ROWS_PER_BLOCK = 10_000

# Approximate per-task budget. It applies separately to the compressed trees, the trees decompressed
# at any one time, and the row blocks with their results.
_BYTES_PER_TASK = 32 << 20

# Approximate compressed size of one vote margin.
_PREFIX_BYTES = 3


@dataclass(frozen=True)
class VotingConfig:
    """Tree selection and pruning settings applied at prediction time.

    Attributes:
        trees: Only trees with an index below this value vote.
        max_depth: If positive, trees are truncated at this depth.
        min_split: Nodes with fewer rows than this are treated as leaves.
        out_of_bags_of: Bootstrap sample fraction for out-of-bag scoring. If set, a tree votes only
            on rows that are not in its bootstrap sample.
    """

    trees: int
    max_depth: int = 0
    min_split: int = 0
    out_of_bags_of: float | None = None


def verdicts(
    forest: MaterializedTable,
    rows: DataFrame,
    classes: Sequence[int],
    configs: Sequence[VotingConfig],
) -> DataFrame:
    """Predict one label per voting config for each split and ``id``, in the ``verdicts`` column.

    The forest is divided into shards (the ``panel`` column) that each fit in a task. Rows are
    replicated to every shard in compressed blocks. Each shard returns every class's vote margin
    over the first class, and the margins are summed across shards. Ties go to the smaller label.
    """
    spark = rows.sparkSession
    num_margins = max(len(classes) - 1, 1)

    def score_shard(batches: pa.Table, row_blocks: pa.Table) -> pa.Table:
        margins: dict[int, np.ndarray] = {}
        for chunk in _decompress_batches(
            batches if len(classes) > 1 else batches[:0], configs
        ):
            for i, payload in enumerate(row_blocks["parcel"]):
                features, draws = deserialize_compressed(payload.as_py())
                block_margins = margins.setdefault(
                    i, np.zeros((len(configs), len(features), num_margins), np.int64)
                )
                for tree_batch in chunk:
                    tree_batch.add_leads(block_margins, features, draws)
        serialized = pa.array(map(serialize_compressed, margins.values()), pa.binary())
        return row_blocks.select(["id"]).append_column("leads", serialized)

    def sum_margins(block: pa.Table, shard_results: pa.Table) -> pa.Table:
        ids = block["ids"][0].values
        margins = sum(
            deserialize_compressed(payload.as_py())
            for payload in shard_results["leads"]
        )
        flat = from_matrix(margins.swapaxes(0, 1).reshape(len(ids), -1))
        return pa.table(
            {
                SPLIT_COL: pa.repeat(block[SPLIT_COL][0], len(ids)),
                "id": ids,
                "leads": flat,
            }
        )

    def predict_labels(labels: np.ndarray, leads: np.ndarray) -> pa.Array:
        scores = np.insert(leads.reshape(-1, len(configs), num_margins), 0, 0, axis=2)
        return from_matrix(labels[scores.argmax(axis=2)])

    aggregates = collect_set(SPLIT_COL), F.max("batch") + 1, F.max(F.size("gains"))
    splits, num_batches, num_features = forest.frame.agg(*aggregates).first()
    num_tasks = max(task_count(spark), forest.bytes / _BYTES_PER_TASK)
    num_shards = min(num_batches, math.ceil(num_tasks / len(splits)))
    trees_df = forest.frame.drop("gains").withColumn("panel", col("batch") % num_shards)

    if not any(config.out_of_bags_of for config in configs):
        rows = rows.withColumn("draw", lit(0).cast("long"))
    block_size = min(
        _ROWS_PER_BLOCK,
        block_capacity(spark, num_features + len(configs) * num_margins),
    )
    blocks = materialize(
        _pack_row_blocks(rows.filter(col(SPLIT_COL).isin(splits)), block_size)
    )
    shard_ids = explode(sequence(lit(0), lit(num_shards - 1))).alias("panel")
    replicated_df = blocks.frame.select(SPLIT_COL, "id", "parcel", shard_ids)
    block_bytes = blocks.frame.agg(F.max(octet_length("parcel"))).first()[0] or 0
    capacity = max(
        1,
        _BYTES_PER_TASK
        // (block_bytes + block_size * len(configs) * num_margins * _PREFIX_BYTES),
    )
    shard_margins_df = apply_model_table(
        trees_df,
        replicated_df,
        ["panel", SPLIT_COL],
        capacity,
        score_shard,
        "id long, leads binary",
    )

    num_reducers = min(
        blocks.rows, max(task_count(spark), blocks.rows * num_shards // capacity)
    )
    grouped_blocks, grouped_margins = (
        distribute_groups(
            df.withColumnRenamed("id", "number"), ["number"], num_reducers
        )
        for df in (blocks.frame.drop("parcel"), shard_margins_df)
    )
    schema = f"{SPLIT_COL} int, id {dict(rows.dtypes)['id']}, leads array<long>"
    row_margins_df = grouped_blocks.cogroup(grouped_margins).applyInArrow(
        sum_margins, schema
    )
    total = elementwise_sum("leads", len(configs) * num_margins).alias("leads")
    predictions = map_matrices(
        spark,
        predict_labels,
        "array<int>",
        {0: np.array(classes)},
        lit(0),
        col("leads"),
    )
    return (
        row_margins_df.groupBy(SPLIT_COL, "id")
        .agg(total)
        .select(SPLIT_COL, "id", predictions.alias("verdicts"))
    )


def _pack_row_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack each split into blocks of up to ``size`` rows: ``ids`` and a compressed ``parcel``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = batch[SPLIT_COL].to_numpy()
            for split in np.unique(splits):
                indices = np.flatnonzero(splits == split)
                for block in map(
                    batch.take, np.array_split(indices, math.ceil(len(indices) / size))
                ):
                    payload = (
                        to_matrix(block["features"], np.float32),
                        block["draw"].to_numpy(),
                    )
                    ids = pa.ListArray.from_arrays([0, len(block)], block["id"])
                    columns = [
                        block[SPLIT_COL][:1],
                        ids,
                        pa.array([serialize_compressed(payload)]),
                    ]
                    yield pa.record_batch(columns, [SPLIT_COL, "ids", "parcel"])

    ship_package(rows.sparkSession)
    schema = f"{SPLIT_COL} int, ids array<{dict(rows.dtypes)['id']}>, parcel binary"
    return rows.mapInArrow(pack_partition, schema).withColumn(
        "id", monotonically_increasing_id()
    )


def _decompress_batches(
    batches: pa.Table, configs: Sequence[VotingConfig]
) -> Iterator[list[_VotingBatch]]:
    """Yield a shard's tree batches in one or more chunks of bounded decompressed size."""
    chunk, chunk_bytes = [], 0
    for tree_ids, serialized in zip(batches["numbers"], batches["trees"]):
        if chunk_bytes >= _BYTES_PER_TASK:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(
            _VotingBatch(serialized.as_py(), tree_ids.values.to_numpy(), configs)
        )
        chunk_bytes += chunk[-1].bytes
    yield chunk


class _VotingBatch:
    """A batch of trees with precomputed vote margins per node. ``tree_ids`` must be ascending."""

    def __init__(
        self, serialized: bytes, tree_ids: np.ndarray, configs: Sequence[VotingConfig]
    ) -> None:
        trees = Trees.from_bytes(serialized)
        weight = trees.value @ np.ones(trees.value.shape[1])
        margins = (trees.value[:, 1:] - trees.value[:, :1]) / np.maximum(weight, 1)[
            :, None
        ]
        self.trees = replace(
            trees, value=np.rint(margins * _VOTE_SCALE).astype(np.int16)
        )
        self.numbers, self.juries = tree_ids, configs

        def build_pruning_map(is_marked: np.ndarray) -> np.ndarray:
            return trees.first_on_path(is_marked).astype(np.int32)

        depths = {config.max_depth for config in configs if config.max_depth}
        sizes = {config.min_split for config in configs if config.min_split}
        node_depths = trees.depths() if depths else None
        self.cut_by_depth = {
            depth: build_pruning_map(node_depths >= depth) for depth in depths
        }
        self.cut_by_size = {size: build_pruning_map(weight < size) for size in sizes}

    @property
    def bytes(self) -> int:
        pruning_maps = *self.cut_by_depth.values(), *self.cut_by_size.values()
        return sum(
            array.nbytes for array in (*vars(self.trees).values(), *pruning_maps)
        )

    def add_leads(
        self, leads: np.ndarray, features: np.ndarray, draws: np.ndarray
    ) -> None:
        """Add this batch's vote margins to ``leads[config, row, class_index - 1]`` in place."""
        chunk_size = max(1, _PATHS_PER_BATCH // len(self.numbers))
        for start in range(0, len(features), chunk_size):
            rows = slice(start, start + chunk_size)
            leaves = self.trees.leaves(features[rows])
            by_depth, by_size = (
                {0: leaves}
                | {limit: node_map[leaves] for limit, node_map in pruning_maps.items()}
                for pruning_maps in (self.cut_by_depth, self.cut_by_size)
            )
            for i, config in enumerate(self.juries):
                if num_trees := np.searchsorted(self.numbers, config.trees):
                    # Node indices increase along a path, so the minimum is nearer the root.
                    pruned_leaves = (
                        by_depth[config.max_depth][:num_trees],
                        by_size[config.min_split][:num_trees],
                    )
                    margins = self.trees.value.take(np.minimum(*pruned_leaves), axis=0)
                    if config.out_of_bags_of:
                        weights = bootstrap_weights(
                            draws[rows], self.numbers[:num_trees], config.out_of_bags_of
                        )
                        margins *= (weights == 0)[:, :, None]
                    leads[i, rows] += margins.sum(axis=0, dtype=np.int64)

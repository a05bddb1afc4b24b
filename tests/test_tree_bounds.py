"""Tests for data transfer and core utilization during tree training."""

from __future__ import annotations

import io
import pickle

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import col

from foldwise.models.base import COPIES_COL
from foldwise.models.trees import boosting_passes, levels, subtrees, voting
from foldwise.models.trees.boosting import BoostedTrees
from foldwise.models.trees.forest import ExtraTrees, RandomForest
from foldwise.models.trees.histograms import Frontier, NodeSplitter
from foldwise.models.trees.nodes import Trees
from foldwise.models.trees.subtrees import SubtreeInputs, finish_subtrees
from foldwise.operators.splits import SPLIT_COL, with_split
from foldwise.runtime import blocks
from foldwise.runtime.tasks import task_count
from tests.helpers import make_blobs, examples, compute_accuracy


def make_split_rules(num_features: int, max_features: int) -> NodeSplitter:
    return NodeSplitter(num_features, 2, max_features, True, "gini", np.inf, 2, 1)


@pytest.fixture
def fetched_bytes(monkeypatch) -> list[int]:
    """Record the pickled size in bytes of each ``RDD.collect`` result."""
    original_collect, sizes = RDD.collect, []

    def spy_collect(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", spy_collect)
    return sizes


def test_trees_in_same_task_share_training_rows():
    rng = np.random.default_rng(0)
    bins = rng.integers(9, size=(90, 5), dtype=np.uint8)
    labels = rng.integers(2, size=90)

    def make_root(batch: int) -> Frontier:
        node = np.array([batch + 1], np.uint64), np.zeros(1, np.int16), np.array([60])
        return Frontier(*node, np.arange(60) + 10 * batch, np.ones(60, np.int8))

    shared_inputs = SubtreeInputs.cut_out(
        {batch: make_root(batch) for batch in (1, 2, 3)}, bins, labels
    )
    splits_by_batch = dict(finish_subtrees([shared_inputs], make_split_rules(5, 2)))
    assert len(shared_inputs.bins) == 80 and list(splits_by_batch) == [1, 2, 3]
    for batch, splits in splits_by_batch.items():
        ((_, expected),) = finish_subtrees(
            [SubtreeInputs({batch: make_root(batch)}, bins, labels)],
            make_split_rules(5, 2),
        )
        assert all(map(np.array_equal, splits, expected))


@pytest.mark.parametrize(("width", "rows"), [(8, 1_000_000), (784, 128_397)])
def test_subtree_row_limit_follows_task_memory_budget(spark, width, rows):
    trainer = levels.ForestTrainer(
        {0: make_split_rules(width, 2)}, [0, 1], 10**9, 100, None, 0
    )
    assert trainer._laid_out(spark).small_rows == rows


def test_boosting_candidates_are_distributed_across_idle_cores(spark, monkeypatch):
    task_counts = []

    def spy_cached_blocks(df, keys, num_tasks, build):
        task_counts.append(num_tasks)
        return blocks.cached_blocks(df, keys, num_tasks, build)

    monkeypatch.setattr(boosting_passes, "cached_blocks", spy_cached_blocks)
    df = with_split(examples(spark, *make_blobs(100, 2, seed=0)))
    candidates = [{"max_depth": depth} for depth in (3, 1, 2)]
    assert BoostedTrees(trees=1).predict_candidates(df, df, candidates).count() == 300
    assert task_counts == [min(3, task_count(spark))]


def test_large_histograms_are_aggregated_before_collect(spark, monkeypatch):
    original_collect, collected = RDD.collect, []

    def spy_collect(rdd):
        collected.extend(original_collect(rdd))
        return collected

    monkeypatch.setattr(RDD, "collect", spy_collect)
    histogram = np.arange(15).reshape(5, 3)
    pair_rdd = spark.sparkContext.parallelize(range(8), 4).map(
        lambda i: (i % 2, i * histogram)
    )
    sums = blocks.sum_large_by_key(pair_rdd, 1 << 30)
    assert np.array_equal(sums[0], 12 * histogram) and np.array_equal(
        sums[1], 16 * histogram
    )
    assert sum(chunk.size for _, chunk in collected) == 2 * histogram.size


def test_single_block_boosting_collects_splits_instead_of_histograms(
    spark, fetched_bytes
):
    df = examples(spark, *make_blobs(300, 3, seed=0, width=40))
    model = BoostedTrees(trees=2).fit(df)
    assert (
        0 < max(fetched_bytes) < 4000 and compute_accuracy(model.transform(df)) > 0.95
    )


@pytest.fixture(scope="module")
def deep_forest(spark):
    rng = np.random.default_rng(1)
    df = examples(spark, rng.integers(50, size=(4000, 5)), rng.integers(2, size=4000))
    return RandomForest(trees=4).fit(df).forest.frame.toArrow()


def test_trees_are_stored_compressed_and_uncompressed_format_still_loads(deep_forest):
    compressed = deep_forest["trees"][0].as_py()
    uncompressed = io.BytesIO()
    for array in vars(Trees.from_bytes(compressed)).values():
        np.save(uncompressed, array)
    assert len(compressed) < len(uncompressed.getvalue()) / 4
    assert Trees.from_bytes(uncompressed.getvalue()).to_bytes() == compressed


@pytest.mark.parametrize("value", [[[70_000, 3], [70_000, 0], [0, 3]], [0.5, -1.25, 2]])
def test_tree_compression_is_lossless(value):
    trees = Trees.of_leaves(1, np.array(value, np.float32))
    trees.connect(0, 783, 0.1, 1)
    for name, actual in vars(Trees.from_bytes(trees.to_bytes())).items():
        np.testing.assert_array_equal(actual, getattr(trees, name), strict=True)


def test_tree_batches_are_decompressed_in_bounded_chunks(deep_forest, monkeypatch):
    tree_batches = deep_forest.take([0] * 5)
    voting_configs = [voting.VotingConfig(4)]
    (decompressed,) = voting._decompress_batches(tree_batches, voting_configs)
    monkeypatch.setattr(voting, "_BYTES_PER_TASK", 2 * decompressed[0].bytes)
    assert list(map(len, voting._decompress_batches(tree_batches, voting_configs))) == [
        2,
        2,
        1,
    ]


def test_split_search_runs_on_executors_for_large_histograms(
    spark, request, monkeypatch, fetched_bytes
):
    df = examples(spark, *make_blobs(300, 3, seed=0, width=40))
    learner = BoostedTrees(trees=2)
    (expected,) = learner.fit(df).ensembles.values()

    request.getfixturevalue("tight_limits")
    monkeypatch.setattr(blocks, "_FETCHED_BYTES", 0)
    (actual,) = learner.fit(df).ensembles.values()
    assert max(fetched_bytes) < 4000
    assert np.array_equal(actual.trees.threshold, expected.trees.threshold)
    assert actual.trees.value == pytest.approx(expected.trees.value)


def test_boosting_limits_fits_per_task_and_cleans_up_shuffles(
    spark, tight_limits, monkeypatch
):
    extra_fit_counts, cleaned_rdd_ids = [], []

    def spy_sum_large_by_key(pair_rdd, size, condense):
        fits_per_partition = (
            pair_rdd.keys().glom().map(lambda keys: len(set(keys))).collect()
        )
        extra_fit_counts.append(sum(fits_per_partition) - len(fits_per_partition))
        return blocks.sum_large_by_key(pair_rdd, 1 << 30, condense)

    monkeypatch.setattr(boosting_passes, "task_count", lambda spark: 4)
    monkeypatch.setattr(boosting_passes, "sum_large_by_key", spy_sum_large_by_key)
    monkeypatch.setattr(
        RDD, "cleanShuffleDependencies", lambda rdd: cleaned_rdd_ids.append(rdd.id())
    )
    df = examples(spark, *make_blobs(1600, 2, seed=0)).withColumn(
        SPLIT_COL, (col("id") % 4).cast("int")
    )
    model = BoostedTrees(trees=2, max_depth=1).fit(df)
    assert (
        extra_fit_counts == [0, 0]
        and len(cleaned_rdd_ids) == 2
        and compute_accuracy(model.transform(df)) > 0.95
    )


@pytest.mark.parametrize("random_thresholds", [False, True])
@pytest.mark.parametrize(("weight", "most_rows"), [(1, 18), (9000, 220)])
def test_split_search_deduplicates_rows_and_sums_weights(
    monkeypatch, random_thresholds, weight, most_rows
):
    rng = np.random.default_rng(3)
    original_choose = NodeSplitter.choose_from_rows
    row_counts = []
    bins = rng.integers(3, size=(600, 2), dtype=np.uint8)
    labels = np.arange(600) // 300
    splitter = NodeSplitter(2, 2, 1, random_thresholds, "gini", np.inf, 2, 1)
    node = np.ones(1, np.uint64), np.zeros(1, np.int16), np.array([600])
    root = Frontier(*node, np.arange(600), np.full(600, weight, np.int16))
    expected = subtrees._grow_subtrees(splitter, root, bins, labels)

    def spy_choose(self, nodes, *args):
        row_counts.append(len(nodes.rows))
        return original_choose(self, nodes, *args)

    monkeypatch.setattr(NodeSplitter, "choose_from_rows", spy_choose)
    ((_, splits),) = finish_subtrees([SubtreeInputs({0: root}, bins, labels)], splitter)
    assert max(row_counts) <= most_rows and splits.totals[0].sum() == 600 * weight
    assert all(map(np.array_equal, splits, expected))


@pytest.mark.parametrize("random_thresholds", [False, True])
def test_subtree_training_uses_column_major_bins(monkeypatch, random_thresholds):
    rng = np.random.default_rng(4)
    original_choose = NodeSplitter.choose_from_rows
    row_strides = set()
    bins = rng.integers(9, size=(700, 300), dtype=np.uint8)
    labels = np.arange(700) // 350
    splitter = NodeSplitter(300, 2, 17, random_thresholds, "gini", np.inf, 2, 1)
    node = np.ones(1, np.uint64), np.zeros(1, np.int16), np.array([700])
    root = Frontier(*node, np.arange(700, dtype=np.int16), np.ones(700, np.int8))
    expected = subtrees._grow_subtrees(splitter, root, bins, labels)

    def spy_choose(self, nodes, bins, *args):
        row_strides.add(bins.strides[0])
        return original_choose(self, nodes, bins, *args)

    monkeypatch.setattr(NodeSplitter, "choose_from_rows", spy_choose)
    ((_, splits),) = finish_subtrees([SubtreeInputs({0: root}, bins, labels)], splitter)
    assert row_strides == {1} and all(map(np.array_equal, splits, expected))


def test_holdout_rows_are_deduplicated_without_sorting(spark, capsys):
    df = with_split(examples(spark, np.arange(6)[:, None] % 2, np.arange(6) % 2))
    deduplicated_df = ExtraTrees().merge_copies(df)
    deduplicated_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert sorted(deduplicated_df.select("id", COPIES_COL).collect()) == [
        (0, 3),
        (1, 3),
    ]

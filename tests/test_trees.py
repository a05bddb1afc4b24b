"""Tests for forests and boosting against brute-force references and held-out data."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc

from foldwise.models.trees.boosting import BoostedTrees
from foldwise.models.trees.forest import ExtraTrees, RandomForest
from foldwise.models.trees.levels import bootstrap_weights
from foldwise.models.trees.nodes import Trees
from foldwise.models.trees.voting import VotingConfig
from foldwise.operators.splits import FULL_SPLIT, with_split
from foldwise.runtime.limits import BLOCK_ROWS
from foldwise.runtime.session import session_settings
from tests.helpers import make_blobs, examples, compute_accuracy, values


def get_stored_trees(model) -> list[tuple[int, Trees, int]]:
    """Return (tree ID, batch, root node) for each tree in the forest, sorted by ID."""
    entries = [
        (tree_id, trees, root)
        for row in model.forest.frame.collect()
        for trees in [Trees.from_bytes(row.trees)]
        for tree_id, root in zip(row.numbers, trees.roots)
    ]
    return sorted(entries, key=lambda entry: entry[0])


def trees_to_tuples(model) -> list[tuple]:
    """Convert each tree to nested tuples of class weights, feature, threshold and children."""

    def node_to_tuple(trees: Trees, node: int) -> tuple:
        left = trees.left[node]
        children = [
            node_to_tuple(trees, child) for child in (left, left + 1) if left != node
        ]
        return (
            *trees.value[node].tolist(),
            trees.feature[node],
            trees.threshold[node],
            *children,
        )

    return [node_to_tuple(trees, root) for _, trees, root in get_stored_trees(model)]


def compute_bag_weights(forest: RandomForest, df) -> np.ndarray:
    draws = np.array(values(df.select("id", forest.draw()), "draw"))
    return bootstrap_weights(draws, np.arange(forest.trees), forest.sample_share)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_splits_minimize_impurity_subject_to_min_leaf(spark, criterion):
    rng = np.random.default_rng(0)
    features = rng.integers(6, size=(80, 4)) / 2
    labels = rng.integers(3, size=80)
    forest = RandomForest(
        trees=3, features_per_split=4, criterion=criterion, min_leaf=3
    )
    df = examples(spark, features, labels)

    def weighted_impurity(counts):
        probs = counts[counts > 0] / counts.sum()
        return (
            counts.sum()
            * probs
            @ (1 - probs if criterion == "gini" else -np.log(probs))
        )

    def split_cost(weights, right_mask):
        counts = np.array(
            [
                np.bincount(labels, weights * mask, 3)
                for mask in (~right_mask, right_mask)
            ]
        )
        return (
            sum(map(weighted_impurity, counts))
            if counts.sum(axis=1).min() >= 3
            else math.inf
        )

    def check_subtree(trees, node, weights):
        assert trees.value[node].tolist() == np.bincount(labels, weights, 3).tolist()
        min_cost = min(
            split_cost(weights, column > value)
            for column in features.T
            for value in set(column)
        )
        if trees.left[node] == node:
            assert min_cost == math.inf or np.count_nonzero(trees.value[node]) == 1
            return
        right_mask = features[:, trees.feature[node]] > trees.threshold[node]
        assert split_cost(weights, right_mask) == pytest.approx(min_cost)
        check_subtree(trees, trees.left[node], weights * ~right_mask)
        check_subtree(trees, trees.left[node] + 1, weights * right_mask)

    for (_, trees, root), weights in zip(
        get_stored_trees(forest.fit(df)), compute_bag_weights(forest, df)
    ):
        check_subtree(trees, root, weights)


def test_extra_trees_resample_features_until_one_is_non_constant(spark):
    features = np.zeros((12, 30))
    labels = np.arange(12) % 2
    features[:, 17] = 1 + np.arange(12) * np.finfo(np.float32).eps
    model = ExtraTrees(trees=5, features_per_split=2).fit(
        examples(spark, features, labels)
    )
    for _, trees, _ in get_stored_trees(model):
        assert (trees.value[trees.leaves(features)].argmax(axis=2) == labels).all()


@pytest.mark.parametrize("forest", [RandomForest(trees=16), ExtraTrees(trees=16)])
def test_forests_predict_held_out_rows(spark, forest, any_limits):
    features, labels = make_blobs(500, 3, seed=0)
    model = forest.fit(examples(spark, features[:400], 5 * labels[:400] - 2))
    assert (
        compute_accuracy(
            model.transform(examples(spark, features[400:], 5 * labels[400:] - 2))
        )
        > 0.9
    )
    importances = model.importances()
    assert min(importances[:3]) > max(importances[3:]) and importances[-1] == 0


@pytest.mark.parametrize("kind", [RandomForest, ExtraTrees])
def test_trees_are_independent_and_invariant_to_partitioning(spark, request, kind):
    features, labels = make_blobs(600, 2, seed=1)
    features[:200] = features[0]
    forest = kind(trees=40, max_depth=4)
    df = examples(spark, features, labels)
    single_block_trees = trees_to_tuples(forest.fit(df))
    request.getfixturevalue("tight_limits")
    reordered_df = df.repartition(7).sortWithinPartitions(desc("id"))
    assert trees_to_tuples(forest.fit(reordered_df)) == single_block_trees
    assert (
        len({tree[2:4] for tree in single_block_trees}) > 20
        and len(set(single_block_trees)) == 40
    )
    bag_weights = (
        compute_bag_weights(forest, df) if forest.resamples else np.ones((40, 600))
    )
    assert [tree[:2] for tree in single_block_trees] == [
        tuple(np.bincount(labels, w)) for w in bag_weights
    ]


def test_deduplicated_rows_preserve_total_weight(spark):
    label = (col("id") % 10 == 0).cast("int")
    df = spark.range(100_000).withColumns({"features": array(label), "label": label})
    (tree,) = trees_to_tuples(ExtraTrees(trees=1).fit(df))
    assert [tree[:2], tree[4][:2], tree[5][:2]] == [
        (90_000, 10_000),
        (90_000, 0),
        (0, 10_000),
    ]


def test_flipping_a_label_changes_only_trees_that_sampled_the_row(spark, tight_limits):
    features, labels = make_blobs(250, 2, seed=2)
    forest = RandomForest(trees=20, max_depth=5)
    flipped = np.append(1 - labels[0], labels[1:])
    before, after = (
        trees_to_tuples(forest.fit(examples(spark, features, y)))
        for y in (labels, flipped)
    )
    oob_mask = compute_bag_weights(forest, examples(spark, features, labels))[:, 0] == 0
    assert [old == new for old, new in zip(before, after)] == oob_mask.tolist()
    assert 0 < oob_mask.sum() < 20


def test_voting_configs_match_pruned_subforests(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(150, 3)).astype(np.float32)
    labels = rng.integers(2, size=150)
    df = with_split(examples(spark, features.astype(float), labels))
    model = ExtraTrees(trees=9).fit(df)
    configs = [
        VotingConfig(9),
        VotingConfig(3, max_depth=2),
        VotingConfig(5, min_split=30),
        VotingConfig(9, 4, 10),
    ]
    predictions = values(model.verdicts(df, configs, col("id")), "verdicts")
    entries = get_stored_trees(model)

    def compute_margin(row, trees, node, config):
        for _ in range(config.max_depth or 100):
            if trees.value[node].sum() >= config.min_split:
                node = trees.left[node] + (
                    row[trees.feature[node]] > trees.threshold[node]
                )
        return np.diff(trees.value[node])[0] / trees.value[node].sum()

    for row, row_predictions in zip(features[:40], predictions):
        for config, prediction in zip(configs, row_predictions):
            margin = sum(
                compute_margin(row, *entry[1:3], config)
                for entry in entries
                if entry[0] < config.trees
            )
            assert abs(margin) < 1e-3 or prediction == (margin > 0)


def test_shallow_candidates_are_derived_from_deepest_forest(spark, tight_limits):
    df = with_split(examples(spark, *make_blobs(400, 2, seed=4)))
    candidates = [{"max_depth": depth} for depth in (1, 0)]
    predictions = ExtraTrees(trees=4).predict_candidates(df, df, candidates).toPandas()
    correct_by_candidate = (predictions.label == predictions.predicted).groupby(
        predictions.candidate
    )
    assert correct_by_candidate.size().tolist() == [400, 400]
    assert correct_by_candidate.mean()[0] < correct_by_candidate.mean()[1] == 1


def test_out_of_bag_accuracy_is_low_on_random_labels(spark):
    rng = np.random.default_rng(5)
    df = examples(spark, rng.normal(size=(400, 4)), rng.integers(2, size=400))
    predictions = RandomForest(trees=50).fit(df).with_out_of_bag(df).toPandas()
    assert predictions.unseen_by.mean() == pytest.approx(50 / math.e, abs=1)
    assert (predictions.predicted == predictions.label).mean() > 0.98
    assert (predictions.oob_predicted == predictions.label).mean() < 0.6


def reference_boosting_scores(features, labels, estimator: BoostedTrees) -> np.ndarray:
    """Compute raw binary classification scores using exact greedy gradient boosting."""
    scores = np.zeros(len(labels))

    def structure_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + estimator.l2)

    def grow_subtree(mask, depth):
        split_masks = [
            mask & (column > value)
            for column in features.T
            for value in np.unique(column)
        ]
        gains = [
            (
                structure_score(right_mask)
                + structure_score(mask & ~right_mask)
                - structure_score(mask)
            )
            * (min(hessian[right_mask].sum(), hessian[mask & ~right_mask].sum()) >= 2)
            for right_mask in split_masks
        ]
        if depth < estimator.max_depth and max(gains) > 1e-6:
            grow_subtree(split_masks[np.argmax(gains)], depth + 1)
            grow_subtree(mask & ~split_masks[np.argmax(gains)], depth + 1)
        else:
            newton_step = gradient[mask].sum() / (hessian[mask].sum() + estimator.l2)
            scores[mask] -= estimator.learning_rate * newton_step

    for _ in range(estimator.trees):
        probs = 1 / (1 + np.exp(-scores))
        gradient, hessian = probs - labels, probs * (1 - probs)
        grow_subtree(np.ones(len(labels), bool), 0)
    return scores


@pytest.mark.parametrize("block_rows", [BLOCK_ROWS.default, 40])
def test_boosting_matches_reference_across_block_sizes(spark, block_rows):
    rng = np.random.default_rng(6)
    features = rng.integers(-2, 3, size=(400, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] + rng.normal(size=400) > 0).astype(int)
    estimator = BoostedTrees(
        trees=10, learning_rate=0.3, max_depth=3, min_child_weight=2
    )
    with session_settings(spark, {BLOCK_ROWS.key: block_rows}):
        trees = (
            estimator.fit(examples(spark, features, labels)).ensembles[FULL_SPLIT].trees
        )
    scores = trees.value[trees.leaves(features)].sum(axis=0)
    assert scores == pytest.approx(
        reference_boosting_scores(features, labels, estimator)
    )


@pytest.mark.parametrize("classes", [1, 2, 4])
def test_boosting_predicts_held_out_rows(spark, classes):
    model = BoostedTrees(trees=15).fit(
        examples(spark, *make_blobs(400, classes, seed=7))
    )
    assert (
        compute_accuracy(
            model.transform(examples(spark, *make_blobs(100, classes, seed=8)))
        )
        > 0.9
    )


def test_boosting_candidates_match_individual_fits(spark):
    rng = np.random.default_rng(9)
    df = with_split(
        examples(spark, rng.normal(size=(200, 3)), rng.integers(2, size=200))
    )
    candidates = [
        {"trees": 2, "max_depth": 2},
        {"trees": 9, "max_depth": 2},
        {"trees": 4},
    ]
    predictions = BoostedTrees().predict_candidates(df, df, candidates).collect()
    for candidate_id, candidate in enumerate(candidates):
        expected_df = replace(BoostedTrees(), **candidate).fit(df).transform(df)
        actual = [
            (row.label, row.predicted)
            for row in predictions
            if row.candidate == candidate_id
        ]
        assert sorted(actual) == sorted(
            expected_df.select("label", "predicted").collect()
        )

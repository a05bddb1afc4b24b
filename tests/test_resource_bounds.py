"""Tests that broadcast size, cache usage and per-task memory stay bounded as data and models grow."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from foldwise.models.linear import LinearClassifier, LinearSvm, LogisticClassifier
from foldwise.models.trees import levels, voting
from foldwise.models.trees.forest import ExtraTrees, RandomForest
from foldwise.operators.validation import with_folds, with_holdout
from foldwise.plans.digits.images import digit_image_grids
from foldwise.plans.digits.inputs import ID, LABEL, read_train
from foldwise.plans.passengers import features
from foldwise.runtime.limits import BROADCAST_BYTES
from foldwise.runtime.session import session_settings
from foldwise.runtime.tasks import task_count
from tests.helpers import make_blobs, examples, compute_accuracy
from tests.test_trees import trees_to_tuples


@pytest.fixture
def large_tables(spark):
    """Treat every table as too large to broadcast, even though Spark still estimates it as small."""
    with session_settings(spark, {BROADCAST_BYTES.key: 0}):
        yield


def test_holdout_and_fold_assignment_do_not_broadcast_images(
    spark, small_data, large_tables, capsys
):
    images_df = read_train(spark, small_data)
    with_holdout(images_df, 0.1, [ID]).explain()
    with_folds(images_df, 3, [LABEL], [ID]).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("kind", [RandomForest, ExtraTrees])
def test_batched_forest_training_produces_identical_trees(
    spark, request, monkeypatch, kind
):
    rng = np.random.default_rng(0)
    matrix = rng.integers(30, size=(600, 4)) * (rng.random((600, 4)) < [1, 1, 0.5, 0])
    forest = kind(trees=4)
    df = examples(spark, matrix, rng.integers(3, size=600))
    expected_trees = trees_to_tuples(forest.fit(df))

    request.getfixturevalue("tight_limits")
    monkeypatch.setattr(levels, "_VALUES_AT_ONCE", 1200)
    monkeypatch.setattr(levels, "_VALUES_PER_WAVE", 400)
    model = forest.fit(df)
    assert model.forest.rows == 4 and trees_to_tuples(model) == expected_trees


def test_job_count_is_independent_of_tree_depth(spark):
    rng = np.random.default_rng(1)
    df = examples(spark, rng.normal(size=(400, 3)), rng.integers(2, size=400))

    def count_jobs(depth: int) -> int:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        try:
            RandomForest(trees=2, max_depth=depth).fit(df)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}")
        )

    assert count_jobs(0) == count_jobs(2)


def test_forest_scoring_batches_input_rows(spark, monkeypatch):
    df = examples(spark, *make_blobs(500, 2, seed=0))
    batch_counts = []
    original_apply = voting.apply_model_table

    def spy_apply(trees, batches_df, *args):
        batch_counts.append(
            batches_df.groupBy("panel").count().agg(F.max("count")).first()[0]
        )
        return original_apply(trees, batches_df, *args)

    monkeypatch.setattr(voting, "apply_model_table", spy_apply)
    predictions_df = ExtraTrees(trees=8).fit(df).transform(df.union(df))
    assert (
        predictions_df.filter("predicted = label").count() == 1000
        and batch_counts[0] <= 6
    )


def test_row_numbering_does_not_broadcast_images(
    spark, small_data, large_tables, capsys
):
    digit_image_grids(spark, small_data).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_one_vs_rest_is_sequential_when_one_fit_saturates_cluster(
    spark, tight_limits, monkeypatch
):
    active_fits, concurrency = set(), []

    def fake_fit_binary(self, binary_df, num_rows, num_features):
        active_fits.add(id(binary_df))
        assert binary_df.count() == num_rows
        concurrency.append(len(active_fits))
        active_fits.remove(id(binary_df))
        return np.zeros(num_features + 1)

    monkeypatch.setattr(LogisticClassifier, "fit_binary", fake_fit_binary)
    LogisticClassifier().fit(
        examples(spark, *make_blobs(200 * task_count(spark), 4, seed=0))
    )
    assert concurrency == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "query", [features.features_bin_then_fill, features.features_fill_then_bin]
)
def test_result_does_not_recompute_materialized_joins(spark, small_data, capsys, query):
    query(spark, small_data).explain()
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "learner", [LinearSvm("hinge"), LogisticClassifier(solver="lbfgs")]
)
def test_one_vs_rest_fits_share_materialized_vectors(
    spark, monkeypatch, capsys, learner
):
    original_by_mllib = LinearClassifier.by_mllib
    feature_dtypes = []

    def spy_by_mllib(self, solver, binary_df, num_rows):
        binary_df.explain()
        feature_dtypes.append(dict(binary_df.dtypes)["features"])
        return original_by_mllib(self, solver, binary_df, num_rows)

    monkeypatch.setattr(LinearClassifier, "by_mllib", spy_by_mllib)
    df = examples(spark, *make_blobs(90, 3, seed=0))
    model = replace(learner, max_iterations=10).fit(df)
    assert feature_dtypes == ["vector"] * 3 and "UDF" not in capsys.readouterr().out
    assert compute_accuracy(model.transform(df)) > 0.95

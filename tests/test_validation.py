"""Tests for fold assignment, holdout splits, cross-validation and scoring."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, lit, log2, ntile, struct
from foldwise.operators.each_split import EachSplit
from foldwise.operators.metrics import compute_fold_scores, log_loss, round_scores
from foldwise.operators.ordering import with_positional_columns
from foldwise.operators.splits import SPLIT_COL
from foldwise.operators.tables import create_small_table
from foldwise.operators.validation import (
    fit_folds,
    assign_held_out_splits,
    is_held_out,
    with_folds,
    with_holdout,
)
from foldwise.plans.passengers import recipes
from foldwise.plans.passengers.inputs import (
    ID,
    LABEL,
    read_test,
    read_titles,
    read_train,
)
from foldwise.runtime.limits import BROADCAST_BYTES
from foldwise.runtime.session import session_settings
from tests.helpers import assert_same_table, examples, values


def test_folds_match_ntile_including_small_classes(spark, tight_limits):
    df = spark.range(0, 300, 3).withColumn("label", floor(log2(col("id") + 1)))
    expected_df = df.withColumn(
        "fold", ntile(7).over(Window.partitionBy("label").orderBy("id"))
    )
    assert values(with_folds(df, 7, ["label"], ["id"]), "fold") == values(
        expected_df, "fold"
    )


@pytest.mark.parametrize(("rows", "kept"), [(1, 0), (19, 17), (30, 27)])
def test_holdout_selects_last_ten_percent(spark, rows, kept):
    held_out = values(with_holdout(spark.range(rows), 0.1, ["id"]), "held_out")
    assert held_out == [False] * kept + [True] * (rows - kept)


def test_fit_folds_matches_individual_fits(spark, awkward_data):
    recipe = recipes.wide_bin_forest(read_titles(spark, awkward_data))
    stages = [*recipe.preparation, recipe.mapper]
    train_df = with_folds(read_train(spark, awkward_data), 3, [LABEL], [ID])
    cv_model = fit_folds(stages, train_df, 3, and_whole=True)

    held_out_df = train_df.filter("fold = 2")
    test_df = read_test(spark, awkward_data)
    expected_fold_df = (
        Pipeline(stages=stages).fit(train_df.filter("fold != 2")).transform(held_out_df)
    )
    actual_fold_df = (
        cv_model.transform(assign_held_out_splits(train_df))
        .filter("fold = 2")
        .drop(SPLIT_COL)
    )
    assert_same_table(actual_fold_df.toArrow(), expected_fold_df.toArrow())
    expected_test_df = Pipeline(stages=stages).fit(train_df).transform(test_df)
    assert_same_table(cv_model.transform(test_df).toArrow(), expected_test_df.toArrow())


def test_external_estimators_require_each_split_to_prevent_leakage(spark):
    data = [(0, 1, 10.0), (1, 1, None), (2, 2, 20.0), (3, 2, None)]
    df = create_small_table(spark, data, "id int, fold int, x double")
    imputer = Imputer(inputCol="x", outputCol="filled")
    with pytest.raises(TypeError, match="EachSplit"):
        fit_folds([imputer], df, 2)
    imputed_df = fit_folds([EachSplit(imputer)], df, 2).transform(
        assign_held_out_splits(df)
    )
    assert values(imputed_df, "filled") == [10, 20, 20, 10]


def test_scores_are_summarized_before_or_after_rounding(spark):
    data = [(1, 1, 1), (1, 1, 0), (1, 1, None), (2, 0, 0)]
    scores_df = compute_fold_scores(
        create_small_table(spark, data, "fold int, label int, predicted int"), "label"
    )
    assert round_scores(scores_df, 3).collect() == [
        (1, 0.333, 0.667, 0.333),
        (2, 1, 0.667, 0.333),
    ]
    rounded_first_df = round_scores(scores_df, 2, round_first=True)
    assert rounded_first_df.collect() == [(1, 0.33, 0.665), (2, 1, 0.665)]


def test_log_loss_is_finite_for_zero_probability_label(spark):
    df = create_small_table(
        spark, [(0, [0, 1]), (1, [0, 1])], "label int, probabilities array<double>"
    )
    assert df.agg(log_loss()).first()[0] == pytest.approx(16.1180957 / 2)


@pytest.mark.parametrize("partition", [[], ["part"]])
def test_holdout_does_not_shuffle_rows(spark, capsys, partition):
    df = spark.range(200).withColumns({"part": col("id") % 2, "text": lit("wide")})
    with session_settings(spark, {BROADCAST_BYTES.key: 1000}):
        flagged_df = with_holdout(df, 0.1, ["id"], partition)
        flagged_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert values(flagged_df, "held_out") == [False] * 180 + [True] * 20


def test_holdout_by_boundary_matches_holdout_by_position(spark, any_limits):
    df = spark.range(60).select("id", struct(-col("id")).alias("key"))
    df = df.withColumn("part", floor(log2(col("id") + 1)))
    by_position_df = with_positional_columns(
        df, {"held_out": is_held_out(0.3)}, ["key"], ["part"]
    )
    by_boundary_df = with_holdout(df, 0.3, ["key"], ["part"])
    assert values(by_boundary_df, "held_out") == values(by_position_df, "held_out")

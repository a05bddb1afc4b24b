"""Tests for the holdout accuracy and outputs of the survival prediction jobs."""

from __future__ import annotations

import itertools
import math
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from foldwise.operators.persistence import load_model
from foldwise.plans.passengers import recipes
from foldwise.plans.passengers.inputs import ID, read_test, read_train
from tests.helpers import read_csv_rows, read_pandas, values


def gender_baseline_accuracy(train: pd.DataFrame) -> float:
    """Return the accuracy of predicting that all women survive and no one else does."""
    return ((train.sex == "female") == train.survived).mean()


def test_all_null_training_column_is_ignored(spark, awkward_data):
    null_age_df = read_train(spark, awkward_data).withColumn(
        "age", lit(None).cast("double")
    )
    model = recipes.naive_bayes().fit(null_age_df)
    test_df = read_test(spark, awkward_data)
    shifted_age_df = test_df.withColumn("age", col("age") + 30)
    scores = [
        values(model.transform(df), "probability", ID)
        for df in (test_df, shifted_age_df)
    ]
    assert scores[0] == scores[1] and None not in scores[0]


def check_search(spark, data_dir, tmp_path, search, num_candidates) -> pd.DataFrame:
    """Assert that a search ranks all candidates and saves the best; return its hyperparameters."""
    results = search(spark, data_dir, str(tmp_path)).toPandas()
    param_cols = list(results.columns[:4])
    fold_scores = np.stack(results.fold_accuracy)
    assert len(
        results.drop_duplicates(param_cols)
    ) == num_candidates and fold_scores.shape == (num_candidates, 3)
    assert results.mean_accuracy.tolist() == pytest.approx(fold_scores.mean(axis=1))
    assert results.std_accuracy.tolist() == pytest.approx(fold_scores.std(axis=1))
    assert (
        results.score_rank == results.mean_accuracy.rank(method="min", ascending=False)
    ).all()
    accuracy_gain = results.mean_accuracy.max() - gender_baseline_accuracy(
        read_pandas(data_dir, "passengers_train")
    )
    assert accuracy_gain >= 0.04
    assert (
        len(read_csv_rows(tmp_path / "best_candidates.csv"))
        == (results.score_rank <= 3).sum()
    )
    best_params = load_model(spark, str(tmp_path / "best_model")).stages[-1].settings
    assert [getattr(best_params, name) for name in param_cols] == results.loc[
        0, param_cols
    ].tolist()
    return results.loc[:0, param_cols]

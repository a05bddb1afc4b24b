"""Tests for imputers, encoders and scalers on hand-written data, and for model persistence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col

from foldwise.operators.array_scaler import ArrayScaler
from foldwise.operators.encodings import OneHot, RobustScaled, Standardized
from foldwise.operators.impute import GroupImputer, impute_from_donor_groups
from foldwise.operators.mapper import ColumnEncoder, FeatureMapper
from foldwise.operators.persistence import load_model, save_model
from foldwise.operators.tables import create_small_table
from foldwise.plans.passengers import fills, recipes
from foldwise.plans.passengers.inputs import read_test, read_titles, read_train
from tests.helpers import assert_same_table, make_column_df, read_pandas, values

NAN = float("nan")
GROUPED_SCHEMA = "id int, key string, x double"


@pytest.fixture(scope="module")
def training(spark):
    data = [("a", 1.0), ("a", 2.0), ("a", NAN), ("empty", None), (None, 30.0)]
    return create_small_table(
        spark, [(i, *row) for i, row in enumerate(data)], GROUPED_SCHEMA
    )


@pytest.fixture(scope="module")
def gaps(spark):
    data = [("a", NAN), ("new", -5.0), ("new", None), ("empty", None), (None, None)]
    return create_small_table(
        spark, [(i, *row) for i, row in enumerate(data)], GROUPED_SCHEMA
    )


@pytest.mark.parametrize(
    ("statistic", "policy", "expected"),
    [
        ("median", "keep", [1.5, -5, None, None, None]),
        ("median", "overall", [1.5, -5, 2, 2, 2]),
        ("mean", "overall", [1.5, -5, 11, 11, 11]),
        ("mode", "overall", [1, -5, 1, 1, 1]),
        ("approx_median", "overall", [1, -5, 2, 2, 2]),
    ],
)
def test_imputes_group_statistic_or_applies_fallback(
    training, gaps, statistic, policy, expected
):
    imputed_df = (
        GroupImputer({"x": statistic}, ["key"], policy).fit(training).transform(gaps)
    )
    assert imputed_df.columns == gaps.columns
    assert values(imputed_df, "x") == expected


def test_strict_imputer_raises_only_for_unfillable_rows(training, gaps):
    model = GroupImputer({"x": "median"}, ["key"], "error").fit(training)
    reasons_by_id = {row.id: row.reason for row in model.unfillable(gaps).collect()}
    assert reasons_by_id == {2: "unseen_group", 3: "empty_group", 4: "null_key"}
    assert values(model.transform(gaps.where("id < 2")), "x") == [1.5, -5]
    for row_id, group in zip(reasons_by_id, ('"new"', '"empty"', "null")):
        with pytest.raises(
            PySparkException, match=f'no x for the group {{"key":{group}'
        ):
            model.transform(gaps.where(col("id") == row_id)).collect()


def test_imputer_rejects_invalid_params():
    with pytest.raises(ValueError, match="statistics"):
        GroupImputer({"x": "middle"})
    with pytest.raises(ValueError, match="on_missing_group"):
        GroupImputer({"x": "median"}, on_missing_group="guess")


def test_donor_imputation_ignores_all_null_donor_groups(training):
    key = col("key")
    rules = [
        (key == "a", key == "empty"),
        (key.isNull() | (key == "empty"), key == "a"),
    ]
    imputed = values(
        impute_from_donor_groups(training.where("id != 2"), "x", rules), "x"
    )
    assert imputed == [1, 2, 1.5, 1.5]


def test_approx_imputed_fares_are_adjacent_to_group_median(spark, awkward_data):
    train = read_pandas(awkward_data, "passengers_train")
    keys = ["pclass", "sex", "title"]
    train["title"] = train.name.str.extract(r", (.*?\.)")
    imputed = fills.approx_fare_imputation(spark, awkward_data).toPandas()
    merged = train.merge(imputed, on="passenger_id", suffixes=("_given", ""))
    assert merged.filled.any()
    assert (merged.fare == merged.fare_given)[merged.fare_given.notna()].all()
    for _, group in merged.dropna(subset="title").groupby(keys):
        fares = np.sort(group.fare_given.dropna())
        assert set(group.fare[group.filled]) <= set(fares[(len(fares) - 1) // 2 :][:2])


@pytest.mark.parametrize(
    ("encoding", "fitted_on", "expected"),
    [
        (Standardized("x"), [1, 2, 4, 10, NAN], (10 - 4.25) / 3.49106001),
        (Standardized("x"), [0.1] * 7, 9.9),
        (RobustScaled("x"), [1, 2, 4, 10, None], (10 - 3) / 3.75),
        (RobustScaled("x"), [0, 0, 0, 0, 9], 10),
        (RobustScaled("x"), [None], None),
    ],
)
def test_scalers(spark, encoding, fitted_on, expected):
    model = ColumnEncoder({"y": encoding}).fit(
        make_column_df(spark, fitted_on, "x double")
    )
    scaled = values(model.transform(make_column_df(spark, [10, NAN], "x double")), "y")
    assert scaled == [pytest.approx(expected), None]


@pytest.mark.parametrize(
    ("form", "expected", "names"),
    [
        ("single", [[0], [1], [0]], ["sex_male"]),
        ("pair", [[0, 1], [1, 0], [0, 1]], ["sex_male", "sex_female"]),
        ("plain", [[1, 0], [0, 1], [0, 0]], ["sex_female", "sex_male"]),
    ],
)
def test_one_hot_variants_for_binary_column(spark, form, expected, names):
    df = make_column_df(spark, ["female", "male", None], "sex string")
    model = FeatureMapper([OneHot("sex", form)]).fit(df)
    assert values(model.transform(df), "features") == expected
    assert model.slot_names() == names


def test_constant_feature_is_centered_but_not_scaled(spark):
    model = ArrayScaler("x").fit(
        make_column_df(spark, [[0.1, 0], [0.1, 4]] * 5, "x array<double>")
    )
    scaled_df = model.transform(make_column_df(spark, [[5.1, 8]], "x array<double>"))
    assert values(scaled_df, "features")[0] == pytest.approx([5, 3])


def test_saved_pipeline_is_self_contained_and_scores_identically(
    spark, awkward_data, tmp_path
):
    pipeline = recipes.deck_forest(read_titles(spark, awkward_data))
    model = pipeline.fit(read_train(spark, awkward_data))
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    test_df = read_test(spark, awkward_data)
    assert_same_table(
        loaded.transform(test_df).toArrow(), model.transform(test_df).toArrow()
    )
    assert all(
        str(tmp_path) in path for path in loaded.stages[-1].forest.frame.inputFiles()
    )


def test_custom_stages_persist_alongside_mllib_stages(training, gaps, tmp_path):
    double_x = SQLTransformer(statement="SELECT id, 2 * x AS x FROM __THIS__")
    model = Pipeline(stages=[GroupImputer({"x": "median"}, ["key"]), double_x]).fit(
        training
    )
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert values(loaded.transform(gaps), "x") == [3, -10, None, None, None]

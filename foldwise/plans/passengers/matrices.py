"""Label encoding, one-hot encoding, scaling and feature matrices for the passenger models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldwise.functions.arrays import round_elements
from foldwise.operators.encodings import GreaterThan, OneHot, RobustScaled, Standardized
from foldwise.operators.impute import ConstantImputer
from foldwise.operators.mapper import ColumnEncoder
from foldwise.operators.ordinal import OrdinalEncoder
from foldwise.operators.tables import create_small_table
from foldwise.plans.passengers import preparation as steps
from foldwise.plans.passengers import recipes
from foldwise.plans.passengers.inputs import (
    ID,
    LABEL,
    fit_and_transform,
    transform_train_and_test,
    read_test,
    read_titles,
    read_train,
)
from foldwise.plans.passengers.table_fills import PooledFill


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode sex, cabin and port from training categories and impute age with a constant."""
    categorical_cols = ("sex", "cabin", "embarked")
    stages = [
        *steps.label_encoding_stages(*categorical_cols),
        ConstantImputer({"age": steps.MISSING_AGE}),
    ]
    encoded_cols = [col(f"{name}_code").cast("int") for name in categorical_cols]
    return fit_and_transform(spark, data_dir, stages, [*encoded_cols, "age"])


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode class, sex and port, with both single and paired binary indicators for sex."""
    encodings = {
        "pclass_flags": OneHot("pclass", two_classes="plain"),
        "sex_flags": OneHot("sex"),
        "sex_pair": OneHot("sex", two_classes="pair"),
        "embarked_flags": OneHot("embarked"),
    }
    return fit_and_transform(
        spark, data_dir, [ColumnEncoder(encodings)], list(encodings)
    )


def ticket_surname_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ticket and surname as a one-hot index and vocabulary size, for any cardinality."""
    encoder = OrdinalEncoder(
        {"ticket": "ticket_slot", "surname": "surname_slot"}, unseen="null"
    )
    model = encoder.fit(steps.SURNAME.transform(read_train(spark, data_dir)))
    passengers_df = steps.SURNAME.transform(transform_train_and_test(spark, data_dir))
    columns = []
    for name, index_col in encoder.output_cols.items():
        columns += [
            index_col,
            lit(model.size(name)).cast("long").alias(f"{name}_width"),
        ]
    encoded_df = model.transform(
        passengers_df.select("source", ID, *encoder.output_cols)
    )
    return encoded_df.select("source", ID, *columns)


def decode_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode sex and port in the test set, then decode them from the indicators alone."""
    categorical_cols = ("sex", "embarked")
    encoder = ColumnEncoder(
        {name: OneHot(name, two_classes="pair") for name in categorical_cols}
    )
    model = encoder.fit(read_train(spark, data_dir))
    encoded_df = model.transform(read_test(spark, data_dir))
    return encoded_df.select(
        ID,
        *[model.decode(name).cast("string").alias(name) for name in categorical_cols],
    )


def scale_passenger_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize age, robust-scale family counts and fare, and binarize class and fare (> 0)."""
    encodings = {
        "age_scaled": Standardized("age"),
        **{f"{name}_scaled": RobustScaled(name) for name in ("sibsp", "parch", "fare")},
        **{f"{name}_flag": GreaterThan(name) for name in ("pclass", "fare")},
    }
    return fit_and_transform(
        spark, data_dir, [ColumnEncoder(encodings)], list(encodings)
    )


def boosted_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the boosted model's feature matrix for the training and test sets."""
    recipe = recipes.boosted(read_titles(spark, data_dir))
    return fit_and_transform(
        spark, data_dir, [*recipe.preparation, recipe.mapper], [LABEL, "features"]
    )


def logistic_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistic model's training matrix, plus a copy rounded to two decimals for display."""
    train_df = PooledFill(read_train(spark, data_dir)).train()
    features_df = recipes.logistic().mapper.fit(train_df).transform(train_df)
    return features_df.select(
        ID, LABEL, "features", round_elements("features", 2).alias("rounded")
    )


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature name at each index of the boosted and extra-trees feature arrays."""
    titles = read_titles(spark, data_dir)
    # Feature names depend only on the observed categories, so there is no need to fit the imputers.
    category_pipeline = PipelineModel(
        [*steps.title_stages(titles), steps.FAMILY_SIZE, steps.FAMILY_TYPE]
    )
    train_df = category_pipeline.transform(read_train(spark, data_dir))
    recipes_by_model = {
        "boosted": recipes.boosted(titles),
        "extra_trees": recipes.extra_trees(titles),
    }
    rows = [
        (model_name, index, feature_name)
        for model_name, recipe in recipes_by_model.items()
        for index, feature_name in enumerate(recipe.mapper.fit(train_df).slot_names())
    ]
    return create_small_table(spark, rows, "model string, slot int, feature string")

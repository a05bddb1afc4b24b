"""Imputation strategies for missing ages, fares and embarkation ports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from foldwise.operators.impute import GroupImputer, impute_from_own_groups
from foldwise.operators.validation import (
    FOLD_COL,
    fit_folds,
    assign_held_out_splits,
    with_folds,
)
from foldwise.plans.passengers import preparation as steps
from foldwise.plans.passengers.inputs import (
    ID,
    LABEL,
    fit_and_transform,
    read_test,
    read_titles,
    read_train,
)


def impute_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with the training median by class, sex and title."""
    return _impute_by_title(spark, data_dir, "fare", "median")


def approx_fare_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with an approximate median from a small per-group quantile sketch."""
    return _impute_by_title(spark, data_dir, "fare", "approx_median")


def impute_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ports with the training mode by class, sex and title."""
    return _impute_by_title(spark, data_dir, "embarked", "mode")


def impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age with the median by class, sex and title label, or the overall median as fallback."""
    imputer = GroupImputer(
        {"age": "median"}, steps.BY_TITLE_LABEL, "overall", mark_origin=True
    )
    stages = [*steps.title_stages(read_titles(spark, data_dir)), imputer]
    return fit_and_transform(
        spark, data_dir, stages, ["age", col("age_origin").alias("filled_from")]
    )


def impute_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing age bins with the training mode by class, sex and title rank."""
    imputer = GroupImputer({"age_bin": "mode"}, steps.BY_TITLE_RANK, mark_origin=True)
    stages = [
        *steps.title_stages(read_titles(spark, data_dir)),
        steps.AGE_STEP6,
        imputer,
    ]
    return fit_and_transform(spark, data_dir, stages, ["age_bin", _filled("age_bin")])


def impute_age_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute test ages with pooled train and test medians, using donor groups for rare titles."""
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    model = steps.fit_pooled_age_imputer(
        steps.build_imputation_pool(train_df, test_df), mark_origin=True
    )
    return model.transform(steps.TITLE.transform(test_df)).select(
        ID, "age", _filled("age")
    )


def fill_fare_filtered_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing test fares with the pooled median for third-class passengers titled Mr."""
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    model = steps.fit_pooled_fare_imputer(
        steps.build_imputation_pool(train_df, test_df), mark_origin=True
    )
    return model.transform(test_df).select(ID, "fare", _filled("fare"))


def fill_from_own_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the test set with its own mean fare and median age per passenger class."""
    imputed_df = impute_from_own_groups(
        read_test(spark, data_dir), {"fare": "mean", "age": "median"}, ["pclass"]
    )
    return imputed_df.select(ID, "pclass", "fare", "age")


def strict_fill_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each missing test value that would fail strict group imputation, with the reason."""
    strategies = {"age": "median", "fare": "median", "embarked": "mode"}
    strict_imputer = GroupImputer(strategies, steps.BY_TITLE, on_missing_group="error")
    model = strict_imputer.fit(steps.TITLE.transform(read_train(spark, data_dir)))
    failures_df = model.unfillable(steps.TITLE.transform(read_test(spark, data_dir)))
    return failures_df.select(ID, "column_name", *steps.BY_TITLE, "reason")


def impute_age_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute training ages in each of ten folds with out-of-fold medians to avoid data leakage."""
    num_folds = 10
    train_df = with_folds(read_train(spark, data_dir), num_folds, [LABEL], [ID])
    stages = [
        *steps.title_stages(read_titles(spark, data_dir)),
        GroupImputer(
            {"age": "median"}, steps.BY_TITLE_LABEL, output_cols={"age": "group_median"}
        ),
    ]
    # Null out age so the imputer returns the group median for every row.
    masked_df = train_df.withColumns(
        {"given": col("age"), "age": lit(None).cast("double")}
    )
    imputed_df = fit_folds(stages, train_df, num_folds).transform(
        assign_held_out_splits(masked_df)
    )
    age = coalesce("given", "group_median").alias("age")
    return imputed_df.select(ID, FOLD_COL, "group_median", age)


def _impute_by_title(
    spark: SparkSession, data_dir: str, column: str, strategy: str
) -> DataFrame:
    imputer = GroupImputer({column: strategy}, steps.BY_TITLE, mark_origin=True)
    return fit_and_transform(
        spark, data_dir, [steps.TITLE, imputer], [column, _filled(column)]
    )


def _filled(column: str) -> Column:
    return (col(column).isNotNull() & (col(f"{column}_origin") != "given")).alias(
        "filled"
    )

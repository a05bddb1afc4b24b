"""Readers for the labelled ``train`` and unlabelled ``test`` passenger tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession

from foldwise.operators.tables import union_with_source
from foldwise.operators.validation import Stages
from foldwise.runtime.scratch import MaterializedTable
from foldwise.sources.tables import read_lookup_table, read_table

ID = "passenger_id"
LABEL = "survived"


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers_train")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers_test")


def read_titles(spark: SparkSession, data_dir: str) -> MaterializedTable:
    """Read the lookup table that maps each title to its social rank and label."""
    return read_lookup_table(spark, data_dir, "honorifics")


def transform_train_and_test(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to train and test separately and union them with a ``source`` column."""
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    return union_with_source({"train": transform(train_df), "test": transform(test_df)})


def fit_and_transform(
    spark: SparkSession, data_dir: str, stages: Stages, columns: Sequence[Column | str]
) -> DataFrame:
    """Fit ``stages`` on train, transform train and test, and select source, ID and ``columns``."""
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    model = Pipeline(stages=list(stages)).fit(train_df)
    prepared_df = union_with_source(
        {"train": model.transform(train_df), "test": model.transform(test_df)}
    )
    return prepared_df.select("source", ID, *columns)

"""Exploratory reports on the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from foldwise.operators import profile
from foldwise.operators.impute import GroupImputer
from foldwise.operators.ordering import take_top_n
from foldwise.operators.tables import compare_tables, union_with_source
from foldwise.operators.value_counts import ValueCounts
from foldwise.plans.passengers import preparation as steps
from foldwise.plans.passengers.inputs import (
    ID,
    LABEL,
    fit_and_transform,
    transform_train_and_test,
    read_test,
    read_titles,
    read_train,
)
from foldwise.sources.tables import read_table


def survival_by_class_sex_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rate and mean age by class, sex and title label, after imputing ages."""
    stages = [
        *steps.title_stages(read_titles(spark, data_dir)),
        GroupImputer({"age": "median"}, steps.BY_TITLE_LABEL),
    ]
    passengers_df = fit_and_transform(
        spark, data_dir, stages, [*steps.BY_TITLE_LABEL, LABEL, "age"]
    )
    return passengers_df.groupBy(*steps.BY_TITLE_LABEL).agg(
        count("*").alias("passengers"),
        count(LABEL).alias("labelled"),
        avg(LABEL).alias("survival_rate"),
        avg("age").alias("mean_age"),
        count_if(col("age").isNull()).alias("ages_missing"),
    )


def passengers_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test passengers by column name."""
    return transform_train_and_test(spark, data_dir)


def passenger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six training passengers, ordered by ID."""
    return take_top_n(read_train(spark, data_dir), 6, [ID], "row_no")


def passenger_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type, non-null count and null count in a single scan."""
    return transform_train_and_test(spark, data_dir, profile.column_info)


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the training and test tables.

    Reports null count, range, mean, exact quartiles and distinct string count.
    """
    return transform_train_and_test(spark, data_dir, profile.describe)


def approx_passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, approximate quartiles and approximate distinct string counts.

    Intended for tables too large to sort.
    """
    return transform_train_and_test(
        spark, data_dir, profile.describe_approximately
    ).drop("data_type")


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each missing age, fare and port with its passenger, for review before imputation."""
    missing_df = profile.missing_values(
        transform_train_and_test(spark, data_dir), ["age", "fare", "embarked"]
    )
    return missing_df.select(
        "source", ID, "column_name", "pclass", "name", "sex", "ticket"
    )


def survival_counts_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training passengers by sex and survival outcome."""
    return (
        read_train(spark, data_dir)
        .groupBy("sex", LABEL)
        .agg(count("*").alias("passengers"))
    )


def age_histogram_by_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training passengers by survival outcome in 15 equal-width age bins."""
    histogram_df = profile.histogram(
        read_train(spark, data_dir), "age", bins=15, by=[LABEL]
    )
    return histogram_df.toDF("bin", LABEL, "age_from", "age_to", "passengers")


def group_fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training row count, median age and fare, and port mode by class, sex and title."""
    with_title_df = steps.TITLE.transform(read_train(spark, data_dir))
    counts = ValueCounts.of(with_title_df, steps.BY_TITLE, ["age", "fare", "embarked"])
    statistics = {
        "passengers": counts.size(),
        "median_age": counts.median("age"),
        "median_fare": counts.median("fare"),
        "mode_embarked": counts.mode("embarked"),
    }
    return counts.summarize(statistics).dropna(subset=["title"])


def tables_equal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether pairs of tables contain the same rows, to guard against double counting."""
    train_df = read_train(spark, data_dir)
    test_df = read_test(spark, data_dir)
    feed_df = read_table(spark, data_dir, "passenger_feed")
    comparisons = {
        "train_train": compare_tables(train_df, train_df),
        "train_test": compare_tables(train_df, test_df),
        "test_feed": compare_tables(test_df, feed_df),
        "feed_distinct": compare_tables(feed_df, feed_df.distinct()),
    }
    return union_with_source(comparisons, "pair")

"""Tests for row positions, quantiles, lookups and profiling against brute-force results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)
from foldwise.operators.lookup import Lookup, lookup_join
from foldwise.operators.ordering import (
    ROW_INDEX_COL,
    GROUP_SIZE_COL,
    compute_row_positions,
)
from foldwise.operators.tables import compare_tables, create_small_table
from foldwise.operators.value_counts import Quantiles, ValueCounts
from foldwise.runtime.scratch import materialize
from tests.helpers import assert_same_table, make_column_df


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have key 0 and 10% have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 37)
    value = when(row_id % 7 > 0, pmod(xxhash64(row_id), lit(150)) / 4 - 5)
    return spark.range(1200, numPartitions=5).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_row_positions_match_window_and_spread_hot_key_across_partitions(
    skewed, tight_limits
):
    window = Window.partitionBy("key")
    actual_df = compute_row_positions(skewed, ["id"], ["key"]).frame
    row_index = row_number().over(window.orderBy("id")).cast("long") - 1
    expected_df = skewed.withColumns(
        {ROW_INDEX_COL: row_index, GROUP_SIZE_COL: count("*").over(window)}
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())
    assert (
        max_partition_size(actual_df.filter(f"key = 0 and {ROW_INDEX_COL} >= 0")) < 600
    )


def test_quantiles_interpolate_like_numpy(skewed, any_limits):
    probabilities = [0, 0.1, 0.25, 0.5, 0.999, 1]
    counts = ValueCounts.of(skewed, ["key"], ["value"])
    actual = dict(
        counts.summarize({"quantiles": Quantiles("value", probabilities)}).collect()
    )
    rows = skewed.dropna(subset=["value"]).collect()
    assert actual.keys() == {row.key for row in rows}
    for key, quantiles in actual.items():
        group_values = [row.value for row in rows if row.key == key]
        assert quantiles == pytest.approx(np.quantile(group_values, probabilities))


def test_quantiles_are_exact_for_clustered_and_extreme_values(spark, tight_limits):
    data = [1e12 + offset for offset in range(900)] + [
        -1e300,
        -1e-300,
        0,
        5e-324,
        1e308,
    ] * 20
    counts = ValueCounts.of(make_column_df(spark, data, "x double"), [], ["x"])
    probabilities = [0.03, 0.05, 0.3, 0.5]
    actual = counts.summarize({"quantiles": Quantiles("x", probabilities)}).first()[0]
    assert actual == pytest.approx(np.quantile(data, probabilities), rel=1e-15, abs=0)


def test_median_interpolates_and_mode_breaks_ties_by_smallest_value(spark, any_limits):
    data = [
        (1, 1.0, "S"),
        (1, 2.0, "C"),
        (1, 4.0, None),
        (1, 10.0, None),
        (2, None, None),
    ]
    df = create_small_table(spark, data, "key int, fare double, port string")
    counts = ValueCounts.of(df, ["key"], ["fare", "port"])
    summary_df = counts.summarize(
        {
            "size": counts.size(),
            "fare": counts.median("fare"),
            "port": counts.mode("port"),
        }
    )
    assert sorted(summary_df.collect()) == [(1, 4, 3.0, "C"), (2, 1, None, None)]


def test_salted_lookup_matches_left_join_with_balanced_partitions(
    spark, skewed, tight_limits
):
    keys_df = spark.range(30).select(col("id").cast("int").alias("key"))
    lookup_table = materialize(keys_df.withColumn("word", col("key").cast("string")))
    actual_df = lookup_join(skewed, lookup_table, ["key"])
    expected_df = skewed.join(lookup_table.frame, "key", "left").select(
        *actual_df.columns
    )
    assert not lookup_table.is_small
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())
    assert max_partition_size(actual_df) < 300


def test_strict_lookup_reports_missing_key(spark):
    lookup_table = materialize(
        create_small_table(spark, [("Mr.", 2)], "title string, rank int")
    )
    df = make_column_df(spark, ["Mr.", "Prof."], "title string")
    with pytest.raises(PySparkException, match="no dictionary entry.*Prof"):
        Lookup(lookup_table, ["title"], strict=True).transform(df).collect()


def test_tables_are_compared_as_multisets(spark):
    left_df = make_column_df(spark, [1.0, 1.0, 1.0, float("nan")], "x double").drop(
        "id"
    )
    right_df = make_column_df(spark, [None, 2.0, 1.0], "x double").drop("id")
    assert compare_tables(left_df, right_df).first() == (True, 2, 1, False)
    assert compare_tables(left_df, left_df.orderBy(desc("x"))).first() == (
        True,
        0,
        0,
        True,
    )
    assert compare_tables(left_df.limit(0), right_df.limit(0)).first() == (
        True,
        0,
        0,
        True,
    )

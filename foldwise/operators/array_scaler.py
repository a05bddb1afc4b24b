"""Element-wise mean, variance and standardization for wide array columns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    from_json,
    lit,
    transform,
    try_element_at,
    when,
    zip_with,
)

from foldwise.operators.splits import SPLIT_COL, collect_by_split
from foldwise.operators.stage import SplitEstimator, SplitModel


def array_moments(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return each group's count (``rows``) and element-wise ``mean`` and population ``variance``.

    All features are aggregated in one scan, and each task shuffles one partial summary per group.
    A constant feature has exactly its value as the mean and exactly 0 as the variance.
    """
    metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
    vectors = array_to_vector(col(column).cast("array<double>"))
    summary_df = df.groupBy(*keys).agg(metrics.summary(vectors).alias("summary"))

    row_count = col("summary.count")
    names = ("mean", "variance", "min", "max")
    feature_stats = arrays_zip(
        *[vector_to_array(col(f"summary.{name}")).alias(name) for name in names]
    )

    def get_mean(stats: Column) -> Column:
        return when(stats["min"] < stats["max"], stats["mean"]).otherwise(stats["min"])

    def get_variance(stats: Column) -> Column:
        population_variance = stats["variance"] * (row_count - 1) / row_count
        return when(stats["min"] < stats["max"], population_variance).otherwise(0.0)

    return summary_df.select(
        *keys,
        row_count.alias("rows"),
        transform(feature_stats, get_mean).alias("mean"),
        transform(feature_stats, get_variance).alias("variance"),
    )


@dataclass
class ArrayScaler(SplitEstimator):
    """Scales each feature of an array column.

    Attributes:
        scaling: ``standard`` subtracts the feature's mean and divides by its population standard
            deviation, or by 1 if it is constant. ``raw`` leaves values unscaled, so that a
            hyperparameter search can try both.
    """

    input_col: str
    output_col: str = "features"
    scaling: str = "standard"

    def validate(self) -> None:
        self.require_one_of("scaling", ("standard", "raw"))

    def fit_splits(self, df: DataFrame) -> ArrayScalerModel:
        scales = {}
        if self.scaling == "standard":
            moments_df = array_moments(df, self.input_col, [SPLIT_COL])
            for split, row in collect_by_split(moments_df).items():
                stddev = np.sqrt(row["variance"])
                scales[split] = (
                    np.array(row["mean"]),
                    np.where(stddev > 0, stddev, 1.0),
                )
        return ArrayScalerModel(self, scales)


@dataclass
class ArrayScalerModel(SplitModel):
    """Scales an array column with the means and divisors fitted for each split."""

    scaler: ArrayScaler
    scales: dict[int, tuple[np.ndarray, np.ndarray]]

    def transform_splits(self, df: DataFrame) -> DataFrame:
        scaled = col(self.scaler.input_col).cast("array<double>")
        if self.scaler.scaling == "standard":
            centered = zip_with(
                scaled, self._of_split(0), lambda value, mean: value - mean
            )
            scaled = zip_with(
                centered, self._of_split(1), lambda value, divisor: value / divisor
            )
        return df.withColumn(self.scaler.output_col, scaled)

    def _of_split(self, param_index: int) -> Column:
        """Look up the means (index 0) or divisors (index 1) for each row's split."""
        params_by_split = {
            split: scale[param_index].tolist() for split, scale in self.scales.items()
        }
        params_map = from_json(
            lit(json.dumps(params_by_split)), "map<string, array<double>>"
        )
        return try_element_at(params_map, col(SPLIT_COL).cast("string"))

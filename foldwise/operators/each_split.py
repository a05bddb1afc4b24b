"""Adapter for cross-validating any ``pyspark.ml`` estimator alongside this library's stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldwise.operators.splits import SPLIT_COL
from foldwise.operators.stage import SplitEstimator, SplitModel
from foldwise.operators.tables import union_all
from foldwise.runtime.tasks import run_in_parallel


@dataclass
class EachSplit(SplitEstimator):
    """Fits a copy of a split-unaware estimator on each split, in parallel."""

    estimator: Estimator

    def fit_splits(self, df: DataFrame) -> PerSplitModel:
        def fit_split(split: int) -> Transformer:
            return self.estimator.copy().fit(df.filter(col(SPLIT_COL) == split))

        splits = [row[SPLIT_COL] for row in df.select(SPLIT_COL).distinct().collect()]
        return PerSplitModel(
            dict(zip(splits, run_in_parallel(df.sparkSession, fit_split, splits)))
        )


@dataclass
class PerSplitModel(SplitModel):
    """Transforms each row with its split's model. Rows in splits without a model get nulls."""

    models: dict[int, Transformer]

    def transform_splits(self, df: DataFrame) -> DataFrame:
        split_col = col(SPLIT_COL)
        split_dfs = [
            model.transform(df.filter(split_col == split))
            for split, model in self.models.items()
        ]
        return union_all([*split_dfs, df.filter(~split_col.isin(*self.models))])

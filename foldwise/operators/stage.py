"""Base classes for pipeline stages.

A stage is a dataclass whose fields hold its parameters or its fitted state. It is also a
``pyspark.ml`` estimator or transformer, so it runs in a ``Pipeline`` and is saved with it.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Collection

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from foldwise.operators.persistence import load_model, save_model
from foldwise.operators.splits import SPLIT_COL, with_split


class Stage(MLWritable, MLReadable):
    """Mixin that lets a dataclass be used and persisted as a ``pyspark.ml`` stage."""

    def __post_init__(self) -> None:
        Params.__init__(self)
        self.validate()

    def validate(self) -> None:
        """Raise ``ValueError`` if the parameters are invalid."""

    def require_one_of(self, param_name: str, allowed: Collection) -> None:
        if getattr(self, param_name) not in allowed:
            raise ValueError(f"{param_name} must be one of {list(allowed)}")

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


class SplitModel(Stage, Model):
    """A fitted stage that holds one state per split."""

    @abstractmethod
    def transform_splits(self, df: DataFrame) -> DataFrame:
        """Transform split-tagged rows using the fitted state of each row's split."""

    @staticmethod
    def on_splits(
        df: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a split-aware transform, temporarily adding the split column if it is missing."""
        result_df = transform_fn(with_split(df))
        return result_df if SPLIT_COL in df.columns else result_df.drop(SPLIT_COL)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.on_splits(dataset, self.transform_splits)


class SplitEstimator(Stage, Estimator):
    """An estimator that fits one state per split."""

    @abstractmethod
    def fit_splits(self, df: DataFrame) -> SplitModel:
        """Fit on split-tagged rows without mixing rows from different splits."""

    def _fit(self, dataset: DataFrame) -> SplitModel:
        return self.fit_splits(with_split(dataset))


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        save_model(self.sparkSession, self.stage, path)


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        return load_model(self.sparkSession, path)

"""Base class and shared utilities for classifiers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    length,
    lit,
    posexplode_outer,
    size,
    struct,
)

from foldwise.operators.splits import SPLIT_COL
from foldwise.operators.stage import SplitEstimator
from foldwise.operators.tables import union_all
from foldwise.runtime.arrow import map_matrices
from foldwise.runtime.tasks import run_in_parallel

# Models store per-class state, so label columns with a higher cardinality are rejected.
MAX_CLASSES = 100_000

# The number of original rows that each deduplicated held-out row represents.
COPIES_COL = "_copies"

ParamGrid = Sequence[Mapping[str, Any]]


@dataclass(frozen=True)
class TrainingShape:
    """The row count, feature count and sorted class labels of one split."""

    rows: int
    width: int
    classes: list[int]


def compute_training_shapes(df: DataFrame) -> dict[int, TrainingShape]:
    """Compute each split's shape from ``label`` and one of ``width``, ``features`` or ``bins``."""
    width_fns = {"width": col, "features": size, "bins": length}
    width_expr = next(fn(name) for name, fn in width_fns.items() if name in df.columns)
    class_stats_df = df.groupBy(SPLIT_COL, "label").agg(count("*"), F.max(width_expr))
    class_stats = class_stats_df.take(MAX_CLASSES + 1)
    if len(class_stats) > MAX_CLASSES or any(
        row["label"] is None for row in class_stats
    ):
        raise ValueError("labels must be a limited set of integers, without nulls")
    shapes: dict[int, TrainingShape] = {}
    for split, label, num_rows, num_features in sorted(class_stats):
        shape = shapes.get(split, TrainingShape(0, num_features, []))
        shapes[split] = TrainingShape(
            shape.rows + num_rows, num_features, [*shape.classes, label]
        )
    return shapes


def get_copies_columns(df: DataFrame) -> list[str]:
    """Return ``[COPIES_COL]`` if the DataFrame has that column, otherwise an empty list."""
    return [COPIES_COL] if COPIES_COL in df.columns else []


@dataclass(kw_only=True)
class Classifier(SplitEstimator):
    """Base estimator for predicting an integer label from an array of numeric features.

    Attributes:
        id_cols: Non-null columns that uniquely identify a row. Required by models that assign
            rows at random or are stored as tables.
    """

    features_col: str = "features"
    label_col: str = "label"
    prediction_col: str = "predicted"
    id_cols: Sequence[str] = ("id",)

    # Whether a search deduplicates rows first, because scoring costs far more than a shuffle.
    scores_copies_once: ClassVar[bool] = False

    def predict_candidates(
        self, train_df: DataFrame, held_out_df: DataFrame, candidates: ParamGrid
    ) -> DataFrame:
        """Fit a model with each candidate's parameter overrides and predict on ``held_out_df``.

        The result has the split column, ``label``, ``candidate`` (its index) and ``predicted``.
        ``COPIES_COL`` is preserved. Override this to share computation across candidates.
        """

        def fit_and_predict(idx: int) -> DataFrame:
            predictions_df = (
                replace(self, **candidates[idx]).fit(train_df).transform(held_out_df)
            )
            return self.per_candidate(predictions_df, array(self.prediction_col), [idx])

        return union_all(
            run_in_parallel(
                train_df.sparkSession, fit_and_predict, range(len(candidates))
            )
        )

    def per_candidate(
        self, df: DataFrame, predictions: Column, indices: list[int]
    ) -> DataFrame:
        """Explode an array of predicted labels into the ``predict_candidates`` output schema."""
        label = col(self.label_col).alias("label")
        exploded = posexplode_outer(predictions).alias("place", "predicted")
        copies_cols = get_copies_columns(df)
        exploded_df = df.select(SPLIT_COL, label, exploded, *copies_cols)
        candidate = get(lit(indices), "place").alias("candidate")
        result_df = exploded_df.select(
            SPLIT_COL, "label", candidate, "predicted", *copies_cols
        )
        return result_df.dropna(subset=["candidate"])

    def merge_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate by split, features and label; keep the lowest ID and add ``COPIES_COL``."""
        keys = [SPLIT_COL, self.features_col, self.label_col]
        # Spark uses a sort aggregate for min over structs, but a hash aggregate for numeric types.
        id_col, *other_id_cols = self.id_cols
        min_id = (
            F.min(self.row_id())
            if other_id_cols
            else struct(F.min(id_col).alias(id_col))
        )
        deduped_df = df.groupBy(*keys).agg(
            min_id.alias("_first"), count("*").alias(COPIES_COL)
        )
        return deduped_df.select(*keys, "_first.*", COPIES_COL)

    def examples(
        self, df: DataFrame, *extra_cols: Column | str, kind: str = "double"
    ) -> DataFrame:
        """Select the split column, ``features``, ``label`` and any extra columns for training."""
        label = col(self.label_col).cast("int").alias("label")
        return df.select(SPLIT_COL, self.features(kind), label, *extra_cols)

    def features(self, kind: str = "double") -> Column:
        return col(self.features_col).cast(f"array<{kind}>").alias("features")

    def row_id(self) -> Column:
        return struct(*self.id_cols).alias("id")

    def join_answers(self, df: DataFrame, predictions_df: DataFrame) -> DataFrame:
        """Left join ``predictions_df``, which is keyed by split and ``row_id``, onto ``df``."""
        join_keys = [SPLIT_COL, *self.id_cols]
        value_cols = [
            name for name in predictions_df.columns if name not in (SPLIT_COL, "id")
        ]
        keyed_df = predictions_df.select(SPLIT_COL, "id.*", *value_cols)
        return df.join(keyed_df.hint("merge"), join_keys, "left").select(
            *df.columns, *value_cols
        )

    def score(
        self,
        df: DataFrame,
        score_fn: Callable[[Any, np.ndarray], pa.Array],
        return_type: str,
        states: Mapping[int, Any],
    ) -> Column:
        """Return a column computing ``score_fn(states[split], features)`` for fixed-size models."""
        features = col(self.features_col)
        return map_matrices(
            df.sparkSession, score_fn, return_type, states, col(SPLIT_COL), features
        )

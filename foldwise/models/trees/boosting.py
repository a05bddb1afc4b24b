"""Gradient-boosted trees for binary and multiclass classification.

Spark computes approximate bin edges per feature and aggregates the rows into class counts per bin
combination. With few features, the number of combinations plateaus as the table grows, so the
hundreds of boosting passes run over a small aggregate and the table is scanned only twice.
MLlib's GBT has no minimum child weight and needs separate passes for each fold and candidate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldwise.models.base import (
    ParamGrid,
    Classifier,
    TrainingShape,
    compute_training_shapes,
)
from foldwise.models.trees.binning import MAX_BIN_EDGES, compute_bin_edges, with_bins
from foldwise.models.trees.boosting_passes import fit_boosted_trees
from foldwise.models.trees.gradient_steps import BinLayout, BoostingParams, output_count
from foldwise.models.trees.nodes import Trees
from foldwise.operators.splits import SPLIT_COL, FULL_SPLIT
from foldwise.operators.stage import SplitModel
from foldwise.runtime.arrow import from_matrix
from foldwise.runtime.scratch import materialize, temporary_tables

_PATHS_PER_BATCH = 1 << 15


@dataclass
class BoostedTrees(Classifier):
    """An additive ensemble of shallow trees, each fitted to reduce the remaining log loss.

    Attributes:
        trees: The number of boosting stages. A multiclass stage has one tree per class.
        min_child_weight: The minimum Hessian sum required in each child of a split.
        l2: The L2 regularization strength on leaf values.
        max_bins: The maximum number of candidate split thresholds per feature.
    """

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    min_child_weight: float = 1
    l2: float = 1.0
    max_bins: int = 64

    scores_copies_once: ClassVar[bool] = True

    def validate(self) -> None:
        if (
            min(self.trees, self.max_depth, self.l2) <= 0
            or not 2 <= self.max_bins <= MAX_BIN_EDGES
        ):
            raise ValueError(
                "trees, max_depth and l2 must be positive and max_bins in 2..255"
            )

    @property
    def rules(self) -> BoostingParams:
        return BoostingParams(
            self.trees,
            self.learning_rate,
            self.max_depth,
            self.min_child_weight,
            self.l2,
        )

    def fit_splits(self, df: DataFrame) -> BoostedTreesModel:
        ensembles = self._fit_variants(df, [self.rules])
        return BoostedTreesModel(
            self, {split: fitted[0] for split, fitted in ensembles.items()}
        )

    def predict_candidates(
        self, train_df: DataFrame, held_out_df: DataFrame, candidates: ParamGrid
    ) -> DataFrame:
        """Score candidates, sharing binned data and using ensemble prefixes for fewer stages."""
        if any("max_bins" in candidate for candidate in candidates):
            return super().predict_candidates(train_df, held_out_df, candidates)
        param_sets = [replace(self, **candidate).rules for candidate in candidates]
        max_stages = max(params.trees for params in param_sets)
        variants = list(
            dict.fromkeys(replace(params, trees=max_stages) for params in param_sets)
        )
        variant_ids = [
            variants.index(replace(params, trees=max_stages)) for params in param_sets
        ]

        def classify(ensembles: list[Ensemble], features: np.ndarray) -> pa.Array:
            labels = np.empty((len(features), len(param_sets)), np.int32)
            for variant_id, ensemble in enumerate(ensembles):
                indices = np.flatnonzero(np.equal(variant_ids, variant_id))
                labels[:, indices] = ensemble.labels_after(
                    [param_sets[i].trees for i in indices], features
                )
            return from_matrix(labels)

        fitted = self._fit_variants(train_df, variants)
        scored_df = held_out_df.withColumn(
            "labels", self.score(held_out_df, classify, "array<int>", fitted)
        )
        return self.per_candidate(
            scored_df, col("labels"), list(range(len(param_sets)))
        )

    def _fit_variants(
        self, df: DataFrame, variants: Sequence[BoostingParams]
    ) -> dict[int, list[Ensemble]]:
        train_df = self.examples(df)
        edges = compute_bin_edges(train_df, self.max_bins)
        layouts = {
            split: BinLayout(split_edges) for split, split_edges in edges.items()
        }
        with temporary_tables():
            counts_df = materialize(
                with_bins(train_df, edges).groupBy(SPLIT_COL, "bins", "label").count()
            ).frame
            shapes = compute_training_shapes(counts_df)
            fitted = fit_boosted_trees(counts_df, shapes, layouts, variants)

        def build_ensembles(
            shape: TrainingShape, variant_trees: list[Trees]
        ) -> list[Ensemble]:
            classes = np.array(shape.classes)
            return [Ensemble(classes, shape.width, trees) for trees in variant_trees]

        return {
            split: build_ensembles(shape, fitted[split])
            for split, shape in shapes.items()
        }


@dataclass(frozen=True)
class Ensemble:
    """A fitted tree ensemble, whose size is bounded by the tree count and depth."""

    classes: np.ndarray
    width: int
    trees: Trees

    def labels_after(
        self, stage_counts: Sequence[int], features: np.ndarray
    ) -> np.ndarray:
        """Return each row's predicted label after each given number of boosting stages."""
        num_outputs = output_count(len(self.classes))
        labels = []
        num_paths = len(features) * len(self.trees.roots)
        for batch in np.array_split(features, 1 + num_paths // _PATHS_PER_BATCH):
            leaf_values = self.trees.value[self.trees.leaves(batch)]
            stage_scores = leaf_values.reshape(
                len(leaf_values) // num_outputs, num_outputs, len(batch)
            )
            scores = np.array(
                [stage_scores[:count].sum(axis=0) for count in stage_counts]
            )
            if num_outputs > 1:
                labels.append(self.classes[scores.argmax(axis=1)].T)
            else:
                labels.append(
                    np.where(scores[:, 0] > 0, self.classes[-1], self.classes[0]).T
                )
        return np.concatenate(labels)

    def classify(self, features: np.ndarray) -> pa.Array:
        return pa.array(self.labels_after([len(self.trees.roots)], features)[:, 0])


@dataclass
class BoostedTreesModel(SplitModel):
    """Predicts the class with the highest summed score."""

    settings: BoostedTrees
    ensembles: dict[int, Ensemble]

    def transform_splits(self, df: DataFrame) -> DataFrame:
        prediction = self.settings.score(df, Ensemble.classify, "int", self.ensembles)
        return df.withColumn(self.settings.prediction_col, prediction)

    def importances(self) -> list[float]:
        """Return the number of node splits per feature in the model fitted on the full dataset."""
        ensemble = self.ensembles[FULL_SPLIT]
        split_features = ensemble.trees.feature[ensemble.trees.inner_nodes()]
        return np.bincount(split_features, minlength=ensemble.width).tolist()

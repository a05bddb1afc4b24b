"""Random forests and extremely randomized trees of arbitrary depth, stored as a table.

As in MLlib, trees are grown from histograms that Spark aggregates level by level (see ``levels``).
However, MLlib holds its forest in a single process, caps the depth at 30, always picks the best
threshold and does not expose which rows each tree sampled. Here, every tree is trained
independently on the full dataset or a bootstrap sample of it, regardless of table size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from foldwise.models.base import (
    ParamGrid,
    Classifier,
    get_copies_columns,
    compute_training_shapes,
)
from foldwise.models.trees.binning import MAX_BIN_EDGES, compute_bin_edges, with_bins
from foldwise.models.trees.histograms import MAX_WEIGHT, NodeSplitter
from foldwise.models.trees.levels import ForestTrainer, bootstrap_weights
from foldwise.models.trees.voting import VotingConfig, verdicts
from foldwise.operators.splits import SPLIT_COL, FULL_SPLIT
from foldwise.operators.stage import SplitModel
from foldwise.operators.tables import union_all
from foldwise.runtime.scratch import MaterializedTable, materialize, temporary_tables
from foldwise.runtime.tasks import run_in_parallel

# Pass as ``features_per_split`` to consider all features at every node split.
ALL_FEATURES = 2**31 - 1


@dataclass
class RandomForest(Classifier):
    """Trees trained on bootstrap samples, choosing the best split from a random feature subset.

    Attributes:
        features_per_split: 0 means the square root of the number of features.
        max_depth: 0 means unlimited.
        min_split: The minimum number of rows required to split a node.
        min_leaf: The minimum number of rows required in each child of a split.
        sample_share: The size of each tree's bootstrap sample as a fraction of the table.
            Sampling is derived from the row IDs.
        max_bins: The maximum number of candidate split thresholds per feature.
    """

    trees: int = 100
    features_per_split: int = 0
    criterion: str = "gini"
    max_depth: int = 0
    min_split: int = 2
    min_leaf: int = 1
    sample_share: float = 1.0
    max_bins: int = MAX_BIN_EDGES
    seed: int = 0

    resamples: ClassVar[bool] = True
    random_thresholds: ClassVar[bool] = False
    scores_copies_once: ClassVar[bool] = True

    def validate(self) -> None:
        self.require_one_of("criterion", ("gini", "entropy"))
        if min(self.trees, self.min_leaf) < 1 or not 0 < self.sample_share <= 1:
            raise ValueError(
                "trees and min_leaf must be positive and sample_share in (0, 1]"
            )
        if not 2 <= self.max_bins <= MAX_BIN_EDGES:
            raise ValueError(f"max_bins must lie between 2 and {MAX_BIN_EDGES}")
        if not self.resamples and self.sample_share < 1:
            raise ValueError("these trees see all rows, so they have no resamples")

    def fit_splits(self, df: DataFrame) -> ForestModel:
        with temporary_tables() as scope:
            train_df = materialize(self.examples(df, self.draw(), kind="float")).frame
            edges = compute_bin_edges(train_df, self.max_bins)
            if not edges:
                raise ValueError("a forest needs rows to learn from")
            binned_df = materialize(self._with_copies(with_bins(train_df, edges))).frame
            shapes = compute_training_shapes(binned_df)
            classes = sorted(
                {label for shape in shapes.values() for label in shape.classes}
            )
            splitters = {
                split: self._rules(shape.width, len(classes))
                for split, shape in shapes.items()
            }
            max_rows = max(shape.rows for shape in shapes.values())
            sample_fraction = self.sample_share if self.resamples else None
            trainer = ForestTrainer(
                splitters, classes, max_rows, self.trees, sample_fraction, self.seed
            )
            forest = scope.keep(trainer.run(binned_df, edges))
        return ForestModel(self, classes, forest)

    def predict_candidates(
        self, train_df: DataFrame, held_out_df: DataFrame, candidates: ParamGrid
    ) -> DataFrame:
        """Score candidates, training only one forest per group of compatible candidates.

        Forests with fewer trees, a lower depth or a higher ``min_split`` are derived by pruning it.
        """
        groups = defaultdict(dict)
        for idx, candidate in enumerate(candidates):
            forest = replace(self, **candidate)
            group_key = repr(replace(forest, trees=1, max_depth=0, min_split=2))
            groups[group_key][idx] = forest

        def predict_group(group: dict[int, RandomForest]) -> DataFrame:
            configs = [
                VotingConfig(rf.trees, rf.max_depth, rf.min_split)
                for rf in group.values()
            ]
            id_with_label = struct(
                *self.id_cols, self.label_col, *get_copies_columns(held_out_df)
            )
            with temporary_tables() as scope:
                model = _enclosing_forest(list(group.values())).fit(train_df)
                predictions = scope.keep(
                    materialize(model.verdicts(held_out_df, configs, id_with_label))
                )
            predictions_df = predictions.frame.select("*", "id.*")
            return self.per_candidate(predictions_df, col("verdicts"), list(group))

        return union_all(
            run_in_parallel(train_df.sparkSession, predict_group, groups.values())
        )

    def draw(self) -> Column:
        """Return the seeded row hash from which each tree derives the row's bootstrap weight."""
        return xxhash64(lit(self.seed), *self.id_cols).alias("draw")

    def _with_copies(self, binned_df: DataFrame) -> DataFrame:
        """Set ``copies`` to 1. Rows are bootstrapped individually, so duplicates are not merged."""
        return binned_df.withColumn("copies", lit(1))

    def _rules(self, num_features: int, num_classes: int) -> NodeSplitter:
        return NodeSplitter(
            num_features,
            num_classes,
            tries=min(
                self.features_per_split or math.isqrt(num_features), num_features
            ),
            random_thresholds=self.random_thresholds,
            criterion=self.criterion,
            max_depth=self.max_depth or math.inf,
            min_split=self.min_split,
            min_leaf=self.min_leaf,
        )


@dataclass
class ExtraTrees(RandomForest):
    """Trees trained on all rows, trying one random threshold per feature (Geurts et al. 2006)."""

    resamples: ClassVar[bool] = False
    random_thresholds: ClassVar[bool] = True

    def _with_copies(self, binned_df: DataFrame) -> DataFrame:
        """Collapse duplicates into weighted rows, with ``copies`` capped at ``MAX_WEIGHT`` per row.

        With few features, this keeps the cost of each pass nearly independent of table size.
        """
        counts_df = binned_df.groupBy(SPLIT_COL, "bins", "label").count()
        remaining = explode(sequence("count", lit(1), lit(-MAX_WEIGHT)))
        chunks_df = counts_df.withColumn("left", remaining)
        row_hash = xxhash64("bins", "label", "left")
        weight = least("left", lit(MAX_WEIGHT))
        return chunks_df.select(
            SPLIT_COL, "bins", "label", row_hash.alias("draw"), weight.alias("copies")
        )


@dataclass
class ForestModel(SplitModel):
    """Predicts the class with the highest mean leaf probability across trees (soft voting)."""

    settings: RandomForest
    classes: list[int]
    forest: MaterializedTable

    def transform_splits(self, df: DataFrame) -> DataFrame:
        return self._with_verdicts(
            df, {self.settings.prediction_col: VotingConfig(self.settings.trees)}
        )

    def with_out_of_bag(self, train_df: DataFrame) -> DataFrame:
        """Add the prediction, ``unseen_by`` and ``oob_predicted`` columns to the training data.

        ``unseen_by`` counts the trees for which the row is out-of-bag. ``oob_predicted`` is the
        prediction of those trees, or null if there are none.
        """
        settings = self.settings
        if not settings.resamples:
            raise ValueError("these trees see all rows, so none is out of bag")

        def count_oob_trees(row_hashes: pa.Array) -> pa.Array:
            weights = bootstrap_weights(
                row_hashes.to_numpy(), np.arange(settings.trees), settings.sample_share
            )
            return pa.array((weights == 0).sum(axis=0, dtype=np.int32))

        configs = {
            settings.prediction_col: VotingConfig(settings.trees),
            "oob_predicted": VotingConfig(
                settings.trees, out_of_bags_of=settings.sample_share
            ),
        }
        scored_df = self.on_splits(
            train_df, lambda df: self._with_verdicts(df, configs)
        )
        oob_count = arrow_udf(count_oob_trees, "int")(settings.draw())
        oob_label = when(col("unseen_by") > 0, col("oob_predicted"))
        return scored_df.withColumn("unseen_by", oob_count).withColumn(
            "oob_predicted", oob_label
        )

    def importances(self) -> list[float]:
        """Return each feature's total impurity decrease in the model fitted on the full dataset."""
        gains_df = self.forest.frame.filter(col(SPLIT_COL) == FULL_SPLIT).select(
            posexplode("gains")
        )
        return [
            gain for _, gain in sorted(gains_df.groupBy("pos").sum("col").collect())
        ]

    def verdicts(
        self, df: DataFrame, configs: Sequence[VotingConfig], row_id: Column
    ) -> DataFrame:
        """Return the predicted label under each voting config, per split and ``id``."""
        input_cols = [
            row_id.alias("id"),
            self.settings.features("float"),
            self.settings.draw(),
        ]
        return verdicts(
            self.forest, df.select(SPLIT_COL, *input_cols), self.classes, configs
        )

    def _with_verdicts(
        self, df: DataFrame, configs: dict[str, VotingConfig]
    ) -> DataFrame:
        predictions_df = self.verdicts(
            df, list(configs.values()), self.settings.row_id()
        )
        output_cols = [col("verdicts")[i].alias(name) for i, name in enumerate(configs)]
        return self.settings.join_answers(
            df, predictions_df.select(SPLIT_COL, "id", *output_cols)
        )


def _enclosing_forest(forests: Sequence[RandomForest]) -> RandomForest:
    """Return the smallest forest configuration that can be pruned to each of the given forests."""
    depths = [forest.max_depth for forest in forests]
    return replace(
        forests[0],
        trees=max(forest.trees for forest in forests),
        max_depth=max(depths) if all(depths) else 0,
        min_split=min(forest.min_split for forest in forests),
    )

"""Linear classifiers. Multiclass problems are fitted one-vs-rest."""

from __future__ import annotations

import logging
import math
from abc import abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from foldwise.models.base import Classifier, compute_training_shapes
from foldwise.models.newton import Loss, NewtonSolver, logistic_loss, squared_hinge_loss
from foldwise.operators.splits import SPLIT_COL
from foldwise.operators.stage import SplitModel
from foldwise.runtime.limits import block_capacity
from foldwise.runtime.scratch import materialize, temporary_tables
from foldwise.runtime.tasks import MAX_CONCURRENT_JOBS, run_in_parallel, task_count

log = logging.getLogger("foldwise")


@dataclass(frozen=True)
class LinearCoefficients:
    """Per-class weights and intercepts. In a binary model, those of the first class are zero."""

    classes: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def classify(self, features: np.ndarray) -> pa.Array:
        return pa.array(
            self.classes[(features @ self.weights.T + self.intercepts).argmax(axis=1)]
        )


@dataclass
class LinearModel(SplitModel):
    """Predicts the class with the highest linear score."""

    settings: LinearClassifier
    planes: dict[int, LinearCoefficients]

    def transform_splits(self, df: DataFrame) -> DataFrame:
        prediction = self.settings.score(
            df, LinearCoefficients.classify, "int", self.planes
        )
        return df.withColumn(self.settings.prediction_col, prediction)


@dataclass(kw_only=True)
class LinearClassifier(Classifier):
    """Minimizes a regularization penalty plus ``cost`` times the loss summed over all rows.

    Features are not standardized before regularization, and the intercept is not regularized.
    """

    cost: float = 1.0
    max_iterations: int = 100
    tolerance: float = 1e-6

    @property
    def takes_vectors(self) -> bool:
        """Whether ``fit_binary`` expects features as MLlib vectors instead of arrays."""
        return False

    @abstractmethod
    def fit_binary(
        self, train_df: DataFrame, num_rows: int, num_features: int
    ) -> np.ndarray:
        """Fit a model to a 0/1 ``label`` and return the weights followed by the intercept."""

    @temporary_tables()
    def fit_splits(self, df: DataFrame) -> LinearModel:
        spark, train_df = df.sparkSession, self.examples(df)
        if self.takes_vectors:
            # Each class scans the data twice, so convert to vectors before materializing.
            vectors = array_to_vector(col("features"))
            train_df = train_df.withColumns(
                {"width": size("features"), "features": vectors}
            )
        train_df = materialize(train_df).frame
        shapes = compute_training_shapes(train_df)
        # Every iteration launches one task per partition, so avoid small partitions.
        partition_counts = {
            split: math.ceil(shape.rows / block_capacity(spark, shape.width))
            for split, shape in shapes.items()
        }

        def fit_one_vs_rest(split_and_label: tuple[int, int]) -> np.ndarray:
            split, label = split_and_label
            shape = shapes[split]
            if len(shape.classes) <= 2 and label == shape.classes[0]:
                return np.zeros(shape.width + 1)
            split_df = train_df.filter(col(SPLIT_COL) == split).coalesce(
                partition_counts[split]
            )
            binary_df = split_df.select(
                "features", (col("label") == label).cast("double").alias("label")
            )
            return self.fit_binary(binary_df, shape.rows, shape.width)

        fit_keys = [
            (split, label) for split, shape in shapes.items() for label in shape.classes
        ]
        # Each fit may cache its own copy of the data, so run only enough to saturate the cores.
        parallelism = math.ceil(
            2 * task_count(spark) / max(partition_counts.values(), default=1)
        )
        results = run_in_parallel(
            spark, fit_one_vs_rest, fit_keys, min(parallelism, MAX_CONCURRENT_JOBS)
        )
        solutions = dict(zip(fit_keys, results))
        coefficients = {}
        for split, shape in shapes.items():
            stacked = np.array([solutions[split, label] for label in shape.classes])
            coefficients[split] = LinearCoefficients(
                np.array(shape.classes), stacked[:, :-1], stacked[:, -1]
            )
        return LinearModel(self, coefficients)

    def by_newton(
        self, loss: Loss, penalty: str, train_df: DataFrame, num_features: int
    ) -> np.ndarray:
        solver = NewtonSolver(
            loss, penalty, self.cost, self.max_iterations, self.tolerance
        )
        solution, converged = solver.solve(train_df, num_features)
        self._warn_unless(converged)
        return solution

    def by_mllib(
        self, estimator: Estimator, train_df: DataFrame, num_rows: int
    ) -> np.ndarray:
        """Fit with MLlib, dividing the penalty by the row count because MLlib averages the loss."""
        estimator.setParams(
            regParam=1 / (self.cost * num_rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        model = estimator.fit(train_df)
        summary = model.summary() if callable(model.summary) else model.summary
        self._warn_unless(summary.totalIterations < self.max_iterations)
        return np.append(model.coefficients.toArray(), model.intercept)

    def _warn_unless(self, converged: bool) -> None:
        if not converged:
            name = type(self).__name__
            log.warning(
                "%s has not converged after %d iterations", name, self.max_iterations
            )


@dataclass
class LogisticClassifier(LinearClassifier):
    """Logistic regression with ``l2`` or sparsity-inducing ``l1`` regularization.

    Attributes:
        solver: ``newton`` needs few scans, each quadratic in the number of features.
            ``lbfgs`` (MLlib) needs many cheap scans and suits hundreds of features or more.
    """

    penalty: str = "l2"
    solver: str = "newton"

    def validate(self) -> None:
        self.require_one_of("penalty", ("l1", "l2"))
        self.require_one_of("solver", ("newton", "lbfgs"))

    @property
    def takes_vectors(self) -> bool:
        return self.solver == "lbfgs"

    def fit_binary(
        self, train_df: DataFrame, num_rows: int, num_features: int
    ) -> np.ndarray:
        if self.solver == "newton":
            return self.by_newton(logistic_loss, self.penalty, train_df, num_features)
        estimator = LogisticRegression(elasticNetParam=float(self.penalty == "l1"))
        return self.by_mllib(estimator, train_df, num_rows)


@dataclass
class LinearSvm(LinearClassifier):
    """A support vector classifier with an L2 penalty and ``squared_hinge`` or ``hinge`` loss."""

    loss: str = "squared_hinge"

    def validate(self) -> None:
        self.require_one_of("loss", ("squared_hinge", "hinge"))

    @property
    def takes_vectors(self) -> bool:
        return self.loss == "hinge"

    def fit_binary(
        self, train_df: DataFrame, num_rows: int, num_features: int
    ) -> np.ndarray:
        if self.loss == "hinge":
            return self.by_mllib(LinearSVC(), train_df, num_rows)
        return self.by_newton(squared_hinge_loss, "l2", train_df, num_features)

"""Newton's method for linear models with few features.

Each scan aggregates the loss, gradient and Hessian over all rows, and the step is computed from
those sums. Convergence takes about ten scans regardless of feature scaling or correlation,
whereas a first-order method takes hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.runtime.arrow import to_matrix
from foldwise.runtime.tasks import ship_package

# The Hessian is quadratic in the feature count and is collected to the driver after every scan.
MAX_NEWTON_FEATURES = 1024

# Maps margins to the per-row loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def logistic_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = 0.5 - 0.5 * np.tanh(0.5 * margin)
    return np.logaddexp(0, -margin), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margin, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


@dataclass(frozen=True)
class NewtonSolver:
    """Minimizes ``cost`` times the summed loss plus the ``l1`` or half the squared ``l2`` norm."""

    loss: Loss
    penalty: str
    cost: float
    max_iterations: int
    tolerance: float

    def solve(self, train_df: DataFrame, num_features: int) -> tuple[np.ndarray, bool]:
        """Return the weights and intercept fitted to a 0/1 ``label``, and a convergence flag."""
        if num_features > MAX_NEWTON_FEATURES:
            raise ValueError(
                f"this loss supports at most {MAX_NEWTON_FEATURES} features"
            )
        best = np.zeros(num_features + 1)
        step = np.zeros(num_features + 1)
        best_objective = math.inf
        for _ in range(self.max_iterations):
            loss, gradient, hessian = self._sums(train_df, best + step)
            objective = loss + self._penalty(best + step)
            if objective >= best_objective:
                step = step / 2
                continue
            best, best_objective = best + step, objective
            step = (_lasso_step if self.penalty == "l1" else _ridge_step)(
                best, gradient, hessian
            )
            expected_decrease = (
                self._penalty(best) - self._penalty(best + step) - gradient @ step
            )
            if expected_decrease <= self.tolerance * objective:
                return best + step, True
        return best, False

    def _penalty(self, solution: np.ndarray) -> float:
        weights = solution[:-1]
        return np.abs(weights).sum() if self.penalty == "l1" else weights @ weights / 2

    def _sums(self, train_df: DataFrame, solution: np.ndarray) -> tuple:
        dim = len(solution)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + dim + dim * dim)
            for batch in batches:
                sign = 2 * batch["label"].to_numpy() - 1
                signed_features = np.vstack(
                    [to_matrix(batch["features"]).T * sign, sign]
                )
                loss, first_deriv, second_deriv = self.loss(solution @ signed_features)
                hessian = signed_features * second_deriv @ signed_features.T
                total += np.concatenate(
                    [[loss.sum()], signed_features @ first_deriv, hessian.ravel()]
                )
            yield pa.record_batch(
                {"entry": np.arange(len(total)), "sum": self.cost * total}
            )

        ship_package(train_df.sparkSession)
        partial_sums_df = train_df.mapInArrow(
            aggregate_partition, "entry long, sum double"
        )
        sums = partial_sums_df.groupBy("entry").agg(F.sum("sum").alias("sum")).toArrow()
        total = sums.sort_by("entry")["sum"].to_numpy()
        return total[0], total[1 : dim + 1], total[dim + 1 :].reshape(dim, dim)


def _ridge_step(
    solution: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    penalty_diag = np.append(np.ones(len(solution) - 1), 1e-12)
    return -np.linalg.solve(
        hessian + np.diag(penalty_diag), gradient + penalty_diag * solution
    )


def _lasso_step(
    solution: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the step minimizing the L1-penalized quadratic model, via ADMM (Boyd et al. 2011)."""
    rho = 0.02 * np.diag(hessian) + 1e-9
    inverse = np.linalg.inv(hessian + np.diag(rho))
    threshold = np.append(1 / rho[:-1], 0)
    z, dual = solution, np.zeros(len(solution))
    for _ in range(20_000):
        x = solution + inverse @ (rho * (z - dual - solution) - gradient)
        prox_input, z_prev = x + dual, z
        dual = prox_input.clip(-threshold, threshold)
        z = prox_input - dual
        if rho @ ((x - z) ** 2 + (z - z_prev) ** 2) < 1e-20 * rho[-1]:
            break
    return z - solution

"""Tests for linear, kernel, Bayes, nearest-neighbor and stacked classifiers."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from foldwise.models.linear import LinearSvm, LogisticClassifier
from foldwise.operators.splits import FULL_SPLIT
from tests.helpers import examples, values


@pytest.fixture(scope="module")
def overlapping():
    """Return two classes that are not linearly separable, with widely varying feature scales."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    labels = (features @ [2, -1, 0.5, 0, 0] + rng.normal(size=300) > 1).astype(int)
    return features * [1, 30, 1, 0.01, 200], labels


def fit_weights_and_scores(
    spark, classifier, features, labels
) -> tuple[np.ndarray, np.ndarray]:
    hyperplanes = classifier.fit(examples(spark, features, labels)).planes[FULL_SPLIT]
    return (
        hyperplanes.weights[1],
        features @ hyperplanes.weights[1] + hyperplanes.intercepts[1],
    )


def test_squared_hinge_converges_to_zero_gradient(spark, overlapping):
    features, labels = overlapping
    weights, scores = fit_weights_and_scores(
        spark, LinearSvm(tolerance=1e-12), features, labels
    )
    signed_labels = 2 * labels - 1
    neg_score_gradient = 2 * signed_labels * np.maximum(0, 1 - signed_labels * scores)
    assert neg_score_gradient @ features == pytest.approx(weights, abs=1e-6)
    assert neg_score_gradient.sum() == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_logistic_weights_satisfy_optimality_conditions(spark, overlapping, penalty):
    features, labels = overlapping
    classifier = LogisticClassifier(penalty, tolerance=1e-12)
    weights, scores = fit_weights_and_scores(spark, classifier, features, labels)
    neg_gradient = (labels - 1 / (1 + np.exp(-scores))) @ features
    if penalty == "l2":
        assert neg_gradient == pytest.approx(weights, abs=0.01)
    else:
        assert weights[3] == 0 and abs(neg_gradient[3]) < 1
        assert neg_gradient[weights != 0] == pytest.approx(
            np.sign(weights[weights != 0]), abs=0.01
        )


def test_logistic_solvers_agree_and_log_non_convergence(spark, overlapping, caplog):
    features = overlapping[0] / overlapping[0].std(axis=0)
    labels = overlapping[1]
    solvers = [
        LogisticClassifier(solver=name, tolerance=1e-9) for name in ("newton", "lbfgs")
    ]
    newton_weights, lbfgs_weights = (
        fit_weights_and_scores(spark, solver, features, labels)[0] for solver in solvers
    )
    assert (
        newton_weights == pytest.approx(lbfgs_weights, abs=1e-3)
        and "converged" not in caplog.text
    )
    for solver in solvers:
        fit_weights_and_scores(
            spark, replace(solver, max_iterations=1), features, labels
        )
    assert caplog.text.count("has not converged after 1 iterations") == 2

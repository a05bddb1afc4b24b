"""Digit classifiers and their hyperparameters."""

from __future__ import annotations

from foldwise.models.kernel_svm import KernelSvm
from foldwise.models.linear import LogisticClassifier
from foldwise.models.naive_bayes import GaussianNaiveBayes
from foldwise.models.neighbors import NearestNeighbors
from foldwise.models.networks.training import Perceptron
from foldwise.models.stacking import Stacking
from foldwise.models.trees.boosting import BoostedTrees
from foldwise.models.trees.forest import ExtraTrees, RandomForest
from foldwise.plans.digits.inputs import ID
from foldwise.sources.schemas import DIGIT_CLASSES

# Base models of the stacking ensemble, in the same order as their predicted labels.
BASE_MODELS = {
    "extra_trees": ExtraTrees(trees=1000, seed=1, id_cols=(ID,)),
    "boosted_trees": BoostedTrees(trees=30, learning_rate=0.1, max_depth=3),
    "random_forest": RandomForest(trees=30, id_cols=(ID,)),
    "kernel_svm": KernelSvm(cost=1.0),
    "logistic": LogisticClassifier("l2", "lbfgs", cost=1.0),
    "naive_bayes": GaussianNaiveBayes(),
    "neighbors": NearestNeighbors(neighbors=5, id_cols=(ID,)),
}
STACKING_ENSEMBLE = Stacking(
    list(BASE_MODELS.values()), second=ExtraTrees(trees=10), id_cols=(ID,)
)

PERCEPTRON = Perceptron(
    DIGIT_CLASSES,
    hidden=(128, 128),
    dropout=(0.15, 0.25),
    epochs=100,
    batch_size=512,
    seed=777,
    id_cols=(ID,),
)

"""Jointly trained subword embeddings and softmax classifier (fastText, Joulin et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from foldwise.llm.toxicity.subwords import SubwordBags, SubwordHasher

# Reduces the two logits to their difference, which fully determines a two-class softmax.
_CLASS_SIGNS = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class SubwordSoftmax:
    """Binary classifier that computes ``softmax(mean embedding @ output + bias)``.

    Embeddings are stored only for ``buckets``; all other buckets have a zero embedding.
    """

    subwords: SubwordHasher
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1. Null and empty texts are scored on the bias alone."""
        # The output layer is linear, so it can be applied before mean pooling, to far fewer vectors.
        bucket_logits = np.zeros(self.subwords.buckets, np.float32)
        bucket_logits[self.buckets] = self.embeddings @ (self.output @ _CLASS_SIGNS)
        return _binary_softmax(
            self.subwords.bags(texts).average(bucket_logits), self.bias
        )


@dataclass(frozen=True)
class SoftmaxTrainer:
    """Jointly trains the embeddings, output layer and bias with full-batch Adam on cross-entropy.

    A few words can make a long text toxic, and an unconstrained model overfits on the rest. Each
    embedding's learning rate therefore scales with the fourth power of its subword's association
    with the toxic class. ``doubt`` is a smoothing count: the association is halved for a subword
    with that many occurrences. Only the top ``vocabulary`` buckets by learning rate are embedded.
    """

    dimension: int = 16
    vocabulary: int = 50_000
    epochs: int = 120
    learning_rate: float = 0.1
    embedding_rate: float = 4.0
    doubt: float = 10.0
    seed: int = 0

    def fit(
        self, hasher: SubwordHasher, texts: pa.Array, labels: np.ndarray
    ) -> SubwordSoftmax:
        """Train a model. With empty or single-class training data, it predicts a constant score."""
        bags = hasher.bags(texts)
        lr_scales = self._paces(bags, labels)
        buckets = np.argsort(-lr_scales, kind="stable")[
            : min(self.vocabulary, np.count_nonzero(lr_scales))
        ]
        bags = bags.restricted_to(buckets)

        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((len(buckets), self.dimension), np.float32)
        output = (
            rng.normal(size=(self.dimension, 2)).astype(np.float32) / self.dimension
        )
        bias = np.log(np.bincount(labels, minlength=2) + 1).astype(np.float32)
        optimizers = [
            _Adam(embeddings, self.embedding_rate * lr_scales[buckets, None]),
            _Adam(output, self.learning_rate),
            _Adam(bias, self.learning_rate),
        ]
        for _ in range(self.epochs):
            logit_weights = output @ _CLASS_SIGNS
            errors = (
                _binary_softmax(bags.average(embeddings @ logit_weights), bias) - labels
            )
            bucket_errors = bags.distribute(errors)
            gradients = [
                np.outer(bucket_errors, logit_weights),
                np.outer(bucket_errors @ embeddings, _CLASS_SIGNS),
                errors.sum() * _CLASS_SIGNS,
            ]
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
        return SubwordSoftmax(hasher, buckets, embeddings, output, bias)

    def _paces(self, bags: SubwordBags, labels: np.ndarray) -> np.ndarray:
        """Return each bucket's learning rate scale in [0, 1], from its toxic rate above chance."""
        occurrences = bags.unweighted()
        toxic_counts = occurrences.distribute(labels)
        counts = occurrences.distribute(np.ones(len(labels)))
        excess = (
            toxic_counts - counts * (toxic_counts.sum() / max(counts.sum(), 1))
        ) / (counts + self.doubt)
        return (np.maximum(excess, 0) / (excess.max(initial=0) or 1)) ** 4


class _Adam:
    """Adam optimizer that updates a parameter array in place (Kingma and Ba 2015)."""

    def __init__(self, params: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self.values = params
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(params)
        self.square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.1 * (gradient**2 - self.square)
        bias_correction = 1 - 0.9**self.steps
        self.values -= (
            self.rate * self.mean / (np.sqrt(self.square * bias_correction) + 1e-12)
        )


def _binary_softmax(logit_diff: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute the probability of class 1 from the difference between the two logits."""
    return 0.5 + 0.5 * np.tanh(
        (logit_diff.astype(np.float64) + bias @ _CLASS_SIGNS) / 2
    )

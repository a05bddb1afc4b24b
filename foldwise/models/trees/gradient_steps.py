"""Gradient boosting kernels: per-block gradient histograms and tree growth from their aggregates.

Trees follow the second-order objective of Chen and Guestrin (2016). The gradient and Hessian are
stored as the real and imaginary parts of a complex number, so a single operation sums both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np

from foldwise.models.trees.nodes import Trees

_MIN_GAIN = 1e-6

# Accumulate rows in batches of about this many nonzero bins so the arrays fit in the CPU cache.
_ENTRIES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters; see ``BoostedTrees``."""

    trees: int
    learning_rate: float
    max_depth: int
    min_child_weight: float
    l2: float


def output_count(classes: int) -> int:
    """Return the number of outputs: one for binary, one per class for multiclass (softmax)."""
    return classes if classes > 2 else 1


class BinLayout:
    """Flat histogram layout: one slot for the bin above each feature edge, plus one for the total.

    Each feature's lowest bin is omitted because it can be derived from the total. Sparse features
    such as indicators and pixels therefore add almost no overhead.
    """

    def __init__(self, edges: Sequence[np.ndarray]) -> None:
        sizes = np.array([len(feature_edges) for feature_edges in edges])
        self.edges = np.concatenate([*edges, [np.inf]])
        self.starts = np.cumsum(sizes) - sizes
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.ends = np.repeat(np.cumsum(sizes), sizes)


def find_best_splits(
    histograms: np.ndarray, node_params: np.ndarray, layout: BinLayout
) -> np.ndarray:
    """Return each node's best split, given its hyperparameters and histogram over all blocks."""
    params = BoostingParams(*node_params.T[:, :, None])
    total = histograms[:, -1:]
    prefix_sums = histograms.cumsum(axis=1) - histograms
    right = prefix_sums.take(layout.ends, axis=1) - prefix_sums[:, :-1]
    left = total - right

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + params.l2)

    # Casting to float32 masks summation-order noise, so ties resolve to the first candidate.
    gain = (leaf_score(left) + leaf_score(right) - leaf_score(total)).astype(np.float32)
    gain[np.minimum(left.imag, right.imag) < params.min_child_weight] = 0
    best_idx = np.arange(len(gain)), gain.argmax(axis=1)
    columns = best_idx[1], gain[best_idx], total[:, 0], left[best_idx], right[best_idx]
    return np.rec.fromarrays(columns, names="slot, gain, total, left, right")


class Booster:
    """Training state for one data split, with one model per hyperparameter variant.

    Each boosting stage has one tree per variant and output, all grown level by level.
    """

    def __init__(
        self, variants: Sequence[BoostingParams], layout: BinLayout, classes: int
    ) -> None:
        self.variants = variants
        self.layout = layout
        self.outputs = output_count(classes)
        self.stages: list[Trees] = []
        self._begin_stage()

    @property
    def done(self) -> bool:
        return len(self.stages) >= max(params.trees for params in self.variants)

    @property
    def open_trees(self) -> np.ndarray:
        """Indices, within a stage, of the trees whose variant still has open nodes."""
        variants = np.unique(self._open_variants)
        return (variants[:, None] * self.outputs + np.arange(self.outputs)).ravel()

    @property
    def histogram_bytes(self) -> int:
        """Total size in bytes of the open nodes' histograms."""
        return (
            len(self.open_rules) * len(self.layout.edges) * np.dtype(complex).itemsize
        )

    def extend(self, best: np.ndarray) -> None:
        """Split the nodes from ``first_open`` onward using the output of ``find_best_splits``."""
        params = BoostingParams(*self.open_rules.T)

        def leaf_value(sums: np.ndarray) -> np.ndarray:
            return -params.learning_rate * sums.real / (sums.imag + params.l2)

        # Children that can be split further are placed last and become the new open nodes.
        is_split = best["gain"] > _MIN_GAIN
        is_last_level = params.max_depth == self._depth + 1
        expandable = np.flatnonzero(is_split & ~is_last_level)
        parents = np.concatenate([np.flatnonzero(is_split & is_last_level), expandable])

        num_nodes = len(self.growing.left)
        slot = best["slot"][parents]
        self.growing.value[self.first_open :] = leaf_value(best["total"])
        children = np.column_stack(
            [leaf_value(best["left"]), leaf_value(best["right"])]
        )[parents].ravel()
        self.growing = Trees.joined([self.growing, Trees.of_leaves(0, children)])
        feature = self.layout.feature[slot]
        cut = slot - self.layout.starts[feature]
        left_child = num_nodes + 2 * np.arange(len(parents))
        self.growing.connect(self.first_open + parents, feature, cut, left_child)

        self.open_rules, self._depth = (
            self.open_rules[expandable.repeat(2)],
            self._depth + 1,
        )
        self._open_variants = self._open_variants[expandable.repeat(2)]
        self.first_open = len(self.growing.left) - len(self.open_rules)
        if not len(expandable):
            self.stages.append(self.growing)
            self._begin_stage()

    def results(self) -> list[Trees]:
        """Return each variant's trees in stage order, mapping bin thresholds to feature values."""
        trees = Trees.joined(self.stages)
        internal = trees.inner_nodes()
        threshold = trees.threshold.astype(np.float64)
        slots = self.layout.starts[trees.feature[internal]] + threshold[
            internal
        ].astype(int)
        threshold[internal] = self.layout.edges[slots]
        roots = trees.roots.reshape(len(self.stages), len(self.variants), self.outputs)
        return [
            replace(
                trees,
                threshold=threshold,
                roots=roots[: params.trees, variant_idx].ravel(),
            )
            for variant_idx, params in enumerate(self.variants)
        ]

    def _begin_stage(self) -> None:
        self.open_rules = np.repeat(
            list(map(astuple, self.variants)), self.outputs, axis=0
        )
        self._open_variants = np.arange(len(self.variants)).repeat(self.outputs)
        self.growing = Trees.of_leaves(
            len(self.open_rules), np.zeros(len(self.open_rules))
        )
        self.first_open = self._depth = 0


class Block:
    """Deduplicated binned rows, with their frequencies in ``counts[class, row]``."""

    def __init__(self, bins: np.ndarray, counts: np.ndarray, layout: BinLayout) -> None:
        self.bins = bins
        self.counts = counts
        self.width = len(layout.edges)
        self.copies = counts.sum(axis=0)
        with_total = np.column_stack([bins, np.ones(len(bins), np.uint8)])
        row, feature = np.nonzero(with_total)
        slots = (
            np.append(layout.starts, self.width - 1)[feature]
            + with_total[row, feature]
            - 1
        )
        self.entry_slot = slots.astype(np.min_scalar_type(self.width))
        self.entries_per_row = np.bincount(row)

    def scores(self, stages: Sequence[Trees]) -> np.ndarray | int:
        """Sum the leaf values of the given stages for each output and row."""
        return sum(stage.value[stage.leaves(self.bins)] for stage in stages)

    def gradients(self, scores: np.ndarray) -> np.ndarray:
        """Compute the log-loss gradient and Hessian for each tree in a stage and each row."""
        scores = scores.reshape(-1, output_count(len(self.counts)), len(self.bins))
        if len(self.counts) <= 2:
            probs = 0.5 + 0.5 * np.tanh(0.5 * scores)
            observed = self.counts[-1:]
            hess_scale = 1
        else:
            exps = np.exp(scores - scores.max(axis=1, keepdims=True))
            probs = exps / exps.sum(axis=1, keepdims=True)
            observed = self.counts
            hess_scale = 2
        expected = self.copies * probs
        grad_hess = np.empty(scores.shape, complex)
        grad_hess.real, grad_hess.imag = expected - observed, hess_scale * expected * (
            1 - probs
        )
        return grad_hess.reshape(-1, len(self.bins))

    def histograms(
        self, gradients: np.ndarray, nodes: np.ndarray, open_nodes: range
    ) -> np.ndarray:
        """Sum gradients per open node and slot. Finished leaves map to a discarded dummy row."""
        sums = np.zeros((1 + len(open_nodes), self.width), complex)
        hist_idx = np.maximum(nodes - (open_nodes.start - 1), 0)
        is_active = hist_idx.any(axis=1)
        offsets = np.append(0, self.entries_per_row.cumsum())
        batch_size = max(1, _ENTRIES_PER_BATCH * len(self.bins) // offsets[-1])
        for values, base_slots in zip(
            gradients[is_active], hist_idx[is_active] * self.width
        ):
            for start in range(0, len(self.bins), batch_size):
                rows = slice(start, start + batch_size)
                slots = base_slots[rows].repeat(self.entries_per_row[rows])
                slots += self.entry_slot[offsets[start] : offsets[start] + len(slots)]
                np.add.at(
                    sums.ravel(), slots, values[rows].repeat(self.entries_per_row[rows])
                )
        return sums[1:]

"""Per-block class histograms and split selection for one level of a forest.

Each node is keyed by a hash of its path, which also seeds its feature and threshold sampling. The
resulting trees are therefore independent of how rows are partitioned into blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from foldwise.functions.hashing import mix64
from foldwise.models.trees.binning import MAX_BIN_EDGES

# Maximum number of source rows that one block row can represent.
_WEIGHT_BITS = 15
MAX_WEIGHT = (1 << _WEIGHT_BITS) - 1

_BIN_BITS = 8

# Nodes sample features from one of this many permutations, starting at a random offset.
_NUM_FEATURE_PERMUTATIONS = 128

# Node states. A SMALL node is also open, but has few enough rows for one task to build its subtree.
LEAF, OPEN, STUCK, SMALL = -1, 0, 1, 2


class Histograms(NamedTuple):
    """Sparse class-weight histograms for a set of nodes: ``totals`` and the nonzero ``cells``.

    A cell ID encodes the node index, candidate feature index, bin and class. The lowest bin is
    omitted because it can be derived from the totals, so zero pixels and indicators take no space.
    """

    keys: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    cells: np.ndarray
    weights: np.ndarray

    @classmethod
    def summed(cls, parts: Sequence[Histograms], cells_per_node: int) -> Histograms:
        """Merge partial histograms in node key order. Duplicate cells are adjacent, not summed."""
        keys, depths, totals, cells, weights = (
            np.concatenate(arrays) for arrays in zip(*parts)
        )
        keys, first_idx, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        sums = np.array(
            [np.bincount(inverse, class_totals) for class_totals in totals.T]
        ).T
        node_counts, cell_counts = np.array(
            [(len(p.keys), len(p.cells)) for p in parts]
        ).T
        cells = cells.astype(np.int64)
        local_idx = cells // cells_per_node
        merged_idx = inverse[
            local_idx + np.repeat(start_offsets(node_counts), cell_counts)
        ]
        cells += (merged_idx - local_idx) * cells_per_node
        order = np.argsort(cells, kind="stable")
        return cls(
            keys,
            depths[first_idx],
            sums,
            cells[order],
            weights[order].astype(np.float64),
        )


class SplitDecisions(NamedTuple):
    """Each node's split, if any: bins above ``cut`` go right, with class weights ``right``.

    ``stuck`` flags the nodes whose sampled features are all constant.
    """

    keys: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    right: np.ndarray
    stuck: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[SplitDecisions]) -> SplitDecisions:
        return cls(*map(np.concatenate, zip(*parts)))

    def lasting(self) -> SplitDecisions:
        """Keep only roots and split nodes. All other nodes can be derived from their parents."""
        indices = np.flatnonzero((self.cut < MAX_BIN_EDGES) | (self.depths == 0))
        return SplitDecisions(*(field[indices] for field in self))


class RoutingUpdate(NamedTuple):
    """The information from ``SplitDecisions`` that a block needs to route rows to child nodes.

    ``left`` and ``right`` hold the child states. A stuck node is its own left child.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class NodeSplitter:
    """Split selection and stopping criteria for one fit.

    Each node samples ``tries`` candidate features. If all are constant (the node is stuck), the
    next pass evaluates every feature and uses the first that yields a valid split.
    """

    width: int
    classes: int
    tries: int
    random_thresholds: bool
    criterion: str
    max_depth: float
    min_split: int
    min_leaf: int

    @property
    def class_bits(self) -> int:
        return (self.classes - 1).bit_length()

    def may_split(self, totals: np.ndarray, depths: np.ndarray) -> np.ndarray:
        per_class = np.ascontiguousarray(totals.T)
        weight = per_class.sum(axis=0)
        has_min_weight = weight >= max(self.min_split, 2 * self.min_leaf)
        return (
            has_min_weight
            & (depths < self.max_depth)
            & (per_class.max(axis=0) < weight)
        )

    def impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return impurity times total weight, given class weights with one row per class."""
        weight = counts.sum(axis=0)
        if self.criterion == "gini":
            return weight - (counts * counts).sum(axis=0) / np.maximum(weight, 1)
        sum_xlogx = (counts * np.log(np.maximum(counts, 1))).sum(axis=0)
        return weight * np.log(np.maximum(weight, 1)) - sum_xlogx

    def drawn_features(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        bucket = (keys % (_NUM_FEATURE_PERMUTATIONS * self.width)).astype(np.intp)
        perm_idx, start = np.divmod(bucket, self.width)
        return _feature_permutations(self.width).take(
            2 * self.width * perm_idx + start + positions
        )

    def count(
        self, nodes: Frontier, bins: np.ndarray, labels: np.ndarray, stuck: bool
    ) -> Histograms:
        """Build the class histograms of the given nodes from one block's rows."""
        max_features = self.width if stuck else self.tries
        rows = nodes.rows.astype(np.intp)
        node_idx = np.repeat(np.arange(len(nodes.keys)), nodes.sizes)
        labels = labels.take(rows).astype(np.intp)
        totals = self._per_class(labels, node_idx, nodes.weights, len(nodes.keys)).T

        features = self.drawn_features(nodes.keys[:, None], np.arange(max_features))
        if len(nodes.keys) << (_BIN_BITS + self.class_bits) <= len(rows):
            cells = self._tallied(nodes, features, bins, node_idx, labels)
        else:
            cells = self._gathered(nodes, features, bins, node_idx, labels)
        return Histograms(
            nodes.keys, nodes.depths, *map(downcast_counts, (totals, *cells))
        )

    def choose(self, parts: Sequence[Histograms], stuck: bool) -> SplitDecisions:
        """Select each node's best valid split from the partial histograms of all its blocks."""
        max_features = self.width if stuck else self.tries
        cells_per_node = max_features << (_BIN_BITS + self.class_bits)
        keys, depths, totals, cells, weights = Histograms.summed(parts, cells_per_node)
        slots, labels = _unpack_bit_fields(cells, self.class_bits)
        if self.random_thresholds:
            cuts = self._random_cuts(keys, totals, max_features, slots, labels, weights)
        else:
            cuts = self._all_cuts(slots, labels, weights)
        return self._best(keys, depths, totals, stuck, *cuts)

    def choose_from_rows(
        self, nodes: Frontier, bins: np.ndarray, labels: np.ndarray, stuck: bool
    ) -> SplitDecisions:
        """Select the best valid splits for nodes whose rows are all local and sorted by class."""
        if self.random_thresholds:
            totals, *cuts = self._random_cuts_of_rows(nodes, bins, labels, stuck)
        else:
            *_, totals, cells, weights = self.count(nodes, bins, labels, stuck)
            cuts = self._all_cuts(
                *_unpack_bit_fields(cells.astype(np.int64), self.class_bits), weights
            )
        return self._best(
            nodes.keys, nodes.depths, totals.astype(np.float64), stuck, *cuts
        )

    def answer(self, decisions: SplitDecisions) -> RoutingUpdate:
        is_split = decisions.cut < MAX_BIN_EDGES
        depths = decisions.depths + 1
        left, right = (
            np.where(
                is_split & self.may_split(child_totals, depths), OPEN, LEAF
            ).astype(np.int8)
            for child_totals in (decisions.totals - decisions.right, decisions.right)
        )
        left[decisions.stuck] = STUCK
        return RoutingUpdate(decisions.feature, decisions.cut, left, right)

    def _tallied(
        self, nodes, features, bins, node_idx, labels
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return nonzero cells and weights by dense counting, for when rows outnumber cells."""
        shape = len(nodes.keys), 1 << _BIN_BITS, 1 << self.class_bits
        row_codes = (node_idx << (_BIN_BITS + self.class_bits)) | labels
        weights = nodes.weights.astype(float)
        sums = np.empty((shape[0], features.shape[1], *shape[1:]))
        for pos, feature in enumerate(features.T):
            cells = np.left_shift(
                nodes.values(bins, feature), self.class_bits, dtype=np.intp
            )
            cells += row_codes
            sums[:, pos] = np.bincount(cells, weights, sums[:, pos].size).reshape(shape)
        sums[:, :, 0] = 0
        nonzero_idx = np.flatnonzero(sums != 0)
        return nonzero_idx, sums.take(nonzero_idx)

    def _gathered(
        self, nodes, features, bins, node_idx, labels
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return nonzero cells and weights by sort-based aggregation, for sparse histograms."""
        row_bins = nodes.values(bins, features.T)
        (max_features, num_rows), nonzero_idx = row_bins.shape, np.flatnonzero(
            row_bins != 0
        )
        pos = nonzero_idx // num_rows

        # Pack each weight into the bits below its cell ID so a single sort groups equal cells.
        bin_shift = self.class_bits + _WEIGHT_BITS
        row_codes = (node_idx * max_features) << (_BIN_BITS + bin_shift)
        row_codes += (labels << _WEIGHT_BITS) | nodes.weights
        bin_codes = ((pos << _BIN_BITS) | row_bins.take(nonzero_idx)) << bin_shift
        entries = np.sort(row_codes.take(nonzero_idx - pos * num_rows) + bin_codes)
        cells = entries >> _WEIGHT_BITS
        starts = np.flatnonzero(_is_segment_start(cells))
        return cells[starts], _segment_sums(entries & MAX_WEIGHT, starts)

    def _best(
        self, keys, depths, totals, stuck, candidates, cut, right
    ) -> SplitDecisions:
        """Select each node's best cut. ``right`` holds the right-child class weights per cut."""
        max_features = self.width if stuck else self.tries
        node_idx = candidates // max_features
        left = totals.T.take(node_idx, axis=1) - right
        smaller_weight = np.minimum(left.sum(axis=0), right.sum(axis=0))
        is_open = self.may_split(totals, depths)
        valid = np.flatnonzero((smaller_weight >= self.min_leaf) & is_open[node_idx])
        if stuck:
            valid = valid[_is_group_min(node_idx[valid], candidates[valid])]
        # Break ties by preferring the more balanced split, then the first candidate.
        cost = self.impurity(left) + self.impurity(right) - 1e-9 * smaller_weight
        best = valid[_is_group_min(node_idx[valid], cost[valid])]
        best = best[_is_segment_start(node_idx[best])]

        parents = node_idx[best]
        features = np.zeros(len(keys), np.int32)
        cuts = np.full(len(keys), MAX_BIN_EDGES, np.uint8)
        right_totals = np.zeros(totals.shape)
        is_stuck = is_open & (max_features < self.width)
        features[parents] = self.drawn_features(
            keys[parents], candidates[best] % max_features
        )
        cuts[parents], right_totals[parents] = cut[best], right[:, best].T
        is_stuck[node_idx[smaller_weight > 0]] = False
        return SplitDecisions(
            keys,
            depths,
            downcast_counts(totals),
            features,
            cuts,
            downcast_counts(right_totals),
            is_stuck,
        )

    def _random_cuts(
        self, keys, totals, max_features, slots, labels, weights
    ) -> tuple[np.ndarray, ...]:
        """Sample one cut per (node, feature) candidate, uniformly between its min and max bin."""
        cell_candidates, bins = _unpack_bit_fields(slots, _BIN_BITS)
        is_start = _is_segment_start(cell_candidates)
        starts = np.flatnonzero(is_start)
        segments = np.cumsum(is_start) - 1
        candidates = cell_candidates[starts]
        has_zero_bin = (
            np.add.reduceat(weights, starts)
            < totals.sum(axis=1)[candidates // max_features]
        )
        low = np.where(has_zero_bin, 0, bins[starts])
        high = bins[np.roll(is_start, -1)]
        cut = _sample_thresholds(keys, max_features, candidates, low, high)
        return (
            candidates,
            cut,
            self._per_class(
                labels, segments, weights * (bins > cut[segments]), len(candidates)
            ),
        )

    def _random_cuts_of_rows(
        self, nodes, bins, labels, stuck
    ) -> tuple[np.ndarray, ...]:
        """Compute node totals and ``_random_cuts`` directly from rows, without histograms."""
        max_features = self.width if stuck else self.tries
        row_bins = nodes.values(
            bins, self.drawn_features(nodes.keys, np.arange(max_features)[:, None])
        )
        labels = labels.take(nodes.rows)
        starts = start_offsets(nodes.sizes)
        low, high = (
            ufunc.reduceat(row_bins, starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        node_idx, pos = np.nonzero((low < high).T)
        candidates = node_idx * max_features + pos
        cuts = low.copy()
        cuts[pos, node_idx] = _sample_thresholds(
            nodes.keys,
            max_features,
            candidates,
            low[pos, node_idx],
            high[pos, node_idx],
        )

        is_start = _is_segment_start(labels)
        is_start[starts] = True
        run_starts = np.flatnonzero(is_start)
        run_idx = (
            labels[run_starts],
            np.searchsorted(starts, run_starts, side="right") - 1,
        )
        totals = np.zeros((self.classes, len(starts)))
        right = np.zeros((*totals.shape, max_features))
        right_weights = (row_bins > cuts.repeat(nodes.sizes, 1)) * nodes.weights
        totals[run_idx] = np.add.reduceat(nodes.weights, run_starts, dtype=np.int64)
        right[run_idx] = np.add.reduceat(
            right_weights, run_starts, axis=1, dtype=np.int64
        ).T
        return (
            totals.T,
            candidates,
            cuts[pos, node_idx],
            right.reshape(self.classes, -1).take(candidates, 1),
        )

    def _all_cuts(self, slots, labels, weights) -> tuple[np.ndarray, ...]:
        """Generate a cut midway between each non-empty bin and the previous one (or bin 0)."""
        is_start = _is_segment_start(slots)
        candidates, bins = _unpack_bit_fields(slots[is_start], _BIN_BITS)
        counts = self._per_class(
            labels, np.cumsum(is_start) - 1, weights, len(candidates)
        )
        is_first = _is_segment_start(candidates)
        cum_counts = counts.cumsum(axis=1)
        last = np.flatnonzero(np.roll(is_first, -1))[np.cumsum(is_first) - 1]
        prev_bins = np.where(is_first, 0, np.roll(bins, 1))
        return (
            candidates,
            (prev_bins + bins - 1) >> 1,
            cum_counts.take(last, axis=1) - cum_counts + counts,
        )

    def _per_class(self, labels, groups, weights, num_groups: int) -> np.ndarray:
        sums = np.bincount(
            labels * num_groups + groups, weights, self.classes * num_groups
        )
        return sums.reshape(self.classes, num_groups)


class Frontier(NamedTuple):
    """Open nodes with one block's ``rows`` and ``weights``, stored contiguously per node."""

    keys: np.ndarray
    depths: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Frontier]) -> Frontier:
        return cls(*map(np.concatenate, zip(*parts)))

    def merged(self) -> Frontier:
        """Deduplicate nodes, sorting each node's rows and summing the weights of duplicate rows."""
        keys, first_idx, inverse = np.unique(
            self.keys, return_index=True, return_inverse=True
        )
        row_bits = int(self.rows.max()).bit_length()
        node_row_ids = (inverse.repeat(self.sizes) << row_bits) | self.rows
        entries = np.sort((node_row_ids << _WEIGHT_BITS) | self.weights)
        node_row_ids, weights = _unpack_bit_fields(entries, _WEIGHT_BITS)
        starts = np.flatnonzero(_is_segment_start(node_row_ids))
        node_idx, rows = _unpack_bit_fields(node_row_ids[starts], row_bits)
        weights = downcast_counts(_segment_sums(weights, starts))
        return Frontier(
            keys, self.depths[first_idx], np.bincount(node_idx), rows, weights
        )

    def values(self, bins: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Look up the rows' bins for each row of ``features``, which holds one feature per node.

        ``bins`` may be in row-major or column-major order.
        """
        row_stride, col_stride = np.array(bins.strides) // bins.itemsize
        flat_idx = (features * col_stride).repeat(self.sizes, -1)
        flat_idx += self.rows * row_stride
        return bins.ravel("K").take(flat_idx)

    def children(
        self, update: RoutingUpdate, bins: np.ndarray
    ) -> tuple[Frontier, np.ndarray]:
        """Route rows to child nodes. Return the children (left, then right) and their states."""
        goes_right = self.values(bins, update.feature) > update.cut.repeat(self.sizes)
        order = np.concatenate(
            [np.flatnonzero(~goes_right), np.flatnonzero(goes_right)]
        )
        right_sizes = np.add.reduceat(
            goes_right, start_offsets(self.sizes), dtype=np.intp
        )
        is_stuck, (left_keys, right_keys) = update.left == STUCK, child_keys(self.keys)
        children = Frontier(
            np.concatenate([np.where(is_stuck, self.keys, left_keys), right_keys]),
            np.concatenate([self.depths + ~is_stuck, self.depths + 1]),
            np.concatenate([self.sizes - right_sizes, right_sizes]),
            self.rows.take(order),
            self.weights.take(order),
        )
        return children, np.concatenate([update.left, update.right])

    def only(self, node_mask: np.ndarray) -> Frontier:
        row_mask = node_mask.repeat(self.sizes)
        nodes = self.keys[node_mask], self.depths[node_mask], self.sizes[node_mask]
        return Frontier(*nodes, self.rows[row_mask], self.weights[row_mask])

    def pieces(self, chunk_size: int) -> Iterator[Frontier]:
        """Yield chunks of whole nodes with roughly ``chunk_size`` rows each."""
        offsets = np.append(start_offsets(self.sizes), len(self.rows))
        chunk_starts = np.flatnonzero(
            _is_segment_start(offsets[:-1] // chunk_size)
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(self.keys)]):
            row_slice = slice(offsets[start], offsets[end])
            nodes = self.keys[start:end], self.depths[start:end], self.sizes[start:end]
            yield Frontier(*nodes, self.rows[row_slice], self.weights[row_slice])

    def divided(self, groups: np.ndarray) -> dict[int, Frontier]:
        """Partition nodes by ``groups``, dropping empty nodes and those with a negative group."""
        valid = np.flatnonzero((groups >= 0) & (self.sizes > 0))
        valid = valid[np.lexsort((self.keys[valid], groups[valid]))]
        starts = start_offsets(self.sizes)
        parts = {}
        for idx in np.split(valid, np.flatnonzero(_is_segment_start(groups[valid])))[
            1:
        ]:
            sizes = self.sizes[idx]
            row_idx = np.repeat(starts[idx] - start_offsets(sizes), sizes) + np.arange(
                sizes.sum()
            )
            nodes = self.keys[idx], self.depths[idx], sizes.astype(np.int32)
            parts[int(groups[idx[0]])] = Frontier(
                *nodes, self.rows[row_idx], self.weights[row_idx]
            )
        return parts


def child_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return mix64(keys + 1), mix64(keys + 2)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast non-negative counts to the smallest signed integer dtype that fits them."""
    return counts.astype(np.min_scalar_type(-int(counts.max(initial=0)) - 1))


def _sample_thresholds(keys, max_features: int, candidates, low, high) -> np.ndarray:
    hashes = mix64(
        keys[candidates // max_features]
        ^ mix64((candidates % max_features + 1).astype(np.uint64))
    )
    return low + ((hashes >> 32).astype(np.int64) * (high - low) >> 32)


def _segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_sums = np.append(0, values.cumsum())
    return np.diff(prefix_sums[starts], append=prefix_sums[-1])


def _unpack_bit_fields(
    packed: np.ndarray, low_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    return packed >> low_bits, packed & ((1 << low_bits) - 1)


def _is_segment_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _is_group_min(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_start = _is_segment_start(groups)
    return (
        values
        == np.minimum.reduceat(values, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
    )


@lru_cache
def _feature_permutations(width: int) -> np.ndarray:
    """Return flattened feature permutations, each stored twice so reads can wrap around."""
    indices = np.tile(np.arange(width), (_NUM_FEATURE_PERMUTATIONS, 1))
    return np.tile(np.random.default_rng(0).permuted(indices, axis=1), 2).ravel()

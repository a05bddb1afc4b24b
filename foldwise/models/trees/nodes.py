"""Array-based decision trees for vectorized traversal over many rows and trees."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

import numpy as np

from foldwise.runtime.parcels import deserialize_compressed, serialize_compressed

# Leaves point to themselves, so finished rows do not need to be filtered out after every step.
_STEPS_BETWEEN_CHECKS = 3


@dataclass(frozen=True)
class Trees:
    """The nodes of multiple decision trees, stored as flat arrays.

    A row moves from a node to ``left``, or to ``left + 1`` if its ``feature`` exceeds the
    ``threshold``. Leaves point to themselves. ``value`` has one scalar or one row per node.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, num_roots: int, value: np.ndarray) -> Trees:
        """Create a leaf per value. The first ``num_roots`` are roots; ``connect`` links the rest."""
        nodes = np.arange(len(value), dtype=np.int32)
        leaf_thresholds = np.full(len(value), np.inf, np.float32)
        return cls(
            nodes[:num_roots].copy(),
            np.zeros_like(nodes),
            leaf_thresholds,
            nodes,
            value,
        )

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> Trees:
        """Concatenate sets of trees, offsetting their node indices."""
        offsets = np.cumsum([0, *(len(part.left) for part in parts)], dtype=np.int32)
        return cls(
            np.concatenate(
                [part.roots + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.feature for part in parts]),
            np.concatenate([part.threshold for part in parts]),
            np.concatenate(
                [part.left + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.value for part in parts]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Trees:
        """Deserialize the output of ``to_bytes``, or a forest saved as plain NumPy arrays."""
        if data.startswith(np.lib.format.MAGIC_PREFIX):
            stream = io.BytesIO(data)
            return cls(*(np.load(stream) for _ in fields(cls)))
        dtype, parts = deserialize_compressed(data)
        roots, value, is_inner, *splits = (_from_byte_planes(*part) for part in parts)
        trees = replace(cls.of_leaves(0, value.astype(dtype)), roots=roots)
        trees = replace(
            trees, threshold=trees.threshold.astype(splits[1].dtype, copy=False)
        )
        trees.connect(np.flatnonzero(np.unpackbits(is_inner)), *splits)
        return trees

    def to_bytes(self) -> bytes:
        """Compress losslessly, omitting split fields for leaves and using int values if exact."""
        is_inner = self.left != np.arange(len(self.left))
        inner = np.flatnonzero(is_inner)
        int_value = self.value.astype(np.int32)
        value = int_value if np.array_equal(int_value, self.value) else self.value
        splits = self.feature[inner], self.threshold[inner], self.left[inner]
        parts = self.roots, value, np.packbits(is_inner), *splits
        return serialize_compressed(
            (self.value.dtype, list(map(_to_byte_planes, parts)))
        )

    def connect(self, nodes, feature, threshold, left) -> None:
        """Convert leaves to split nodes with children ``left`` and ``left + 1``."""
        self.feature[nodes], self.threshold[nodes], self.left[nodes] = (
            feature,
            threshold,
            left,
        )

    def inner_nodes(self) -> np.ndarray:
        return np.flatnonzero(self.left != np.arange(len(self.left)))

    def parents(self) -> np.ndarray:
        """Return each node's parent index. A root is its own parent."""
        parent = np.arange(len(self.left))
        inner = self.inner_nodes()
        parent[self.left[inner]] = parent[self.left[inner] + 1] = inner
        return parent

    def depths(self) -> np.ndarray:
        """Compute each node's depth by pointer doubling."""
        ancestors = self.parents()
        depth = (ancestors != np.arange(len(ancestors))).astype(np.int32)
        while (ancestor_depth := depth[ancestors]).any():
            depth = depth + ancestor_depth
            ancestors = ancestors[ancestors]
        return depth

    def first_on_path(self, is_marked: np.ndarray) -> np.ndarray:
        """Return each node's topmost marked ancestor, or the node itself if it has none.

        Children of marked nodes must also be marked.
        """
        parents = self.parents()
        ancestors = np.where(is_marked[parents], parents, np.arange(len(parents)))
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors

    def step(
        self, nodes: np.ndarray, values: np.ndarray, row_starts: np.ndarray
    ) -> np.ndarray:
        """Advance each row one level. ``row_starts`` are offsets into the flattened ``values``."""
        goes_right = values.take(
            row_starts + self.feature.take(nodes)
        ) > self.threshold.take(nodes)
        return np.add(self.left.take(nodes), goes_right, dtype=np.intp)

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row, with shape ``(num_trees, num_rows)``."""
        num_rows, num_features = features.shape
        values = features.ravel()
        leaf_ids = np.repeat(self.roots, num_rows).astype(np.intp)
        active, nodes = np.arange(len(leaf_ids)), leaf_ids
        row_starts = np.tile(np.arange(num_rows) * num_features, len(self.roots))
        while len(active):
            for _ in range(_STEPS_BETWEEN_CHECKS):
                nodes = self.step(nodes, values, row_starts)
            leaf_ids[active] = nodes
            non_leaf = np.flatnonzero(self.left.take(nodes) != nodes)
            active = active[non_leaf]
            nodes = nodes[non_leaf]
            row_starts = row_starts[non_leaf]
        return leaf_ids.reshape(len(self.roots), num_rows)


def _to_byte_planes(numbers: np.ndarray) -> tuple[np.ndarray, np.dtype, tuple]:
    """Group bytes by their position within each number (byte shuffle) to improve compression."""
    planes = numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T
    return np.ascontiguousarray(planes), numbers.dtype, numbers.shape


def _from_byte_planes(planes: np.ndarray, dtype: np.dtype, shape: tuple) -> np.ndarray:
    return np.stack(planes, axis=1).view(dtype).reshape(shape)

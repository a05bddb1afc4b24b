"""Local subtree training for nodes whose rows fit in a single task (Panda et al. 2009).

Deep nodes rarely have more than one row per block, so their histograms are larger than their rows.
The rows are therefore shuffled once, to a task that grows all remaining levels.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwise.models.trees.histograms import (
    MAX_WEIGHT,
    OPEN,
    STUCK,
    SplitDecisions,
    Frontier,
    NodeSplitter,
    downcast_counts,
    start_offsets,
)

# Split nodes in chunks of about this many values so that the working arrays stay in the CPU cache.
_VALUES_AT_ONCE = 1 << 17


class SubtreeInputs(NamedTuple):
    """The open nodes of each tree batch, with the ``bins`` and ``labels`` of all their rows."""

    nodes: dict[int, Frontier]
    bins: np.ndarray
    labels: np.ndarray

    @classmethod
    def cut_out(
        cls, frontiers: dict[int, Frontier], bins: np.ndarray, labels: np.ndarray
    ) -> SubtreeInputs:
        """Select and reindex the block's rows that the frontiers reference, storing each once."""
        is_needed = np.zeros(len(bins), bool)
        for nodes in frontiers.values():
            is_needed[nodes.rows] = True
        needed = np.flatnonzero(is_needed)
        row_map = downcast_counts(is_needed.cumsum() - 1)
        reindexed = {
            batch: nodes._replace(rows=row_map.take(nodes.rows))
            for batch, nodes in frontiers.items()
        }
        return cls(reindexed, bins.take(needed, 0), labels[needed])


def finish_subtrees(
    parts: Iterable[SubtreeInputs], splitter: NodeSplitter
) -> Iterator[tuple[int, SplitDecisions]]:
    """Combine the rows of all blocks and yield the splits of each batch's fully grown subtrees."""
    frontiers, bins, labels = zip(*parts)
    offsets = start_offsets(list(map(len, labels)))
    bins = np.concatenate(bins)
    labels = np.concatenate(labels)
    max_row_weight = max(
        int(nodes.weights.max()) for block in frontiers for nodes in block.values()
    )
    deduped_rows, row_map = _deduplicate_rows(
        bins, labels, MAX_WEIGHT // max_row_weight
    )
    bins = _to_feature_major(bins, deduped_rows)
    labels = labels[deduped_rows]
    for batch in sorted(set().union(*frontiers)):
        batch_parts = [
            (block[batch], offset)
            for block, offset in zip(frontiers, offsets)
            if batch in block
        ]
        nodes = Frontier.joined(
            part._replace(rows=row_map[part.rows + offset])
            for part, offset in batch_parts
        )
        yield batch, _grow_subtrees(splitter, nodes.merged(), bins, labels)


def _deduplicate_rows(
    bins: np.ndarray, labels: np.ndarray, max_group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per duplicate group, ordered by class, and each row's group index.

    Groups hold at most ``max_group_size`` rows. Duplicates take the same branch at every split, so
    a single row with their summed weight produces the same tree.
    """
    rows = pa.Array.from_buffers(
        pa.binary(bins.shape[1]), len(bins), [None, pa.py_buffer(bins)]
    )
    keys = (
        labels.astype(np.int64) * len(bins)
        + rows.dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(keys)
    group_ids = np.empty(len(keys), np.intp)
    is_group_start = np.diff(keys[order], prepend=-1) != 0
    is_group_start[::max_group_size] = True
    group_ids[order] = is_group_start.cumsum() - 1
    return order[is_group_start], group_ids


def _to_feature_major(bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Copy the selected rows in column-major order, since a node reads only a few features."""
    columns = np.empty((len(rows), bins.shape[1]), bins.dtype, order="F")
    chunk_size = max(1, _VALUES_AT_ONCE // bins.shape[1])
    for start in range(0, len(rows), chunk_size):
        columns[start : start + chunk_size] = bins.take(
            rows[start : start + chunk_size], 0
        )
    return columns


def _grow_subtrees(
    splitter: NodeSplitter, roots: Frontier, bins: np.ndarray, labels: np.ndarray
) -> SplitDecisions:
    decisions, pending = [], {OPEN: [roots]}
    while pending:
        level, pending = pending, defaultdict(list)
        for state, parts in level.items():
            num_candidates = splitter.width if state == STUCK else splitter.tries
            for nodes in Frontier.joined(parts).pieces(
                max(1, _VALUES_AT_ONCE // num_candidates)
            ):
                splits = splitter.choose_from_rows(nodes, bins, labels, state == STUCK)
                decisions.append(splits.lasting())
                children, states = nodes.children(splitter.answer(splits), bins)
                for next_state in (OPEN, STUCK):
                    if next_state in states:
                        pending[next_state].append(children.only(states == next_state))
    return SplitDecisions.joined(decisions)

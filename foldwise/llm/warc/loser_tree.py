"""K-way merge of sorted runs using a loser tree (Knuth, volume 3, section 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Item = TypeVar("Item")

_EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Yield all items in sorted order, breaking ties by run order.

    Each internal node stores the run that lost its comparison. When the winning run advances, its
    next item is compared only with the losers on its path to the root: one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    losers = [0] * num_runs

    def precedes(i: int, j: int) -> bool:
        if heads[i] is _EXHAUSTED or heads[j] is _EXHAUSTED:
            return heads[j] is _EXHAUSTED
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    def build_subtree(node: int) -> int:
        if node >= num_runs:
            return node - num_runs
        left = build_subtree(2 * node)
        right = build_subtree(2 * node + 1)
        winner, losers[node] = (left, right) if precedes(left, right) else (right, left)
        return winner

    if not num_runs:
        return
    winner = build_subtree(1)
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = winner + num_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner

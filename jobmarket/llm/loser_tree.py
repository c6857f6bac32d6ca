"""K-way merge of sorted runs using a loser tree, with one comparison per tree level per item."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

T = TypeVar("T")


def merge_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge ascending runs into a single ascending stream. Items must not be None.

    Run ``r`` is leaf ``len(runs) + r``, and each internal node stores the loser of its comparison.
    When the winning run advances, its next item is only compared with the losers up to the root.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    losers = [0] * len(runs)

    def has_smaller_head(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or heads[run_a] < heads[run_b]
        )

    def build_subtree(node: int) -> int:
        if node >= len(runs):
            return node - len(runs)
        left = build_subtree(2 * node)
        right = build_subtree(2 * node + 1)
        winner, losers[node] = (
            (right, left) if has_smaller_head(right, left) else (left, right)
        )
        return winner

    winner = build_subtree(1)
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = len(runs) + winner
        while node := node // 2:
            if has_smaller_head(losers[node], winner):
                winner, losers[node] = losers[node], winner

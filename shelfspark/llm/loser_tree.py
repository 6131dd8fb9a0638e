"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

T = TypeVar("T")

_EXHAUSTED = object()


def merge_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs into one sorted stream. The merge is stable: ties go to the earlier run.

    Each internal node stores the run that lost its comparison. After the winning run advances, its
    next value is compared only with the losers on its path to the root, once per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    n_runs = len(iterators)
    if not n_runs:
        return

    def precedes(i: int, j: int) -> bool:
        if heads[i] is _EXHAUSTED or heads[j] is _EXHAUSTED:
            return heads[j] is _EXHAUSTED
        return heads[i] <= heads[j] if i < j else heads[i] < heads[j]

    # Node ``i`` has children ``2i`` and ``2i + 1``, and run ``r`` is leaf ``n_runs + r``.
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (n_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2

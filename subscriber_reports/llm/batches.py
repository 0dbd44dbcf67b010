"""Reading sorted Arrow batches group by group inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[list[np.ndarray]]:
    """Split rows sorted by their first ``n_keys`` columns into runs of equal keys.

    Yields, for each run of two rows or more, one numpy array per column. A
    run may cross batch borders; only the run at hand is kept in memory.
    Runs of one row are passed over: they have nothing to be compared with.
    Columns must be free of nulls.
    """
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)]
        n = len(columns[0])
        if n == 0:
            continue
        differs = np.zeros(n - 1, dtype=bool)
        for key in columns[:n_keys]:
            differs |= key[1:] != key[:-1]
        starts = np.concatenate(([0], np.flatnonzero(differs) + 1, [n]))
        lengths = np.diff(starts)
        for run in np.flatnonzero(lengths[:-1] > 1):
            yield [column[starts[run]:starts[run + 1]] for column in columns]
        rest = [column[starts[-2]:] for column in columns]
    if rest is not None and len(rest[0]) > 1:
        yield rest


class DisjointSets:
    """Union-find over the positions 0..n-1; the smallest position leads its set."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def union(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        if i < j:
            self.parent[j] = i
        elif j < i:
            self.parent[i] = j

    def links(self) -> tuple[list[int], list[int]]:
        """Each position that does not lead its set, and its leader."""
        members = [i for i in range(len(self.parent)) if self.parent[i] != i]
        return members, [self.find(i) for i in members]

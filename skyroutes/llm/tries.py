"""A double-array trie over sequences of fixed-size records.

The child of node ``s`` by record id ``c`` lies at ``base[s] + c``, and
``check`` there names ``s``. Nodes are added level by level, so numpy handles
all sequences at once.
"""

from __future__ import annotations

import numpy as np

#: Free places tried for a node with several children before they go behind all others.
PLACES_TRIED = 256


class DoubleArrayTrie:
    """Trie of ``sequences`` (bytes, sorted, each a whole number of records of ``size`` bytes).

    Node 0 is the root. ``levels[d]`` holds the nodes of depth ``d`` in the
    order of the sequences, ``records`` the last record of each of these nodes,
    and ``ends`` the node at which each sequence ends.
    """

    def __init__(self, sequences: list[bytes], size: int) -> None:
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences)) // size
        starts = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(sequences), f"V{size}")
        alphabet, ids = np.unique(flat, return_inverse=True)
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0
        self._first_free = 1
        self._used = 1
        self.levels, self.records = [np.zeros(1, np.int64)], [np.zeros(1, f"V{size}")]
        self.ends = np.zeros(len(sequences), np.int64)
        longer = np.flatnonzero(lengths > 0)
        for depth in range(int(lengths.max(initial=0))):
            parents, labels = self.ends[longer], ids[starts[longer] + depth]
            new = np.ones(len(longer), bool)
            new[1:] = (parents[1:] != parents[:-1]) | (labels[1:] != labels[:-1])
            self._add_children(parents[new], labels[new])
            self.ends[longer] = self.base[parents] + labels
            self.levels.append(self.ends[longer][new])
            self.records.append(alphabet[labels[new]])
            longer = longer[lengths[longer] > depth + 1]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        window = 2 * count + 64
        while True:
            self._grow(self._first_free + window)
            free = self._first_free + np.flatnonzero(self.check[self._first_free:self._first_free + window] < 0)
            if len(free):
                self._first_free = int(free[0])
            if len(free) >= count:
                return free[:count]
            window *= 2

    def _add_children(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Place the children of one level; those of one parent stand together, in order of their labels."""
        first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        counts = np.diff(np.append(first, len(parents)))
        for at in np.argsort(-counts, kind="stable")[:int((counts > 1).sum())].tolist():
            children = labels[first[at]:first[at] + counts[at]]
            apart = children - children[0]
            places = self._free(PLACES_TRIED)
            self._grow(int(places[-1] + apart[-1]) + 1)
            fits = np.flatnonzero((self.check[places[:, None] + apart[None, :8]] < 0).all(1))
            place = next((p for p in places[fits].tolist() if (self.check[p + apart] < 0).all()), self._used)
            self._take(parents[first[at]], place + apart, place - children[0])
        single = first[counts == 1]
        if len(single):
            places = self._free(len(single))
            self._take(parents[single], places, places - labels[single])

    def _take(self, parents: np.ndarray, places: np.ndarray, base: np.ndarray) -> None:
        self._used = max(self._used, int(places.max()) + 1)
        self._grow(self._used)
        self.base[parents] = base
        self.check[places] = parents

    def walk(self, sequence: int) -> np.ndarray:
        """The nodes of a sequence from the root to its end."""
        nodes = [int(self.ends[sequence])]
        while nodes[-1]:
            nodes.append(int(self.check[nodes[-1]]))
        return np.array(nodes[::-1])

    def add_up(self, values: np.ndarray, add: np.ufunc = np.add) -> np.ndarray:
        """Combine every node's value with those of all nodes below it."""
        values = values.copy()
        for nodes in self.levels[:0:-1]:
            add.at(values, self.check[nodes], values[nodes])
        return values

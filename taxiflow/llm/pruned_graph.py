"""A robust-pruned neighbour graph over unit vectors, and range search in it.

A vector keeps an edge to another only if none of its closer neighbours is much closer
to that other. The few edges that are left lead to near copies as well as far away, so a
greedy walk gets from any medoid to the vectors around a query. Everything here runs on
one block of vectors, for all queries of a block at once.
"""

from __future__ import annotations

import numpy as np

DEGREE = 12
DETOUR = 1.2
MEDOIDS = 4
GREEDY_STEPS = 3
PAIRS_AT_ONCE = 1 << 15
AUDITED_QUERIES = 48


def pruned_neighbours(vectors: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each vector, as positions; -1 fills the rest."""
    n = len(vectors)
    apart = np.sqrt(np.maximum(2 - 2 * (vectors @ vectors.T), 0)).astype(np.float32)
    open_, found = apart.copy(), np.full((n, DEGREE), -1, np.int64)
    np.fill_diagonal(open_, np.inf)
    rows = np.arange(n)
    for k in range(min(DEGREE, n - 1)):
        nearest = open_.argmin(axis=1)
        left = np.isfinite(open_[rows, nearest])
        if not left.any():
            break
        found[left, k] = nearest[left]
        # Vectors that the new neighbour leads to need no edge of their own.
        open_[DETOUR * apart[nearest] <= apart] = np.inf
        open_[rows, nearest] = np.inf
    return found


def medoids(vectors: np.ndarray) -> np.ndarray:
    """The vector nearest to the mean direction, then those least like the ones chosen."""
    chosen = [int((vectors @ vectors.mean(axis=0)).argmax())]
    likeness = vectors @ vectors[chosen[0]]
    while len(chosen) < min(MEDOIDS, len(vectors)):
        chosen.append(int(likeness.argmin()))
        likeness = np.maximum(likeness, vectors @ vectors[chosen[-1]])
    return np.array(chosen)


class RangeSearch:
    """Finds for every query the vectors of a graph whose cosine is ``least`` or more.

    ``known`` lists places of the graph that each query is already joined to (-1 for none);
    the search starts from them as well as from the medoids.
    """

    def __init__(self, queries: np.ndarray, known: np.ndarray, vectors: np.ndarray, neighbours: np.ndarray, least: float) -> None:
        self.queries, self.known, self.vectors, self.neighbours, self.least = queries, known, vectors, neighbours, least
        self.cosine = np.full((len(queries), len(vectors)), -np.inf)
        self.waiting = np.full((len(queries), len(vectors)), -np.inf)

    def visit(self, query: np.ndarray, place: np.ndarray) -> None:
        """Score pairs of queries and places that are new."""
        pairs = np.unique(query[place >= 0] * len(self.vectors) + place[place >= 0])
        query, place = np.divmod(pairs, len(self.vectors))
        new = np.isneginf(self.cosine[query, place])
        query, place = query[new], place[new]
        for first in range(0, query.size, PAIRS_AT_ONCE):
            q, p = query[first:first + PAIRS_AT_ONCE], place[first:first + PAIRS_AT_ONCE]
            self.cosine[q, p] = self.waiting[q, p] = np.einsum("ij,ij->i", self.queries[q], self.vectors[p])

    def expand(self, query: np.ndarray, place: np.ndarray) -> None:
        self.waiting[query, place] = -np.inf
        for first in range(0, query.size, PAIRS_AT_ONCE):
            q, p = query[first:first + PAIRS_AT_ONCE], place[first:first + PAIRS_AT_ONCE]
            self.visit(np.repeat(q, self.neighbours.shape[1]), self.neighbours[p].ravel())

    def walk(self, steps: int) -> None:
        """Follow the best open vector of each query, then everything that lies in range."""
        every = np.arange(len(self.queries))
        for _ in range(steps):
            best = self.waiting.argmax(axis=1)
            going = ~np.isneginf(self.waiting[every, best])
            if not going.any():
                break
            self.expand(every[going], best[going])
        while (inside := self.waiting >= self.least).any():
            self.expand(*np.nonzero(inside))

    def links(self, least_recall: float) -> np.ndarray:
        """Which pairs are in range. A sample of queries is also compared with all vectors; the
        search goes on from new places, for longer each time, until it has found enough of theirs."""
        random = np.random.default_rng(len(self.vectors))
        sample = random.permutation(len(self.queries))[:AUDITED_QUERIES]
        truth = self.queries[sample] @ self.vectors.T >= self.least
        starts, steps = medoids(self.vectors), GREEDY_STEPS
        self.visit(np.repeat(np.arange(len(self.queries)), self.known.shape[1]), self.known.ravel())
        while True:
            self.visit(np.repeat(np.arange(len(self.queries)), starts.size), np.tile(starts, len(self.queries)))
            self.walk(steps)
            found = self.cosine >= self.least
            if (found[sample] & truth).sum() >= least_recall * truth.sum():
                return found
            starts, steps = random.integers(0, len(self.vectors), 2 * starts.size), 2 * steps

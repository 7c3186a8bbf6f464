"""Exact top-k by integer inner product with KD-trees."""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame

from scanflow.llm.nearest import Best, search_shards, usable_vectors

LEAF = 128


class KdTree:
    """Vectors split at medians of their widest component, with the tight box of every node."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        waiting = [(np.arange(len(vectors)), None)]
        while waiting:
            rows, parent = waiting.pop()
            node, own = len(self.rows), vectors[rows]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            self.rows.append(rows)
            self.children.append(None)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            if len(rows) > LEAF:
                # Halves are cut by position, so many equal vectors still split evenly.
                order = np.argpartition(own[:, (high[-1] - low[-1]).argmax()], len(rows) // 2)
                self.rows[node] = None
                waiting += [(rows[order[:len(rows) // 2]], node), (rows[order[len(rows) // 2:]], node)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """Largest inner product that any point of each node's box has with the query."""
        return self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)

    def search(self, query: np.ndarray, own: int, best: Best, number: int) -> None:
        """Visit nodes from the most promising on until none can beat the k-th score."""
        bounds, this = self.bounds(query), np.array([number])
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= best.bound(this)[0]:
            _, node = heapq.heappop(heap)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
            else:
                rows = self.rows[node]
                scores = (self.vectors[rows] @ query).astype(float)
                scores[rows == own] = -np.inf
                best.offer(this, rows, scores[None, :])


def _search(vectors, queries, own, least, k):
    tree, best = KdTree(vectors), Best(len(queries), k, least)
    for number, query in enumerate(queries):
        tree.search(query, own[number], best, number)
    q, v, scores = best.found()
    return q, v, scores.astype(np.int64)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * 256)


def top_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for every query row.

    Each component x counts as floor(256 x). Scores are exact while they stay below 2**53, which
    64 components up to 40,000 do. Vectors that are null or hold null or non-finite components take no part.
    """
    return search_shards(usable_vectors(vectors, allow_zero=True), is_query, k, _search, "long", _scaled)

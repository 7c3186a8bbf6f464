"""Approximate nearest neighbours by inner product with vantage-point trees.

With one more component, which brings all vectors of a shard to one length, the largest inner product is the
smallest distance. The triangle inequality then tells which side of a vantage point's sphere can be left out.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from scanflow.llm.nearest import Best, search_shards, usable_vectors

LEAF = 128
_PAIRS = 1 << 16


class VantageTree:
    """Vectors split at the median distance from a vantage point, again and again."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.length = float(np.sqrt(lengths.max()))
        self.vectors = vectors
        self.lifted = np.hstack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]])
        self.rng = np.random.default_rng(seed)
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        vantage = self.lifted[self.rng.choice(rows)]
        distances = np.sqrt(np.maximum(2 * self.length ** 2 - 2 * self.lifted[rows] @ vantage, 0))
        order, half = np.argsort(distances, kind="stable"), len(rows) // 2
        # The two shells' own borders prune better than one common radius.
        return (vantage, distances[order[half - 1]], distances[order[half]],
                self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def _scores(self, queries: np.ndarray, rows: np.ndarray, own: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Inner products of queries and vectors; minus infinity for a query's own vector and what is below ``least``.

        A matrix product rounds equal vectors differently by their place, so it only picks the pairs to add up anew.
        """
        vectors = self.vectors[rows]
        rough = queries @ vectors.T
        margin = 1e-9 * self.length * np.sqrt(np.einsum("ij,ij->i", queries, queries))
        query, row = np.nonzero((rough >= (least - margin)[:, None]) & (own[:, None] != rows[None, :]))
        scores = np.full(rough.shape, -np.inf)
        for start in range(0, len(query), _PAIRS):
            pairs = query[start:start + _PAIRS], row[start:start + _PAIRS]
            scores[pairs] = (queries[pairs[0]] * vectors[pairs[1]]).sum(axis=1)
        return scores

    def search(self, queries: np.ndarray, own: np.ndarray, best: Best, factor: float) -> None:
        """Search all queries at once. A far side is visited if its distance times ``factor`` is within reach."""
        scale = self.length / np.sqrt(np.einsum("ij,ij->i", queries, queries))
        lifted = np.hstack([queries * scale[:, None], np.zeros((len(queries), 1))])

        # Squares cancel out where distances are small, which leaves an error of about this size.
        slack = 1e-7 * self.length

        def reach(active: np.ndarray) -> np.ndarray:
            with np.errstate(invalid="ignore"):
                return np.sqrt(np.maximum(2 * self.length ** 2 - 2 * best.bound(active) * scale[active], 0)) + slack

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                best.offer(active, node, self._scores(queries[active], node, own[active], best.bound(active)))
                return
            vantage, inner, outer, inside, outside = node
            distance = np.sqrt(np.maximum(2 * self.length ** 2 - 2 * lifted[active] @ vantage, 0))
            near = distance < (inner + outer) / 2
            visit(inside, active[near])
            visit(outside, active[~near])
            visit(outside, active[near & ((outer - distance) * factor <= reach(active))])
            visit(inside, active[~near & ((distance - inner) * factor <= reach(active))])

        visit(self.root, np.arange(len(queries)))


def _search(vectors, queries, own, least, k, factor):
    best = Best(len(queries), k, least)
    VantageTree(vectors).search(queries, own, best, factor)
    return best.found()


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.1) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for every query row.

    ``factor`` relaxes the triangle inequality: 1 finds exactly the nearest, larger values leave out more
    and may miss some: by default about 1 in 100 if the vectors have few components, hardly any if they have many.
    Vectors that are null, zero, or hold null or non-finite components take no part.
    """
    return search_shards(usable_vectors(vectors, allow_zero=False), is_query, k, partial(_search, factor=factor), "double")

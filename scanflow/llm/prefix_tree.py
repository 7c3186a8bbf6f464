"""Join of sets through a prefix tree, for as many sets as fit one task.

All sets list their members in one order, the most frequent first, so similar sets share long
prefixes. Walking down the tree adds each shared stretch to the overlaps of all query sets at once.
A subtree is left when the members that remain cannot lift the overlap high enough, or when its
sets are already linked with the query through others.
"""

from __future__ import annotations

import numpy as np

#: Bytes of the table that says which query holds which member; it sets how many queries walk together.
TABLE_BYTES = 48 << 20


class Links:
    """Union-find over positions; every root is the smallest position of its class."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, others: np.ndarray) -> None:
        roots = np.unique(self.root[np.append(others, a)])
        if len(roots) > 1:
            self.root[np.isin(self.root, roots[1:])] = roots[0]


def link_sets(sets: list[np.ndarray], percent: int, links: Links | None = None,
              queries: np.ndarray | None = None) -> Links:
    """Connect sets whose intersection is at least ``percent`` hundredths of their union.

    ``queries`` names the positions to compare with all sets, by default every one. Pairs that
    other links already connect may be skipped, so the classes are exact, not the list of pairs.
    """
    links = links or Links(len(sets))
    queries = np.arange(len(sets)) if queries is None else queries
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    members, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Members of a single set can't add to an overlap: they count in sizes only.
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(members), dtype=np.int64)
    rank[order] = np.arange(len(members))
    shared = int((counts > 1).sum())
    ranked = rank[inverse]
    lists = []
    for end, size in zip(np.cumsum(sizes), sizes):
        own = np.sort(ranked[end - size:end])
        lists.append(own[own < shared])
    sorted_sets = np.array(sorted(range(len(sets)), key=lambda i: lists[i].astype(">u4").tobytes()))
    held = np.array([len(x) for x in lists], dtype=np.int64)

    del inverse, ranked
    together = min(1024, max(32, TABLE_BYTES // max(1, shared)))
    for start in range(0, len(queries), together):
        block = queries[start:start + together]
        contains = np.zeros((shared, len(block)), dtype=np.uint8)
        for column, q in enumerate(block):
            contains[lists[q], column] = 1
        # Each entry: a range of sorted sets with a common prefix of `depth` members, and the overlaps so far.
        stack = [(0, len(sorted_sets), 0, np.arange(len(block)), np.zeros(len(block), dtype=np.int64))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            here = sorted_sets[low:high]
            roots = links.root[here]
            if (roots == roots[0]).all():
                keep = links.root[block[active]] != roots[0]
                active, overlap = active[keep], overlap[keep]
            if not len(active):
                continue
            first, last = lists[here[0]], lists[here[-1]]
            n = min(len(first), len(last))
            differs = first[depth:n] != last[depth:n]
            common = depth + int(differs.argmax()) if differs.any() else n
            if common > depth:
                overlap = overlap + contains[first[depth:common]].sum(axis=0, dtype=np.int64)[active]
            own = block[active]
            rest = np.minimum((held[here] - common).max(), held[own] - overlap)
            possible = (100 + percent) * (overlap + rest) >= percent * (sizes[own] + sizes[here].min())
            active, overlap, own = active[possible], overlap[possible], own[possible]
            if not len(active):
                continue
            ended = int((held[here] == common).sum())
            for target in here[:ended]:
                near = own[(100 + percent) * overlap >= percent * (sizes[own] + sizes[target])]
                if len(near):
                    links.join(target, near)
            at = low + ended
            if at < high:
                branch = np.array([lists[i][common] for i in sorted_sets[at:high]])
                cuts = np.flatnonzero(np.diff(branch)) + 1
                bounds = [at, *(at + cuts).tolist(), high]
                stack.extend((a, b, common, active, overlap) for a, b in zip(bounds[:-1], bounds[1:]))
    return links

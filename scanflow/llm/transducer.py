"""A minimal acyclic transducer from words to sequences of token ids.

Words are sorted byte strings that share their prefixes as a trie and their suffixes as equal
states. Each arc carries how many words sort before the ones it leads to; the sum along a path is
the word's number, which finds its ids. Everything lies in flat arrays inside one file, so readers
memory-map it and processes on one machine share its pages.
"""

from __future__ import annotations

import io
import mmap

import numpy as np

_MISSING = -1


class Transducer:
    """Read-only view of a compiled lexicon.

    ``arc_keys`` holds ``state * 256 + byte`` in order, ``arc_targets`` and ``arc_counts`` what each
    arc leads to and adds, ``final`` which states end a word, ``id_bounds`` and ``ids`` the outputs.
    """

    FIELDS = ("arc_keys", "arc_targets", "arc_counts", "final", "id_bounds", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        for name in self.FIELDS:
            setattr(self, name, arrays[name])

    @classmethod
    def open(cls, path: str) -> "Transducer":
        """Memory-map a file written by :func:`compile_lexicon`."""
        with open(path, "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = np.frombuffer(data, dtype="<i8", count=len(cls.FIELDS))
        arrays, at = {}, sizes.nbytes
        for name, size in zip(cls.FIELDS, sizes):
            arrays[name] = np.frombuffer(data, dtype="<i8", count=int(size), offset=at)
            at += int(size) * 8
        return cls(arrays)

    def find(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, or -1 for words outside the lexicon; all words advance together."""
        numbers = np.full(len(words), _MISSING, dtype=np.int64)
        if not words or not len(self.arc_keys):
            return numbers
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words) + b"\0", dtype=np.uint8)
        alive = np.arange(len(words))
        state = np.zeros(len(words), dtype=np.int64)
        count = np.zeros(len(words), dtype=np.int64)
        step = 0
        while len(alive):
            ended = lengths[alive] == step
            if ended.any():
                ends = ended & (self.final[state] == 1)
                numbers[alive[ends]] = count[ends]
                alive, state, count = alive[~ended], state[~ended], count[~ended]
            keys = state * 256 + text[starts[alive] + step]
            arcs = np.minimum(np.searchsorted(self.arc_keys, keys), len(self.arc_keys) - 1)
            known = self.arc_keys[arcs] == keys
            arcs, alive = arcs[known], alive[known]
            state, count = self.arc_targets[arcs], count[known] + self.arc_counts[arcs]
            step += 1
        return numbers

    def output(self, number: int) -> np.ndarray:
        return self.ids[self.id_bounds[number]:self.id_bounds[number + 1]]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file of the smallest automaton that accepts exactly the words of ``entries``."""
    words = sorted(entries)
    known: dict[tuple, int] = {}
    sizes: list[int] = []
    states: list[tuple] = []

    def state_of(low: int, high: int, depth: int) -> int:
        """State that accepts what follows the first ``depth`` bytes of words ``low`` to ``high``."""
        final = low < high and len(words[low]) == depth
        at, arcs = low + final, []
        while at < high:
            byte, start = words[at][depth], at
            while at < high and words[at][depth] == byte:
                at += 1
            arcs.append((byte, state_of(start, at, depth + 1)))
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            sizes.append(final + sum(sizes[target] for _, target in arcs))
        return known[key]

    root = state_of(0, len(words), 0)
    # The start state gets number 0, so lookups need no pointer to it.
    renumber = lambda s: 0 if s == root else (root if s == 0 else s)
    arcs = []
    for number, (final, targets) in enumerate(states):
        before = int(final)
        for byte, target in targets:
            arcs.append((renumber(number) * 256 + byte, renumber(target), before))
            before += sizes[target]
    arcs.sort()
    final = np.zeros(len(states), dtype="<i8")
    for number, (is_final, _) in enumerate(states):
        final[renumber(number)] = is_final
    table = np.array(arcs, dtype="<i8").reshape(-1, 3)
    lengths = np.array([0] + [len(entries[w]) for w in words], dtype="<i8")
    ids = np.array([i for w in words for i in entries[w]], dtype="<i8")
    arrays = [table[:, 0], table[:, 1], table[:, 2], final, np.cumsum(lengths), ids]
    out = io.BytesIO(np.array([len(a) for a in arrays], dtype="<i8").tobytes())
    out.seek(0, io.SEEK_END)
    for a in arrays:
        out.write(np.ascontiguousarray(a, dtype="<i8").tobytes())
    return out.getvalue()

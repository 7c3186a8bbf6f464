"""Sets of hashed word shingles, computed for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from scanflow.llm.common import text_groups

_SLAB = 1 << 19
_RNG = np.random.default_rng(20240229)
_odd = lambda n: _RNG.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES, _BASE, _PLACES, _SHORT = _odd(256), _odd(1)[0], _odd(64), _odd(1)[0]
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

# Space, tab, line feed, vertical tab, form feed and carriage return end a word; A-Z reads as a-z.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def _power(table: np.ndarray, base: np.uint64, exponents: np.ndarray) -> np.ndarray:
    """``base`` to the power of each exponent below 2**32, from a table of 2**16 powers."""
    high = exponents >> 16
    top = int(high.max(initial=0))
    return table[exponents & 0xFFFF] * _powers(np.uint64(pow(int(base), 1 << 16, 2**64)), top + 1)[high]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``data`` and where each starts.

    A word's hash is a polynomial over its bytes, read off as a difference of running sums.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    space = _IS_SPACE[codes]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    positions = np.arange(len(codes), dtype=np.int64)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * _power(_UP, _BASE, positions), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_DOWN, _INVERSE, starts)), starts


def shingle_sets(texts: list[str], width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of ``width`` consecutive words of each text, as sorted hashes.

    A text with fewer words gives its whole sequence as one shingle, a text without words none.
    """
    for part in text_groups(texts, _SLAB):
        group = [text.encode("utf-8", "replace") for text in part]
        hashes, starts = word_hashes(b" ".join(group))
        lengths = np.array([len(b) + 1 for b in group], dtype=np.int64)
        bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
        rolled = run_hashes(hashes, width)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= width:
                yield np.unique(rolled[first:last - width + 1])
            elif last > first:
                whole = (hashes[first:last] * _PLACES[:last - first]).sum(dtype=np.uint64)
                yield mix(np.array([whole]) + _SHORT * np.uint64(last - first))
            else:
                yield np.zeros(0, dtype=np.uint64)


def run_hashes(shingles: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbours; none if there are fewer shingles."""
    rolled = np.zeros(max(0, len(shingles) - length + 1), dtype=np.uint64)
    for place in range(length):
        rolled += shingles[place:len(rolled) + place] * _PLACES[place]
    return mix(rolled)


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set; equal sets have equal keys."""
    total = mix(shingles ^ _SHORT).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])

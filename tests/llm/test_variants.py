"""Spelling variants against a plain comparison of all words, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from scanflow.llm import variants
from scanflow.llm.variants import near_pairs, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_variants(texts: list[str | None]) -> dict:
    found = Counter()
    for text in texts:
        found.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    n = {word: count for word, count in found.items() if len(word) >= 6 and count >= 5}
    near = {word: [other for other in n if one_edit_apart(word, other)] for word in n}
    best = {word: min(near[word], key=lambda other: (-n[other], other), default=None) for word in n}
    form = {word: other if other and n[other] >= 5 * n[word] else None for word, other in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {word: (form[word], root(word), n[word], len(near[word]), n[form[word]] if form[word] else None) for word in n}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    stems = ["".join(rng.choice(list("abé"), 7)) for _ in range(30)] + ["straße", "ÉTÉÉTÉ", "a" * 40, "b" * 6]
    found = []
    for stem in stems:
        letters, times = list(stem), 700
        while times >= 3:
            found += ["".join(letters)] * times
            at, what = int(rng.integers(len(letters))), int(rng.integers(3))
            letters[at:at + (what != 0)] = [] if what == 1 and len(letters) > 6 else [str(rng.choice(list("abéx")))]
            times //= int(rng.integers(2, 7))
    rng.shuffle(found)
    odd = [None, "", "12 34 ++", "x" * 30, "Straße,STRAßE straße-straße/straßE", "漢字abcdefg漢字 " * 6]
    return odd + [" ".join(found[i:i + 50]) for i in range(0, len(found), 50)]


@pytest.mark.parametrize("group_words, index_letters, slice_length", [(4096, 1 << 16, 1 << 20), (3, 64, 40)])
def test_variants_equal_all_pairs(spark, monkeypatch, texts, group_words, index_letters, slice_length):
    monkeypatch.setattr(variants, "GROUP_WORDS", group_words)
    monkeypatch.setattr(variants, "INDEX_LETTERS", index_letters)
    monkeypatch.setattr(variants, "_SLICE", slice_length)
    # An extra column has the name of a result column.
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n int")
    want = plain_variants(texts)
    assert sum(row[0] is not None for row in want.values()) > 20
    assert {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()} == want
    assert spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5])
def test_each_pair_lies_in_one_stretch(size):
    words = sorted({"".join(np.random.default_rng(i).choice(list("ab"), size + i % 2)) for i in range(80)})
    found = [(words[a], words[b]) for low, high in ((0, size // 2), (size // 2, size)) if high > low
             for a, b in zip(*near_pairs(words, size, low, high))]
    want = [(a, b) for a in words for b in words if one_edit_apart(a, b) and min(len(a), len(b)) == size]
    assert sorted(found) == sorted(want)

"""Text quality as a generalised additive model with pairwise interactions.

Each text feature and each chosen pair of features has a lookup table over bins. Training goes round the
features again and again and adds a small shallow tree to one table at a time. A text's score is the
logistic function of the sum of its table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.llm.common import rows_with_keys, sampled_keys

FEATURES = ("words", "word_length", "distinct_words", "distinct_lines", "words_per_line", "punctuation",
            "upper_case", "digits", "most_frequent_byte", "symbol_words", "longest_word", "controls")

_CLASS = np.zeros(256, dtype=np.int64)  # 0 other, 1 lower case, 2 upper case, 3 digit, 4 punctuation, 5 control
for _number, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", bytes([*range(9), *range(14, 32), 127])), 1):
    _CLASS[list(_bytes)] = _number
_LETTER_OR_DIGIT = np.isin(_CLASS, (1, 2, 3)) | (np.arange(256) >= 128)


def text_features(text: str) -> tuple[float, ...]:
    """The values named in ``FEATURES`` for one whole text; all are 0 where there is nothing to measure."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    lines = [line for line in text.split("\n") if line]
    codes = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(codes, minlength=256)
    classes = np.bincount(_CLASS, weights=counts, minlength=6)
    size, inked = len(codes), max(1, int(counts[33:].sum()))
    distinct = set(words)
    # Words that end in a sign other than a plain sentence mark, as in lists, noise and code.
    marked = sum(not w[-1].isalnum() and w[-1] not in ".,;:)\"'" for w in distinct)
    letters = max(1.0, classes[1] + classes[2])
    return (np.log1p(len(words)), inked / len(words), len(distinct) / len(words), len(set(lines)) / max(1, len(lines)),
            np.log1p(len(words) / max(1, len(lines))), classes[4] / inked, classes[2] / letters, classes[3] / inked,
            counts[33:].max() / inked, marked / len(distinct), np.log1p(max(map(len, distinct))), classes[5] / size)


@dataclass
class AdditiveModel:
    """Bin borders and a table per feature, a table per pair, and the intercept."""

    borders: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]
    intercept: float

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, values[:, i], side="right") for i, b in enumerate(self.borders)], axis=1)

    def margins(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.intercept)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, a], bins[:, b]]
        return total

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(self.bins(values)), -30, 30)))


def _gain(gradient, weight):
    return gradient * gradient / (weight + 1.0)


def _stump_tree(gradient: np.ndarray, weight: np.ndarray, splits: int = 2) -> np.ndarray:
    """Values per bin of a tree with up to ``splits`` cuts, each the best one left."""
    edges = [0, len(gradient)]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    for _ in range(splits):
        best, cut = 1e-9, None
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = (_gain(g[at] - g[a], w[at] - w[a]) + _gain(g[b] - g[at], w[b] - w[at]) - _gain(g[b] - g[a], w[b] - w[a]))
                if gains.max() > best:
                    best, cut = gains.max(), int(at[gains.argmax()])
        if cut is None:
            break
        edges = sorted([*edges, cut])
    table = np.zeros(len(gradient))
    for a, b in zip(edges[:-1], edges[1:]):
        table[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return table


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair's bins into four, with its gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    def corners(t):
        inner = t[:-1, :-1]
        return [inner, t[:-1, -1:] - inner, t[-1:, :-1] - inner, t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + inner]
    if min(g.shape) < 2:
        return 0.0, np.zeros_like(gradient)
    parts = list(zip(corners(g), corners(w)))
    gains = sum(_gain(a, b) for a, b in parts)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    values = [a[row, column] / (b[row, column] + 1.0) for a, b in parts]
    table = np.empty_like(gradient)
    table[:row + 1, :column + 1], table[:row + 1, column + 1:] = values[0], values[1]
    table[row + 1:, :column + 1], table[row + 1:, column + 1:] = values[2], values[3]
    return float(gains.max()), table


def fit_additive(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 4, bins: int = 32,
                 rate: float = 0.15) -> AdditiveModel:
    """Boost the feature tables in turn, then tables for the ``pairs`` that explain most of what is left."""
    borders = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
    share = np.clip(labels.mean(), 0.001, 0.999)
    model = AdditiveModel(borders, [np.zeros(len(b) + 1) for b in borders], [], [], float(np.log(share / (1 - share))))
    binned = model.bins(values)
    margin = model.margins(binned)

    def slopes():
        p = 1 / (1 + np.exp(-margin))
        return labels - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            gradient, weight = (np.bincount(binned[:, i], s, len(table)) for s in slopes())
            step = rate * _stump_tree(gradient, weight)
            table += step
            margin += step[binned[:, i]]

    def grid(a, b, s):
        shape = len(model.tables[a]), len(model.tables[b])
        return np.bincount(binned[:, a] * shape[1] + binned[:, b], s, shape[0] * shape[1]).reshape(shape)

    gradient, weight = slopes()
    gains = {(a, b): _quadrants(grid(a, b, gradient), grid(a, b, weight))[0]
             for a, b in combinations(range(values.shape[1]), 2)}
    model.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:pairs]
    model.pair_tables = [np.zeros((len(model.tables[a]), len(model.tables[b]))) for a, b in model.pairs]
    for _ in range(rounds // 3):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            gradient, weight = slopes()
            step = rate * _quadrants(grid(a, b, gradient), grid(a, b, weight))[1]
            table += step
            margin += step[binned[:, a], binned[:, b]]
    return model


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``values`` of text features of every whole text (null: empty)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "values": [text_features(t) for t in batch["text"].fillna("")]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, values array<double>")


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> AdditiveModel | None:
    """Fit the model to at most ``per_label`` labelled documents of each quality, 0 and 1.

    ``labels`` has ``doc_id`` and ``quality``; rows with other or null labels teach nothing. The intercept
    is set so that scores follow the share of each label among all labelled rows. None without labels.
    """
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    totals = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    chosen = rows_with_keys(usable, "doc_id", sampled_keys(usable, "doc_id", "quality", per_label))
    rows = measure(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")).join(chosen, "doc_id").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r.doc_id)
    marks = np.array([r.quality for r in rows], dtype=float)
    model = fit_additive(np.array([r["values"] for r in rows]), marks)
    if 0 < marks.sum() < len(marks):
        odds = lambda good, bad: np.log(good / bad)
        model.intercept += odds(totals[1], totals[0]) - odds(marks.sum(), (1 - marks).sum())
    return model


def score_quality(docs: DataFrame, model: AdditiveModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the chance (0 to 1) that a text is of good quality.

    Null and empty texts are scored as texts without words; without a model every score is 0.5.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([text_features(t) for t in batch["text"].fillna("")]).reshape(-1, len(FEATURES))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(values) if model else 0.5})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")

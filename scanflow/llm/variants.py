"""Spelling variants: frequent words grouped under the far more frequent word that they differ from by one letter.

1. Words one edit apart agree in the letters before the edit and after it. Each word is therefore dealt to a few
   groups, one for each stretch in which the first difference may lie, keyed by the letters outside that stretch.
   Groups that are still large split their stretch, until it is one letter long.
2. Within a group, a bit-sliced index holds a bitset over the words for every position and letter. Following a
   word through it, whole machine words of candidates advance at once in three sets: no error yet, one letter
   replaced, and one letter more, which reads the index one position further on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.operators.joins import join_spread
from scanflow.session import stored

LETTERS = "A-Za-zÀ-ÿ"
#: Letters of all words that one index holds, and queries that walk through it at once.
INDEX_LETTERS = 1 << 16
BLOCK_QUERIES = 1024
#: Words that may share a group before its stretch is split.
GROUP_WORDS = 4096
_SLICE = 1 << 20
_HELD_WORDS = 250_000


def _slices(text: str) -> Iterator[str]:
    """Parts of a text of about a million characters that cut no word."""
    border, start = re.compile(f"[^{LETTERS}]"), 0
    while start < len(text):
        found = border.search(text, start + _SLICE) if len(text) - start > _SLICE else None
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def frequent_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of all words of whole texts that are long and frequent enough."""
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in _slices(text):
                    # Lower-casing bytes changes A-Z only.
                    counts.update(pattern.findall(part.encode("utf-8", "replace").lower().decode()))
                if len(counts) > _HELD_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return (docs.where("text is not null").select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _keyed(entries: DataFrame) -> DataFrame:
    """Add the key of each entry's group: all letters before ``low`` and from ``high`` on, counted in the shorter word.

    ``size`` is the length of the shorter word of a pair, so the last ``size - high`` letters lie behind the edit.
    """
    return entries.withColumn("key", F.expr(
        "xxhash64(size, low, high, substr(word, 1, low), right(word, size - high))"))


def grouped_words(words: DataFrame, least_length: int) -> DataFrame:
    """Every word with the groups in which to look for words one edit away.

    Columns ``word``, ``n``, ``size`` and the stretch from ``low`` to ``high``. Two words one edit apart share exactly one
    group: that of the shorter one's size whose stretch holds their first difference.
    """
    halves = F.explode(F.expr("array(struct(0 as low, size div 2 as high), struct(size div 2 as low, size as high))"))
    entries = (words.withColumn("size", F.explode(F.expr("array(length(word), length(word) - 1)")))
               .where(F.col("size") >= least_length).withColumn("half", halves).select("word", "n", "size", "half.low", "half.high"))
    settled = None
    while True:
        entries = stored(_keyed(entries))
        crowded = stored(entries.where("high - low > 1").groupBy("key").agg(F.count("*").alias("held"))
                         .where(F.col("held") > GROUP_WORDS))
        if crowded.isEmpty():
            return entries if settled is None else settled.unionByName(entries)
        marked = join_spread(entries, crowded.withColumn("split", F.lit(True)), "key", "held", by="word",
                             total=entries.count(), how="left")
        marked = stored(marked)
        quiet = marked.where("split is null").drop("split")
        settled = quiet if settled is None else settled.unionByName(quiet)
        middle = F.explode(F.expr("array(struct(low, (low + high) div 2 as high), struct((low + high) div 2 as low, high))"))
        entries = (marked.where("split").withColumn("half", middle)
                   .select("word", "n", "size", "half.low", "half.high"))


def near_pairs(words: list[str], size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``words`` that are one edit apart, in both directions.

    The shorter word of a pair has ``size`` letters, and the first difference lies from ``low`` on and before ``high``;
    at the end of the word, it may lie behind the last letter.
    """
    lengths = np.array(list(map(len, words)))
    letters = np.zeros((len(words), size + 2), dtype=np.uint32)
    for row, word in enumerate(words):
        letters[row, :len(word)] = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)
    alphabet, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    width = -(-len(words) // 64)

    def bits(members: np.ndarray) -> np.ndarray:
        """Bitsets over all words, as 64-bit numbers, from rows of truth values."""
        packed = np.zeros((len(members), 8 * width), dtype=np.uint8)
        found = np.packbits(members, axis=1, bitorder="little")
        packed[:, :found.shape[1]] = found
        return packed.view(np.uint64)

    def holders(position: int) -> np.ndarray:
        """The index at one position: for every letter, the words that have it there."""
        members = codes[:, position] == np.arange(len(alphabet))[:, None]
        members[alphabet == 0] = False
        return bits(members)

    same, longer = bits((lengths == size)[None]), bits((lengths == size + 1)[None])
    sources, targets = [], []
    asking = np.flatnonzero(lengths == size)
    for start in range(0, len(asking), BLOCK_QUERIES):
        block = asking[start:start + BLOCK_QUERIES]
        exact = np.repeat(same | longer, len(block), axis=0)
        replaced, added = np.zeros_like(exact), np.zeros_like(exact)
        following = holders(0)
        for position in range(size):
            here, following = following, holders(position + 1)
            letter = codes[block, position]
            match = here[letter]
            if low <= position < high:
                missed = exact & ~match
                replaced = (replaced & match) | missed
                added = (added | missed) & following[letter]
            else:
                replaced &= match
                added &= following[letter]
            exact &= match
        if high == size:
            added |= exact
        for near, both_ways in ((replaced & same, False), (added & longer, True)):
            query, word = np.nonzero(near)
            flags = np.unpackbits(near[query, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, bit = np.nonzero(flags)
            left, right = block[query[row]], word[row] * 64 + bit
            sources += [left, right] if both_ways else [left]
            targets += [right, left] if both_ways else [right]
    empty = np.zeros(0, dtype=np.int64)
    return np.concatenate([empty, *sources]), np.concatenate([empty, *targets])


def _best_near(frame: pd.DataFrame) -> pd.DataFrame:
    """How many words of a group are near each word, and the most frequent of them."""
    words, n = frame["word"].tolist(), frame["n"].to_numpy()
    source, target = near_pairs(words, *(int(frame[c].iat[0]) for c in ("size", "low", "high")))
    pairs = pd.DataFrame({"word": frame["word"].to_numpy()[source], "form_n": n[target],
                          "form": frame["word"].to_numpy()[target]})
    pairs = pairs.sort_values(["form_n", "form"], ascending=[False, True])
    found = pairs.groupby("word", sort=False)
    return found.first().assign(n_near=found.size()).reset_index()[["word", "n_near", "form_n", "form"]]


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` to its ``form`` and that one's form to the last: ``word`` and ``root``.

    Each round doubles the steps taken. A form is several times as frequent as its word, so chains are short.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(reached.join(onward, "root", "left"))
        if moved.where("further is not null").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Every frequent word of all documents with the word it is probably a variant of.

    Words are runs of Latin letters with A-Z as a-z, of ``least_length`` letters or more, found ``least_count`` times or
    more. Two words are near if one inserted, deleted or replaced letter makes them equal. A word's ``form`` is its most
    frequent near word (of equal ones the first in code-point order), if that is ``factor`` times as frequent.

    Returns ``word``, ``form``, ``root`` (the last form reached, or the word itself), ``n``, ``n_near`` (how many words
    are near) and ``form_n``. Null and empty texts have no words; repeated rows count again; only ``text`` is read.
    """
    words = stored(frequent_words(docs, least_length, least_count))
    grouped = grouped_words(words, least_length)
    stretch = ["size", "low", "high"]
    sizes = grouped.groupBy(*stretch).agg(F.ceil(F.count("*") * F.col("size") / INDEX_LETTERS).alias("bins"))
    binned = grouped.join(sizes, stretch).withColumn("bin", F.pmod("key", "bins"))
    near = (binned.groupBy(*stretch, "bin")
            .applyInPandas(_best_near, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")))
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.order") >= factor * F.col("n"), F.struct(F.col("best.form").alias("form"), (-F.col("best.order")).alias("n")))
        .alias("best")))
    roots = _roots(found.where("best is not null").select("word", "best.form"))
    return found.join(roots, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n"))

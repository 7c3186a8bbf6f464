"""Byte-pair encoding and decoding of whole documents with a transducer lexicon.

A word starts at a space before a non-space character. The tokenizer never joins text across such a
border, so words can be encoded one by one. The most frequent words of all
documents are compiled, with their ids, into a transducer; the tokenizer merges only words outside it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanflow.llm.common import text_groups
from scanflow.llm.shared_files import share_file
from scanflow.llm.transducer import Transducer, compile_lexicon
from scanflow.session import stored, text_batches

# Spaces that don't start a word: those before more white space and at the end.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
#: How byte-level tokenizers of this family split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Runs of white space that the pattern above would backtrack over; what it calls white space is listed here.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")
_SLICE = 1 << 20
_HELD_WORDS = 250_000


def split_words(text: str) -> list[str]:
    """Words of a text; all but the first are given without the space that starts them."""
    return _WORD_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


def _slices(text: str) -> Iterator[str]:
    """Parts of a text of about a million characters, each but the first starting at a word."""
    start = 0
    while start < len(text):
        border = _WORD_START.search(text, start + _SLICE) if len(text) - start > _SLICE else None
        end = border.start() if border else len(text)
        yield text[start:end]
        start = end


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word follows a space over all documents: ``word`` (without it) and ``n``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in _slices(text):
                    counts.update(split_words(part)[1:])
                if len(counts) > _HELD_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return (docs.where(F.col("text").isNotNull()).select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Merger:
    """Merges the bytes of texts to ids by the ranks of a tokenizer."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.special = tuple(special)
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of a text. A long run of white space is one piece, but its last character belongs to what follows."""
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            ids += self.split.encode(text[start:run.start()], allowed_special="all")
            ends = run.end() == len(text) or text.startswith(self.special, run.end())
            start = run.end() - (not ends)
            ids += self.whole.encode_ordinary(text[run.start():start])
        return ids + self.split.encode(text[start:], allowed_special="all")


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> tuple[Merger, list[bytes]]:
    """The merger of a byte-level tokenizer file and the bytes of every id.

    The file writes unprintable bytes as letters from U+0100 on. Its ids must follow the order of
    its merges, since the merger takes them as ranks.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    content = json.loads(definition)
    vocab, merges = content["model"]["vocab"], content["model"]["merges"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items()}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {token: i for token, i in ranks.items() if i not in special.values()}
    table = {i: token for token, i in ranks.items()} | {i: text.encode() for text, i in special.items()}
    return Merger(ranks, special), [table.get(i, b"") for i in range(max(table) + 1)]


@lru_cache(maxsize=2)
def _lexicon(name: str) -> Transducer:
    return Transducer.open(SparkFiles.get(name))


class WordEncoder:
    """Encodes texts through a lexicon and keeps a bounded number of words for later ones."""

    def __init__(self, lexicon: Transducer, definition: str):
        self.lexicon = lexicon
        self.merger, self.token_bytes = _vocabulary(definition)
        self.token_lengths = np.array(list(map(len, self.token_bytes)), dtype=np.int64)
        self.held: dict[str, bytes] = {}

    def merge(self, text: str) -> np.ndarray:
        return np.array(self.merger.encode(text), dtype="<u4")

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of words outside the lexicon: all merged in one run, which is cut where each word ends."""
        ids = self.merge("".join(" " + w for w in words))
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = np.searchsorted(np.cumsum(self.token_lengths[ids]), word_ends) + 1
        packed = ids.tobytes()
        return [packed[4 * a:4 * b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.held]
        if len(self.held) + len(new) > _HELD_WORDS:
            self.held.clear()
            new = list(words)
        numbers = self.lexicon.find([w.encode() for w in new])
        packed, bounds = self.lexicon.ids.astype("<u4").tobytes(), self.lexicon.id_bounds
        unseen = []
        for word, number in zip(new, numbers.tolist()):
            if number < 0:
                unseen.append(word)
            else:
                self.held[word] = packed[4 * bounds[number]:4 * bounds[number + 1]]
        if unseen:
            self.held.update(zip(unseen, self.merge_words(unseen)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers."""
        for group in text_groups(texts, 2 * _SLICE):
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        words: set[str] = set()
        for text in texts:
            for part in _slices(text):
                words.update(split_words(part)[1:])
        self.learn(words)
        for text in texts:
            parts = []
            for part in _slices(text):
                first, *rest = split_words(part)
                if first:
                    parts.append(self.merge(first).tobytes())
                parts.extend(map(self.held.__getitem__, rest))
            yield b"".join(parts)


def frequent_words(docs: DataFrame, most: int, longest: int) -> list[str]:
    """At most ``most`` of the most frequent words of up to ``longest`` characters.

    Words are counted by steps of their frequency first, so only whole steps that fit reach the driver.
    """
    with text_batches(docs.sparkSession):
        counted = stored(count_words(docs).where((F.length("word") <= longest) & (F.col("n") > 1))
                         .withColumn("step", F.floor(16 * F.log2("n")).cast("int")))
    taken, lowest = 0, None
    for step, words in sorted(((r.step, r["count"]) for r in counted.groupBy("step").count().collect()), reverse=True):
        taken += words
        if taken > most:
            break
        lowest = step
    return [] if lowest is None else [r.word for r in counted.where(F.col("step") >= lowest).select("word").collect()]


def build_lexicon(docs: DataFrame, definition: str, words: int = 100_000, longest: int = 64) -> bytes:
    """Compile the frequent words of all documents, at most ``words`` of them, with their ids."""
    merger, _ = _vocabulary(definition)
    return compile_lexicon({w.encode(): merger.encode(" " + w)
                            for w in frequent_words(docs, words, longest)})


def encode_documents(docs: DataFrame, tokenizer_path: str, lexicon_words: int = 100_000,
                     keep_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, and with ``keep_ids``
    the ids themselves as ``ids`` (array of int). A null text counts as empty. ``tokenizer_path``
    is a byte-level tokenizer file that the submitting process can read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    lexicon = share_file(spark, build_lexicon(docs, definition, lexicon_words), "lexicon")
    vocabulary = share_file(spark, definition.encode(), "tokenizer")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open(SparkFiles.get(vocabulary), encoding="utf-8") as file:
            definition = file.read()
        encoder = WordEncoder(_lexicon(lexicon), definition)
        for batch in batches:
            doc_ids, start = batch["doc_id"].to_numpy(), 0
            # The ids of a whole batch take as much memory as its texts, so they leave in parts.
            for texts in text_groups(batch["text"].fillna("").tolist(), 2 * _SLICE):
                rows = []
                for packed in encoder.encode(texts):
                    ids = np.frombuffer(packed, dtype="<u4")
                    decoded = b"".join(map(encoder.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
                    rows.append((len(ids), hashlib.sha256(packed).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest(), *([ids.view("i4")] if keep_ids else [])))
                result = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids)
                yield result.assign(doc_id=doc_ids[start:start + len(texts)])
                start += len(texts)

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    encoded = docs.select("doc_id", "text").mapInPandas(encode, f"{schema}, doc_id long").select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * keep_ids)
    with text_batches(spark):
        return stored(encoded)

"""Text operators against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scanflow.llm import bpe, jaccard, language, mixing, pii, quality
from scanflow.operators import components
from scanflow.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, score double"
# Made-up texts with odd cases: null, empty, only signs, repeats, near copies, other scripts, one very long.
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [None, "", " \n\t", "...", "one two", "One  two", BASE, BASE, BASE + " more", BASE.replace("word3 ", ""), "ж 漢字 \U0001f600 a b",
         "mail a.b@c.org_x@d.com from 10.0.0.1 or 300.1.1.1", "card 4111 1111 1111 1111 and +49 (30) 123-4567", "x " * 30_000,
         "GB82 WEST 1234 5698 7654 32 <|endoftext|> end "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else "en", [None, "a", "b"][i % 3], 0.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = bpe.encode_documents(docs, path, lexicon_words=20, keep_ids=True).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_white_space_is_encoded_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [" " * 3_000_000, "\n" * 3_000_000, "end" + "\n" * 9_000 + " next", "a" + "\t " * 9_000 + "b",
             "a" + " " * 9_000 + "<|endoftext|>", "a" + "\xa0" * 9_000 + "b"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_documents(frame, path, keep_ids=True).collect():
        assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids


@pytest.mark.parametrize("percent", [55, 80, 85, 95])
def test_linked_sets_share_a_leading_run(percent):
    rng, tried = np.random.default_rng(percent), 0
    for _ in range(2000):
        size = int(rng.integers(1, 60))
        differing = size * (100 - percent) // percent
        pool = np.sort(rng.integers(0, 2**63, size + differing, dtype=np.uint64))
        # Differences lie close together near the beginning, where they break up most runs.
        places = np.unique(np.minimum(np.arange(differing) * rng.integers(1, 6), len(pool) - 1))
        side = rng.random(len(places)) < rng.choice([0, 0.5, 1])
        a, b = np.delete(pool, places[side]), np.delete(pool, places[~side])
        if len(places) and 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
            tried += 1
            assert len(np.intersect1d(jaccard.leading_runs(a, percent), jaccard.leading_runs(b, percent)))
    assert tried > 1000


def test_long_texts_are_linked_in_small_batches(spark, monkeypatch):
    shingle_sets = jaccard.shingle_sets

    def few(texts, words):
        assert sum(map(len, texts)) < 8_000_000
        return shingle_sets(texts, words)

    monkeypatch.setattr(jaccard, "shingle_sets", few)
    docs = spark.range(0, 400, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id div 2, ' '), 8000) as text")
    rows = jaccard.link_documents(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(400)}


@pytest.mark.parametrize("block", [50, 600_000])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = list(TEXTS)
    for start in range(0, 300, 60):
        for _ in range(12):
            text = words[start:start + 60]
            for _ in range(rng.integers(0, 4)):
                text[rng.integers(60)] = f"n{rng.integers(1000)}"
            texts.append(" ".join(text))

    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(frame).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, label))}


def test_personal_data_spans(docs):
    found = {r.doc_id: [(s.kind, s.text) for s in r.found] for r in pii.find_personal_data(docs).collect()}
    assert found[11] == [("email", "a.b@c.org"), ("email", "_x@d.com"), ("ip", "10.0.0.1")]
    assert found[12] == [("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert found[14] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert all(not found[i] for i in (0, 1, 2, 6))
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[0] is None and clean[6] == BASE and clean[12] == "card [CARD] and [PHONE]"


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers made up for documentation, each followed by capitals or digits; the last fails its checksum.
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947", "BE68 5390 0754 7034",
               "NL91 ABNA 0417 1643 00", "FR14 2004 1010 0505 0001 3M02 606", "PL61 1090 1014 0000 0712 1981 2874",
               "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "DE88 3704 0044 0532 0130 00"]
    after = [" BIC COBADEFFXXX", " EUR 500", " 12", " GB82 WEST 1234 5698 7654 32 X", ", Bank"]
    texts = [f"IBAN {number}{end}" for number in numbers for end in after]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.text for s in r.found if s.kind == "iban"] for r in pii.find_personal_data(frame).collect()}
    clean = {r.doc_id: r.text for r in pii.redact(frame.where("text like '%BIC%'")).collect()}
    for i in range(len(texts)):
        number, end = numbers[i // len(after)], after[i % len(after)]
        valid = [number] if number != numbers[-1] else []
        assert found[i] == valid + (["GB82 WEST 1234 5698 7654 32"] if "GB82" in end else [])
    assert clean[0] == "IBAN [IBAN] BIC COBADEFFXXX"


def test_mix_meets_targets(docs):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.taken <= 2 * r.size for r in rows)
    total = sum(r.size for r in rows)
    by_source = {(r.source_size, r.target) for r in rows}
    assert abs(sum(t for _, t in by_source) - 1.5 * total) < 1e-6
    for size, target in by_source:
        assert target <= 2 * size
        assert abs(sum(r.taken for r in rows if r.source_size == size) - target) <= 0.5


def test_languages_and_quality_on_held_out_texts(spark):
    # Made-up languages that differ in their letters; low quality repeats one word in capitals.
    rng = np.random.default_rng(1)
    rows, marks = [], []
    for i in range(400):
        letters = "aeinrst" if i % 2 else "oumklpw"
        text = " ".join("".join(rng.choice(list(letters), 5)) for _ in range(30))
        bad = i % 5 == 0
        rows.append((i, "SPAM!! " * 40 if bad else text, None if bad else ["x", "y"][i % 2]))
        marks.append((i, int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    held = docs.where("doc_id >= 300")
    net = language.learn_languages(docs.where("doc_id < 300"))
    right = [r.lang_pred == ["x", "y"][r.doc_id % 2] for r in language.identify_languages(held, net).collect() if r.doc_id % 5]
    assert np.mean(right) > 0.95
    model = quality.learn_quality(docs, labels.where("doc_id < 300"))
    assert all((r.score >= 0.5) == (r.doc_id % 5 != 0) for r in quality.score_quality(held, model).collect())


def test_unlabelled_documents_with_letters_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(TEXTS) if any(map(str.isalpha, t or ""))}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert language.learn_languages(none) is None
    for result in (language.identify_languages(docs, None).where("lang_pred != 'und'"), bpe.encode_documents(none, path),
                   jaccard.link_documents(none), pii.find_personal_data(none), mixing.mix_documents(none)):
        assert result.count() == 0


def test_similar_documents_are_linked_without_broadcasting_ids(spark, monkeypatch):
    texts = [f"{'same ' * (n % 3)}{n // 2} a b c d e f g" for n in range(40)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(jaccard, "stored", kept)
    monkeypatch.setattr(components, "stored", kept)
    assert jaccard.link_documents(docs).count() == len(texts)
    # Only the short lists of very frequent keys may be broadcast.
    broadcasts = [rows for plan in plans for rows in re.findall(r"BroadcastExchange.*\n(.*)", plan)]
    assert plans and all("_copies" in rows for rows in broadcasts), broadcasts

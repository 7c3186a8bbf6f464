"""Every corpus job and the whole pipeline over a small dataset folder; personal data, mix and archives against plain versions."""

from __future__ import annotations

import base64
import hashlib
import re
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from scanflow.llm import jobs

WORD = r"[^\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    """Made-up texts in two languages that differ in their letters, with invented personal data, copies and odd cases."""
    rng = np.random.default_rng(5)
    data = ["write to jo.doe@example.org now", "server 10.0.0.256 and 10.0.0.25", "card 4111 1111 1111 1111", "card 4111 1111 1111 1112",
            "call +49 (30) 123-4567 or +1", "marks \x01 and \x02 stay", "1.2.3.4.5.6.7.8"]
    texts = []
    for i in range(160):
        words = ["".join(rng.choice(list("aeinrst" if i % 2 else "oumklpw"), 5)) for _ in range(40)]
        texts.append(" ".join(words[:20]) + f"\n{data[i % len(data)]}\n" + "All rights are reserved here.\n" * (i % 3 == 0) + " ".join(words[20:]))
    return texts + [None, "", "?!", "one two", texts[3], texts[3], "漢字 \U0001f600 " * 30]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder, texts = str(tmp_path_factory.mktemp("corpus")), _texts()
    docs = [(i, text, None if i % 7 == 0 else "xy"[i % 2], [None, "a", "b", "é"][i % 4], len(text or "")) for i, text in enumerate(texts)]
    pages = [(i, None if i == 3 else f"http://x.org/{i}", None if i == 4 else f"<body><article><p>Text é {i % 5}.</p></article>") for i in range(20)]
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, int(i % 3 > 0), 0) for i in range(160)], "doc_id long, quality int, toxic int"),
              "embeddings": ([(i, [float(i % 7), 1.0]) for i in range(60)], "vec_id long, embedding array<float>"),
              "pages": (pages, "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(job, spark, folder):
    rows = job(spark, folder).collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows) == len(_texts())
    return found


def test_language_and_quality_jobs_mark_their_held_out_folds(spark, folder):
    languages, quality = _rows(jobs.document_languages, spark, folder), _rows(jobs.document_quality, spark, folder)
    for i, text in enumerate(_texts()):
        assert languages[i].held_out == (crc32(str(i).encode()) % 4 == 2)
        assert (languages[i].lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= languages[i].score <= 1 and 0 <= quality[i].score <= 1
        assert quality[i].held_out == (crc32(str(i).encode()) % 5 == 0)
        assert quality[i].predicted == int(quality[i].score >= 0.3)


def test_token_and_class_jobs(spark, folder):
    tokens, classes = _rows(jobs.document_tokens, spark, folder), _rows(jobs.similar_document_classes, spark, folder)
    for i, text in enumerate(_texts()):
        assert tokens[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert classes[i].component_id == (3 if text == _texts()[3] else i)


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def _personal_data(text: str) -> list[tuple[int, int, int, str]]:
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
                  for m in re.finditer(pattern, text) if valid(m[0]))


def test_personal_data_job_equals_a_plain_version(spark, folder):
    for i, row in _rows(jobs.personal_data_spans, spark, folder).items():
        found = _personal_data(_texts()[i] or "")
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(
            sum(kind == k for *_, kind in found) for k in ("email", "ip", "card", "phone"))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans == listed
        # Words right before a span raise its score: "write", "card" and "call" do here.
        assert row.scores == [{"email": 0.95, "ip": 0.6, "card": 0.85, "phone": 0.85}[kind] for *_, kind in found]


def test_mix_job_equals_a_plain_version(spark, folder):
    sizes = [len(re.findall(WORD, text or "")) for text in _texts()]
    sources = [[None, "a", "b", "é"][i % 4] for i in range(len(sizes))]
    names = ["a", "b", "é", None]
    held = {s: sum(n for n, source in zip(sizes, sources) if source == s) for s in names}
    weight, left, open_, targets = dict(zip(names, (3, 1, 2, 3))), 1.5 * sum(sizes), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * held[s]}
        for s in full or open_:
            targets[s] = 2 * held[s] if full else level * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    rows = _rows(jobs.source_mix, spark, folder)
    for i, row in rows.items():
        assert (row.size, row.source_size) == (sizes[i], held[sources[i]]) and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[sources[i]])
    for s in names:
        assert abs(sum(row.taken for i, row in rows.items() if sources[i] == s) - targets[s]) <= 1


def test_repeated_line_job(spark, folder):
    notice, last = "All rights are reserved here.", max(i for i, text in enumerate(_texts()) if "All rights" in (text or ""))
    for i, row in _rows(jobs.documents_without_repeated_lines, spark, folder).items():
        lines = (_texts()[i] or "").split("\n")
        assert row.n_lines == len(lines)
        assert (notice in lines and i != last) <= (row.n_dropped > 0)


def test_page_and_vector_jobs(spark, folder):
    payloads = [b"" if i == 4 else f"<body><article><p>Text é {i % 5}.</p></article>".encode() for i in range(20)]
    captures = {row.page_id: row for row in jobs.page_captures(spark, folder).collect()}
    texts = {row.page_id: row.text for row in jobs.page_texts(spark, folder).collect()}
    for i, payload in enumerate(payloads):
        first = payloads.index(payload)
        assert tuple(captures[i]) == (i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                                      "response" if i == first else "revisit", None if i == first else first)
        assert texts[i] == (f"Text é {i % 5}." if payload else "")
    assert len(captures) == len(texts) == 20
    assert jobs.top_inner_products(spark, folder).count() == 2 * 5
    assert jobs.near_embeddings(spark, folder).count() == 3 * 20


def test_pipeline_with_repeated_rows_and_clashing_columns(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 as _hash", "2 as _parts", "3 as _position", "'x' as row")
    docs.unionByName(docs.where("doc_id < 20")).write.parquet(f"{tmp_path}/documents.parquet")
    plain = corpus_pipeline.run(spark, folder).collect()
    clashing = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(plain) > 160
    assert sorted((r.doc_id, r.ids_sha256) for r in clashing) == sorted((r.doc_id, r.ids_sha256) for r in plain)
    kept = corpus_pipeline.redact_personal_data(spark, docs, folder).where("doc_id = 5").first()
    assert "marks \x01 and \x02 stay" in kept.text and kept["_parts"] == 2

"""Vector searches against all pairs, page texts against made-up pages, archives as a round trip."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanflow.llm import extraction, kd_tree, nearest, vp_tree, warc
from scanflow.llm.dom import parse_page


def best_of_all(vectors: np.ndarray, query: int, k: int) -> list[tuple[float, int]]:
    scores = (vectors * vectors[query]).sum(axis=1)
    scores[query] = -np.inf
    return [(scores[i], i) for i in np.argsort(-scores, kind="stable")[:k].tolist()]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8)) + 4 * rng.integers(0, 2, size=(900, 1))
    vectors[100:500] = vectors[rng.integers(100, 104, 400)]  # hundreds of equal vectors
    return vectors


@pytest.fixture(scope="module")
def frame(spark, vectors):
    # Odd rows: no vector, no numbers, other lengths, a repeated row, and a column named like one of the result.
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(40, vectors[40].tolist(), 1)]
    rows += [(1000, None, 0), (1050, [float("nan")] * 8, 0), (1100, [None] * 8, 0), (1200, [1.0, 2.0], 0), (None, [1.0] * 8, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(4)


@pytest.mark.parametrize("shard_vectors, block_queries", [(16_384, 4_096), (60, 5)])
def test_searches_equal_all_pairs(monkeypatch, frame, vectors, shard_vectors, block_queries):
    defaults = nearest.search_shards.__defaults__
    monkeypatch.setattr(nearest.search_shards, "__defaults__", (defaults[0], shard_vectors, block_queries))
    scaled = np.floor(vectors * 256)
    want = {(q, rank, i, int(score)) for q in range(0, 900, 50) for rank, (score, i) in enumerate(best_of_all(scaled, q, 5), 1)}
    assert {tuple(r) for r in kd_tree.top_by_inner_product(frame, F.col("vec_id") % 50 == 0).collect() if r.query_id < 900} == want
    want = {(q, rank, i, score) for q in range(0, 900, 20) for rank, (score, i) in enumerate(best_of_all(vectors, q, 20), 1)}
    found = vp_tree.nearest_by_inner_product(frame, F.col("vec_id") % 20 == 0, k=20, factor=1.0).collect()
    assert {tuple(r) for r in found if r.query_id < 900} == want
    near = vp_tree.nearest_by_inner_product(frame, F.col("vec_id") % 20 == 0, k=20).collect()
    assert len(near) == len(found)
    assert len({(r.query_id, r.vec_id) for r in near} & {(q, i) for q, _, i, _ in want}) >= 0.95 * len(want)


def test_no_vectors(frame):
    assert kd_tree.top_by_inner_product(frame.limit(0), F.lit(True)).count() == 0
    assert vp_tree.nearest_by_inner_product(frame.where("vec_id >= 1000"), F.lit(True)).count() == 0


def test_article_text_of_pages(spark):
    model = extraction.train_extractor(pages=400)
    rng, right = np.random.default_rng(77), 0
    for _ in range(100):
        nodes = parse_page(extraction.made_up_page(rng))
        margins = model.margins(np.array(extraction.node_features(nodes)))
        wanted = "\n".join(n.text for n in nodes if n.text.startswith("♦"))
        right += extraction.article_text(nodes, margins) == wanted
    assert right >= 90
    page = ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>first\n  line<p>second</article>"
            "<footer>&copy; us</footer>")
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extraction.extract_pages(frame, model).collect()}
    assert texts == {1: "A & B\nfirst line\nsecond", 2: "", 3: ""}


@pytest.mark.parametrize("page, texts", [
    ("<html><head><title>t</title><meta charset=utf-8>\n<body><p>one</p><p>two</p></body></html>", ["one", "two"]),
    ("<head><style>p{}</style><template><p>no</p></template><div>one</div>", ["one"]),
    ("<head><title>t</title> one <p>two", ["one", "two"]),
    ("<head><title>t</title></head><p>one", ["one"]),
    ("<div>one <svg class='i'/> two</div><p>three <svg><title/><text>no</text></svg> four", ["one two", "three four"]),
    ("<p>one <math/> two</p>", ["one two"]),
    ("<p>so <math><semantics><mrow><mi>x</mi><mo>=</mo><mspace/><mn>1</mn></mrow>"
     "<annotation encoding='application/x-tex'>x=1</annotation></semantics></math> holds", ["so x=1 holds"]),
])
def test_no_text_is_lost_after_open_heads_and_drawings(page, texts):
    assert [node.text for node in parse_page(page) if node.text] == texts


def test_archive_round_trip_and_lookup(spark, tmp_path):
    pages = [(3, "http://b.a.org/x#1", "same\r\n\r\nWARC/1.1 é"), (1, "https://B.a.org/x", "same\r\n\r\nWARC/1.1 é"), (2, None, None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archive_pages(frame, str(tmp_path)).collect()}
    assert (rows[1].record_type, rows[3].record_type, rows[3].refers_to) == ("response", "revisit", 1)
    assert rows[2].payload_bytes == 0 and rows[3].payload_bytes == len(pages[0][2].encode())
    index = warc.CaptureIndex(spark, f"{tmp_path}/index")
    captures = index.find("http://b.a.org/x")
    assert [c["page_id"] for c in captures] == [1, 3] and not index.find("http://none.org/")
    assert index.read(captures[0])[1].decode() == pages[0][2]

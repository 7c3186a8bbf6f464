"""Main text of web pages: boosted trees judge each node, decoding makes the judgements agree.

The trees learn from pages that are laid out at random here, so it is known which text is the article's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from scanflow.llm.boosting import BoostedTrees, fit_trees
from scanflow.llm.dom import INNER_NAMES, OUTER_NAMES, Node, node_features, parse_page

_MARK = "♦"  # Starts every article text of a made-up page, and no other text.
_LETTERS = "aeinorstu"
_PAGES_AT_ONCE = 200


def made_up_page(rng: np.random.Generator) -> str:
    """A page with a random layout around an article; article texts start with ``_MARK``."""
    inner, outer = sorted(INNER_NAMES), sorted(OUTER_NAMES)

    def words(low: int, high: int) -> str:
        lengths = rng.integers(2, 10, rng.integers(low, high))
        return " ".join(_LETTERS[:n] for n in lengths) + (".", "", "!", ",")[rng.integers(4)]

    def named(names: list[str]) -> str:
        return f' {rng.choice(["class", "id"])}="{rng.choice(names)}{rng.choice(["", "-box", " x1", "_wrap"])}"'

    def links(mark: str = "") -> str:
        items = "".join(f'<li><a href="/x">{mark}{words(1, 4)}</a></li>' for _ in range(rng.integers(1, 9)))
        return f"<ul>{items}</ul>"

    def aside_part() -> str:
        tag = rng.choice(["nav", "header", "footer", "aside", "form", "div", "div", "div", "section"])
        name = named(outer) if tag in ("div", "section") or rng.random() < 0.3 else ""
        body = [links(), words(1, 60), f"<p>{words(3, 90)}</p>", f"<h3>{words(1, 5)}</h3><p>{words(2, 40)}</p>" * 2,
                f"<div><p>{words(1, 20)}</p>{links()}</div>"][rng.integers(5)]
        return f"<{tag}{name}>{body}</{tag}>"

    def article_part() -> str:
        kind, long = rng.random(), int(rng.choice([4, 15, 120]))
        if kind < 0.72:
            return f"<p>{_MARK}{words(1, long + 1)}</p>"
        if kind < 0.80:
            return f"<h2>{_MARK}{words(1, 8)}</h2>"
        if kind < 0.86:
            return links(_MARK) if rng.random() < 0.3 else f"<ul><li>{_MARK}{words(2, 20)}</li><li>{_MARK}{words(2, 20)}</li></ul>"
        if kind < 0.92:
            return f"<blockquote>{_MARK}{words(2, 30)}</blockquote>"
        return f"<table><tr><td>{_MARK}{words(1, 5)}</td><td>{_MARK}{words(1, 5)}</td></tr></table>"

    parts = [f"<h1>{_MARK}{words(1, 12)}</h1>"] if rng.random() < 0.85 else []
    if parts and rng.random() < 0.15:
        parts = [f"<header>{parts[0]}</header>"]
    for _ in range(rng.integers(1, 12)):
        parts.append(article_part() if rng.random() < 0.93 else aside_part())
    tag = rng.choice(["article", "article", "main", "div", "section"])
    article = f"<{tag}{named(inner) if tag in ('div', 'section') or rng.random() < 0.3 else ''}>{''.join(parts)}</{tag}>"
    around = [aside_part() for _ in range(rng.integers(0, 7))]
    around.insert(int(rng.integers(0, len(around) + 1)), article)
    page = "".join(around)
    for _ in range(rng.integers(0, 3)):
        page = f"<div>{page}</div>" if rng.random() < 0.7 else f'<div id="page">{page}</div>'
    return f"<html><head><title>t</title></head><body>{page}</body></html>"


def train_extractor(pages: int = 1000, seed: int = 11) -> BoostedTrees:
    """Fit trees that say whether a node holds any article text."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        nodes = parse_page(made_up_page(rng))
        holds = [node.text.startswith(_MARK) for node in nodes]
        for number in range(len(nodes) - 1, 0, -1):
            holds[nodes[number].parent] |= holds[number]
        rows += node_features(nodes)
        labels += holds
    return fit_trees(np.array(rows), np.array(labels, dtype=float))


def article_text(nodes: list[Node], margins: np.ndarray) -> str:
    """Text of the leaves that the best consistent choice keeps. What a page hides is never kept.

    A kept node needs kept ancestors. Among all such choices, the one with the largest sum of log-odds
    wins: each subtree is worth what its node and its best children add up to, or nothing.
    """
    worth = np.where([node.hidden for node in nodes], -np.inf, margins)
    for number in range(len(nodes) - 1, 0, -1):
        if worth[number] > 0:
            worth[nodes[number].parent] += worth[number]
    kept = worth > 0
    for number in range(1, len(nodes)):
        kept[number] &= kept[nodes[number].parent]
    return "\n".join(node.text for node, keep in zip(nodes, kept) if keep and node.text)


def extract_pages(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and its length ``n_chars``.

    One line per block, white space inside a block as one space. A null or empty page, or one without an
    article, gives an empty text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_AT_ONCE):
                part = batch.iloc[start:start + _PAGES_AT_ONCE]
                trees = [parse_page(page) for page in part["html"].fillna("")]
                margins = model.margins(np.array([row for nodes in trees for row in node_features(nodes)]))
                ends = np.cumsum([len(nodes) for nodes in trees])
                texts = [article_text(nodes, margins[end - len(nodes):end]) for nodes, end in zip(trees, ends)]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": texts,
                                    "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")

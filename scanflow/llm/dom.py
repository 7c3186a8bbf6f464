"""The block structure of an HTML page, with the measures that tell article text from the rest.

Only elements that start a new block are nodes. Text between two block borders is a leaf of its own.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|<[/!?][^>]*>?""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: The attribute ``hidden``, or a style that shows nothing; not names like ``overflow-hidden``.
_HIDDEN = re.compile(r"""^(?>[^"']|"[^"]*"|'[^']*')*?\s(?:hidden(?=[\s=/]|$)|style\s*=\s*["']?[^"']*\bdisplay\s*:\s*none)""", re.I)

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul caption button label legend""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text never shows as page text.
SILENT = frozenset("""head script style template noscript textarea select svg iframe object canvas title annotation
    annotation-xml""".split())
#: Elements that can stand in a head. Any other one, or text, ends a head whose end tag is left out.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that, like all elements in them, end at once when their tag closes itself.
FOREIGN = frozenset(("svg", "math"))
RAW = frozenset("script style textarea title iframe xmp noscript".split())
#: Open elements that the start of another one ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset("ul ol dl table div article section main aside nav header footer form body td th li".split())

#: Parts of class, id and role names that web authors give to the parts of a page.
OUTER_NAMES = frozenset("""ad ads advert advertisement banner promo sponsor sponsored sidebar side widget menu nav navbar
    navigation breadcrumb breadcrumbs header masthead topbar footer copyright legal cookie cookies consent notice alert
    popup modal newsletter subscribe signup login search form share sharing social related recommended comment comments
    reply disqus pager pagination toolbar tags complementary contentinfo""".split())
INNER_NAMES = frozenset("article content post entry story main body text prose document".split())
_OUTER_TAGS = frozenset("nav aside footer form menu button fieldset dialog".split())
_KINDS = ("nav menu", "header", "footer", "aside", "form button fieldset label legend", "article", "main", "h1 h2 h3 h4 h5 h6",
          "p blockquote pre", "ul ol dl", "li dt dd", "table tbody thead tfoot tr td th", "div section body html")
_KIND = {tag: i for i, tags in enumerate(_KINDS) for tag in tags.split()}


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    outer: int = 0          # name parts that speak for a menu, an advert and the like
    inner: int = 0          # name parts that speak for the article
    outer_above: int = 0    # ancestors that are outer by tag or name
    inner_above: int = 0    # ancestors that are article or main by tag or name
    hidden: bool = False
    text: str = ""
    size: int = 0           # characters of text in the subtree
    linked: int = 0         # of these, in links
    leaves: int = 0
    stops: int = 0          # sentence marks
    children: list[int] = field(default_factory=list)


def parse_page(page: str) -> list[Node]:
    """Nodes of a page, parents before children. Broken markup is read as browsers mostly do."""
    nodes = [Node("html", -1, 0)]
    stack: list[tuple[str, int]] = [("html", 0)]  # open elements, each with its block
    run: list[str] = []
    links = silent = foreign = linked = 0

    def flush() -> None:
        nonlocal run, linked
        text = " ".join("".join(run).split())
        if text:
            add("#text", "").text = text
            leaf = nodes[-1]
            leaf.size, leaf.linked, leaf.leaves = len(text), min(linked, len(text)), 1
            leaf.stops = sum(map(text.count, ".!?;,"))
        run, linked = [], 0

    def add(tag: str, attributes: str) -> Node:
        above = stack[-1][1]
        parent = nodes[above]
        node = Node(tag, above, parent.depth + 1)
        names = {part.lower() for value in _NAMED.findall(attributes) for part in _NAME_PART.findall(value)} if attributes else ()
        node.outer, node.inner = len(OUTER_NAMES.intersection(names)), len(INNER_NAMES.intersection(names))
        node.outer_above = parent.outer_above + (parent.outer > 0 or parent.tag in _OUTER_TAGS)
        node.inner_above = parent.inner_above + (parent.tag in ("article", "main") or parent.inner > parent.outer)
        node.hidden = parent.hidden or bool(attributes and _HIDDEN.search(attributes))
        parent.children.append(len(nodes))
        nodes.append(node)
        return node

    def close(position: int) -> None:
        nonlocal links, silent, foreign
        for tag, _ in stack[position:]:
            links -= tag == "a"
            silent -= tag in SILENT
            foreign -= tag in FOREIGN
        del stack[position:]

    at, length = 0, len(page)
    while at < length:
        match = _TOKEN.search(page, at)
        piece = page[at:match.start()] if match else page[at:]
        if stack[-1][0] == "head" and piece.strip(" \t\n\f\r"):
            close(len(stack) - 1)
        if piece and not silent:
            piece = html.unescape(piece)
            run.append(piece)
            linked += len(piece) if links else 0
        if not match:
            break
        at = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if stack[-1][0] == "head" and not closing and tag not in HEAD_PARTS:
            close(len(stack) - 1)
        if tag in BLOCKS and not silent:
            flush()
        if closing:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if place:
                close(place)
            continue
        if tag == "br":
            run.append(" ")
        if tag in VOID or tag in ("html", "body") and nodes[0].children and tag == "html":
            continue
        if attributes.endswith("/") and (foreign or tag in FOREIGN):
            continue
        if tag in BLOCKS:
            ended = ENDED_BY.get(tag, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ended or stack[i][0] == "p":
                    close(i)
                    break
                if stack[i][0] in _SCOPES:
                    break
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else length
            continue
        if tag in BLOCKS and not silent:
            add(tag, attributes)
            stack.append((tag, len(nodes) - 1))
        else:
            stack.append((tag, stack[-1][1]))
        links += tag == "a"
        silent += tag in SILENT
        foreign += tag in FOREIGN
    flush()
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        for name in ("size", "linked", "leaves", "stops"):
            setattr(parent, name, getattr(parent, name) + getattr(node, name))
    return nodes


def node_features(nodes: list[Node]) -> list[tuple[float, ...]]:
    """Measures of every node: kind, names, place in the tree, text density and siblings."""
    total, rows = max(1, nodes[0].size), []
    for number, node in enumerate(nodes):
        # A run of text is judged by its element; the element's own measures follow it.
        element = nodes[node.parent] if node.tag == "#text" else node
        parent = nodes[max(element.parent, 0)]
        siblings = parent.children or [number]
        first, last = siblings[0], siblings[-1]
        place = (number - first) / max(1, last - first)
        kind = _KIND.get(element.tag, len(_KINDS))
        rows.append((
            *(float(kind == k) for k in range(len(_KINDS))), float(node.tag == "#text"), float(element.outer), float(element.inner),
            float(node.outer_above), float(node.inner_above), float(node.hidden), float(node.depth), math.log1p(node.size),
            node.size / total, node.linked / max(1, node.size), node.stops / max(1, node.size), math.log1p(node.leaves),
            node.size / max(1, node.leaves), float(len(siblings)), place, node.size / max(1, parent.size)))
    return rows

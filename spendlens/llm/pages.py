"""Main text of web pages.

Every element of a page is a node with numeric features: how much text its
subtree holds for its markup, how much of it is links, its depth and place
among its siblings, and what its tag and its attribute words say. Boosted trees
give each node the log-odds of belonging to the article. Decoding then picks
the most likely set of nodes in which a dropped element drops all it contains,
so no text is kept inside a region that was rejected.

The trees learn from pages whose own markup tells the article from the rest;
elements without telling markup are not used for learning.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.boosting import BoostedTrees, fit
from spendlens.llm.texts import extended, slices

#: A tag without quoted values; any other is read value by value.
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^<>\"']*)>")
_TAG_START = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
#: Quotes delimit a value only after "="; elsewhere they are part of a name.
_ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>=]+)?(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

#: Elements whose content is not text of the page. The first kind holds no
#: markup, so it ends at its own end tag only, or with the page.
RAW = set("script style iframe textarea title".split())
REPLACED = set("noscript template svg object select".split())
_END_TAGS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW | REPLACED | {"math"}}
_FORMULA_NOTES = re.compile(r"<annotation\b.*?</annotation[^>]*>|<[^>]*>", re.S | re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose start ends an open element of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | {"p", "li", "td", "dd", "blockquote", "figcaption"}
#: Elements in which an open paragraph cannot continue from outside.
SCOPES = set("html body div section article main aside nav footer header td th li form table blockquote figure".split())

#: Tags and attribute words that mark page furniture, and those that mark the article.
FURNITURE_TAGS = set("nav footer header aside form menu dialog fieldset head button".split())
FURNITURE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion "
    "disqus footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pagination pager popup promo promotion "
    "recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toolbar widget".split()
)
ARTICLE_TAGS = {"article", "main"}
ARTICLE_WORDS = set("article body content entry main post story text".split())


def tags_of(page: str) -> Iterator[tuple[int, int, str, bool, list[tuple[str, str]], str]]:
    """Every tag or comment of a page: where it starts and ends, the tag in
    lower case (none for a comment), whether it is an end tag, its attributes, and
    text to put in its place. Elements without text of the page count as one tag.

    Each character is read a fixed number of times, whatever is left unclosed.
    """
    at, last, unclosed, quotes = page.find("<"), page.rfind(">"), set(), True
    while 0 <= at < last:
        plain = _PLAIN_TAG.match(page, at)
        start = plain or _TAG_START.match(page, at)
        if not start:
            if page[at + 1] not in "!?/":
                at = page.find("<", at + 1)
                continue
            mark = "-->" if page.startswith("<!--", at) else "]]>" if page.startswith("<![CDATA[", at) else ">"
            end = page.find(mark, at + 2)
            end = len(page) if end < 0 else end + len(mark)
            yield at, end, "", False, [], ""
            at = page.find("<", end)
            continue
        end, tag, attributes = start.end(), start[2].lower(), []
        if plain:
            attributes = _ATTRIBUTE.findall(plain[3]) if plain[3] else []
        else:
            while quotes and end < len(page) and page[end] != ">":
                found = _ATTRIBUTE.match(page, end)
                attributes.append((found[1] or "", found[2] or ""))
                end = found.end()
            if end >= len(page) or not quotes:
                # A quote took in the rest of the page: from here on tags end at the next ">".
                quotes, end, attributes = False, page.find(">", at), []
            end += 1
        text = ""
        if tag in _END_TAGS and not start[1] and not (tag in ("svg", "math") and page[end - 2] == "/"):
            close = None if tag in unclosed else _END_TAGS[tag].search(page, end)
            if close:
                text = _FORMULA_NOTES.sub("", page[end : close.start()]) if tag == "math" else ""
                end = close.end()
            elif tag in RAW:
                end = len(page)
            else:
                unclosed.add(tag)
        yield at, end, tag, bool(start[1]), attributes, text
        at = page.find("<", end)


def names_of(tag: str, attributes: list[tuple[str, str]]) -> set[str]:
    """The words that name an element; a hidden one is named a modal.

    Ids and labels may be phrases, such as the title of a section. They name
    furniture only if at least a third of their words do, and the id of a
    heading never does.
    """
    names = set()
    for name, value in attributes:
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" and value.lower() != "false" or name == "aria-hidden" and value.lower() == "true" or name == "style" and _NOT_SHOWN.search(value):
            names.add("modal")
        elif name.endswith(("class", "role", "itemprop")):
            names.update(w.lower() for w in _WORD.findall(value))
        elif name.endswith(("id", "aria-label")):
            words = [w.lower() for w in _WORD.findall(value)]
            furniture = sum(w in FURNITURE_WORDS for w in words)
            phrase = 3 * furniture < len(words) or tag in HEADINGS and name.endswith("id")
            names.update(w for w in words if not phrase or w not in FURNITURE_WORDS)
    return names


class Node:
    __slots__ = ("tag", "parent", "depth", "place", "children", "names", "text", "linked", "own", "tags")

    def __init__(self, tag: str, parent: int, depth: int, place: int, names: set[str]):
        self.tag, self.parent, self.depth, self.place, self.names = tag, parent, depth, place, names
        self.children = self.text = self.linked = self.own = self.tags = 0


def parse(page: str | None) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements in page order (the first is the page itself) and the pieces of
    text with the index of their element. A block edge is a piece of one space.
    Inline elements belong to the block around them unless named as furniture."""
    nodes, pieces = [Node("", -1, 0, 0, set())], []
    stack, in_link, at = [0], False, 0
    page = page or ""

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            pieces.append((stack[-1], text))
            size = len(text) - text.count(" ")
            nodes[stack[-1]].own += size
            if in_link:
                nodes[stack[-1]].linked += size

    for start, end, tag, closing, attributes, formula in tags_of(page):
        add(page[at:start])
        at = end
        if tag == "math":
            add(formula)
        elif tag in _END_TAGS:
            pieces.append((stack[-1], " "))
        if not tag or tag in _END_TAGS:
            continue
        # A button within a paragraph is part of its text.
        inline = tag in INLINE or tag == "button" and nodes[stack[-1]].tag in PARAGRAPHS
        if tag == "a":
            in_link = not closing
        elif not inline:
            pieces.append((stack[-1], " "))
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag == tag:
                    del stack[k:]
                    break
                if inline and nodes[stack[k]].tag not in INLINE:
                    break
            continue
        ends = ENDS.get(tag) or ({"p"} if not inline and tag not in VOID else None)
        if ends:
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag in ends:
                    del stack[k:]
                    break
                if nodes[stack[k]].tag in SCOPES and tag not in ENDS or nodes[stack[k]].tag in {"ul", "ol", "dl", "table"}:
                    break
        if tag in VOID:
            continue
        parent = stack[-1]
        names = names_of(tag, attributes) if attributes else set()
        if inline and not names & FURNITURE_WORDS:
            continue
        nodes.append(Node(tag, parent, nodes[parent].depth + 1, nodes[parent].children, names))
        nodes[parent].children += 1
        stack.append(len(nodes) - 1)
    # A page may break off within a tag.
    add(re.split(r"<[a-zA-Z/!?]", page[at:], maxsplit=1)[0])
    for node in nodes:
        node.text = node.own
    for node in reversed(nodes[1:]):
        up = nodes[node.parent]
        up.text += node.text
        up.linked += node.linked
        up.tags += node.tags + 1
    return nodes, pieces


def features(nodes: list[Node]) -> np.ndarray:
    """One row per node. What its ancestors' names say is passed down."""
    rows, furniture, article = [], [], []
    whole = max(1, nodes[0].text)
    for node in nodes:
        up_bad, up_good = (furniture[node.parent], article[node.parent]) if node.parent >= 0 else (0, 0)
        good = (node.tag in ARTICLE_TAGS) + bool(node.names & ARTICLE_WORDS)
        # The header of an article holds its title, that of a page does not.
        own = {"header"} if up_good else set()
        bad = (node.tag in FURNITURE_TAGS - own) + bool(node.names & FURNITURE_WORDS - own)
        furniture.append(up_bad + bad)
        article.append(up_good + good)
        siblings = nodes[node.parent].children if node.parent >= 0 else 1
        rows.append((
            bad, up_bad, good, up_good, node.depth, node.place, siblings, node.children, node.text / (node.tags + 1), node.linked / max(1, node.text),
            np.log1p(node.text), node.text / whole, np.log1p(node.own), node.tag in INLINE, node.tag in ("p", "blockquote", "pre"), node.tag in ("li", "ul", "ol"), node.tag in HEADINGS,
        ))
    return np.array(rows, np.float64)


def markup_labels(nodes: list[Node], x: np.ndarray) -> np.ndarray:
    """1 inside an element named as the article and in no furniture, 0 inside
    furniture, -1 where the markup says neither."""
    bad, good = x[:, 0] + x[:, 1], x[:, 2] + x[:, 3]
    return np.where(bad > 0, 0, np.where(good > 0, 1, -1))


def decode(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """The most likely choice in which no kept node has a dropped ancestor."""
    weight = np.array([np.sqrt(n.own) for n in nodes])
    keep, drop = -np.logaddexp(0, -odds) * weight, -np.logaddexp(0, odds) * weight
    keep, drop = keep.tolist(), drop.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes):
        kept[i] = (node.parent < 0 or kept[node.parent]) and keep[i] >= drop[i]
    return kept


def main_text(nodes: list[Node], pieces: list[tuple[int, str]], kept: np.ndarray) -> str:
    return " ".join("".join(text if kept[i] else " " for i, text in pieces).split())


def train(pages: list[str | None]) -> BoostedTrees:
    """Fit the trees on nodes whose markup tells what they are. Each node is
    also shown without any telling names, furniture also as part of an article
    and in the shape of one, and article text also with links in it, so that
    shape decides only where names are missing."""
    chance = np.random.default_rng(3)
    rows, labels = [np.zeros((0, 17))], [np.zeros(0)]
    for page in pages:
        nodes, _ = parse(page)
        x = features(nodes)
        y = markup_labels(nodes, x)
        used = (y >= 0) & (x[:, 10] > 0)
        x, y = x[used], y[used]
        unnamed, inside, alike, linked = x.copy(), x[y == 0], x[y == 1], x[y == 1]
        unnamed[:, :4] = 0
        unnamed[:, [4, 5]] = np.minimum(unnamed[:, [4, 5]], 2)
        inside[:, 3] += 1
        alike[:, 1] += 1
        linked[:, 9] = chance.uniform(0, 0.5, len(linked))
        rows += [x, unnamed, inside, alike, linked]
        labels += [y, y, y[y == 0], y[y == 1] * 0, y[y == 1]]
    x, y = np.concatenate(rows), np.concatenate(labels)
    return fit(x, y, np.ones(len(y)))


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    parsed = [parse(p) for p in pages]
    if not parsed:
        return []
    x = [features(nodes) for nodes, _ in parsed]
    odds = np.split(model.log_odds(np.concatenate(x)), np.cumsum([len(r) for r in x])[:-1])
    return [main_text(nodes, pieces, decode(nodes, o)) for (nodes, pieces), o in zip(parsed, odds, strict=True)]


def extract_main_text(pages: DataFrame, max_training_pages: int = 400) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every
    page; a null or empty page has an empty text.

    The trees are fitted on at most ``max_training_pages`` pages, chosen by the
    hash of their id.
    """
    # The ids are chosen first, so that no task sends more pages than are used.
    ids = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_training_pages)
    sample = pages.join(F.broadcast(ids), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    model = train([r.html for r in sample.orderBy("page_id").select("html").collect()])

    def read(batches):
        for whole in batches:
            for batch in slices(whole, "html"):
                text = extract(batch.column("html").to_pylist(), model)
                yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())], ["page_id", "url", "text", "n_chars"])

    schema = extended(pages.select("page_id", "url").schema, text="string", n_chars="long")
    return pages.select("page_id", "url", "html").mapInArrow(read, schema)

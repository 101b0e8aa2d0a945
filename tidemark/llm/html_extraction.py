"""Main text of web pages, by boosted trees over the nodes of the page.

Block elements are nodes.  Each has features of its subtree (length, text per
tag, links, punctuation), its class and id words, its depth, its siblings and
its ancestors.  Boosted trees give the odds that a node belongs to the article.
Decoding picks the likeliest choice for the whole tree in which nothing below a
dropped node is kept.

The trees learn from pages composed of paragraphs of the corpus and of the
usual surroundings: menus, banners, notices, adverts, forms, comments.  Null
pages count as empty; pages without an article have empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|title|noscript|template|svg|select|textarea)\b.*?(?:</\1\s*>|$)"
    r"|<button\b(?:(?!<button\b).)*?</button\s*>"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[a-z]+")
TEXT_TAGS = ("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "td", "th", "dt", "dd")
LIST_TAGS = ("ul", "ol", "li", "dl")
BOX_TAGS = ("div", "section", "body", "html", "table", "tr", "tbody", "thead", "figure", "fieldset")
MAIN_TAGS = ("article", "main")
AROUND_TAGS = ("nav", "header", "footer", "aside", "form", "dialog")
GROUPS = {tag: k for k, tags in enumerate((TEXT_TAGS, LIST_TAGS, BOX_TAGS, MAIN_TAGS, AROUND_TAGS)) for tag in tags}
#: Words of class, id and role that name what surrounds an article, and what holds it.
AROUND_WORDS = frozenset(
    "ad ads advert advertisement alert author banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus dialog footer form "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text".split())
DEPTH, ROUNDS, BINS, RATE = 4, 60, 32, 0.3
TRAINING_PAGES = 600


class Page:
    """Block nodes in page order, and the text blocks with the node that each belongs to."""

    def __init__(self, html: str):
        self.tag, self.parent, self.names = ["body"], [-1], [frozenset()]
        self.kept_mark = [True]
        self.blocks: list[tuple[int, str]] = []
        self.linked = [0]
        here, links, parts, at = 0, 0, [], 0

        def close_block() -> None:
            text = " ".join(unescape("".join(parts)).split()) if parts else ""
            if text:
                self.blocks.append((here, text))
            parts.clear()

        for match in _MARKUP.finditer(html):
            if match.start() > at:
                parts.append(html[at : match.start()])
                self.linked[here] += (match.start() - at) * (links > 0)
            at = match.end()
            tag = (match[3] or "").lower()
            if tag in ("br", "img", "hr", "input"):
                parts.append(" ")
            elif tag == "a":
                links = 0 if match[2] else 1
            elif tag in GROUPS and tag not in ("html", "body"):
                close_block()
                up = here
                if match[2]:
                    while up > 0 and self.tag[up] != tag:
                        up = self.parent[up]
                    here = self.parent[up] if up > 0 else here
                    continue
                if self.tag[here] in TEXT_TAGS[:7] or (tag == "li" and self.tag[here] == "li"):
                    here = self.parent[here]  # these end where the next block begins
                names = " ".join(x or y or z for x, y, z in _NAMES.findall(match[4])).lower() if match[4] else ""
                self.tag.append(tag)
                self.parent.append(here)
                self.names.append(frozenset(_PART.findall(names)))
                self.kept_mark.append("data-keep" in match[4])
                self.linked.append(0)
                here = len(self.tag) - 1
        parts.append(html[at:])
        close_block()

    def features(self) -> np.ndarray:
        n = len(self.tag)
        parent = np.array(self.parent)
        length, words, stops, nodes = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
        for node, text in self.blocks:
            length[node] += len(text)
            words[node] += text.count(" ") + 1
            stops[node] += text.count(".") + text.count(",")
        linked, position = np.array(self.linked, float), np.cumsum(length) - length
        children, below = np.zeros(n), np.zeros(n)
        for node in range(n - 1, 0, -1):
            up = parent[node]
            for total in (length, words, stops, linked, nodes):
                total[up] += total[node]
            children[up] += 1
            below[up] += length[node]
        group = np.array([GROUPS[tag] for tag in self.tag])
        around = np.array([len(names & AROUND_WORDS) for names in self.names])
        main = np.array([len(names & MAIN_WORDS) for names in self.names])
        depth, in_around, in_main = np.zeros(n), np.zeros(n), np.zeros(n)
        for node in range(1, n):
            up = parent[node]
            depth[node] = depth[up] + 1
            in_around[node] = in_around[up] + (around[up] > 0) + (group[up] == 4)
            in_main[node] = in_main[up] + (main[up] > 0) + (group[up] == 3)
        siblings = children[parent]
        return np.stack(
            [depth, np.log1p(length), linked / (length + 1), length / nodes, stops / (words + 1), np.log1p(words), children, siblings,
             np.log1p(below[parent] / np.maximum(siblings, 1)), position / max(length[0], 1), length / max(length[0], 1), group, group[parent],
             around, main, in_around, in_main, group == 4, group == 3], axis=1,
        )

    def text(self, odds: np.ndarray) -> str:
        """Blocks of the nodes kept by the likeliest consistent choice."""
        n = len(self.tag)
        keep, drop = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
        for node in range(n - 1, 0, -1):
            keep[self.parent[node]] += max(keep[node], drop[node])
            drop[self.parent[node]] += drop[node]
        kept = keep >= drop
        for node in range(1, n):
            kept[node] &= kept[self.parent[node]]
        return "\n".join(text for node, text in self.blocks if kept[node])


class BoostedTrees:
    """Logistic gradient boosting with complete trees of fixed depth over quantile bins."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
        binned = self._binned(rows)
        n, width = binned.shape
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        odds = np.zeros(n)
        columns = np.arange(width) * BINS
        for _ in range(ROUNDS):
            chance = 1 / (1 + np.exp(-odds))
            slope, bend = labels - chance, chance * (1 - chance)
            leaf = np.zeros(n, np.int64)
            feature, cut = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, BINS)
            for level in range(DEPTH):
                first, nodes = 2**level - 1, 2**level
                cells = ((leaf[:, None] * width * BINS) + columns + binned).ravel()
                size = nodes * width * BINS
                g = np.bincount(cells, np.repeat(slope, width), size).reshape(nodes, width, BINS).cumsum(axis=2)
                h = np.bincount(cells, np.repeat(bend, width), size).reshape(nodes, width, BINS).cumsum(axis=2)
                rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
                gain = (g**2 / (h + 1) + rest_g**2 / (rest_h + 1)).reshape(nodes, -1)
                best = gain.argmax(axis=1)
                feature[first : first + nodes], cut[first : first + nodes] = best // BINS, best % BINS
                leaf = 2 * leaf + (binned[np.arange(n), feature[first + leaf]] > cut[first + leaf])
            value = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, bend, 2**DEPTH) + 1)
            odds += value[leaf]
            self.trees.append((feature, cut, value))
        self.feature, self.cut, self.value = (np.stack(x) for x in zip(*self.trees, strict=True))

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="left") for edges, column in zip(self.edges, rows.T, strict=True)], axis=1)

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of each row, all trees at once."""
        binned, trees = self._binned(rows), np.arange(len(self.feature))
        leaf = np.zeros((len(rows), len(trees)), np.int64)
        for level in range(DEPTH):
            node = 2**level - 1 + leaf
            leaf = 2 * leaf + (np.take_along_axis(binned, self.feature[trees, node], axis=1) > self.cut[trees, node])
        return self.value[trees, leaf].sum(axis=1)


def compose_page(paragraphs: list[str], others: list[str], rng: np.random.Generator) -> str:
    """A made-up page for training: an article (marked ``data-keep``) among common surroundings."""
    pick = lambda items: items[rng.integers(len(items))]
    short = lambda: escape(" ".join(pick(others).split()[: rng.integers(1, 12)]))
    whole = lambda: escape(pick(others))
    links = lambda: "<ul>" + "".join(f'<li><a href="/{k}">{short()}</a></li>' for k in range(rng.integers(2, 9))) + "</ul>"
    named = lambda words, inner: pick(["<div class='{0}'>{1}</div>", "<section id='{0}'>{1}</section>", "<aside class='{0}'>{1}</aside>"]).format(pick(words.split()), inner)
    around = [
        lambda: f"<nav>{links()}</nav>",
        lambda: f"<header>{short()}{links() if rng.random() < 0.5 else ''}</header>",
        lambda: named("menu navbar breadcrumbs pagination", links()),
        lambda: named("ad ads advert sponsored promo banner", pick([short, whole])()),
        lambda: named("cookie-notice consent notice alert popup", f"<p>{whole()}</p><button>{short()}</button>"),
        lambda: named("sidebar widget related share-buttons", f"<h3>{short()}</h3>{pick([links, whole])()}"),
        lambda: f"<aside><p>{whole()}</p></aside>",
        lambda: f"<form><p>{short()}</p><label>{short()}</label><input name='q'></form>",
        lambda: named("newsletter signup subscribe", f"<form><p>{whole()}</p><input></form>"),
        lambda: named("comments comment-list replies", "".join(f"<{t}><p>{whole()}</p></{t}>" for t in ["div", "article", "li"] * rng.integers(1, 3))),
    ]
    blocks = []
    for k, text in enumerate(paragraphs):
        tag = "h1" if k == 0 and rng.random() < 0.8 else pick(["p"] * 8 + ["h2", "blockquote", "pre", "li"])
        blocks.append(f"<{tag} data-keep>{escape(text)}</{tag}>")
        if rng.random() < 0.08:
            blocks.append(pick(around[3:])())
    holder = pick(["article", "article", "article", "main", "div class='content'", "div class='post-body'", "div id='main'", "section class='story'", "div"])
    article = f"<{holder} data-keep>{''.join(blocks)}</{holder.split()[0]}>"
    if rng.random() < 0.3:
        article = f"<div class='{pick(['wrapper', 'container', 'page', 'layout'])}' data-keep>{article}{pick(around)()}</div>"
    before, after = ("".join(pick(around)() for _ in range(rng.integers(0, 4))) for _ in range(2))
    return f"<body>{before}{article}{after}<footer>&copy; {pick([short, whole])()}</footer></body>"


def fit(docs: DataFrame, text_col: str = "text", pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees from composed pages; their texts are the paragraphs of ``pages`` documents at most."""
    rows = docs.where(F.length(text_col) > 0).select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    keys = [row["key"] for row in rows.select("key").distinct().orderBy("key").limit(pages).collect()]
    chosen = rows.where(F.col("key") <= (keys[-1] if keys else 0)).distinct().orderBy("key", "text").limit(pages)
    texts = [row["text"] for row in chosen.collect()]
    paragraphs = [[" ".join(p.split()) for p in text.split("\n") if p.strip()] for text in texts]
    paragraphs = [p for p in paragraphs if p] or [["Text."]]
    others = [p for document in paragraphs for p in document]
    rng = np.random.default_rng(7)
    composed = [Page(compose_page(paragraphs[k % len(paragraphs)], others, rng)) for k in range(pages)]
    labels = np.concatenate([np.array(page.kept_mark, float) for page in composed])
    return BoostedTrees(np.concatenate([page.features() for page in composed]), labels)


def extract_text(pages: DataFrame, model: BoostedTrees, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, one line per block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                parsed = [Page(html) for html in part["html"].to_pylist()]
                odds = model.odds(np.concatenate([page.features() for page in parsed]))
                odds = np.split(odds, np.cumsum([len(page.tag) for page in parsed])[:-1])
                texts = [page.text(o) for page, o in zip(parsed, odds, strict=True)]
                yield pa.record_batch([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string")

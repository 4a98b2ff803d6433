"""Main text of web pages: boosted trees judge the nodes, and one pass over the tree reconciles them.

Each block of a page is described by its text, links, attributes, depth and siblings. Trees fitted on pages that mark
their article say how likely a block belongs to the main text. A block can only stay if everything around it stays, so
the likeliest consistent choice is found from the leaves up and carried out from the root down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.texts import filled, text_slices
from scanlake.session import cut_lineage

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("head title script style template noscript svg iframe object select textarea button".split())
#: what can stand in a head; anything else ends it, as its end tag may be left out
HEAD = frozenset("base basefont bgsound link meta title noscript noframes script style template".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
#: tags whose start ends an open paragraph
BLOCK = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: tags that end an open one of their own group
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SENTENCES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption caption".split())
MAIN_TAGS, SIDE_TAGS = frozenset(["article", "main"]), frozenset("nav header footer aside form menu dialog fieldset".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())
SIDE_WORDS = frozenset("ad ads advert advertisement alert banner breadcrumb comment comments consent cookie cookies disqus footer form header login "
                       "menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond share sidebar social "
                       "sponsor sponsored subscribe toolbar widget".split())
ATTRIBUTES = ("class", "id", "role")
LINK_SHARE, MAIN_MARK = 2, 8  # places of those features


class PageTree(HTMLParser):
    """Blocks of a page in order, with the text that stands directly in each.

    ``line`` names the block whose line a node's text belongs to: its own, or for inline matter the one around it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.words, self.links, self.line = [-1], ["html"], [frozenset()], [0], [0]
        self.pieces: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.places: dict[str, list[int]] = {}  # where each tag is open
        self.silent, self.at_end = 0, False
        self.feed(html)
        self.at_end = True
        self.close()

    def _whole(self, end: int) -> int:
        """Drop a tag or comment that the page ends in, as browsers do, instead of reading on inside it."""
        return len(self.rawdata) if end < 0 and self.at_end else end

    def parse_starttag(self, i: int) -> int:
        return self._whole(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._whole(super().parse_endtag(i))

    def parse_comment(self, i: int, report: int = 1) -> int:
        return self._whole(super().parse_comment(i, report))

    def parse_html_declaration(self, i: int) -> int:
        return self._whole(super().parse_html_declaration(i))

    def parse_pi(self, i: int) -> int:
        return self._whole(super().parse_pi(i))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a section of a kind that the parser doesn't know up to the next '>', as browsers do."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def _close(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost of ``tags`` and all in it, unless one of ``within`` stands between."""
        if (k := self._innermost(tags)) > self._innermost(within):
            for tag, _ in self.open[k:]:
                self.places[tag].pop()
                self.silent -= tag in SILENT
            del self.open[k:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD:
            self._close({"head"}, frozenset())
        if tag in BLOCK:
            self._close({"p"}, frozenset(["table", "td", "th", "button"]))
        elif tag in ITEMS:
            self._close(ITEMS[tag], frozenset(["ul", "ol", "dl", "table", "select"]))
        elif tag == "body":
            self._close({"head"}, frozenset())
        if tag in VOID:
            self.pieces.append((self.open[-1][1], " "))
            return
        words = frozenset(re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in ATTRIBUTES).lower())) if attrs else frozenset()
        node = self.open[-1][1]
        # inline matter that is marked as an advert or the like is judged by itself, but not a link in a sentence
        if tag not in INLINE or words & SIDE_WORDS and self.tag[node] not in SENTENCES:
            self.parent.append(node)
            self.line.append(self.line[node] if tag in INLINE else len(self.tag))
            node = len(self.tag)
            self.tag.append(tag)
            self.words.append(words)
            self.links.append(0)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, node))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset() if tag in BLOCK else frozenset(["td", "th"]) - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and not data.isspace():
            self._close({"head"}, frozenset())
        if not self.silent:
            node = self.open[-1][1]
            self.pieces.append((node, data))
            if self.places.get("a"):
                self.links[node] += len(data)


def node_features(page: PageTree) -> np.ndarray:
    """A row for each block: text and links below it, density, depth, siblings, and marks in tags and attributes."""
    n = len(page.tag)
    size, links, nodes, depth = np.zeros(n), np.array(page.links, float), np.ones(n), np.zeros(n)
    for node, text in page.pieces:
        size[node] += len(text)
    siblings, place = np.zeros(n), np.zeros(n)
    for k in range(1, n):
        up = page.parent[k]
        depth[k], place[k] = depth[up] + 1, siblings[up]
        siblings[up] += 1
    for k in range(n - 1, 0, -1):
        up = page.parent[k]
        size[up], links[up], nodes[up] = size[up] + size[k], links[up] + links[k], nodes[up] + nodes[k]
    up = np.maximum(np.array(page.parent), 0)
    flags = np.array([(t in MAIN_TAGS or bool(w & MAIN_WORDS), t in SIDE_TAGS or bool(w & SIDE_WORDS), t in SILENT)
                      for t, w in zip(page.tag, page.words)], float)
    for k in range(1, n):  # marks hold for all that stands within
        flags[k] = np.maximum(flags[k], flags[page.parent[k]])
    return np.column_stack([np.log1p(size), size / nodes, links / np.maximum(size, 1), depth, siblings[up], place / np.maximum(siblings[up], 1),
                            size / np.maximum(size[up], 1), size / max(size[0], 1), flags])


def marked_blocks(page: PageTree) -> np.ndarray | None:
    """1 for blocks in or around a marked article, 0 for others and for side matter; null for pages that mark neither.

    Where no article is marked, all that isn't side matter counts as one.
    """
    n, whole = len(page.tag), MAIN_TAGS.isdisjoint(page.tag)
    if whole and SIDE_TAGS.isdisjoint(page.tag) and not any(w & SIDE_WORDS for w in page.words):
        return None
    inside, around = np.zeros(n, bool), np.zeros(n, bool)
    for k in range(n):
        up = page.parent[k]
        side = page.tag[k] in SIDE_TAGS | SILENT or bool(page.words[k] & SIDE_WORDS)
        inside[k] = not side and (page.tag[k] in MAIN_TAGS or k > 0 and inside[up] or k == 0 and whole)
    for k in range(n - 1, 0, -1):
        around[page.parent[k]] |= inside[k] or around[k]
    return (inside | around).astype(float) if inside.any() else None


def choose_blocks(page: PageTree, likely: np.ndarray) -> np.ndarray:
    """The likeliest choice of blocks in which no block stays without the one around it."""
    likely = np.clip(likely, 1e-6, 1 - 1e-6)
    stays, goes = np.log(likely), np.log(1 - likely)
    best = stays.copy()
    for k in range(len(likely) - 1, 0, -1):
        up = page.parent[k]
        best[up] += max(best[k], goes[k])
        goes[up] += goes[k]
    kept = best >= goes
    kept[0] = True
    for k in range(1, len(kept)):
        kept[k] &= kept[page.parent[k]]
    return kept


def block_text(page: PageTree, kept: np.ndarray) -> str:
    """Text of the blocks that stay: blanks within a block become one space, blocks are joined by line feeds."""
    lines, last, held = [], -1, []
    for node, text in [*page.pieces, (-1, "")]:
        if node < 0 or page.line[node] != last:
            if line := " ".join("".join(held).split()):
                lines.append(line)
            last, held = page.line[node], []
        if node >= 0 and kept[node]:
            held.append(text)
    return "\n".join(lines)


class BoostedTrees:
    """Fitted trees as arrays, to judge many nodes at once; without any, the share of text in links decides."""

    def __init__(self, model=None):
        self.trees: list[list[tuple]] = []
        self.weights = list(model.treeWeights) if model else []
        for tree in model.trees if model else []:
            rows: list[tuple] = []
            self._add(tree._call_java("rootNode"), rows)
            self.trees.append([np.array(column) for column in zip(*rows)])

    def _add(self, node, rows: list[tuple]) -> int:
        at = len(rows)
        rows.append((0, 0.0, at, at, node.prediction()))
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            left, right = self._add(node.leftChild(), rows), self._add(node.rightChild(), rows)
            rows[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if not self.trees:
            return 0.9 - 0.8 * np.minimum(x[:, LINK_SHARE], 1)
        margin, rows = np.zeros(len(x)), np.arange(len(x))
        for weight, (feature, threshold, left, right, value) in zip(self.weights, self.trees):
            at = np.zeros(len(x), int)
            while (moved := np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])).tolist() != at.tolist():
                at = moved
            margin += weight * value[at]
        return 1 / (1 + np.exp(-2 * margin))


def fit_blocks(pages: DataFrame, most_pages: int = 1000, rounds: int = 12, depth: int = 4) -> BoostedTrees:
    """Fit the trees on at most ``most_pages`` pages, drawn by a hash of their ids: first of those that mark their article.

    The others can teach by their menus, footers and other marked side matter. Half of the pages hide the marks of main
    text in tags and attributes, so that the trees also learn to do without.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, draw in zip(batch.column("html").to_pylist(), batch.column("draw").to_pylist()):
                page = PageTree(html)
                if (labels := marked_blocks(page)) is not None:
                    x = node_features(page)
                    if draw % 2:
                        x[:, MAIN_MARK] = 0
                    yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), pa.array(labels)], ["features", "label"])

    marked = pages.where("html is not null").select(F.col("html").cast("string").alias("html"), (~F.col("html").rlike("(?i)<(article|main)")).alias("unmarked"),
                                                    F.xxhash64("page_id", "url").alias("draw"))
    drawn = marked.select("unmarked", "draw").distinct().orderBy("unmarked", "draw").limit(most_pages)
    sample = marked.join(F.broadcast(drawn), ["unmarked", "draw"], "left_semi").select("html", "draw")
    rows = cut_lineage(sample.mapInArrow(nodes, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label"))
    if rows.select("label").distinct().count() < 2:
        return BoostedTrees()
    return BoostedTrees(GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7).fit(rows))


def extract_text(pages: DataFrame, **limits: int) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    ``text`` is empty for pages without main text and for null or empty html. Repeated rows each get a row; other
    columns are ignored; an empty table gives an empty result.
    """
    trees = fit_blocks(pages, **limits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html", 1 << 20):
                read = [PageTree(html) for html in filled(part.column("html")).to_pylist()]
                features = [node_features(page) for page in read]
                likely = np.split(trees(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                texts = [block_text(page, choose_blocks(page, p)) for page, p in zip(read, likely)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string").withColumn("n_chars", F.length("text").cast("bigint"))


def page_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))

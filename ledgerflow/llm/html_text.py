"""The main text of web pages, by inference on the tree of their elements.

Every block element of a page is outside the article, part of it, or around it.
An element's own look (tag, class and id words, amount of text, share of links)
speaks for one of these, and so does its parent: what lies in a comment section
is not article text, however much it reads like it.  Both are potentials of a
tree-structured graphical model fitted to labelled pages.  Messages passed from
the leaves to the root and back (sum-product) give each element's exact
probability of being article text, and its text is kept if that is over half.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.labelled_pages import labelled_pages
from ledgerflow.llm.session import prepare

REST, MAIN, AROUND = range(3)
FEATURES = 4096

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom "
             "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
             "semantics".split())
#: Elements whose text a reader never sees as text.
HIDDEN = set("script style noscript template title svg iframe object select textarea button annotation annotation-xml".split())
#: A new one of these ends an open one of the same group, up to the element that holds the group.
ITEMS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Page(HTMLParser):
    """The block elements of a page, parents first, and the blocks of text in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.marks, self.labels = [-1], [["tag:page"]], [AROUND]
        self.text_sizes, self.link_sizes = [0], [0]
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.blocks: list[tuple[int, str]] = []
        self._run: list[str] = []
        self._hidden: list[str] = []  # the open hidden element and those open in it
        self._links = 0
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            self.blocks.append((self.open[-1][1], text))
        self._run = []

    def _close_to(self, place: int) -> None:
        self._end_run()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self._hidden[:1] == [tag] and tag in ("button", "select"):
            self._hidden = []  # none of these can stand in a hidden element
        if self._hidden:
            if tag not in VOID:
                self._hidden.append(tag)
        elif tag in HIDDEN:
            self._hidden = [tag]
        elif tag == "head":
            pass  # its end tag is often left out, and what a reader does not see in it is hidden anyway
        elif tag == "hr":
            self._end_run()
        elif tag in VOID:
            self._run.append(" ")
        elif tag in INLINE:
            self._links += tag == "a"
        else:
            self._end_run()
            self._links = 0
            ends, holders = ITEMS.get(tag, (set(), set()))
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] in ends or self.open[place][0] == "p":
                    self._close_to(place)
                elif self.open[place][0] in holders or not ends:
                    break
            found = dict(attrs)
            names = re.findall(r"[a-z]+", " ".join(found.get(k) or "" for k in ("class", "id", "role")).lower())
            parent = self.open[-1][1]
            self.parents.append(parent)
            self.marks.append([f"tag:{tag}", *(f"name:{n}" for n in names)])
            self.labels.append({"main": MAIN, "rest": REST}.get(found.get("data-is"), self.labels[parent]))
            self.text_sizes.append(0)
            self.link_sizes.append(0)
            self.open.append((tag, len(self.parents) - 1))

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            del self._hidden[len(self._hidden) - 1 - self._hidden[::-1].index(tag):]
            return
        if self._hidden:
            if tag != "head" and all(tag != name for name, _ in self.open[1:]):
                return
            self._hidden = []  # an element around the hidden one ends, and the hidden one with it
        if tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE and tag not in VOID:
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place][0] == tag:
                    self._close_to(place)
                    break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._run.append(data)
            size, own = len(data.strip()), self.open[-1][1]
            self.text_sizes[own] += size
            self.link_sizes[own] += size * bool(self._links)


class Trees(NamedTuple):
    """The elements of several pages: depth and parent of each, and which features
    (``names``) which elements (``rows``) have."""

    parents: np.ndarray
    depths: np.ndarray
    rows: np.ndarray
    names: np.ndarray


def trees(pages: list[Page]) -> Trees:
    parents, depths, rows, names = [], [], [], []
    for page in pages:
        first, count = len(parents), len(page.parents)
        text, links, blocks, level = list(page.text_sizes), list(page.link_sizes), [0] * count, [0] * count
        for own, _ in page.blocks:
            blocks[own] += 1
        for node in range(count - 1, 0, -1):
            up = page.parents[node]
            text[up], links[up], blocks[up] = text[up] + text[node], links[up] + links[node], blocks[up] + blocks[node]
        for node in range(count):
            up = page.parents[node]
            level[node] = level[up] + 1 if node else 0
            figures = [f"text:{text[node].bit_length()}", f"links:{5 * links[node] // max(text[node], 1)}",
                       f"block:{(text[node] // max(blocks[node], 1)).bit_length()}",
                       f"part:{5 * text[node] // max(text[0], 1)}"]
            for mark in page.marks[node] + figures:
                rows.append(first + node)
                names.append(zlib.crc32(mark.encode("utf-8", "replace")) % FEATURES)
            parents.append(first + up if node else -1)
            depths.append(level[node])
    return Trees(*(np.array(x, np.int64) for x in (parents, depths, rows, names)))


class Model(NamedTuple):
    """Weight of each feature for each state, and how likely a child's state is given its parent's (logs)."""

    weights: np.ndarray
    steps: np.ndarray


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def own_potentials(x: Trees, weights: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(x.rows, w[x.names], len(x.parents)) for w in weights], axis=1)


def fit(pages: list[str], rounds: int = 200) -> Model:
    """Fits both potentials to pages whose elements carry ``data-is``."""
    parsed = [Page(html) for html in pages]
    x, labels = trees(parsed), np.concatenate([page.labels for page in parsed])
    children = np.flatnonzero(x.parents >= 0)
    steps = np.full((3, 3), 0.5)
    np.add.at(steps, (labels[x.parents[children]], labels[children]), 1)
    steps = np.log(steps / steps.sum(axis=1, keepdims=True))
    truth, weights, seen = np.eye(3)[labels], np.zeros((3, FEATURES)), np.full((3, FEATURES), 1e-8)
    for _ in range(rounds):
        # The likelihood of whole pages grows along the difference of labels and marginals.
        error = (marginals(x.parents, x.depths, own_potentials(x, weights), steps) - truth) / len(labels)
        slope = np.stack([np.bincount(x.names, e[x.rows], FEATURES) for e in error.T]) + 1e-5 * weights
        seen += slope ** 2
        weights -= 0.2 * slope / np.sqrt(seen)
    return Model(weights, steps)


def marginals(parents: np.ndarray, depths: np.ndarray, own: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The probability of each state of each element, given its whole page.

    All elements of one depth pass their messages together.
    """
    below, up = own.copy(), np.zeros_like(own)
    levels = [np.flatnonzero(depths == d) for d in range(depths.max(initial=0) + 1)]
    for nodes in levels[:0:-1]:
        up[nodes] = log_sum(steps[None] + below[nodes][:, None, :], 2)
        np.add.at(below, parents[nodes], up[nodes])
    belief = below
    for nodes in levels[1:]:
        others = belief[parents[nodes]] - up[nodes]
        belief[nodes] = below[nodes] + log_sum(steps[None] + others[:, :, None], 1)
    return np.exp(belief - log_sum(belief, 1)[:, None])


def main_texts(pages: list[str | None], model: Model) -> list[str]:
    """The main text of each page, a line per block."""
    parsed = [Page(html or "") for html in pages]
    x = trees(parsed)
    main = marginals(x.parents, x.depths, own_potentials(x, model.weights), model.steps)[:, MAIN] > 0.5
    texts, first = [], 0
    for page in parsed:
        texts.append("\n".join(text for own, text in page.blocks if main[first + own]))
        first += len(page.parents)
    return texts


def extracted(pages: DataFrame, model: Model) -> DataFrame:
    """``(page_id, url, text)``: the main text of each page.

    Blocks keep their order; white space within one is a single space, character
    references are decoded.  A null or empty page, or one without article text,
    gives an empty text.  Every row gives one, also if a ``page_id`` repeats.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = main_texts(part["html"].to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    return (pages.select(F.col("page_id").cast("bigint"), "url", "html")
            .mapInArrow(run, "page_id bigint, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    prepare(spark)
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extracted(pages, fit(labelled_pages())).withColumn("n_chars", F.char_length("text").cast("bigint"))

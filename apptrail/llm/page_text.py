"""Extracting the main text of web pages with boosted trees over the page's elements.

Every element of a page is described by its tag, its attribute words, its place among its siblings and the
density of text and links below it. Boosted trees give the probability that it belongs to the main text.
The page is then decoded as a whole: from the root down, elements lie before the main text, inside it, or in
something removed from it, and none returns to an earlier state, so no element contradicts its ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from apptrail.llm.boosting import BoostedTrees
from apptrail.llm.training_pages import LABEL, labelled_page
from apptrail.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("head title script style noscript template svg iframe object select option textarea button".split())
HEAD = set("base link meta title script style noscript template head".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# A start tag of the key closes an open element of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
TAG_GROUPS = [set(g.split()) for g in (
    "article main", "nav header footer aside form menu dialog fieldset", "p blockquote pre figure figcaption",
    "h1 h2 h3 h4 h5 h6", "ul ol li dl dt dd", "div section", "table tbody tr td th", "a")]
GOOD_WORDS = set("article body content entry main post story text prose".split())
BAD_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form header menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget".split())


class Page(HTMLParser):
    """The elements of a page, parents before children, and its text in order.

    ``texts`` holds (element, block, text): pieces of one block stand on one line. Only ``labelled`` pages, which
    are generated, have their labels read; other pages may use the same attribute for anything.
    """

    def __init__(self, html: str | None, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.labels = ["#page"], [0], [set()], [0]
        self.labelled = labelled
        self.texts: list[tuple[int, int, str]] = []
        self.open, self.block, self.silent = [0], 0, 0
        self.feed(html or "")
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...`` of any kind is a comment up to the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i, report)

    def pop_to(self, at: int) -> None:
        for node in self.open[at:]:
            self.silent -= self.tags[node] in SILENT
        del self.open[at:]

    def close_open(self, names: set[str], stop: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[at]] in names:
                return self.pop_to(at)
            if self.tags[self.open[at]] in stop:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block += 1
            self.close_open({"p"}, {"td", "th", "li", "div", "article", "section"})
            self.close_open(CLOSES.get(tag, set()), {"ul", "ol", "dl", "table"})
        if tag not in HEAD:
            self.close_open({"head"}, {"body"})
        if tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        values = dict(attrs)
        words = set(re.findall(r"[a-z]+", " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.words.append(words)
        self.labels.append(int(self.labelled and values.get(LABEL) or self.labels[self.open[-1]]))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash: <div/> opens an element.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.block += tag not in INLINE
        self.close_open({tag}, {"td", "th"} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.texts.append((self.open[-1], self.block, data))


def describe(page: Page) -> np.ndarray:
    """One row of features for each element."""
    n = len(page.tags)
    chars, marks, links, size, children = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n), np.zeros(n, np.int64)
    groups = np.array([[tag in g for g in TAG_GROUPS] for tag in page.tags], float)
    good = np.array([len(w & GOOD_WORDS) > 0 for w in page.words], float)
    bad = np.array([len(w & BAD_WORDS) > 0 for w in page.words], float)
    depth, order, in_link, above = np.zeros(n), np.zeros(n), groups[:, 7] > 0, np.zeros((n, 4))
    for i in range(1, n):
        p = page.parents[i]
        depth[i], order[i] = depth[p] + 1, children[p]
        children[p] += 1
        in_link[i] |= in_link[p]
        above[i] = np.maximum(above[p], (groups[p, 0], groups[p, 1], good[p], bad[p]))
    for node, _, text in page.texts:
        length = len(text.strip())
        chars[node] += length
        links[node] += length * in_link[node]
        marks[node] += text.count(".") + text.count(",")
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        chars[p] += chars[i]
        links[p] += links[i]
        marks[p] += marks[i]
        size[p] += size[i]
    parents = np.array(page.parents)
    share = lambda a, b: a / np.maximum(b, 1)
    columns = [good, bad, depth, np.log1p(chars), share(links, chars), share(chars, size), share(marks * 20, chars), np.log1p(size),
               order, children[parents], share(order, children[parents]), share(chars, chars[parents]), share(chars, np.full(n, chars[0]))]
    return np.column_stack([groups, above, *columns])


def decode(parents: list[int], inside: np.ndarray) -> np.ndarray:
    """The most likely set of main-text elements in which every branch enters and leaves the main text once."""
    n = len(parents)
    p = np.clip(inside, 1e-6, 1 - 1e-6)
    removed, main = np.log(1 - p), np.log(p)
    before = removed.copy()
    for i in range(n - 1, 0, -1):
        up = parents[i]
        removed[up] += removed[i]
        main[up] += max(main[i], removed[i])
        before[up] += max(before[i], main[i])
    kept, gone = np.zeros(n, bool), np.zeros(n, bool)
    for i in range(1, n):
        up = parents[i]
        gone[i] = gone[up] or (kept[up] and removed[i] > main[i])
        kept[i] = not gone[i] and (kept[up] or main[i] > before[i])
    return kept


def main_text(page: Page, kept: np.ndarray) -> str:
    """The kept text: single spaces within a block, an empty line between blocks."""
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def train(n_pages: int = 400, seed: int = 0) -> BoostedTrees:
    """Trees fitted to generated pages, whose main text is known by construction."""
    rng = np.random.default_rng(seed)
    pages = [Page(labelled_page(rng), labelled=True) for _ in range(n_pages)]
    return BoostedTrees(rounds=40).fit(np.concatenate([describe(p) for p in pages]), np.concatenate([p.labels for p in pages]).astype(float))


def extract_pages(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each page. Null and empty pages, and those without a
    main text, give an empty text; broken markup is read as browsers do, as far as text goes."""
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for at in range(0, len(batch), 200):
                parsed = [Page(html) for html in batch["html"].iloc[at : at + 200]]
                inside = trees.predict(np.concatenate([describe(p) for p in parsed]))
                ends = np.cumsum([len(p.tags) for p in parsed])
                texts += [main_text(p, decode(p.parents, inside[end - len(p.tags) : end])) for p, end in zip(parsed, ends)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, root, "pages"), train()).selectExpr("page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars")

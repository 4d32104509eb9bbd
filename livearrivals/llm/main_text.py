"""Main text of web pages, chosen by the ratios of their tag paths.

Text that belongs together sits under the same path of tags. For each path the
length and the punctuation of its blocks are averaged; both series are smoothed
over the order of the page and fused into one score. The scores tell whether the
page's body stands in its article and main elements or outside them, and paths
whose score is far below the best are dropped. Inside the body's article only
links are judged that way, as lists and tables there are short too. Elements
that name another part (navigation, footers, adverts, comments) are left out. A
class, id or role says less than a tag: on an article or on an element with most
of the page's text, its words only lower the score.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livearrivals.llm.columns import map_batches, utf8
from livearrivals.sources.tables import read_table

#: Comments and elements without markup inside, then tags; quoted values may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*+>", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
CONTENT = frozenset(("article", "main"))
OTHER_PARTS = frozenset("nav footer aside form button select menu dialog head fieldset".split())
#: Words in a class, id or role that mark a part beside the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice alert popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead comment comments disqus reply replies respond related recommended share sharing "
    "social widget search pagination pager complementary contentinfo".split())
PUNCTUATION = re.compile(r"[.,;:!?…。、，？！]")
#: Share of the best path's score below which a path is not content, and the reach of smoothing in blocks.
THRESHOLD, REACH = 0.1, 1.0
#: Weight of text on the other side of the article's border than the body, and in an element that seems to name another part.
DOUBT = 0.2


class Path(NamedTuple):
    """Where a block of text stands: its block elements, whether in an article, and whether all of it is links.

    ``doubts`` counts the elements around it whose class, id or role names another part.
    """

    tags: str
    article: bool
    linked: bool
    doubts: int


def text_blocks(page: str) -> list[tuple[Path, str]]:
    """(path, text) per block in page order, without named other parts; white space is collapsed."""
    blocks: dict[int, list[tuple[list[str], str, str, int]]] = defaultdict(list)
    for tags, part, text, block, doubts in text_nodes(page):
        if part != "other":
            blocks[block].append((tags, part, text, doubts))
    found = []
    for nodes in blocks.values():
        text = " ".join(html.unescape("".join(text for _, _, text, _ in nodes)).split())
        if text:
            tags, part, _, doubts = next(n for n in nodes if n[1] != "space" and not n[2].isspace())
            linked = all("a" in n[0] for n in nodes if n[1] != "space" and not n[2].isspace())
            found.append((Path("/".join(t for t in tags if t not in INLINE), part == "content", linked, doubts), text))
    return found


def text_nodes(page: str) -> list[tuple[list[str], str, str, int, int]]:
    """(tags, part, text, block, doubts) per text node; part is "content", "other", "space" or "" where no element names it."""
    nodes, stack, block, at = [], [("", "", ())], 0, 0
    articles: list[bool] = []  # of each element whose words name another part: whether its tag says article
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            nodes.append(([t for t, _, _ in stack[1:]], stack[-1][1], page[at : tag.start()], block, stack[-1][2]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        block += name not in INLINE
        if name == "br":
            nodes.append(([], "space", " ", block, ()))
        if tag[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID and not tag[4].endswith("/"):
            inner = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] not in INLINE), None)
            if inner is not None and name not in INLINE and stack[inner][0] in ("p", name if name == "li" else "p"):
                del stack[inner:]  # a paragraph ends where the next block starts, a list item at the next one
            _, part, marks = stack[-1]
            words = set(re.split(r"[^a-z0-9]+", " ".join("".join(m.groups("")[1:]) for m in ATTRIBUTE.finditer(tag[4])).lower()))
            if part != "other":
                if name in OTHER_PARTS or name == "header" and part != "content":
                    part = "other"
                elif name in CONTENT:
                    part = "content"
                if words & OTHER_NAMES and name not in ("html", "body"):
                    marks = (*marks, len(articles))
                    articles.append(name in CONTENT)
            stack.append((name, part, marks))
    if at < len(page):
        nodes.append(([t for t, _, _ in stack[1:]], stack[-1][1], page[at:], block, stack[-1][2]))
    sizes = [0] * len(articles)
    total = 0
    for _, part, text, _, marks in nodes:
        if part not in ("other", "space") and not text.isspace():
            total += len(text)
            for mark in marks:
                sizes[mark] += len(text)
    left_out = {mark for mark, size in enumerate(sizes) if not articles[mark] and 2 * size <= total}
    return [(tags, "other" if left_out.intersection(marks) else part, text, block, len(marks)) for tags, part, text, block, marks in nodes]


def path_scores(nodes: list[tuple[Path, str]]) -> dict[Path, float]:
    """Fused score per path from (path, text) in page order: mean length times mean punctuation, both smoothed."""
    sums: dict[Path, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for path, text in nodes:
        sums[path] += (len(text), len(PUNCTUATION.findall(text)), 1)
    ratios = np.array([sums[path][:2] / sums[path][2] for path, _ in nodes])
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / REACH) ** 2)
    weight = np.convolve(np.ones(len(nodes)), kernel)[3:-3]
    length, marks = (np.convolve(series, kernel)[3:-3] / weight for series in ratios.T)
    totals: dict[Path, float] = defaultdict(float)
    for (path, _), score in zip(nodes, length * (1 + marks), strict=True):
        totals[path] += float(score) / sums[path][2]
    return dict(totals)


def body_paths(blocks: list[tuple[Path, str]]) -> set[Path]:
    """The paths that hold the page's body."""
    scores = {path: score * DOUBT**path.doubts for path, score in path_scores(blocks).items()}
    sides = [0.0, 0.0]
    for path, _ in blocks:
        sides[path.article] += scores[path]
    in_article = sides[True] >= sides[False]
    scores = {path: score if path.article == in_article else score * DOUBT for path, score in scores.items()}
    best = max(scores, key=scores.__getitem__)
    return {path for path, score in scores.items()
            if score >= THRESHOLD * scores[best] or in_article and path.article and not path.linked and path.doubts <= best.doubts}


def main_text(page: str) -> str:
    """The article of an HTML page: blocks in page order joined by an empty line, white space collapsed."""
    blocks = text_blocks(page)
    chosen = body_paths(blocks) if blocks else set()
    return "\n\n".join(text for path, text in blocks if path in chosen)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text), one row per row of ``pages``; null and empty pages have the empty text."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page.decode()) for page in utf8(batch["html"])]
        return pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    columns = (F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return map_batches(pages.select(*columns), work, "page_id long, url string, text string")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    return extract(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

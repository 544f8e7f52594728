"""Extract the main text of web pages, with the help of what their sites' pages have in common."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.url_filter import host_and_path

#: A style node is judged by its contents from so many pages on, and goes if they vary less than this (0: all equal, 1: all differ).
PAGES_TO_JUDGE = 10
LEAST_IMPORTANCE = 0.2
#: The same for nodes in elements that mark an article.
LEAST_IN_ARTICLE = 0.1
#: Up to so many characters of judged nodes are sent to every executor; more are joined by a shuffle of the pages.
BROADCAST_CHARS = 32 << 20

#: Elements whose content isn't text of the page.
RAW = "script|style|noscript|template|textarea|svg|iframe|object|title"
#: Elements that hold something else than the article.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button select head".split())
#: Elements that hold the article where a page has them.
MAIN_TAGS = frozenset(("article", "main"))
#: Words in class, id or role that name such parts.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation breadcrumb breadcrumbs "
    "header footer masthead sidebar aside widget cookie cookies consent notice notices alert popup modal newsletter subscribe signup login search form "
    "comment comments respond reply replies disqus share sharing social related recommended".split())
#: Such names also mark an element that holds articles, as sites mark up each comment as one.
COMMENT_NAMES = frozenset("comment comments respond reply replies disqus".split())
#: Names of adverts and share buttons, which also take elements inside a line of text out of it.
INLINE_ASIDE = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion share sharing social".split())
#: Elements that hold the whole page or its main part, whatever their names say.
WHOLE_TAGS = frozenset(("html", "body", "main"))
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _names(attributes: str) -> list[str]:
    """Class names, id and role of an element."""
    return " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split() if attributes else []


def blocks(page: str) -> Iterator[tuple[str, bool, int, str]]:
    """Text blocks in page order: style node (elements with their classes from the root), whether it is aside, number of the outermost article it is in (or 0), and text.

    An element is aside by its tag or by a whole class name, id or role. Names don't
    count on elements that are or hold the page's body, main part or articles.
    Adverts and share buttons inside a line are left out of its text.
    """
    # For each element: its parent, style node, whether its tag is aside, its outermost article, how strongly its names say aside, and what it holds against that.
    elements: list[list] = [[0, "", False, 0, 0, 0]]
    stack: list[tuple[str, int]] = [("", 0)]
    said: list[tuple[int, str]] = []
    text: list[str] = []
    at = 0
    # An inline advert that is open: its tag, how many of that tag are open in it, and how many block elements are around it.
    hidden: list | None = None

    def end() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            said.append((stack[-1][1], block))

    for found in _MARKUP.finditer(page):
        if not hidden:
            text.append(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if hidden:
                hidden[1] += (-1 if found[2] else 1) if tag == hidden[0] else 0
                hidden = hidden if hidden[1] else None
            elif not found[2] and tag not in VOID and not INLINE_ASIDE.isdisjoint(_names(found[4])):
                hidden = [tag, 1, len(stack)]
            if tag == "br":
                text.append(" ")
            continue
        end()
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
                if hidden and len(stack) < hidden[2]:
                    hidden = None  # never closed, but what it stands in is
            continue
        if stack[-1][0] == "p" or stack[-1][0] == tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
            stack.pop()
            if hidden and len(stack) < hidden[2]:
                hidden = None
        if tag not in VOID:
            names = _names(found[4])
            parent = stack[-1][1]
            named = 0 if ASIDE_NAMES.isdisjoint(names) else 1 if COMMENT_NAMES.isdisjoint(names) else 2
            stack.append((tag, len(elements)))
            elements.append([parent, f"{elements[parent][1]}/{'.'.join([tag, *names])}", tag in ASIDE_TAGS, elements[parent][3] or (len(elements) if tag in MAIN_TAGS else 0), named, 0])
            if tag in MAIN_TAGS or tag in WHOLE_TAGS:
                for _, i in stack:
                    elements[i][5] = max(elements[i][5], 2 if tag in WHOLE_TAGS else 1)
    if not hidden:
        text.append(page[at:])
    end()
    aside = [False]
    for parent, _, by_tag, _, named, held in elements[1:]:
        aside.append(aside[parent] or by_tag or named > held)
    for i, block in said:
        yield elements[i][1], aside[i], elements[i][3], block


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """pages with `text`: the main text, one line for each block.

    All pages of a host are merged to a style tree. A node's importance is the
    entropy of its contents over the pages, scaled to 0 to 1: a line that stands on
    each page has none. The text of low nodes themselves goes, not that of other nodes
    below them, and so do branches whose element, class or id names them as
    navigation, advert, form, comments and the like.

    An element that marks an article is a sign of importance: less variety will do in
    it, and it stays where else no text would. Text beside articles stays if the tree
    finds it important. Where too few pages have its node to tell, it stays if it has
    at least as many words as the longest article. Null pages give an empty text, rows
    that repeat are extracted alike, and a column `text` is replaced.
    """
    host = host_and_path(F.col(url_column))[0].alias("_host")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for site, page in zip(batch.column("_host").to_pylist(), batch.column("html"), strict=True):
                said: dict[tuple[str, bool], int] = {}
                for node, aside, main, text in blocks(page.as_py() or ""):
                    if not aside:
                        said[node, main > 0] = crc32(f"{text}\n".encode(), said.get((node, main > 0), 0))
                seen.update((site, *node, content) for node, content in said.items())
            site, node, main, content = zip(*seen, strict=True) if seen else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(site, pa.string()), pa.array(node, pa.string()), pa.array(main, pa.bool_()), pa.array(content, pa.int64()), pa.array(seen.values(), pa.int64())],
                ["_host", "node", "main", "content", "n"])

    tree = (pages.select(host, F.col(html_column).alias("html")).mapInArrow(contents, "_host string, node string, main boolean, content long, n long")
            .groupBy("_host", "node", "main", "content").agg(F.sum("n").alias("n")).groupBy("_host", "node", "main").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.log("n")).alias("spread")))
    importance = 1 - F.col("spread") / F.col("all") / F.log("all")
    low = importance < F.when(F.col("main"), LEAST_IN_ARTICLE).otherwise(LEAST_IMPORTANCE)
    judged = (tree.where(F.col("all") >= PAGES_TO_JUDGE).groupBy("_host")
              .agg(F.collect_list(F.when(low, F.col("node"))).alias("_low"), F.collect_list(F.when(~low & ~F.col("main"), F.col("node"))).alias("_high")).checkpoint())
    chars = judged.agg(F.sum(F.length(F.concat_ws("", "_host", "_low", "_high")))).first()[0] or 0
    judged = F.broadcast(judged) if chars <= BROADCAST_CHARS else judged

    def main_text(page: str, low: set[str], high: set[str]) -> str:
        found = [(node, main, text) for node, aside, main, text in blocks(page) if not aside]
        kept = [x for x in found if x[0] not in low] or [x for x in found if x[1]]
        size: Counter = Counter()
        for _, main, text in kept:
            size[main] += len(text.split())
        beside = size.pop(0, 0)
        if beside < max(size.values(), default=0):
            kept = [x for x in kept if x[1] or x[0] in high]
        return "\n".join(text for _, _, text in kept)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = ([set(x or ()) for x in batch.column(c).to_pylist()] for c in ("_low", "_high"))
            text = [main_text(page.as_py() or "", low, high) for page, low, high in zip(batch.column("_html"), *nodes, strict=True)]
            others = [x for x in batch.schema.names if x not in ("_html", "_low", "_high")]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in others), pa.array(text, pa.string())], [*others, "text"])

    kept = pages.drop("text", html_column)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "text string"])
    joined = pages.drop("text").withColumnRenamed(html_column, "_html").withColumn("_host", host).join(judged, "_host", "left").drop("_host")
    return joined.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

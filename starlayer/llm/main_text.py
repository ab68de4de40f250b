"""Extract the article of each web page, with a style tree of its site.

The pages of a host are built from the same templates, so their element trees are
merged: elements that are reached by the same tags, classes and ids are one node of the
host's tree.  A node is important if its pages differ in it, which entropy measures
twice: in its *presentation* (the sequences of child elements) and in its *content* (the
blocks of text).  Menus, notices and the like look and read the same everywhere.  Text
is kept if it lies in an important node.

Pages also say themselves what an element is for: ``<article>`` and ``<main>`` are
important, ``<nav>``, ``<footer>`` or ``class="ad"`` are not, whatever the entropy.  This
is all there is to go by on a host with few pages.
"""

from __future__ import annotations

import hashlib
import html as references
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlayer.session import new_run_folder

#: Nodes below this importance are removed.
THRESHOLD = 0.5
#: Fewest pages from which the entropy of a node is taken.
MIN_PAGES = 4
#: Weight of the content against the presentation, for each way in which a node is laid out.
CONTENT_WEIGHT = 0.9

# Elements without an end tag, elements that hold other blocks, and those that hold a block of text.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("article aside body center details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
_BLOCKS = _CONTAINERS | frozenset("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 head html legend li p pre summary tbody td tfoot th thead title tr".split())
_LISTS = frozenset("dl ol table ul".split())

# What elements are for, by their tag, their role, or a word in their class or id.
_ASIDE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title video".split()
)
_ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer gdpr login menu modal nav navbar"
    " navigation newsletter notice pagination popup promo recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)
_PAGE_HEADERS = frozenset("header masthead".split())  # an article's own header holds its title
_QUALIFIERS = frozenset("has is no with without".split())  # "has-sidebar" is no sidebar
#: Elements whose text is no markup and no part of the page's text either.
_RAW_TAGS = frozenset("iframe noembed noframes script style textarea title xmp".split())

# Possessive patterns: a tag is read once, however broken it is.
_ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)((?:[\s/]++|" + _ATTRIBUTE.replace("([^", "(?:[^", 1).replace('("', '(?:"', 1) + ")*+)>")
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*+")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# How a node is marked, and what is counted in it.
ASIDE, OPEN, ARTICLE = -1, 0, 1
_PAGE, _STYLE, _TEXT = 0, 1, 2


def _hash(*values: str | int) -> int:
    digest = hashlib.blake2b("\n".join(map(str, values)).encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


@lru_cache(100_000)
def _mark(tag: str, names: str, role: str, in_article: bool) -> int:
    """What an element says it is for."""
    if tag in _ASIDE_TAGS or role in _ASIDE_ROLES:
        return ASIDE
    words = set(_PAGE_HEADERS & {tag})
    for name in names.split() if tag not in ("html", "body") else ():
        found = {word.lower() for word in _WORD.findall(name)}
        words |= found if not found & _QUALIFIERS else set()
    if words & _ASIDE_WORDS or (words & _PAGE_HEADERS and not in_article):
        return ASIDE
    return ARTICLE if tag in ("article", "main") or role in ("article", "main") else OPEN


_child = lru_cache(100_000)(_hash)


class _Element:
    __slots__ = ("in_article", "mark", "node", "style", "tag")

    def __init__(self, tag: str, node: int, mark: int, in_article: bool, style: int | None):
        self.tag, self.node, self.mark, self.in_article, self.style = tag, node, mark, in_article, style


class _Page:
    """Reads one page into ``blocks`` (node, mark, in an article, text) and ``styles`` (node, mark, style)."""

    def __init__(self, html: str):
        self.blocks: list[tuple[int, int, bool, str]] = []
        self.styles: list[tuple[int, int, int]] = []
        self.text: list[str] = []
        self.stack, self.open = [_Element("", 0, OPEN, False, 0)], Counter()
        self._read(html)
        self._end_block()
        while self.stack:
            self._pop()

    def _read(self, html: str) -> None:
        """Split into text and tags.  What is never closed, such as a comment, reaches to the end."""
        at = 0
        while (start := html.find("<", at)) >= 0:
            self._add(html[at:start])
            if html.startswith("<!--", start):
                at = html.find("-->", start + 2) + 3
                if at < 3:
                    return
            elif tag := _TAG.match(html, start):
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._close(name)
                elif name not in _RAW_TAGS:
                    self._open(name, tag[3])
                elif end := re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at):
                    at = html.find(">", end.end()) + 1 or len(html)
                else:
                    return
            elif html[start + 1 : start + 2] in ("!", "?", "/"):
                at = html.find(">", start) + 1
                if not at:
                    return
            elif html[start + 1 : start + 2].isalpha() and html[start + 1].isascii():
                return
            else:
                self.text.append("<")
                at = start + 1
        self._add(html[at:])

    def _add(self, text: str) -> None:
        if "&" in text:
            text = references.unescape(_LONG_NUMBER.sub(r"&#\1", text))
        self.text.append(text)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            top = self.stack[-1]
            self.blocks.append((top.node, top.mark, top.in_article, text))
        self.text = []

    def _pop(self) -> str:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        if element.style is not None:
            self.styles.append((element.node, element.mark, element.style))
        return element.tag

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            if self.open["p"] > 0:  # a paragraph ends where the next block starts
                while self._pop() != "p":
                    pass
        above = self.stack[-1]
        if above.style is not None:
            above.style = zlib.crc32(tag.encode("utf-8", "replace"), above.style)
        if tag in _VOID:
            if tag in ("br", "hr"):
                self.text.append("\n")
            return
        element = _Element(tag, above.node, above.mark, above.in_article, None)
        if tag in _BLOCKS or tag in _ASIDE_TAGS:
            given = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTES.findall(attributes)}
            names = f"{given.get('class', '')} {given.get('id', '')}"
            mark = ASIDE if "hidden" in given else _mark(tag, names, given.get("role", "").lower(), above.in_article)
            own = tag in _CONTAINERS and not (above.in_article and tag in _LISTS)
            if own or mark == ASIDE:
                if tag not in _BLOCKS:
                    self._end_block()
                # Numbers in names, as in "post-123", differ from page to page.
                element.mark = ASIDE if above.mark == ASIDE else mark
                element.in_article = above.in_article or element.mark == ARTICLE
                element.node, element.style = _child(above.node, tag, re.sub(r"\d+", "", names), element.mark), 0
        self.stack.append(element)
        self.open[tag] += 1

    def _close(self, tag: str) -> None:
        if self.open[tag] <= 0:
            return
        if tag in _BLOCKS or tag in _ASIDE_TAGS:
            self._end_block()
        while self._pop() != tag:
            pass


def read_page(html: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, int, int]]]:
    """The blocks of a page (node, mark, text) in their order, and what is seen in its nodes (node, mark, kind, value).

    Where a page marks an article that has text, all text outside it is marked as aside.
    """
    if not html:
        return [], []
    page = _Page(html)
    marked = any(inside and mark != ASIDE for _, mark, inside, _ in page.blocks)
    blocks = [(node, ASIDE if marked and not inside else mark, text) for node, mark, inside, text in page.blocks]
    marks = {node: mark for node, mark, _ in blocks}
    seen = {(node, _PAGE, 0) for node in marks} | {(node, _TEXT, _hash(text)) for node, _, text in blocks}
    seen |= {(node, _STYLE, style) for node, _, style in page.styles if node in marks}
    return blocks, [(node, marks[node], kind, value) for node, kind, value in seen]


_BLOCK = pa.struct([("node", pa.int64()), ("mark", pa.int32()), ("text", pa.string())])
_SEEN = pa.struct([("node", pa.int64()), ("mark", pa.int32()), ("kind", pa.int32()), ("value", pa.int64())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):  # pages can be long
            part = batch.slice(start, 100)
            blocks, seen = zip(*[read_page(html.as_py()) for html in part.column("html")])
            arrays = [pa.array(blocks, pa.list_(_BLOCK)), pa.array(seen, pa.list_(_SEEN))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], [*part.schema.names[:-1], "blocks", "seen"])


def style_tree(pages: DataFrame, *, min_pages: int = MIN_PAGES) -> DataFrame:
    """Rows (host, node, mark, pages, presentation, content, importance) for rows (host, seen) of pages.

    With m pages, ``presentation`` is the entropy of a node's child sequences to the
    base m, and ``content`` is 1 less the mean entropy of its blocks of text: 0 for a
    block that is on every page, 1 if each has its own.  The more ways a node is laid
    out in, the more its presentation counts.
    """
    seen = pages.select("host", F.inline("seen")).groupBy("host", "node", "mark", "kind", "value").agg(F.count("*").alias("n"))
    n, style = F.col("n"), F.col("kind") == _STYLE
    nodes = seen.groupBy("host", "node", "mark").agg(
        F.max(F.when(F.col("kind") == _PAGE, n)).alias("pages"),
        F.count(F.when(style, 1)).alias("styles"),
        F.sum(F.when(style, n)).alias("shown"),
        F.sum(F.when(style, n * F.ln(n))).alias("alike"),
        F.avg(F.when(F.col("kind") == _TEXT, F.ln(n))).alias("common"),
    )
    base = F.when(F.col("pages") >= max(min_pages, 2), F.ln("pages"))
    nodes = nodes.withColumn("presentation", F.least(F.lit(1.0), (F.ln("shown") - F.col("alike") / F.col("shown")) / base))
    nodes = nodes.withColumn("content", 1 - F.col("common") / base)
    weight = F.pow(F.lit(CONTENT_WEIGHT), F.col("styles"))
    entropy = (1 - weight) * F.coalesce("presentation", F.lit(0.0)) + weight * F.col("content")
    importance = F.when(F.col("mark") == ARTICLE, 1.0).when(F.col("mark") == ASIDE, 0.0).otherwise(F.coalesce(entropy, F.lit(1.0)))
    return nodes.select("host", "node", "mark", "pages", "presentation", "content", importance.alias("importance"))


def main_text(pages: DataFrame, *, id: str = "page_id", url: str = "url", html: str = "html", threshold: float = THRESHOLD, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per page: its id, url, the ``text`` of its article and ``n_chars``, the text's length.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space.  A page whose open text is all of low importance is
    one of many copies and keeps that text.

    Null and empty pages, and pages of nothing but menus and the like, have an empty
    text.  Pages without a valid url count as one host.  Repeated rows are returned each
    time; other columns are ignored; texts of any length and depth are read whole.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit(""))
    given = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))
    found = "blocks array<struct<node:bigint,mark:int,text:string>>, seen array<struct<node:bigint,mark:int,kind:int,value:bigint>>"
    schema = StructType([*given.schema.fields[:-1], *StructType.fromDDL(found).fields])
    folder = new_run_folder(spark, "pages")
    given.mapInArrow(_read, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    read = spark.read.parquet(folder)

    low = style_tree(read, min_pages=min_pages).where(F.col("importance") < threshold).select("host", "node", "mark")
    # Only pages with open text need the tree.  The others, whose blocks all have a mark, aren't shuffled.
    is_open = F.exists("blocks", lambda b: b["mark"] == OPEN)
    judged, marked = read.where(is_open), read.where(~is_open)
    held = judged.select("row", "host", F.inline(F.array_distinct(F.transform("blocks", lambda b: F.struct(b["node"].alias("node"), b["mark"].alias("mark"))))))
    removed = held.join(low, ["host", "node", "mark"]).groupBy("row").agg(F.collect_list("node").alias("removed"))  # at most the page's own nodes
    kept = F.filter("blocks", lambda b: ~F.array_contains(F.coalesce("removed", F.array().cast("array<bigint>")), b["node"]))
    kept = F.when(F.size(kept) > 0, kept).otherwise(F.filter("blocks", lambda b: b["mark"] != ASIDE))

    def joined(rows: DataFrame, blocks: Column) -> DataFrame:
        return rows.select(F.col("id").alias(id), F.col("url").alias(url), F.array_join(blocks["text"], " ").alias("text"))

    texts = joined(judged.join(removed, "row", "left"), kept).unionByName(joined(marked, F.filter("blocks", lambda b: b["mark"] == ARTICLE)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The article of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))

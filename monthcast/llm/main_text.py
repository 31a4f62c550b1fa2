"""Main text of web pages by site style trees.

The pages of a host are laid over each other: elements with the same chain of tags and
classes form one node.  A node whose layout and content hardly vary over the host's
pages (low entropy) is part of the site's frame, and its branch is cut from each page.
Elements that say what they are (navigation, adverts, articles) are taken at their word.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.stored import stored
from monthcast.llm.words import slices
from monthcast.session import ship_package

LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.3

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
CONTAINERS = {"html", "head", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "table", "figure", "fieldset", "dialog", "details", "select", "button"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "blockquote", "pre", "hr", "figcaption", "caption", "address", "summary", "option", "legend"}
FRAME = {"head", "nav", "footer", "aside", "form", "dialog", "select", "button"}
ARTICLE = {"article", "main"}
FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|site-header|page-header|footer|sidebar|widget"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|comments?|disqus|respond|login|signup|search)(?:$|[\s_-])",
    re.IGNORECASE,
)


@dataclass
class Node:
    """An open container: its place in the style tree and whether its text is left out or surely wanted."""

    tag: str
    path: str
    frame: bool
    article: bool
    begin: int
    tags: list[str] = field(default_factory=list)


@dataclass
class Page:
    """Blocks as (text, in an article), and branches as (path, layout, first block, block after the last, holds an article or lies in one)."""

    blocks: list[tuple[str, bool]]
    branches: list[tuple[str, int, int, int, bool]]


def parse(source: str) -> Page:
    """Split a page into text blocks outside its marked frame, and list its containers.

    A container that is never closed ends with its parent.  Text before any tag counts.
    """
    blocks: list[tuple[str, bool]] = []
    branches: list[tuple[str, int, int, int, bool]] = []
    stack = [Node("", "", False, False, 0)]
    words: list[str] = []
    holds: list[int] = []

    def flush() -> None:
        if words:
            text = " ".join(html.unescape("".join(words)).split())
            if text and not stack[-1].frame:
                blocks.append((text, stack[-1].article))
            words.clear()

    def close() -> None:
        node = stack.pop()
        if not node.frame:
            has_article = node.article or any(b >= node.begin for b in holds)
            branches.append((node.path, crc32(" ".join(node.tags).encode()), node.begin, len(blocks), has_article))

    at = 0
    while mark := TAG.search(source, at):
        if mark.start() > at:
            words.append(source[at : mark.start()])
        at = mark.end()
        if mark[2] is None:
            continue
        tag = mark[2].lower()
        if tag in RAW:
            if not mark[1] and not mark[3].endswith("/"):
                end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
            continue
        if tag == "br":
            words.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if tag not in CONTAINERS:
            stack[-1].tags.append(tag)
            continue
        if mark[1]:
            if any(n.tag == tag for n in stack[1:]):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        names = " ".join(a or b or c for a, b, c in NAMED.findall(mark[3]))
        up = stack[-1]
        up.tags.append(tag)
        own_frame = tag in FRAME or tag not in ("html", "body") and bool(FRAME_NAMES.search(names)) or tag == "header" and not up.article
        if tag in ARTICLE and not own_frame:
            holds.append(len(blocks))
        path = f"{up.path}/{tag}.{re.sub('[0-9]+', '0', names)}"
        stack.append(Node(tag, path, up.frame or own_frame, up.article or tag in ARTICLE, len(blocks)))
    words.append(source[at:])
    flush()
    while len(stack) > 1:
        close()
    return Page(blocks, branches)


def main_blocks(page: Page, low: set[str]) -> list[str]:
    """Blocks of the articles, or of the whole page if it marks none, without the branches in ``low``.

    A branch that holds an article or lies in one is never cut.
    """
    cut = set()
    for path, _, begin, end, has_article in page.branches:
        if path in low and not has_article:
            cut.update(range(begin, end))
    marked = any(wanted for _, wanted in page.blocks)
    return [text for i, (text, wanted) in enumerate(page.blocks) if i not in cut and (wanted or not marked)]


def _rows(pages: DataFrame) -> DataFrame:
    """Pages with their host; a page without a readable address has the empty host."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))


def style_tree(pages: DataFrame) -> DataFrame:
    """(host, path, pages, importance) of every container that neither holds an article nor lies in one.

    Importance is the larger of the entropies of layout and content over the host's different
    pages, as a share of the most it could be.  Exact copies of a page count once, and so does
    each different content, else an article that was copied often would look like part of the frame.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                found: list[tuple[str, int, str, int, int]] = []
                for host, source in zip(piece.column("host").to_pylist(), piece.column("html").to_pylist()):
                    page, same = parse(source), hash_text(source)
                    for path, layout, begin, end, has_article in page.branches:
                        if not has_article:
                            content = hash_text("\n".join(text for text, _ in page.blocks[begin:end]))
                            found.append((host, same, path, layout, content))
                columns = list(zip(*found)) or [()] * 5
                kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["host", "page", "path", "layout", "content"])

    seen = _rows(pages).select("host", "html").mapInArrow(run, "host string, page long, path string, layout long, content long").distinct()
    views = seen.select("host", "path", F.explode(F.array(F.struct(F.lit(0).alias("of"), F.col("layout").alias("value")), F.struct(F.lit(1).alias("of"), F.col("content").alias("value")))).alias("v"))
    counted = views.groupBy("host", "path", "v.of", "v.value").agg(F.count("*").alias("n"))
    n, total = F.col("n"), F.sum("n")
    bits = F.when(F.col("of") == 1, F.log(F.count("*"))).otherwise(F.log(total) - F.sum(n * F.log(n)) / total)
    entropy = F.when(total > 1, bits / F.log(total)).otherwise(1.0)
    by_view = counted.groupBy("host", "path", "of").agg(total.alias("pages"), entropy.alias("entropy"))
    return by_view.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))


def hash_text(text: str) -> int:
    """A 63-bit checksum that is the same in every process."""
    data = text.encode()
    return (crc32(data) << 31) ^ crc32(data[::-1] + b"#")


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page, one block a line.

    Null and empty pages give an empty text; repeated rows are each returned.
    """
    tree = style_tree(pages).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    low = stored(tree.groupBy("host").agg(F.collect_set("path").alias("low")), "frame-branches")
    marked = _rows(pages).join(low, "host", "left").select("page_id", "url", "html", "low")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                texts = ["\n".join(main_blocks(parse(source), set(cut or ()))) for source, cut in zip(piece.column("html").to_pylist(), piece.column("low").to_pylist())]
                columns = [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return marked.mapInArrow(run, "page_id long, url string, text string, n_chars long")

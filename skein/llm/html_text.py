"""Main text of web pages by container paths on which a host's pages agree.

A page's text is counted in its containers, named by paths of tags and classes with
numbers generalised. A host's pages vote together: text that stands in a container on
page after page is furniture, such as the site's name or a copyright line, and the
path that holds what is left is the winner. All pages of the host are then read again
by the winning path. One odd page is thus read like its siblings.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skein.config import load
from skein.llm.workspace import Workspace, free_name

# Quotes hide a ">" only where they hold an attribute's value.
MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is no text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "title", "textarea", "select", "button"}
SIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
# Words that name side matter in a class or id, and words that may stand beside them. A name
# with any other word, such as "search-results" or "social-history", says nothing.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promos promotion cookie cookies consent gdpr notice notices popup modal"
    " menu menus nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead comment comments disqus reply replies related share sharing social"
    " newsletter subscribe signup login search pagination pager".split()
)
FRAME_WORDS = set(
    "area bar block bottom box button buttons container content form global group icons inner item items left links list main outer page panel post posts"
    " primary reader right row secondary section site slot thread top unit user widget wrap wrapper".split()
)
LEAVES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "dt", "dd", "figcaption", "summary"}
BLOCKS = LEAVES | SIDE_TAGS | {
    "html", "body", "main", "article", "section", "div", "header", "ul", "ol", "li", "dl", "table", "thead", "tbody", "tfoot",
    "tr", "blockquote", "figure", "details", "fieldset", "address", "center", "hr",
}
CONTAINERS = BLOCKS - LEAVES - {"hr", "li", "tr", "thead", "tbody", "tfoot"}


@lru_cache(10_000)
def names_side(names: str) -> bool:
    """Whether one of the ``names`` in a class or id attribute stands for side matter."""
    for name in names.split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+", name)}
        if words & SIDE_WORDS and words <= SIDE_WORDS | FRAME_WORDS:
            return True
    return False


def _is_side(tag: str, attributes: dict[str, str], inside: list[str]) -> bool:
    """Whether an element holds side matter; a header inside an article or main part belongs to it."""
    if tag in SIDE_TAGS or attributes.get("role", "").lower() in SIDE_ROLES:
        return True
    if tag == "header":
        return "article" not in inside and "main" not in inside
    return tag not in ("html", "body", "article", "main") and any(names_side(attributes.get(k, "")) for k in ("class", "id"))


def text_blocks(html: str) -> list[tuple[tuple[str, ...], bool, int, str]]:
    """Blocks of text in page order: container paths from the outside in, side matter or not, characters in links, text."""
    blocks, words, linked, in_link = [], [], 0, False
    # Open elements: tag, container path or none, and whether side matter.
    stack: list[tuple[str, str, bool]] = []

    def finish() -> None:
        nonlocal words, linked, in_link
        text = " ".join("".join(words).split())
        if text:
            blocks.append((tuple(path for _, path, _ in stack if path), bool(stack and stack[-1][2]), min(linked, len(text)), text))
        words, linked, in_link = [], 0, False

    at = 0
    while True:
        mark = MARKUP.search(html, at)
        piece = html[at : mark.start()] if mark else html[at:]
        if piece:
            piece = unescape(piece)
            words.append(piece)
            linked += len(piece) if in_link else 0
        if not mark:
            finish()
            return blocks
        at, tag = mark.end(), (mark[2] or "").lower()
        if not tag:
            continue
        if mark[1]:
            if tag == "a":
                in_link = False
            elif tag in BLOCKS:
                finish()
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
        elif tag in UNSEEN:
            if not mark[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "a":
            in_link = True
        elif tag in BLOCKS:
            finish()
            if stack and stack[-1][0] in LEAVES:
                stack.pop()
            if tag in ("li", "tr"):
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] in ("ul", "ol", "table"):
                        break
                    if stack[i][0] == tag:
                        del stack[i:]
                        break
            if tag == "hr" or mark[3].endswith("/"):
                continue
            attributes = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(mark[3])} if mark[3] else {}
            side = bool(stack and stack[-1][2]) or _is_side(tag, attributes, [t for t, _, _ in stack])
            path = ""
            if tag in CONTAINERS:
                outer = next((p for _, p, _ in reversed(stack) if p), "")
                names = re.sub(r"\d+", "#", ".".join(attributes.get("class", "").replace("/", "_").split()))
                path = f"{outer}/{tag}" + (f".{names}" if names else "")
            stack.append((tag, path, side))
        elif tag in ("br", "td", "th", "img", "input"):
            words.append(" ")


def own_texts(blocks: list[tuple]) -> dict[str, tuple[int, int]]:
    """Characters outside links, and a checksum, of the text that stands directly in each container.

    The path "" stands for the page and is always there. Side matter is left out.
    """
    texts, sizes = defaultdict(list), Counter({"": 0})
    for paths, side, linked, text in blocks:
        if not side:
            path = paths[-1] if paths else ""
            texts[path].append(text)
            sizes[path] += len(text) - linked
    return {path: (size, crc32("\n".join(texts[path]).encode("utf-8", "replace"))) for path, size in sizes.items()}


def page_container(blocks: list[tuple], furniture: set[str]) -> str:
    """The smallest container of all the page's text but side matter and furniture, or an article that holds most of it."""
    inside, total = Counter(), 0
    for paths, side, linked, text in blocks:
        if not side and (paths[-1] if paths else "") not in furniture:
            total += len(text) - linked
            for path in set(paths):
                inside[path] += len(text) - linked
    if not total:
        return page_container(blocks, set()) if furniture else ""
    most = [path for path, size in inside.items() if size == total or 2 * size > total and tag_of(path) in ("article", "main")]
    return max(most, key=lambda path: (tag_of(path) == "article", len(path)), default="")


def tag_of(path: str) -> str:
    """The tag of a path's last container."""
    return path.rpartition("/")[2].partition(".")[0]


def main_text(blocks: list[tuple], path: str | None, furniture: set[str]) -> str:
    """Text of the blocks in containers at ``path``; where the page has none, or it is the whole page, in the page's own best container."""
    if not path or tag_of(path) in ("html", "body") or not any(path in paths and not side for paths, side, _, _ in blocks):
        path = page_container(blocks, furniture)
    return "\n".join(text for paths, side, _, text in blocks if not side and (not path or path in paths))


def host_paths(votes: DataFrame) -> DataFrame:
    """The winning path and the furniture of each host, as ``host, path, furniture``.

    ``votes`` has ``host, path, pages, size, low, high``: pages with text directly in
    a container, its characters, and its smallest and greatest checksum. Furniture is
    text that is the same wherever its container occurs, on at least half of the host's
    pages. The winner is an article or main part with most of the other text, else the smallest
    container with all of it.
    """
    votes = votes.groupBy("host", "path").agg(F.sum("pages").alias("pages"), F.sum("size").alias("size"), F.min("low").alias("low"), F.max("high").alias("high"))
    pages = votes.where("path = ''").select("host", F.col("pages").alias("of"))
    same = (F.col("pages") > 1) & (2 * F.col("pages") >= F.col("of")) & (F.col("low") == F.col("high"))
    votes = votes.join(pages, "host").select("host", "path", same.alias("same"), F.when(same, 0).otherwise(F.col("size")).alias("size"))
    furniture = votes.where("same").groupBy("host").agg(F.collect_list("path").alias("furniture"))

    # Every container counts for those around it too.
    around = F.expr("transform(sequence(1, size(split(path, '/'))), i -> substring_index(path, '/', i))")
    held = votes.where("size > 0").select("host", F.explode(around).alias("path"), "size").groupBy("host", "path").agg(F.sum("size").alias("size"))
    total = held.where("path = ''").select("host", F.col("size").alias("total"))
    tag = F.substring_index(F.substring_index("path", "/", -1), ".", 1)
    fit = held.join(total, "host").where((F.col("size") == F.col("total")) | (2 * F.col("size") > F.col("total")) & tag.isin("article", "main"))
    winners = fit.groupBy("host").agg(F.max_by("path", F.struct(tag == "article", F.length("path"), "path")).alias("path"))
    return winners.join(furniture, "host", "left")


def extract_pages(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with each page's main text in ``out_col``, which replaces a column of that name.

    Blocks are joined by line ends, white space inside a block becomes one space, and
    character references are decoded. A null or empty page has an empty text. Pages
    without a host, or without their host's winning path, use their own best container.
    Repeated rows give equal texts; where all pages of a host are equal, none of their text is
    furniture. Other columns may have any names. An empty table gives an empty result.
    """
    work = Workspace(pages.sparkSession, "html-text")
    pages = pages.drop(out_col)
    host = free_name(pages, "host")
    pages = pages.withColumn(host, F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^/?#]*//([^/?#]+)", 1)))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = {}
            for of, html in zip(*batch.columns):
                for path, (size, check) in own_texts(text_blocks(html.as_py() or "")).items():
                    n, sizes, low, high = votes.get((of.as_py(), path), (0, 0, check, check))
                    votes[of.as_py(), path] = n + 1, sizes + size, min(low, check), max(high, check)
            rows = [(*key, *values) for key, values in votes.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.string()] * 2 + [pa.int64()] * 4)], ["host", "path", "pages", "size", "low", "high"])

    asked = pages.where(F.col(host) != "").select(host, F.col(html_col).cast("string"))
    votes = work.store("votes", asked.mapInArrow(vote, "host string, path string, pages long, size long, low long, high long"))
    winners = work.store("winners", host_paths(votes)).withColumnRenamed("host", host)
    path, furniture = free_name(pages, "path"), free_name(pages, "furniture")
    joined = pages.join(winners.withColumnsRenamed({"path": path, "furniture": furniture}), host, "left").select(*[c for c in pages.columns if c != host], path, furniture)
    at = joined.columns.index(html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(at), batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1))
            texts = [main_text(text_blocks(html.as_py() or ""), path.as_py(), set(same.as_py() or ())) for html, path, same in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], [*batch.schema.names[:-2], out_col])

    return joined.mapInArrow(extract, StructType([*joined.schema.fields[:-2], StructField(out_col, StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``, with its length in code points."""
    pages = extract_pages(load(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

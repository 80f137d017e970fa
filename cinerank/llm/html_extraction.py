"""Main text of web pages, with the parts that a site repeats on its pages removed.

Every element is hashed with its host, tag and text, whatever its attributes. Spark counts
the pages that carry a hash, copies of one article once, and what recurs is the site's
template and is deleted with all it contains:

* Boxes such as ``div`` or ``nav`` on at least LEAST_PAGES pages, and lists and tables
  outside a marked article.
* Headings, list items and the like only outside a marked article and on half of the
  host's pages as well. Single paragraphs are never treated as templates, since articles
  may quote the same passage.

An element that holds a marked article is never deleted. Elements whose tag or class says
what they are (menus, footers, sidebars, notices, adverts, forms, comments, scripts) go as well.

If a page marks its article, only the article is read. Text is returned in blocks joined
by a line break, with white space inside a block as single spaces. Null and empty pages
give an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.text import fresh_name
from cinerank.sources.storage import stored

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

RAW = {"script", "style", "textarea", "title", "xmp", "noscript", "iframe"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CONTAINERS = {"aside", "details", "dialog", "div", "dl", "footer", "form", "header", "menu", "nav", "ol", "section", "table", "ul"}
BLOCKS = CONTAINERS | {"address", "article", "blockquote", "body", "caption", "center", "dd", "dt", "fieldset", "figcaption", "figure",
                       "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "legend", "li", "main", "option", "p", "pre",
                       "summary", "tbody", "td", "tfoot", "th", "thead", "tr"}
NOT_TEXT = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select", "svg", "template", "canvas", "object"} | RAW
#: Words in a class, id or role that mark an element as something beside the article.
NOT_TEXT_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                  "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "masthead", "menu", "nav", "navbar",
                  "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "related", "share", "sharing",
                  "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}

TABLE_PARTS = {"caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
#: Elements that may be deleted on their own though they are no containers.
LINES = (BLOCKS - CONTAINERS - {"article", "blockquote", "body", "head", "html", "main", "p", "pre"}) | {"button", "select"}
LISTS = {"dl", "ol", "table", "ul"}
#: An element that starts ends an open one of these, if only inline elements lie between. All blocks end a paragraph.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}

LEAST_PAGES = 10
LEAST_SHARE = 0.5


class Element:
    """An open element: where it begins in the page's text and blocks, and what it is and holds."""

    __slots__ = ("name", "start", "first", "hidden", "main", "holds_article", "holds_blocks")

    def __init__(self, name: str, start: int, first: int, hidden: bool, main: bool):
        self.name, self.start, self.first, self.hidden, self.main = name, start, first, hidden, main
        self.holds_article = self.holds_blocks = False


class Page:
    """The text blocks of a page and its elements.

    ``blocks`` are (text, whether it lies in a marked article), without elements that are no part
    of an article by name. ``elements`` are (tag, text, first block, block after the last, whether
    a share of the host's pages must have it), inner ones first, and ``spans`` their places in the
    page's text of ``size`` characters. Elements left open end with their parent.
    """

    def __init__(self, page: str):
        self.blocks: list[tuple[str, bool]] = []
        self._closed: list[tuple[str, int, int, int, int, bool]] = []
        self._parts: list[str] = []
        self._text: list[str] = []
        self._size = 0
        self._stack = [Element("", 0, 0, False, False)]
        at = 0
        while tag := TAG.search(page, at):
            self._add(page[at:tag.start()])
            at, name = tag.end(), (tag[2] or "").lower()
            if name in BLOCKS:
                self._end_block()
            elif name == "br":
                self._parts.append(" ")
            if name and tag[1]:
                self._end(name)
            elif name in RAW:
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif name and name not in EMPTY and not tag[3].endswith("/"):
                self._open(name, tag[3])
        self._add(page[at:])
        self._end_block()
        while len(self._stack) > 1:
            self._close()
        text = "".join(self._text)
        full = [c for c in self._closed if text[c[1]:c[2]].strip()]
        self.elements = [(name, text[start:end].strip(), first, last, share) for name, start, end, first, last, share in full]
        self.spans, self.size = [(start, end) for _, start, end, *_ in full], len(text)
        self.article = "\n".join(t for t, main in self.blocks if main) or text

    def _add(self, raw: str) -> None:
        """Adds text to the block, and to the page's text with each run of white space as one blank."""
        if not raw:
            return
        text = html.unescape(raw)
        if not self._stack[-1].hidden:
            self._parts.append(text)
        words = " ".join(text.split())
        blank = bool(self._text) and self._text[-1].endswith(" ")
        short = (" " if text[0].isspace() and not blank else "") + words + (" " if words and text[-1].isspace() else "")
        if short:
            self._text.append(short)
            self._size += len(short)

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            self.blocks.append((text, self._stack[-1].main))

    def _open(self, name: str, attributes: str) -> None:
        ended = ENDED_BY.get(name, set()) | ({"p"} if name in BLOCKS else set())
        while ended and (outer := next((e for e in reversed(self._stack) if e.name in BLOCKS), None)) and outer.name in ended:
            self._end(outer.name)
        parent = self._stack[-1]
        main = parent.main or name in ("article", "main")
        if main and not parent.main:
            self._mark("holds_article")
        if name in BLOCKS and name not in TABLE_PARTS:
            self._mark("holds_blocks")
        self._stack.append(Element(name, self._size, len(self.blocks), parent.hidden or _beside_article(name, attributes, main), main))

    def _mark(self, what: str) -> None:
        for element in reversed(self._stack):
            if getattr(element, what):
                break
            setattr(element, what, True)

    def _end(self, name: str) -> None:
        """Closes the innermost element of that name; the end of an inline element closes no block."""
        for element in reversed(self._stack):
            if element.name == name:
                while self._stack[-1] is not element:
                    self._close()
                return self._close()
            if element.name in BLOCKS and name not in BLOCKS:
                return None

    def _close(self) -> None:
        e = self._stack.pop()
        if e.holds_article or (e.main and (e.name in LISTS or e.name not in CONTAINERS)):
            return
        if e.name in CONTAINERS or (e.name in LINES and (e.holds_blocks or e.name not in TABLE_PARTS)):
            self._closed.append((e.name, e.start, self._size, e.first, len(self.blocks), e.name not in CONTAINERS))


def _beside_article(name: str, attributes: str, in_article: bool) -> bool:
    if name in NOT_TEXT or (name == "header" and not in_article):
        return True
    if name in ("body", "html", "article", "main") or not attributes:
        return False
    words = {w for m in NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return not words.isdisjoint(NOT_TEXT_NAMES)


def element_hash(site: str, tag: str, text: str, share: bool) -> int:
    """Names an element of a site; odd if a share of the site's pages must have it."""
    return (xxhash.xxh3_64_intdigest(f"{site}\0{tag}\0{text}") & ~1 | share) - 2**63


def main_text(page: str | None, template: set[int], site: str = "") -> str:
    """The text blocks of the article, or of the page if it marks none, without the site's template."""
    read = Page(page or "")
    gone = {i for tag, text, first, end, share in read.elements if template and first < end and element_hash(site, tag, text, share) in template
            for i in range(first, end)}
    article = any(main for _, main in read.blocks)
    return "\n".join(text for i, (text, main) in enumerate(read.blocks) if i not in gone and (main or not article))


def host(url: str | Column) -> Column:
    """The host of an address, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def page_elements(pages: DataFrame) -> DataFrame:
    """(page, site, article, found) of pages (page, host, html): hashes of the host, of the article and of all elements."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, articles, found = batch.column("host").to_pylist(), [], []
            for site, text in zip(hosts, batch.column("html").to_pylist()):
                page = Page(text or "")
                articles.append(xxhash.xxh3_64_intdigest(page.article) - 2**63)
                found.append(sorted({element_hash(site, tag, own, share) for tag, own, _, _, share in page.elements}))
            sites = [xxhash.xxh3_64_intdigest(site) - 2**63 for site in hosts]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(sites, pa.int64()), pa.array(articles, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                             names=["page", "site", "article", "found"])

    return pages.select("page", "host", "html").mapInArrow(read, "page long, site long, article long, found array<long>")


def site_templates(elements: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """(hash, pages, host_pages) of the elements that belong to a site's template, from :func:`page_elements`."""
    sizes = elements.groupBy("site").agg(F.count(F.lit(1)).alias("host_pages"))
    by_article = elements.select("site", "article", F.explode("found").alias("hash")).groupBy("site", "hash", "article").agg(F.count(F.lit(1)).alias("n"))
    counts = by_article.groupBy("site", "hash").agg(F.sum("n").alias("pages"), F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= least_pages)
    often = (F.col("hash").bitwiseAND(F.lit(1)) == 0) | (F.col("pages") >= least_share * F.col("host_pages"))
    return counts.join(sizes, "site").where(often).select("hash", "pages", "host_pages")


def with_templates(pages: DataFrame, site: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Adds to each page the host as ``site`` and the hashes of its template elements as ``name``; also returns the templates."""
    page, own = fresh_name(pages, "page"), fresh_name(pages, "own_page")
    keyed = pages.withColumn(site, host(F.col("url"))).withColumn(page, F.xxhash64(site, "html"))
    elements = stored(page_elements(keyed.select(F.col(page).alias("page"), F.col(site).alias("host"), "html")), "page-elements")
    templates = stored(site_templates(elements), "site-templates")
    of_pages = elements.select("page", F.explode("found").alias("hash")).join(templates, "hash").groupBy(F.col("page").alias(own)).agg(F.collect_set("hash").alias(name))
    return keyed.join(of_pages, F.col(page) == F.col(own), "left").drop(page, own), templates


def extract_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """Replaces the column ``html`` of ``pages`` (url, html), and any column ``name``, by the main text in a column ``name``."""
    site, found = fresh_name(pages, "site"), fresh_name(pages, "template")
    marked, _ = with_templates(pages, site, found)
    kept = [f for f in pages.schema.fields if f.name.lower() not in ("html", name.lower())]
    schema = T.StructType([*kept, T.StructField(name, T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p, set(t or ()), s) for p, t, s in zip(*(batch.column(c).to_pylist() for c in ("html", found, site)))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(texts, pa.string())], names=schema.names)

    return marked.mapInArrow(read, schema)


def template_audit(pages: DataFrame) -> DataFrame:
    """(host, tag, text, pages, host_pages): the template elements that :func:`extract_text` deletes from ``pages`` (url, html).

    Of elements inside one another only the outermost is listed. Pages without html or host do not count.
    """
    known = pages.select("url", "html").where(F.col("html").isNotNull() & (host(F.col("url")) != ""))
    marked, templates = with_templates(known, "host", "template")

    def outermost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {}
            for site, text, template in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "template"))):
                for tag, own in outer_templates(Page(text), set(template), site):
                    rows[own[0]] = (site, tag, own[1])
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), *(pa.array([r[k] for r in rows.values()], pa.string()) for k in range(3))],
                                             names=["hash", "host", "tag", "text"])

    listed = marked.where("template is not null").mapInArrow(outermost, "hash long, host string, tag string, text string").dropDuplicates(["hash"])
    return listed.join(templates, "hash").select("host", "tag", "text", "pages", "host_pages")


def outer_templates(page: Page, template: set[int], site: str) -> Iterator[tuple[str, tuple[int, str]]]:
    """(tag, (hash, text)) of the template elements of a page that lie in no other one."""
    covered = page.size
    # Outer elements end after what they hold, so from the end they come first.
    for (tag, text, _, _, share), (start, end) in zip(reversed(page.elements), reversed(page.spans)):
        named = element_hash(site, tag, text, share)
        if end <= covered and named in template:
            covered = start
            yield tag, (named, text)


def site_template_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the extraction deletes as template from the pages of each host, to review before a crawl is cleaned."""
    return template_audit(spark.read.parquet(f"{base_dir}/site_pages.parquet"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages, without the parts that a site repeats on its pages.

Menus, forms, scripts and the like go by their tags and class names. What a site
repeats under neutral names is found by counting: every element subtree of a
page is hashed, Spark counts in how many different pages of the host, and of its
section by the first part of the path, each hash occurs, and subtrees that recur
across many of them are deleted.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from schedule_analytics.llm.url_filter import host_of, path_of
from schedule_analytics.session import fresh_folder, ship_package

# A subtree is a template if it is on at least so many different pages and on this share of the host's or section's.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|object|svg|canvas|textarea|title)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img input".split()
)
_JUNK_TAGS = frozenset("head nav aside footer form button select menu dialog".split())
_CONTENT = frozenset(("article", "main"))
_WHOLE_PAGE = frozenset(("html", "body"))
# Elements whose start ends an open element of the same kind, and where the search for one stops.
_SIBLINGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
    "body": (("head",), ()),
}
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)
# Words in class names, ids and roles that mark what does not belong to the main text.
_JUNK_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert newsletter subscribe subscription popup modal overlay sidebar complementary related recommended "
    "recommendations share sharing social comment comments disqus reply replies respond breadcrumb breadcrumbs menu nav "
    "navbar navigation widget pagination pager toolbar login signup search contentinfo footer form".split()
)
_WORDS = re.compile(r"[a-z]+")
# Within an article, an id is often the anchor of a heading or passage; only on these does it name a part of the page.
_BOXES = frozenset("div ul ol".split())


def _is_junk(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in _JUNK_TAGS or tag == "header" and not in_content:
        return True
    if not attributes or tag in _WHOLE_PAGE:
        return False
    if _HIDDEN.search(attributes):
        return True
    names = [(kind.lower(), "".join(values).lower()) for kind, *values in _NAMES.findall(attributes)]
    if in_content:
        # "related-work" is a topic, "related" or "social-share" is not: all words of a name must be such marks.
        whole = [_WORDS.findall(n) for kind, value in names if kind != "id" or tag in _BOXES for n in value.split()]
        return any(words and _JUNK_NAMES.issuperset(words) for words in whole)
    words = {w for _, value in names for w in _WORDS.findall(value)}
    return bool(words & _JUNK_NAMES) or "header" in words


def _mark(text: str) -> int:
    """Hash of a text as a signed 64-bit number."""
    return xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


class Page:
    """Text pieces of a page in order, and the range of pieces below each element."""

    def __init__(self, source: str):
        self.pieces: list[str] = []
        self.inside: list[bool] = []
        self.subtrees: list[tuple[int, int, int]] = []
        # Open elements: tag, first piece, junk, within an article, holds an article.
        self.open: list[list] = [["", 0, False, False, False]]
        at = 0
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                self._text(source[at : token.start()])
            at = token.end()
            tag = token[3] or token[6]
            if not tag:
                continue
            tag = tag.lower()
            if tag not in _INLINE:
                self._text(" ")
            if token[2] or token[5]:
                self._end(tag)
            elif tag not in _VOID:
                self._start(tag, token[4] or token[7] or "")
        if at < len(source):
            self._text(source[at:])
        while len(self.open) > 1:
            self._close()

    def _text(self, text: str) -> None:
        top = self.open[-1]
        if not top[2]:
            self.pieces.append(html.unescape(text))
            self.inside.append(top[3])

    def _start(self, tag: str, attributes: str) -> None:
        ends, stops = _SIBLINGS.get(tag, ((), ()))
        if tag not in _INLINE and not ends:
            ends, stops = ("p",), ("table", "td", "li", "div", "article", "section", "blockquote", "button")
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in ends:
                while len(self.open) > depth:
                    self._close()
                break
            if self.open[depth][0] in stops:
                break
        top = self.open[-1]
        junk = top[2] or _is_junk(tag, attributes, top[3] or tag in _CONTENT)
        content = not junk and tag in _CONTENT
        if content:
            for element in self.open:
                element[4] = True
        self.open.append([tag, len(self.pieces), junk, top[3] or content, content])

    def _end(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                while len(self.open) > depth:
                    self._close()
                break

    def _close(self) -> None:
        tag, first, junk, _, holds_content = self.open.pop()
        if junk or holds_content or tag in _INLINE or tag in _WHOLE_PAGE:
            return
        text = " ".join("".join(self.pieces[first:]).split())
        if text:
            self.subtrees.append((_mark(f"{tag} {text}"), first, len(self.pieces)))

    def fingerprint(self) -> int:
        """Tells apart pages of different content; copies of a page have the same."""
        return _mark(self.text(()))

    def text(self, templates) -> str:
        """The article's text if the page marks one, else all that is left, without these subtrees."""
        keep = self.inside if any(self.inside) else [True] * len(self.pieces)
        if templates:
            keep = list(keep)
            for mark, first, end in self.subtrees:
                if mark in templates:
                    keep[first:end] = [False] * (end - first)
        return " ".join("".join([p if k else " " for p, k in zip(self.pieces, keep)]).split())


def _section_of(url: Column) -> Column:
    """Host and first part of the path; the host alone where the path has none."""
    return F.concat(host_of(url), F.regexp_extract(path_of(url), "^/[^/]+", 0))


def site_templates(
    pages: DataFrame, url_col: str = "url", html_col: str = "html",
    least_pages: int = TEMPLATE_PAGES, least_share: float = TEMPLATE_SHARE,
) -> DataFrame:
    """Subtrees that recur across the pages of a host or section: (site, templates array<long>).

    A section is named by host and first part of the path. Copies of a page count once, so a repeated article
    is no template. At most ``1 / least_share`` times an average page's subtrees remain for a site.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Page(source or "") for source in batch.column(1).to_pylist()]
            columns = [
                batch.column(0),
                batch.column(2),
                pa.array([p.fingerprint() for p in found], pa.int64()),
                pa.array([list({s[0] for s in p.subtrees}) for p in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "section", "page", "subtrees"])

    url = F.col(url_col)
    sources = pages.select(host_of(url).alias("host"), F.col(html_col).alias("html"), _section_of(url).alias("section"))
    parsed = sources.mapInArrow(run, "host string, section string, page long, subtrees array<long>")
    sites = F.explode(F.array_distinct(F.array("host", "section"))).alias("site")
    parsed = parsed.select(sites, "page", "subtrees")
    # Mark 0 stands for the page itself, so one aggregation also counts the site's pages.
    marks = F.explode(F.array_append("subtrees", F.lit(0).cast("long"))).alias("mark")
    counts = parsed.select("site", "page", marks).distinct().groupBy("site", "mark").agg(F.count("*").alias("n"))
    # Stored, so that the pages are parsed once for both the totals and the subtrees.
    path = fresh_folder(pages.sparkSession, "site-templates")
    counts.where(F.col("n") >= least_pages).write.parquet(f"{path}/counts")
    counts = pages.sparkSession.read.parquet(f"{path}/counts")
    totals = counts.where("mark = 0").select("site", F.col("n").alias("pages"))
    common = counts.where("mark <> 0").join(totals, "site").where(F.col("n") >= F.col("pages") * least_share)
    # As a stored table the templates have a known size: few enough to send to all tasks, or else a join
    # that the runtime can split at a large site. The pages themselves then need not move.
    common.groupBy("site").agg(F.collect_list("mark").alias("templates")).write.parquet(f"{path}/templates")
    return pages.sparkSession.read.parquet(f"{path}/templates")


def extract_text(
    pages: DataFrame, templates: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Main text of every page: (id_col, url_col, text), empty for null or blank html.

    Character references are decoded, white space inside a block becomes one
    space, and one space joins the blocks. Broken markup closes as in browsers:
    a new block ends an open paragraph. Repeated pages are extracted each; other
    columns are left out.
    """
    ship_package(pages.sparkSession)
    url = F.col(url_col)
    joined = pages.select(
        id_col, url_col, F.col(html_col).alias("__html"), host_of(url).alias("__host"), _section_of(url).alias("__section")
    )
    for site in ("__host", "__section"):
        joined = joined.join(templates.select(F.col("site").alias(site), F.col("templates").alias(f"{site}_marks")), site, "left")
    joined = joined.select(id_col, url_col, "__html", "__host_marks", "__section_marks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))
            texts = [Page(source or "").text({*(host or ()), *(section or ())}) for source, host, section in rows]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, url_col, "text"])

    kinds = dict(joined.dtypes)
    return joined.mapInArrow(run, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string")

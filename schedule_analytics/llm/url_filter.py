"""URL filter with redirect equivalence: block decisions reach all aliases of an address.

Redirects and canonical links say that two addresses lead to one page. The
connected components over these edges are the groups of aliases. An address
without a rule of its own is blocked if any alias is blocked; an explicit rule
always takes precedence, so an allowed address stays allowed among blocked
aliases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedule_analytics.llm.components import connected_components
from schedule_analytics.session import fresh_folder

ALLOW, BLOCK = "allow", "block"

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_TARGET = r"(?is)\bcontent\s*=\s*[\"']?[^\"'>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, group), F.lit(""))


def host_of(url: Column) -> Column:
    """Text from the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def _node(url: Column) -> Column:
    """The address without scheme and fragment, which do not tell pages apart; an empty path is ``/``."""
    path = path_of(url)
    return F.concat(host_of(url), F.when(path == "", "/").otherwise(path), _part(url, 3))


def _absolute(link: Column, host: Column, path: Column) -> Column:
    """Address that a link on a page leads to; null without a link."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    folder = F.regexp_replace(path, r"[^/]*$", "")
    return (
        F.when((link == "") | link.isNull(), None)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(F.lit("http://"), host, link))
        .otherwise(F.concat(F.lit("http://"), host, F.when(folder == "", "/").otherwise(folder), link))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Addresses that lead to the same page: (url, target).

    A page names its target in a canonical link or an immediate refresh.
    """
    url, host, path = F.col(url_col), host_of(F.col(url_col)), path_of(F.col(url_col))
    html = F.col(html_col)
    canonical = F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), _HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), _TARGET, 1)
    targets = F.array(_absolute(canonical, host, path), _absolute(refresh, host, path))
    return pages.where(host != "").select(url.alias("url"), F.explode(targets).alias("target")).where("target <> ''")


def _fitting_rules(sites: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add to (host, path) the longest rule that fits and its verdict; both are null without one."""
    best = F.lit(None).cast("struct<length:int,allowed:boolean,rule:string>")
    for host, path, verdict in rules:
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        rule = F.struct(
            F.lit(len(host + path)).alias("length"), F.lit(verdict == ALLOW).alias("allowed"),
            F.lit(host + path).alias("rule"),
        )
        best = F.greatest(best, F.when(fits, rule))
    sites = sites.withColumn("best", best)
    verdict = F.when(F.col("best.allowed"), ALLOW).when(~F.col("best.allowed"), BLOCK)
    return sites.select("*", F.col("best.rule").alias("rule"), verdict.alias("own")).drop("best")


def judge_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Verdict on every page's address: (id_col, host, path, rule, verdict).

    ``rules`` are (host, start of path, ``allow`` or ``block``); a rule fits its
    host and all subdomains. The longest rule that fits decides; of two equally
    long ones, one that allows. ``links`` has the columns (url, target). An
    address without a rule is blocked if an alias is, else allowed. A null
    address or one without ``://`` has an empty host and path and is allowed.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "url-filter")
    links.select(
        *[f(F.col(c)).alias(f"{c}_{n}") for c in ("url", "target") for n, f in _PARTS.items()]
    ).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    ends = [links.select(*[F.col(f"{c}_{n}").alias(n) for n in _PARTS]) for c in ("url", "target")]
    blocked = _fitting_rules(ends[0].unionByName(ends[1]), rules).where(F.col("own") == BLOCK).select("node").distinct()
    aliases = connected_components(links.select(F.col("url_node").alias("a"), F.col("target_node").alias("b")))
    roots = aliases.join(blocked, "node", "left_semi").select("root").distinct()
    banned = aliases.join(roots, "root", "left_semi").select("node", F.lit(True).alias("banned"))

    url = F.col(url_col)
    judged = pages.select(F.col(id_col), *[f(url).alias(n) for n, f in _PARTS.items()])
    judged = _fitting_rules(judged, rules).join(banned, "node", "left")
    verdict = F.coalesce("own", F.when(F.col("banned"), BLOCK), F.lit(ALLOW))
    return judged.select(id_col, "host", "path", "rule", verdict.alias("verdict"))


_PARTS = {"node": _node, "host": host_of, "path": path_of}

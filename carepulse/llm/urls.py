"""URL filters whose decisions also reach redirects and canonical links.

Rules name a host with all its subdomains and a path prefix. Pages that
redirect to each other, or name each other as canonical, are one resource: a
block on any of its addresses holds for all of them, unless one is explicitly
allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TAG = r"(?is)<(?:link|meta)\b[^>]*>"
_CANONICAL = r"(?is)\brel\s*=\s*[\"']?canonical\b"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class UrlRule:
    """``block`` or ``allow`` for a host and its subdomains below a path, written ``host/path``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


def host_of(url: Column) -> Column:
    """Host in lower-case ASCII letters; empty for a null url or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def resolve(url: Column, target: Column) -> Column:
    """The full URL that ``target`` means on the page ``url``; null if it names no page or the url has no address."""
    scheme, host = F.regexp_extract(url, "(?s)^(.*?)://", 1), F.regexp_extract(url, _PARTS, 1)
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    steps = F.split(F.regexp_extract(target, "(?s)^([^?#]*)", 1), "/")
    rest = F.regexp_extract(target, "(?s)^[^?#]*(.*)$", 1)
    joined = F.when(target.startswith("/"), steps).otherwise(F.concat(F.slice(F.split(folder, "/"), 1, F.greatest(F.size(F.split(folder, "/")) - 1, F.lit(0))), steps))
    walked = F.aggregate(  # "." stays in a folder and ".." leaves it
        F.filter(joined, lambda step: step != "."), F.array().cast("array<string>"),
        lambda path, step: F.when(step == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1)))).otherwise(F.array_append(path, step)))
    path = F.regexp_replace(F.array_join(walked, "/"), "^/*", "/")
    site = F.concat(scheme, F.lit("://"), host)
    return F.when(host != "", F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
                  .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | target.startswith("#") | (target == ""), None)
                  .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
                  .when(target.startswith("?"), F.concat(site, path_of(url), target))
                  .otherwise(F.concat(site, path, rest)))


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Redirect (meta refresh) and canonical-link targets that pages declare, as ``url`` and full ``target``."""
    tags = pages.select(F.col(url_col).alias("url"), F.explode(
        F.regexp_extract_all(F.col(html_col), F.lit(_TAG), F.lit(0))).alias("tag"))
    target = F.when(F.col("tag").rlike(_CANONICAL), F.regexp_extract("tag", _HREF, 1)).when(
        F.col("tag").rlike(_REFRESH), F.regexp_extract("tag", _TARGET, 1))
    return tags.select("url", target.alias("target")).select("url", resolve(F.col("url"), F.col("target")).alias("target")).where(
        "target IS NOT NULL")


def address(url: Column) -> Column:
    """One spelling per address: scheme, fragment and a last slash do not count. Null without a host."""
    name = F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)?", 1))
    return F.when(host_of(url) != "", name)


def filter_urls(pages: DataFrame, rules: list[UrlRule], links: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Judge every page by the longest rule that fits, else by its aliases.

    ``links`` (``url``, ``target``) adds known redirects to those the pages
    declare. A page without a rule takes its component's decision: allow if
    any address in it is explicitly allowed, else block if any is blocked,
    else allow. A null or malformed url has an empty host and path, fits no
    rule and has no alias. ``decided_by`` tells a rule from an alias.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule.pattern), rule.verdict))
    host, path = F.col("host"), F.col("path")
    rule = F.coalesce(*(F.when(r.fits(host, path), r.pattern) for r in ordered), F.lit(None).cast("string"))
    explicit = F.coalesce(*(F.when(r.fits(host, path), r.verdict) for r in ordered), F.lit(None).cast("string"))

    def ruled(rows: DataFrame) -> DataFrame:
        return rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))).select(
            "*", rule.alias("rule"), explicit.alias("explicit"), address(F.col("url")).alias("address"))

    edges = declared_links(pages, url_col, html_col)
    if links is not None:
        edges = edges.unionByName(links.select("url", "target"))
    graph = connected_components(edges.select(
        address(F.col("url")).alias("a"), address(F.col("target")).alias("b")))
    known = edges.select("url").unionByName(edges.select(F.col("target").alias("url"))).unionByName(
        pages.select(F.col(url_col).alias("url")))
    votes = ruled(known).where("explicit IS NOT NULL").groupBy("address").agg(
        F.max(F.col("explicit") == "allow").alias("allowed"))
    decisions = votes.join(graph.withColumnRenamed("node", "address"), "address").groupBy("component").agg(
        F.when(F.max("allowed"), "allow").otherwise("block").alias("shared"))
    aliases = graph.join(decisions, "component").select(F.col("node").alias("address"), "shared")
    judged = ruled(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    return judged.join(aliases, "address", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("explicit", "shared", F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(F.col("shared").isNotNull(), "alias")
        .otherwise("default").alias("decided_by"),
    )

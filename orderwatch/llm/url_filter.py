"""Allows or blocks pages by rules on their addresses, and carries decisions over to aliases.

A page that redirects to another address, or names one as its canonical link, is an alias of
it. Aliases of aliases form groups (connected components). A page that no rule fits takes the
decision of its group: allowed if a rule allows any address in it, else blocked if a rule
blocks one, else allowed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.components import components
from orderwatch.session import materialize

_TAGS = r"(?is)<(?:link|meta)\s[^>]*>"
_CANONICAL = r"(?is)\srel\s*=\s*[\"']?canonical\b"
_REFRESH = r"(?is)\shttp-equiv\s*=\s*[\"']?refresh\b"
_HREF = r"(?is)\shref\s*=\s*[\"']?([^\"'\s>]+)"
_TARGET = r"(?is)url\s*=\s*[\"']?([^\"'\s>]+)"


class Rule(NamedTuple):
    """Fits addresses whose host is ``host`` or a subdomain of it and whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of an address; both are empty without ``://`` and for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, parts, 2)


def _judge(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as (rule, verdict), or null; allow goes first between rules of one length."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _address(url: Column) -> Column:
    """What names a page whatever the scheme and fragment: host, path and query."""
    host, path = host_and_path(url)
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) from each page's address to those its canonical link and refresh redirect name."""
    tags = F.regexp_extract_all("html", F.lit(_TAGS), F.lit(0))
    named = pages.where(F.col("url").contains("://")).select("url", F.explode(tags).alias("tag")).select(
        "url", F.when(F.col("tag").rlike(_CANONICAL), F.regexp_extract("tag", _HREF, 1))
        .when(F.col("tag").rlike(_REFRESH), F.regexp_extract("tag", _TARGET, 1)).alias("to")).where("to != ''")
    scheme, site = F.regexp_extract("url", r"(?s)^(.*?:)//", 1), F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    to = F.col("to")
    whole = (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), to).when(to.startswith("//"), F.concat(scheme, to))
             .when(to.startswith("/"), F.concat(site, to))
             .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), to)))
    return named.select(_address(F.col("url")).alias("a"), _address(whole).alias("b"))


def judge_pages(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """Per page: page_id, host, path, rule (null if none fits) and verdict (allow or block).

    ``redirects`` may add redirects seen while crawling, as columns url and target. Pages with
    a null or malformed address have an empty host and path and are allowed unless a rule fits.
    Repeated pages are judged alike. Other columns are ignored.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b")))
    group = components(links.dropna())
    at = F.concat(F.lit("//"), F.col("node"))
    own = group.withColumn("own", _judge(rules, *host_and_path(F.concat(F.lit("x:"), at)))["verdict"])
    decided = materialize(own.groupBy("component").agg(F.min("own").alias("decision")).where("decision is not null"), "alias-decisions")
    decisions = materialize(group.join(decided, "component").select(F.col("node").alias("address"), "decision"), "alias-verdicts")
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), _address(F.col("url")).alias("address"))
    judged = judged.withColumn("found", _judge(rules, F.col("host"), F.col("path")))
    return judged.join(decisions, "address", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "decision", F.lit("allow")).alias("verdict"))

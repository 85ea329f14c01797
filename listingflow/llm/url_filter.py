"""Allow or block pages by rules on their addresses, and carry decisions over to aliases.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. Pages without a rule take
the decision of their aliases: addresses joined by redirects and canonical
links, directly or through others. An alias that a rule allows wins over
aliases that rules block; a page with neither is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.operators.graph import components

#: (verdict, host, start of the path)
Rule = tuple[str, str, str]
RULES: list[Rule] = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: str | Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z in lower case; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: str | Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def fitting_rule(rules: Sequence[Rule], host: str, path: str) -> Column:
    """(size, rule, verdict) of the longest fitting rule, or null. For lists of rules that a plan can hold."""
    fits = [F.when((F.concat(F.lit("."), F.col(host)).endswith("." + h)) & F.col(path).startswith(p),
                   F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def address(url: str | Column) -> Column:
    """Host and path as one name for all schemes, queries and fragments; null without a host."""
    return F.when(host(url) != "", F.concat(host(url), F.when(path(url) == "", "/").otherwise(path(url))))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments resolved."""
    last = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
    step = lambda kept, part: F.when(part == "..", last(kept)).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))
    segments = F.split(F.regexp_replace(F.substring(path, 2, 1 << 30), r"(^|/)\.\.?$", "$0/"), "/")
    return F.concat(F.lit("/"), F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/"))


def link_target(url: str | Column, link: Column) -> Column:
    """The address that a page's link leads to; null for other schemes and for places on the page itself."""
    folder = F.regexp_extract(F.concat(path(url), F.when(path(url) == "", "/").otherwise("")), "^.*/", 0)
    own = F.regexp_extract(link, "^[^?#]*", 0)
    return (F.when(link.rlike("^[?#]"), None)
            .when(link.startswith("//"), address(F.concat(F.lit("http:"), link)))
            .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), address(link))
            .otherwise(address(F.concat(F.lit("http://"), host(url), _without_dots(F.when(own.startswith("/"), own).otherwise(F.concat(folder, own)))))))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) addresses of the canonical links and page redirects that pages declare."""
    targets = F.explode(F.concat(F.regexp_extract_all(html, F.lit(_CANONICAL)), F.regexp_extract_all(html, F.lit(_REFRESH))))
    found = pages.where(F.col(html).rlike(r"(?i)\b(canonical|refresh)\b")).select(F.col(url).alias("_url"), targets.alias("_to"))
    links = found.select(address("_url").alias("source"), link_target("_url", F.col("_to")).alias("target"))
    return links.dropna().where("source <> target").distinct()


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (columns of these names are replaced).

    ``links`` has (source, target) addresses. Null and broken urls have an
    empty host and path, no alias and no rule, and are allowed.
    """
    row = F.struct(*(c for c in pages.columns if c not in ("host", "path", "rule", "verdict"))).alias("_row")
    judged = pages.select(row, host(url).alias("host"), path(url).alias("path"), address(url).alias("_address"))
    judged = judged.withColumn("_rule", fitting_rule(rules, "host", "path"))
    edge = F.struct("source", "target").alias("edge")
    alias = components(links.select(F.explode(F.array("source", "target")).alias("node"), edge))
    ends = alias.select("node", "component").withColumn("path", F.regexp_replace("node", "^[^/]*", ""))
    ends = ends.withColumn("host", F.regexp_extract("node", "^[^/]*", 0)).withColumn("_rule", fitting_rule(rules, "host", "path"))
    # "allow" sorts before "block", so the least verdict of a component gives allowed aliases precedence.
    decided = ends.groupBy("component").agg(F.min("_rule.verdict").alias("_theirs")).dropna()
    theirs = alias.join(decided, "component").select(F.col("node").alias("_address"), "_theirs")
    open_ = judged.where(F.col("_rule").isNull() & F.col("_address").isNotNull()).join(theirs, "_address", "left")
    settled = judged.where(F.col("_rule").isNotNull() | F.col("_address").isNull()).withColumn("_theirs", F.lit(None).cast("string"))
    return settled.unionByName(open_).select("_row.*", "host", "path", F.col("_rule.rule").alias("rule"),
                                             F.coalesce("_rule.verdict", "_theirs", F.lit("allow")).alias("verdict"))


def judged_pages(spark, location: str) -> DataFrame:
    """Every page's address, the rule that fits it and the verdict."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    return judge(pages.select("page_id", "url"), declared_links(pages), RULES).select("page_id", "host", "path", "rule", "verdict")

"""URL rules that also hold for a page's other addresses.

A page that redirects to another, or names another as its canonical address, is the same
page under two URLs. Such links join URLs to groups; a page without a rule of its own
takes the decision its group has, so that a blocked page cannot come back under a
second name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.components import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in small letters; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def address(url: Column) -> Column:
    """A URL as the name of a page: scheme and host in small letters, without fragment."""
    bare = F.regexp_replace(url, r"(?s)#.*$", "")
    origin = F.regexp_extract(bare, r"^[^/?#]*://[^/?#]*", 0)
    return F.concat(F.translate(origin, CAPITALS, SMALL), F.substr(bare, F.length(origin) + 1))


def _resolved(url: Column, target: Column) -> Column:
    """A link's target as a full URL, seen from the page ``url``."""
    origin = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*(?:[^?#]*/)?", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"^[^/?#]*:", 0), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .otherwise(F.concat(folder, F.when(folder.endswith("/"), "").otherwise("/"), target))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``source, target`` of the canonical links and immediate redirects written in the pages' HTML."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    tag = F.explode(tags).alias("tag")
    canonical = F.regexp_extract("tag", r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("tag", r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^"'\s>]+)""", 1)
    target = F.when(F.col("tag").rlike(r"""(?i)\srel\s*=\s*["']?canonical\b"""), canonical).when(
        F.col("tag").rlike(r"""(?i)\shttp-equiv\s*=\s*["']?refresh\b"""), refresh
    )
    found = pages.where(F.col("url").contains("://")).select("url", tag).withColumn("target", F.replace(target, F.lit("&amp;"), F.lit("&")))
    return found.where("target <> ''").select(F.col("url").alias("source"), _resolved(F.col("url"), F.col("target")).alias("target"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with the longest rule that fits ``host`` and ``path``: ``rule`` and ``rule_verdict``, else NULL.

    A rule fits its host and all subdomains if the path starts with the rule's. Rules are
    found by an equi-join on the ends of the host, as many labels long as the rules have,
    so their number may grow; each row is then reduced by itself, whatever its host.
    """
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    ends = F.expr(f"transform(sequence(1, least({deepest}, size(split(host, '[.]')))), i -> substring_index(host, '.', -i))")
    known = rules.select(
        F.col("host").alias("_end"), F.col("path").alias("_start"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("_rule"),
    )
    numbered = urls.withColumn("_row", F.monotonically_increasing_id()).withColumn("_end", F.explode(ends))
    fitting = numbered.join(known, (numbered["_end"] == known["_end"]) & F.startswith(F.col("path"), F.col("_start")), "left")
    best = fitting.groupBy("_row", *urls.columns).agg(F.max("_rule").alias("_rule"))
    return best.select(*urls.columns, F.col("_rule.rule").alias("rule"), F.col("_rule.verdict").alias("rule_verdict"))


def alias_verdicts(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``address, inherited``: what the rules say of the pages that share a group of links.

    In a group with a block, an explicit allow of any of its addresses takes precedence.
    """
    named = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")).where("a <> b")
    groups = connected_components(named)
    parts = groups.select("component", "node", url_host(F.col("node")).alias("host"), url_path(F.col("node")).alias("path"))
    judged = match_rules(parts, rules)
    decided = judged.groupBy("component").agg(F.min("rule_verdict").alias("inherited")).where("inherited IS NOT NULL")
    return groups.join(decided, "component").select(F.col("node").alias("address"), "inherited")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (``allow`` or ``block``), each host
    and path once; ``redirects`` holds URLs as ``source`` and ``target``, beside the links
    in the pages' HTML. The longest rule that fits decides. Pages without one follow their
    aliases: allowed if one is allowed explicitly, else blocked if one is blocked, else
    allowed. A NULL URL, or one without ``://``, has an empty host and path and no alias.
    Repeated rows and ids are judged one by one; other columns are ignored.
    """
    inherited = alias_verdicts(redirects.select("source", "target").unionByName(page_links(pages)), rules)
    url = F.col("url")
    urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), F.when(url.contains("://"), address(url)).alias("address")
    )
    judged = match_rules(urls, rules).join(inherited, "address", "left")
    return judged.select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "inherited", F.lit("allow")).alias("verdict")
    )

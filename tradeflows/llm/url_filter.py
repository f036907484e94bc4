"""Allow and block rules for web pages, carried over to the pages' aliases.

A page that redirects to a blocked page, or names it as its canonical address,
is the same content under another name.  Redirects and canonical links are read
as edges between addresses; addresses in one connected component are aliases,
and a page that no rule covers takes over the decision of its aliases.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflows.llm.components import connected_components
from tradeflows.runtime import small_side, stage_table

RULE_SCHEMA = "host string, path string, verdict string"

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def resolve_dots(url: Column) -> Column:
    """The url with the steps ``.`` and ``..`` of its path carried out, as a browser does before it asks for a page."""
    path = url_path(url)
    steps = F.split(path, "/")
    dots = F.element_at(steps, -1).isin(".", "..")
    kept = F.aggregate(
        F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    plain = F.concat(F.lit("/"), F.array_join(F.when(dots, F.concat(kept, F.array(F.lit("")))).otherwise(kept), "/"))
    site, rest = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)$", 1)
    return F.when(path.rlike(r"/\.\.?(/|\z)"), F.concat(site, plain, rest)).otherwise(url)


def page_address(url: Column) -> Column:
    """One spelling for all urls that ask a server for the same page.

    The host is in lower case, the steps ``.`` and ``..`` are carried out and what follows ``#`` is gone.  Text without ``://`` stays as it is.
    """
    plain = resolve_dots(F.regexp_replace(url, r"(?s)#.*$", ""))
    site, rest = F.regexp_extract(plain, r"(?s)^(.*?://[^/?]*)", 1), F.regexp_extract(plain, r"(?s)^.*?://[^/?]*(.*)$", 1)
    lowered = F.when(site.rlike("[A-Z]"), F.translate(site, string.ascii_uppercase, string.ascii_lowercase)).otherwise(site)
    return F.when(site == "", url).otherwise(F.concat(lowered, rest))


def alias_links(pages: DataFrame) -> DataFrame:
    """``url, target`` of each page's canonical link and page-level redirect.

    Relative targets are resolved against the page's address.
    """
    marked = pages.select("url", "html").where(
        F.col("url").isNotNull() & F.col("html").rlike(r"(?i)\bcanonical\b|\bhttp-equiv\b"))
    href = F.explode(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1)))
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    scheme = F.regexp_extract("url", r"^([^:]*:)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*/(?:[^?#]*/)?)", 1)
    target = (
        F.when(F.col("href").contains("://"), F.col("href"))
        .when(F.col("href").startswith("//"), F.concat(scheme, F.col("href")))
        .when(F.col("href").startswith("/"), F.concat(site, F.col("href")))
        .when(folder != "", F.concat(folder, F.col("href")))
        .otherwise(F.concat(site, F.lit("/"), F.col("href")))
    )
    return marked.select("url", href.alias("href")).where("href != ''").select("url", target.alias("target"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, rule_verdict`` of each distinct url that a rule covers.

    A rule covers its host and every subdomain when the url's path, as it stands, starts with the
    rule's path.  The longest rule wins; between equally long ones, an
    allowing rule, then the first in text order.
    """
    labels = F.split(url_host(F.col("url")), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size("labels")),
                           lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    hosts = (
        urls.select("url").where(F.col("url").contains("://"))
        .select("url", url_path(F.col("url")).alias("url_path"), labels.alias("labels"))
        .select("url", "url_path", F.explode(suffixes).alias("host"))
    )
    rule = F.concat("host", "path")
    best = F.min(F.struct((-F.length(rule)).alias("order"), F.col("verdict"), rule.alias("rule")))
    return (
        hosts.join(small_side(rules), "host").where(F.expr("startswith(url_path, path)"))
        .groupBy("url").agg(best.alias("best"))
        .select("url", "best.rule", F.col("best.verdict").alias("rule_verdict"))
    )


def alias_verdicts(links: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, alias_verdict`` of each linked address whose aliases include one that a rule covers.

    One explicitly allowed alias allows them all; otherwise one blocked alias blocks them all.
    """
    members = connected_components(links.select("url", "target"))
    covered = members.join(match_rules(members.select(F.col("node").alias("url")), rules), F.col("node") == F.col("url"))
    decided = covered.groupBy("component").agg(F.min("rule_verdict").alias("alias_verdict"))
    return members.join(decided, "component").select(F.col("node").alias("url"), "alias_verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page by the rules, then by its aliases.

    ``pages`` has ``page_id, url, html``; ``rules`` has ``host, path, verdict``
    with the verdicts ``allow`` and ``block``; ``redirects`` (``url, target``)
    adds redirects known from elsewhere, such as a crawler's log.  Other spellings
    of a page's address are aliases too (see ``page_address``).  Returns
    ``page_id, host, path, rule, verdict, decided_by`` for each row of
    ``pages``; ``decided_by`` is ``rule``, ``alias`` or ``default``.  A page that
    neither covers is allowed, as is one without a url.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    # Two spellings of one address are one node.
    links = stage_table(links.select(page_address(F.col("url")).alias("url"), page_address(F.col("target")).alias("target")), "alias-links")
    addresses = pages.select("page_id", "url", page_address(F.col("url")).alias("address"))
    respelled = addresses.where("url != address").select(F.col("address").alias("url")).distinct()
    judged = (
        addresses.join(match_rules(addresses.select("url").distinct(), rules), "url", "left")
        .join(alias_verdicts(links, rules).withColumnRenamed("url", "address"), "address", "left")
        .join(match_rules(respelled, rules).select(F.col("url").alias("address"), F.col("rule_verdict").alias("address_verdict")), "address", "left")
        .withColumn("alias_verdict", F.coalesce("alias_verdict", F.when(F.col("url") != F.col("address"), F.col("address_verdict"))))
    )
    return judged.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias")
        .otherwise("default").alias("decided_by"),
    )

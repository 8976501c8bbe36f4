"""Allow and block rules for URLs, carried over to the other addresses of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.llm.components import connected_components
from millstream.llm.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Tags that name another address of the page: a canonical link, and a redirect by refresh.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*["']?([^"'\s>]+)"""


def url_part(url: Column, part: int) -> Column:
    """The host (1), with A-Z in lower case, or the path (2) of a URL; empty for null and without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", part)
    return F.translate(found, CAPITALS, SMALL) if part == 1 else found


def url_query(url: Column) -> Column:
    """The query of a URL or relative link with its question mark, or an empty string."""
    return F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), r"^\?$", "")


def plain_address(url: Column) -> Column:
    """Where a site sends the variants of a URL: no scheme, ``www.`` or ``m.``, fragment, final slash or ``.html``.

    The query stays, as it often tells which page is meant.
    """
    host = F.regexp_replace(url_part(url, 1), r"^(www|m)\.", "")
    return F.concat(host, F.regexp_replace(url_part(url, 2), r"(/|\.html?)$", ""), url_query(url))


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    back = lambda taken: F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1)))
    step = lambda taken, s: F.when(s == "..", back(taken)).when(s == ".", taken).otherwise(F.array_append(taken, s))
    return F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")


def resolved(target: Column, url: Column) -> Column:
    """The whole URL that a link ``target`` on the page ``url`` leads to; null for links such as ``mailto:``."""
    scheme, host, path = F.regexp_extract(url, r"(?s)^(.*?)://", 1), url_part(url, 1), url_part(url, 2)
    folder = F.concat(F.regexp_replace(path, r"[^/]*$", ""), F.when(path == "", "/").otherwise(""))
    own = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    inside = F.when(own == "", path).when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    whole = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(~target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(scheme, F.lit("://"), host, inside))
    )
    query = F.when((own == "") & ~target.startswith("?"), url_query(url)).otherwise(url_query(target))
    return F.when(whole.isNotNull(), F.concat(F.lit("http://"), url_part(whole, 1), without_dots(url_part(whole, 2)), query))


def link_targets(pages: DataFrame) -> DataFrame:
    """url and target of the canonical links and refresh tags in ``pages`` (url, html).

    Relative targets are resolved against the page's URL.
    """
    pointed = F.array(*[F.regexp_extract("html", pattern, 1) for pattern in (CANONICAL, REFRESH)])
    named = pages.where(url_part(F.col("url"), 1) != "").select("url", F.explode(F.filter(pointed, lambda t: t != "")).alias("t"))
    whole = named.select("url", resolved(F.replace("t", F.lit("&amp;"), F.lit("&")), F.col("url")).alias("target"))
    return whole.where(url_part(F.col("target"), 1) != "").distinct()


def alias_links(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Links (a, b) from the URLs of ``pages`` to their plain address and to those of their ``targets`` (url, target)."""
    own = pages.where(url_part(F.col("url"), 1) != "").select(F.col("url").alias("a"), plain_address(F.col("url")).alias("b"))
    return own.unionByName(targets.select(F.col("url").alias("a"), plain_address(F.col("target")).alias("b"))).distinct()


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (host, path, ...) with ``matched``: rule and verdict of the longest of ``rules`` (host, path, verdict) that fits.

    A rule fits its host and all subdomains where the path begins with its own.
    Rules meet the distinct hosts, each under its parent domains, not every URL.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = urls.select("host").distinct().select("host", F.explode(parents).alias("parent"))
    named = rules.select(
        F.col("host").alias("parent"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "path", "verdict"
        ).alias("of_host"),
    )
    of_hosts = hosts.join(named, "parent").groupBy("host").agg(F.collect_set("of_host").alias("_rules"))
    fitting = F.filter("_rules", lambda r: F.col("path").startswith(r["path"]))
    return urls.join(of_hosts, "host", "left").withColumn("matched", F.array_max(fitting)).drop("_rules")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, url, host, path, rule and verdict (allow or block) of each row of ``pages`` (page_id, url, html).

    The longest fitting rule decides. Other pages follow the addresses they are
    linked with by redirects and canonical links, however indirectly: allowed if
    a rule allows one of these, else blocked if a rule blocks one, else allowed.
    Addresses that are only named by links count as well as rows of ``pages``.
    The scheme, ``www.`` or ``m.``, the fragment, a final slash and ``.html`` make
    no other address, but the query does: only links tell which queries don't matter.
    A null or unusual URL has an empty host and path and stands alone.
    """
    narrow = pages.select("page_id", "url", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
    own = match_rules(narrow, rules)
    targets = stored(link_targets(pages), "url-rules")
    groups = connected_components(alias_links(pages, targets)).withColumnRenamed("node", "url")
    own = stored(own.join(groups, "url", "left").withColumn("component", F.coalesce("component", "url")), "url-rules")
    target = F.col("target")
    named = targets.select("url", url_part(target, 1).alias("host"), url_part(target, 2).alias("path")).distinct()
    named = match_rules(named, rules).join(groups, "url", "left").withColumn("component", F.coalesce("component", "url"))
    verdicts = own.where("host != ''").select("component", "matched").unionByName(named.select("component", "matched"))
    told = verdicts.where("matched is not null").groupBy("component").agg(F.min("matched.verdict").alias("told"))
    return own.join(told, "component", "left").select(
        "page_id", "url", "host", "path", "matched.rule", F.coalesce("matched.verdict", "told", F.lit("allow")).alias("verdict")
    )

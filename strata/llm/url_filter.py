"""Allow and block rules for URLs, carried over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_TRACKING = r"(?<=[?&])(utm_[^=&]*|ref|fbclid|gclid)=[^&]*&?"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def settled_address(url: Column) -> Column:
    """The address that everyday redirects lead to: https, no ``www.``, tracking, fragment or last slash."""
    plain = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), _TRACKING, "")
    plain = F.regexp_replace(plain, r"[?&]$", "")
    return F.regexp_replace(F.regexp_replace(plain, r"^(?i)https?://(www\.)?", "https://"), r"(?<=[^/:])/$", "")


def completed(link: Column, url: Column) -> Column:
    """``link`` as a full address: what it leaves out is taken from the ``url`` of its page.

    Links with a scheme stay as they are.  ``.`` and ``..`` in a relative path are followed.
    """
    scheme, site = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    own, rest = path(url), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    given = F.regexp_extract(link, r"(?s)^[^?#]*", 0)
    parts = F.split(F.when(F.startswith(given, F.lit("/")), given).otherwise(F.concat(F.regexp_extract(own, r"(?s)^.*/", 0), given)), "/")
    parts = F.when(F.element_at(parts, -1).isin(".", ".."), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
    step = lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))
    # The part before the first slash is empty and stays out of what ".." can take away.
    first = F.when(parts[0] == "", 2).otherwise(1)
    whole = F.concat(F.lit("/"), F.array_join(F.aggregate(F.slice(parts, first, F.size(parts)), F.array().cast("array<string>"), step), "/"))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(site == "", F.lit(None))
        .when(F.startswith(link, F.lit("//")), F.concat(scheme, link))
        .when(given == "", F.concat(site, own, F.when(F.startswith(rest, F.lit("#")), F.regexp_extract(url, r"\?[^#]*", 0)).otherwise(F.lit("")), rest))
        .otherwise(F.concat(site, whole, rest))
    )


def redirect_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target``: each page's canonical link, if it names one, and its settled address."""
    declared = completed(F.nullif(F.regexp_extract(html, _CANONICAL, 1), F.lit("")), F.col(url))
    links = pages.select(F.col(url).alias("source"), F.explode(F.array(declared, settled_address(F.col(url)))).alias("target"))
    return links.where("source != target AND instr(source, '://') > 0 AND instr(target, '://') > 0")


def ruled(urls: DataFrame, rules: DataFrame, url: str) -> DataFrame:
    """The distinct hosts and paths of ``urls`` that a rule fits, with the longest such rule."""
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    places = urls.select(host(F.col(url)).alias("host"), path(F.col(url)).alias("path")).distinct()
    ends = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, longest + 1))))
    rule = rules.select(
        F.col("host").alias("end"),
        F.col("path").alias("below"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("fit"),
    )
    fits = places.withColumn("end", F.explode(ends)).join(rule, "end").where(F.startswith("path", "below"))
    best = fits.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    return best.select("host", "path", "fit.rule", F.col("fit.verdict").alias("ruled"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` holds ``host``, ``path``, ``verdict``: a rule fits its host and all subdomains
    where the path starts with the rule's, and the longest fitting rule decides.  A page that
    no rule fits takes the decision of its aliases, the URLs connected with it over ``links``
    (``source``, ``target``): allowed if a rule allows any of them, else blocked if a rule
    blocks any, else allowed.  Null URLs and those without ``://`` have an empty host and path
    and are allowed unless a rule fits.  Of two fitting rules of one length, the later by host and path decides, and
    of equal rules, block.  Existing columns of the added names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    node = lambda c: F.unhex(F.md5(F.col(c)))
    places = pages.select(url).unionAll(links.select("source")).unionAll(links.select("target"))
    decided = ruled(places, rules, url)
    groups = connected_components(links.select(node("source").alias("a"), node("target").alias("b")), "a", "b")
    ends = links.select(F.explode(F.array("source", "target")).alias("address")).distinct()
    ends = ends.select(node("address").alias("node"), host(F.col("address")).alias("host"), path(F.col("address")).alias("path"))
    by_group = (
        ends.join(decided, ["host", "path"]).join(groups, "node").groupBy("component")
        .agg(F.min("ruled").alias("alias_verdict"))  # "allow" sorts before "block"
    )
    aliases = groups.join(by_group, "component").select("node", "alias_verdict")
    # The pages' own columns travel as one, so that their names cannot clash.
    kept = [c for c in pages.columns if c not in added]
    out = pages.select(F.struct(*kept).alias("page"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), node(url).alias("node"))
    out = out.join(decided, ["host", "path"], "left").join(aliases, "node", "left")
    verdict = F.coalesce("ruled", "alias_verdict", F.lit("allow")).alias("verdict")
    return out.select(*(F.col("page")[c].alias(c) for c in kept), "host", "path", "rule", verdict)

"""Filtering pages by rules on their urls, with block decisions carried over to aliases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.text import bound
from riskframe.session import materialize


@dataclass(frozen=True)
class UrlRule:
    """Fits the host and all its subdomains, for urls whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("com", "/", True),
    UrlRule("example.com", "/en/", False),
    UrlRule("www.example.com", "/en/", True),
    UrlRule("net", "/es/", False),
    UrlRule("net", "/fr/", False),
)

#: Query parameters that say where a visitor came from, not which page is meant.
TRACKING = r"(?i)^(utm|utm_[^=]*|gclid|fbclid|msclkid)(=|$)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits the columns host and path, as a struct of name and allow; of equally long ones, one that allows."""
    found = [
        F.when(
            ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path)),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.allow).alias("allow")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), not r.allow, r.name))
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<name:string,allow:boolean>"))


def address(url: Column) -> Column:
    """The form in which links between pages meet; null without host.

    Host without ``www.``, path without dot segments and last slash, and the
    query without parameters that only track visits.
    """
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(_without_dots(path_of(url)), r"/+$", ""), _page_query(url)))


def _page_query(url: Column) -> Column:
    """The url's query from its ``?`` on, without tracking and empty parameters; empty if none is left."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(?:\?([^#]*))?", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)), "&")
    return F.when(query == "", "").otherwise(F.concat(F.when(kept == "", "").otherwise("?"), kept))


def _without_dots(path: Column) -> Column:
    """The path after ``.`` and ``..`` are followed."""
    up = lambda kept: F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda kept, step: F.when(step == ".", kept).when(step == "..", up(kept)).otherwise(F.concat(kept, F.array(step))),
    )
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(steps, "/")).otherwise(path)


def resolve(base: Column, target: Column) -> Column:
    """Absolute url of a link's target on a page with the url ``base``.

    Null if the target is empty or a place in the page itself, has a scheme
    without ``://`` such as ``mailto:``, or is relative and the base has no host.
    """
    origin = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.when(path_of(base) == "", "/").otherwise(F.regexp_replace(path_of(base), r"[^/]*$", ""))
    return (
        F.when(target.rlike(r"^(#|$)"), None)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (host_of(base) == ""), None)
        .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(F.startswith(target, F.lit("/")), F.concat(origin, target))
        .when(F.startswith(target, F.lit("?")), F.concat(origin, path_of(base), target))
        .otherwise(F.concat(origin, folder, target))
    )


def _unquoted(value: Column) -> Column:
    """The value without the quotes around it and white space at its ends."""
    return F.btrim(F.regexp_replace(value, r"""(?s)^(["'])(.*?)(?:\1.*)?$""", "$2"), F.lit(" \t\n\f\r"))


def _attribute(tag: Column, name: str) -> Column:
    """Value of a tag's attribute, with the character references that occur in urls replaced; empty without one."""
    value = _unquoted(F.regexp_extract(tag, rf"""(?i)[\s"'/]{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>][^\s>]*)""", 1))
    for char, word in (("/", "sol"), (":", "colon"), ("?", "quest"), ("=", "equals"), ("'", "apos"), ('"', "quot"), ("&", "amp")):
        value = F.regexp_replace(value, f"(?i)&(?:{word}|#0*{ord(char)}|#x0*{ord(char):x});", char)
    return value


def link_targets(url: Column, html: Column) -> Column:
    """Absolute urls of the page's canonical link and of its refresh redirect, as an array of those it has."""
    html = F.coalesce(html, F.lit(""))
    canonical = _attribute(F.regexp_extract(html, r"(?i)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)", 1), "href")
    content = _attribute(F.regexp_extract(html, r"(?i)(<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>)", 1), "content")
    refresh = _unquoted(F.regexp_extract(content, r"(?is)^\s*(?:[\d.]+\s*[;,\s]\s*(?:url\s*=\s*)?|[;,\s]*url\s*=\s*)(.*)", 1))
    declared = _attribute(F.regexp_extract(html, r"(?i)(<base\s[^>]*>)", 1), "href")
    start = bound(declared, lambda d: F.coalesce(resolve(url, d), url, F.lit("")))
    return F.array_compact(bound(start, lambda base: F.transform(F.array(canonical, refresh), lambda t: resolve(base, t))))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    The longest rule that fits a url decides.  Pages without a rule share the
    decision of their aliases: addresses connected by canonical links, by
    refresh redirects in the page, or by the crawler's log ``redirects``
    (url, target).  Relative targets start from the page's url, or from the
    base that the page declares.  If any alias is allowed by a rule the page is allowed, else
    if any is blocked it is blocked; pages without such aliases are allowed.

    Null urls and urls without ``://`` have an empty host and path, fit no
    rule and have no alias.  Repeated rows are judged alike; other columns are
    ignored.
    """
    url = F.col("url")
    read = materialize(
        pages.select(
            "page_id",
            host_of(url).alias("host"),
            path_of(url).alias("path"),
            address(url).alias("address"),
            F.transform(link_targets(url, F.col("html")), address).alias("targets"),
        ).withColumn("rule", rule_for(rules))
    )
    links = read.select(F.col("address").alias("a"), F.explode("targets").alias("b"))
    if redirects is not None:
        links = links.unionByName(redirects.select(address(url).alias("a"), address(resolve(url, F.col("target"))).alias("b")))
    aliases = connected_components(links).select(F.col("node").alias("address"), "component")
    ruled = read.where("rule is not null").groupBy("address").agg(F.max("rule.allow").alias("allow"))
    located = ruled.join(aliases, "address", "left").withColumn("component", F.coalesce("component", "address"))
    decided = located.groupBy("component").agg(F.max("allow").alias("shared"))

    open_pages = read.where("rule is null and address is not null").select("address").distinct()
    shared = (
        open_pages.join(aliases, "address", "left")
        .withColumn("component", F.coalesce("component", "address"))
        .join(decided, "component")
        .where("not shared")
        .select("address", F.lit(True).alias("blocked"))
    )
    verdict = F.coalesce(F.col("rule.allow"), ~F.coalesce("blocked", F.lit(False)))
    return read.join(shared, "address", "left").select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), F.when(verdict, "allow").otherwise("block").alias("verdict")
    )

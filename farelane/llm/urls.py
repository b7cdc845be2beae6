"""Allow or block pages by URL rules, and pass the decision on to their aliases.

Pages that redirect to each other or name the same canonical URL are one page under
several addresses.  Redirect and canonical links form a graph; a page that no
rule fits takes the decision of its component, where allow precedes block.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.components import connected_components


@dataclass(frozen=True)
class UrlRule:
    """A host with its subdomains, and the start of a path; ``verdict`` is allow or block."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or for no ``://``."""
    whole = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, whole, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, whole, 2)


def _fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _attribute(tag: str, name: str) -> Column:
    """An attribute's value as it stands in the tag; empty if there is none."""
    pattern = rf"""(?is)(?<![\w-]){name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))"""
    return F.concat(*[F.regexp_extract(tag, pattern, k) for k in (1, 2, 3)])


def _decoded(text: Column) -> Column:
    """Text with its character references, such as &amp; and &#38;, decoded."""
    names = F.from_json(F.lit(json.dumps({f"&{name}": sign for name, sign in html5.items() if name.endswith(";")})), "map<string,string>")

    def sign(piece: Column) -> Column:
        decimal = F.regexp_extract(piece, "^&#0*([0-9]{1,7});$", 1)
        hexadecimal = F.regexp_extract(piece, "^&#[xX]0*([0-9a-fA-F]{1,6});$", 1)
        code = F.when(decimal != "", decimal.try_cast("long")).when(hexadecimal != "", F.conv(hexadecimal, 16, 10).try_cast("long"))
        known = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        return (
            F.when(~piece.startswith("&"), piece)
            .when(known, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
            .otherwise(F.coalesce(F.try_element_at(names, piece), piece))
        )

    pieces = F.regexp_extract_all(text, F.lit("&#?[0-9a-zA-Z]+;|[^&]+|&"), F.lit(0))
    return F.when(F.contains(text, F.lit("&")), F.array_join(F.transform(pieces, sign), "")).otherwise(text)


def _address(url: Column) -> Column:
    """A URL without its fragment, with scheme and host in lower case."""
    whole = F.regexp_replace(url, "(?s)#.*", "")
    site = F.regexp_extract(whole, "^[^:/?]*://[^/?]*", 0)
    return F.concat(F.translate(site, string.ascii_uppercase, string.ascii_lowercase), F.substring(whole, F.length(site) + 1, F.length(whole)))


def _without_dots(url: Column) -> Column:
    """A URL whose path has no steps . and .. left."""
    pattern = r"(?s)^([^:/?#]*://[^/?#]*)/([^?#]*)(.*)$"
    path = F.regexp_extract(url, pattern, 2)
    steps = F.split(F.regexp_replace(path, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    none = F.array().cast("array<string>")
    kept = F.aggregate(
        steps,
        none,
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(step))),
    )
    plain = F.concat(F.regexp_extract(url, pattern, 1), F.lit("/"), F.array_join(kept, "/"), F.regexp_extract(url, pattern, 3))
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), plain).otherwise(url)


def _resolved(target: Column, base: Column) -> Column:
    """The full URL that a link on a page with URL ``base`` points to, with any steps . and .. in it."""
    target = F.regexp_replace(F.trim(F.regexp_replace(target, r"[\t\r\n]", "")), "(?s)#.*", "")
    base = F.regexp_replace(base, "(?s)#.*", "")
    site = F.regexp_extract(base, "^[^:/?]*://[^/?]*", 0)
    page = F.regexp_extract(base, "(?s)^[^?]*", 0)
    folder = F.when(page == site, F.concat(site, F.lit("/"))).otherwise(F.regexp_extract(page, "(?s)^.*/", 0))
    return (
        F.when(target.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^[^:]*:", 0), target))
        .when(target == "", base)
        .when(target.startswith("?"), F.concat(page, target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(folder, target))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Canonical links and redirects of pages as ``a`` (the page's URL) and ``b`` (the full URL where it points)."""
    tags = F.regexp_extract_all(html_col, F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b")
    refresh = F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b")
    # After the seconds, the address may follow url= and stand in quotes.
    after = r"""(?is)^\s*[0-9.]*[\s;,]+(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|([^"'].*))"""
    address = F.concat(*[F.regexp_extract("b", after, k) for k in (1, 2, 3)])

    def once(value: Column) -> Column:
        """A value that later steps read, where a plain column's expression would be copied into each of them."""
        return F.explode(F.array(value)).alias("b")

    return (
        pages.where(F.col(html_col).rlike(r"(?i)canonical|http-equiv\s*=\s*[\"']?refresh"))
        .select(F.col(url_col).alias("a"), F.explode(tags).alias("tag"))
        .where(F.col("a").isNotNull() & (canonical | refresh))
        .select("a", canonical.alias("canonical"), once(F.when(canonical, _attribute("tag", "href")).otherwise(_attribute("tag", "content"))))
        .select("a", "canonical", once(_decoded(F.col("b"))))
        .select("a", once(F.when(F.col("canonical"), F.col("b")).otherwise(address)))
        .where("b <> ''")
        .select("a", once(_resolved(F.col("b"), F.col("a"))))
        .select("a", once(_without_dots(F.col("b"))))
        .where(F.col("b").rlike("^[a-zA-Z][a-zA-Z0-9+.-]*://"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Return ``id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    The longest fitting rule decides.  Else an allow rule on any alias allows the page,
    a block rule on any alias blocks it, and a page without either is allowed.
    ``links`` has pairs of equivalent full URLs as ``a`` and ``b``; they need not be pages.
    URLs that differ in their fragment alone are one.
    The rules are compiled into one expression, so they are meant to be a list of hundreds.
    """
    host, path = url_parts(F.col("url"))
    judged = (
        pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"))
        .withColumns({"host": host, "path": path})
        .withColumn("found", _fitting_rule(F.col("host"), F.col("path"), rules))
    )
    aliases = connected_components(links.select(_address(F.col("a")).alias("a"), _address(F.col("b")).alias("b")))
    aliases = aliases.union(aliases.select("component", "component")).distinct()
    host, path = url_parts(F.col("node"))
    decisions = aliases.groupBy("component").agg(F.min(_fitting_rule(host, path, rules)["verdict"]).alias("passed_on"))
    passed_on = aliases.join(decisions, "component").where("passed_on is not null").select(F.col("node").alias("address"), "passed_on")
    return judged.withColumn("address", _address(F.col("url"))).join(passed_on, "address", "left").select(
        "id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "passed_on", F.lit("allow")).alias("verdict")
    )

"""URL rules with decisions carried over between addresses of one page.

Redirects and canonical links say that two addresses lead to the same page.
The connected components of these links are groups of aliases; a block that a
rule gives one alias holds for all of them, unless a rule allows an address
explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.components import connected_components
from wickline.llm.tables import materialised

#: (verdict, host, path): a rule fits its host and all subdomains where the path starts with the rule's.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url=([^"'\s>]+)"""


def url_host(url: str | Column) -> Column:
    """The host of a URL with A-Z lower-cased; empty without a scheme or for NULL."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """The path of a URL up to its query or fragment; empty without a scheme or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: str | Column) -> Column:
    """What names a page among aliases: host and path without scheme, leading ``www.``, query, fragment or last slash.

    NULL for a URL without a host.
    """
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")))


def fitting_rule(host: str, path: str, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Name and verdict of the longest fitting rule, or NULL; a block wins over an allow of the same name."""
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0] == "allow"))
    cases = [
        F.when(
            ((F.col(host) == of) | F.endswith(F.col(host), F.lit("." + of))) & F.startswith(F.col(path), F.lit(start)),
            F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, of, start in ranked
    ]
    return F.coalesce(*cases) if cases else F.lit(None).cast("struct<rule:string,verdict:string>")


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Pairs of addresses (``left``, ``right``) that canonical links and redirects in pages make aliases.

    All links of a page count. Targets without a scheme are taken as paths of the
    page's own host.
    """
    every = [F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(p), F.lit(1)) for p in (CANONICAL_LINK, REDIRECT)]
    targets = F.array_distinct(F.concat(*every))
    found = pages.select(F.col(url).alias("_url"), F.explode(targets).alias("_to")).where("_to != ''")
    own = F.concat(F.lit("http://"), url_host("_url"), F.lit("/"), F.ltrim(F.col("_to"), F.lit("/")))
    full = (
        F.when(F.col("_to").startswith("//"), F.concat(F.lit("http:"), "_to"))
        .when(F.col("_to").contains("://"), F.col("_to"))
        .otherwise(own)
    )
    return found.select(address("_url").alias("left"), address(full).alias("right")).dropna().where("left != right")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages by ``url``.

    A page's own longest rule decides. Without one, the page is blocked if a
    rule blocks any of its aliases and none explicitly allows one; else it is
    allowed. Pages without a host are allowed. Columns of these names are replaced.
    """
    own = (
        pages.drop("host", "path", "rule", "verdict")
        .withColumns({"host": url_host("url"), "path": url_path("url"), "_address": address("url")})
        .withColumn("_fit", fitting_rule("host", "path", rules))
    )
    groups = materialised(connected_components(links, "left", "right"), "aliases")
    group = F.coalesce("component", "_address")
    verdicts = (
        own.where("_address IS NOT NULL AND _fit IS NOT NULL")
        .join(groups, F.col("_address") == F.col("node"), "left")
        .groupBy(group.alias("_group"))
        .agg((F.bool_or(F.col("_fit.verdict") == "block") & ~F.bool_or(F.col("_fit.verdict") == "allow")).alias("_bad"))
        .where("_bad")
    )
    return (
        own.join(groups, F.col("_address") == F.col("node"), "left")
        .withColumn("_group", group)
        .drop("node", "component")
        .join(verdicts, "_group", "left")
        .withColumns(
            {
                "rule": F.col("_fit.rule"),
                "verdict": F.coalesce("_fit.verdict", F.when(F.col("_bad"), "block"), F.lit("allow")),
            }
        )
        .drop("_group", "_address", "_fit", "_bad")
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict for every page, with aliases from the links in all pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    judged = judge_urls(pages.select("page_id", "url"), alias_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")

"""URL filtering by rules, and by trust and distrust spread over the links between hosts.

A URL that a rule fits gets that rule's verdict. Any other is judged by its host. Trust starts
at the hosts of allow rules and follows links, as in PageRank personalised to them: what a
trusted host links to is likely good. Distrust starts at the hosts of block rules and follows
links backwards: who links to a blocked host is likely bad. Only what links bring a host counts,
since its rules speak for some of its paths alone. A host that gets more distrust than trust,
and at least ``threshold`` of it, is blocked. Both are measured in what one seed starts with, so
that a host's verdict doesn't depend on how many seeds there are elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import materialize, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rule as host and path, and its verdict.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule fits its host and all subdomains where the path begins with the rule's. Of rules
    of one length the first in ``rules`` wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, says in sorted(reversed(rules), key=lambda pair: len(pair[0])):
        rule_host, slash, rule_path = name.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        fits = fits & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Distinct links (``src``, ``dst``) from a page's host to other hosts, in its HTML."""
    links = pages.select(
        host_and_path(url)[0].alias("src"), F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("dst")
    )
    links = links.withColumn("dst", F.translate("dst", UPPER, LOWER))
    return links.filter("src <> '' and src <> dst").distinct()


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """``trust`` and ``distrust`` by host, spread from ``seeds`` (``host``, ``kind``) for ``rounds`` rounds.

    Every seed starts with 1 of its kind. A host passes on ``damping``
    of what it has, in equal parts. The result is what links bring in the last round; hosts that
    they never reach are absent.
    """
    both = links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to")).union(
        links.select(F.lit("distrust"), "dst", "src")
    )
    ways = both.groupBy("kind", "host").agg(F.count(F.lit(1)).alias("ways"))
    steps = materialize(both.join(ways, ["kind", "host"]))
    start = materialize(seeds.select("kind", "host", F.lit(1.0).alias("rank")))
    ranks = start
    for turn in range(rounds):
        moved = ranks.join(steps, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("rank") * damping / F.col("ways")).alias("rank")
        )
        if turn < rounds - 1:
            moved = moved.union(start.withColumn("rank", F.col("rank") * (1 - damping)))
        ranks = materialize(moved.groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
    return ranks.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")]
    )


def judge(
    pages: DataFrame,
    id_col: str = "page_id",
    url: str = "url",
    html: str = "html",
    rules: Sequence[tuple[str, str]] = RULES,
    threshold: float = 1e-6,
) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page, repeated rows included.

    A host is a seed of trust (distrust) if an allow (block) rule decides one of its pages. URLs
    without a host, and hosts without links, are allowed where no rule decides.
    """
    host, path = host_and_path(url)
    parts = pages.select(id_col, host.alias("host"), path.alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumns({"rule": rule, "says": says})
    seeds = ruled.filter("says is not null").select(
        "host", F.when(F.col("says") == "allow", "trust").otherwise("distrust").alias("kind")
    )
    ranks = spread(host_links(pages, url, html), seeds.distinct())
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    bad = (distrust >= threshold) & (distrust > trust)
    return ruled.join(ranks, "host", "left").select(
        id_col,
        "host",
        "path",
        "rule",
        F.coalesce("says", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl or keep each page, by the standing rules and its host's links."""
    return judge(read_table(spark, tables_dir, "pages"))

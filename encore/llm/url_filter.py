"""URL filtering by rules and by trust that spreads over the links between hosts.

A rule names a host, all its subdomains included, and the beginning of a path;
the longest rule that fits a URL decides. Where none fits, the host decides.
Trust starts at trusted hosts and follows links forward (a personalised
PageRank); distrust starts at every known host of a blocked site, whatever its
suffix and subdomain, and follows links backward, to those who link to them.
Trust also passes both ways between a host and the site it is a subdomain of;
distrust only passes down, as a site's other subdomains are not to blame for
one. Everything is joins and sums over a table of host links.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import checkpointed, table_path


class Rule(NamedTuple):
    """Allow or block what lies under a host and the beginning of a path."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
#: Sites known for advertising, gambling, pharmacy spam and adult content, under any suffix.
BLOCKED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
TRUSTED_SITES = ("example.net", "org")

#: A domain name has at most 253 characters and so 127 labels. Longer hosts are judged too, but no domain is longer.
MOST_LABELS = 127

DAMPING = 0.85
#: Scores are final once less than this share of all trust, or distrust, is still to be passed on.
TOLERANCE = 0.01
#: A host of no blocked site is blocked if its distrust is over its trust and over so many times an even share.
LEAST_DISTRUST = 0.25

_LINKED_HOST = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'<>\s]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the path, query or fragment; empty without `://`."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _most_labels(hosts: Iterable[str]) -> int:
    return max((host.count(".") + 1 for host in hosts), default=1)


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _first(host: Column, n: Column) -> Column:
    """The first n labels of a host, or the last ones if n is negative."""
    return F.call_function("substring_index", host, F.lit("."), n)


def _parents(host: Column, most: int = MOST_LABELS) -> Column:
    """The host and the domains above it, a.b.c, b.c and c, as far as they have at most `most` labels."""
    return F.transform(F.sequence(F.least(F.lit(most), _labels(host)), F.lit(1), F.lit(-1)), lambda n: _first(host, -n))


def _constants(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of constants that Spark makes by itself, without Python workers."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(values))


def host_links(pages: DataFrame, sites: tuple[str, ...]) -> DataFrame:
    """Links between hosts with their weight: (src, dst, weight, down).

    Hyperlinks count once per page and target. A host and the nearest domain
    above it that is a host itself, or one of `sites`, are linked both ways;
    `down` marks the link from the site to its subdomain.
    """
    spark = pages.sparkSession
    found = pages.select(url_host(F.col("url")).alias("src"), F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)).alias("to"))
    links = found.select("src", F.explode("to").alias("dst")).select("src", lower_ascii(F.col("dst")).alias("dst"))
    links = links.where("src <> dst and src <> ''").groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select(url_host(F.col("url")).alias("host")).where("host <> ''").distinct()
    known = hosts.union(_constants(spark, [(x,) for x in sites], "host: string")).distinct()
    above = known.select(F.col("host").alias("src"), F.posexplode(_parents(F.col("host"))).alias("up", "host")).where("src <> host")
    above = above.join(known, "host").groupBy("src").agg(F.min_by("host", "up").alias("dst"))
    above = above.select("src", "dst", F.lit(1.0).alias("weight"), F.lit(False).alias("down"))
    below = above.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit(True).alias("down"))
    return links.withColumn("down", F.lit(False)).union(above).union(below)


def hosts_of_sites(hosts: DataFrame, sites: tuple[str, ...]) -> DataFrame:
    """Those of `hosts` (host) in which one of `sites` stands as whole labels, once each."""
    names = "|".join(map(re.escape, sites)) or "(?!)"  # without sites, nothing fits
    listed = F.rlike("host", F.lit(rf"(?:^|[.:])(?:{names})(?:[.:]|$)"))
    return hosts.groupBy("host").agg(F.bool_or(listed).alias("listed")).where("listed").select("host")


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank from `seeds` (host) along (src, dst, weight): (kind, host, score); hosts out of reach have no row.

    If both tables have a column `kind`, each kind has its own ranks, and all take
    their steps together. What a step passes on is added to the scores and passed
    on in the next one, until what is left could change all scores of a kind
    together by less than TOLERANCE. A link from each host to itself keeps its
    score, so that a step is one join and one sum.
    """
    if "kind" not in links.columns:
        links, seeds = (x.withColumn("kind", F.lit("")) for x in (links, seeds))
    first = seeds.groupBy("kind").agg((F.lit(1 - DAMPING) / F.count("*")).alias("passed"))
    scores = checkpointed(seeds.join(first, "kind").select("kind", "host", "passed", F.col("passed").alias("score")))
    out = links.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    shares = links.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total") * DAMPING).alias("share"), F.lit(0.0).alias("kept"))
    ends = links.select("kind", F.explode(F.array("src", "dst")).alias("host")).union(scores.select("kind", "host")).distinct()
    shares = shares.union(ends.select("kind", "host", "host", F.lit(0.0), F.lit(1.0)))
    shares = checkpointed(shares.groupBy("kind", F.col("src").alias("host"), "dst").agg(F.sum("share").alias("share"), F.sum("kept").alias("kept")))
    left = 1.0
    while left > TOLERANCE:
        for _ in range(4):
            passed = F.col("passed") * F.col("share")
            moved = scores.join(shares, ["kind", "host"]).select("kind", F.col("dst").alias("host"), passed.alias("passed"), (passed + F.col("score") * F.col("kept")).alias("score"))
            scores = moved.groupBy("kind", "host").agg(F.sum("passed").alias("passed"), F.sum("score").alias("score"))
        scores = checkpointed(scores)
        left = (scores.groupBy("kind").agg(F.sum("passed").alias("passed")).agg(F.max("passed")).first()[0] or 0.0) * DAMPING / (1 - DAMPING)
    return scores.where("score > 0").select("kind", "host", "score")


def judge_hosts(pages: DataFrame, trusted: tuple[str, ...] = TRUSTED_SITES, blocked: tuple[str, ...] = BLOCKED_SITES) -> DataFrame:
    """Return (host, trust, distrust, verdict) for every host of `pages` (url, html)."""
    links = checkpointed(host_links(pages, trusted))
    back = links.where("not down").select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    hosts = checkpointed(pages.select(url_host(F.col("url")).alias("host")).distinct())
    listed = checkpointed(hosts_of_sites(hosts.union(links.select("dst")), blocked))
    seeds = _constants(pages.sparkSession, [("trust", x) for x in trusted], "kind: string, host: string")
    scores = spread(
        links.select(F.lit("trust").alias("kind"), "src", "dst", "weight").union(back),
        seeds.union(listed.select(F.lit("distrust"), "host")),
    )
    scores = scores.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == x, F.col("score"))).alias(x) for x in ("trust", "distrust")))
    hosts = hosts.join(scores, "host", "left").join(listed.withColumn("listed", F.lit(True)), "host", "left")
    hosts = checkpointed(hosts.na.fill(0.0, ["trust", "distrust"]).na.fill(False, ["listed"]))
    even = hosts.agg(F.lit(LEAST_DISTRUST) / F.greatest(F.count("*"), F.lit(1))).scalar()
    bad = F.col("listed") | (F.col("distrust") > F.col("trust")) & (F.col("distrust") > even)
    return hosts.withColumn("verdict", F.when(bad, "block").otherwise("allow")).drop("listed")


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, trusted: tuple[str, ...] = TRUSTED_SITES, blocked: tuple[str, ...] = BLOCKED_SITES) -> DataFrame:
    """Judge every page's URL: (page_id, host, path, rule, verdict).

    Takes `page_id`, `url` and `html`; other columns are ignored. `rule` is the
    longest rule that fits, as host and path, or null; `verdict` is the rule's,
    or else the host's. A null URL or one without `://` has an empty host and
    path, which no rule fits and no link reaches: it is allowed. Repeated rows
    each get their verdict, and an empty table gives no rows.
    """
    spark = pages.sparkSession
    hosts = judge_hosts(pages, trusted, blocked).select("host", F.col("verdict").alias("host_verdict"))
    listed = _constants(spark, [*rules], "rule_verdict: string, rule_host: string, rule_path: string")
    fitting = hosts.select("host", F.explode(_parents(F.col("host"), _most_labels([x.host for x in rules]))).alias("rule_host")).join(listed, "rule_host")
    rule = F.struct((-F.length(F.concat("rule_host", "rule_path"))).alias("order"), "rule_host", "rule_path", "rule_verdict")
    fitting = fitting.groupBy("host").agg(F.array_sort(F.collect_list(rule)).alias("rules"))
    hosts = checkpointed(hosts.join(fitting, "host", "left"))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    first = F.get(F.filter("rules", lambda x: F.startswith(F.col("path"), x["rule_path"])), F.lit(0))
    urls = urls.join(hosts, "host", "left").withColumn("first", first)
    return urls.select(
        "page_id", "host", "path",
        F.concat("first.rule_host", "first.rule_path").alias("rule"),
        F.coalesce("first.rule_verdict", "host_verdict").alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    return filter_urls(spark.read.parquet(table_path(tables_dir, "pages")))

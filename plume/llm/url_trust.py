"""URL filters: rules for hosts and paths, and trust that spreads over links for everything else.

Hosts are nodes of a graph. Trust starts at hosts whose pages the rules allow and follows links. Distrust
starts at hosts whose pages they block and runs against the links, since whoever links to a bad host is
suspect. Both are personalised PageRank. A page without a rule is blocked if its host has more distrust
than trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plume.llm.tables import read_table, stored

# (verdict, host, path): a rule fits its host and all subdomains, for paths that start with its own.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

DAMPING = 0.85
ROUNDS_PER_CHECKPOINT = 5

# Scores are spread until no more than this share of them is still on its way.
TOLERANCE = 0.01

# A host belongs with its parent domain as much as one link each way would say.
PARENT_LINKS = 1

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty without `://`."""
    host = F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _CAPITALS, _CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL, up to its query or fragment; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: str, path: str, rules: list[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null for both without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == domain) | F.col(host).endswith(f".{domain}")) & F.col(path).startswith(start)
        rule = F.when(fits, F.lit(domain + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): links between different hosts, and hosts with their parent domains.

    `pages` holds host and html. A parent domain has at least two names, such as example.org.
    """
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))))
    linked = (
        found.select("source", F.translate("col", _CAPITALS, _CAPITALS.lower()).alias("target"))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    hosts = linked.select("target").union(pages.select("host")).toDF("source").distinct()
    parent = F.regexp_extract("source", r"\A[^.]+\.([^.]+\..+)\z", 1)
    up = hosts.select("source", parent.alias("target"), F.lit(PARENT_LINKS).cast("long").alias("weight")).filter("target <> ''")
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    every = linked.union(up).union(down).filter("source <> target and source <> '' and target <> ''")
    return every.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of every `kind` on its own: (kind, host, score).

    It starts at `seeds` (kind, host, seed), whose weights are brought to 1 for each kind, and follows `links`
    (kind, source, target, weight) until the scores settle and every host that links lead to is reached, however
    far away. What reaches a host without links onward is not passed on.
    """
    # One row for each kind.
    totals = F.broadcast(seeds.groupBy("kind").agg(F.sum("seed").alias("total")))
    start = stored(seeds.join(totals, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("score")))
    onward = links.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    share = (F.col("weight") / F.col("all")).alias("share")
    shares = stored(links.join(onward, ["kind", "source"]).select("kind", "source", "target", share))
    scores, reached, moving = start, -1, 1.0
    while True:
        for _ in range(ROUNDS_PER_CHECKPOINT):
            passed = shares.join(scores.withColumnRenamed("host", "source"), ["kind", "source"]).select(
                "kind", F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")
            )
            back = start.withColumn("score", F.col("score") * (1 - DAMPING))
            scores = passed.unionByName(back).groupBy("kind", "host").agg(F.sum("score").alias("score"))
            moving *= DAMPING
        scores = stored(scores)
        before, reached = reached, scores.count()
        if reached == before and moving <= tolerance or reached == 0:
            return scores


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page (page_id, url, html).

    Pages without a host, and hosts that neither trust nor distrust reaches, are allowed.
    """
    placed = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = rule_for("host", "path", rules)
    ruled = placed.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("by_rule"))
    links = stored(host_links(placed))
    seeds = ruled.filter("by_rule is not null").groupBy(F.col("by_rule").alias("kind"), "host").agg(F.count(F.lit(1)).alias("seed"))
    against = links.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    scores = spread(links.select(F.lit("allow").alias("kind"), "*").unionByName(against), seeds)
    judged = scores.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(0.0)).alias("distrust"),
    )
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return ruled.join(judged, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"), "trust", "distrust"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"))

"""Allowing or blocking URLs by rules and by trust passed along links.

A rule is a host with a path (``example.net/en/``); it fits the host and all its
subdomains where the URL's path starts with the rule's, and the longest fitting
rule decides. Hosts that no rule decides are judged by the link graph: trust flows
from hosts with allowed pages to the hosts they link to (PageRank that restarts at
the trusted seeds), and distrust flows from hosts with blocked pages backwards to
the hosts that link to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.columns import col
from sheetlens.session import materialize

FOLLOW = 0.85
ROUNDS = 20
# A host is blocked when its distrust exceeds its trust by at least this much; a
# host whose pages are all blocked and that no link joins has a distrust of 1.
MIN_DISTRUST = 0.5

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), *_LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _own_and_parents(host: Column) -> Column:
    """A host and the domains it belongs to: a.b.c, b.c, c."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _rules_by_host(hosts: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """The rules that can fit each host: ``host, rules``, the longest rule first."""
    rows = [(r.split("/", 1)[0].lower(), "/" + r.split("/", 1)[1], r, v) for v, rs in (("allow", allow), ("block", block)) for r in rs]
    rules = hosts.sparkSession.createDataFrame(rows, "rule_host string, starts string, rule string, verdict string")
    fitting = hosts.select("host", F.explode(_own_and_parents(F.col("host"))).alias("rule_host")).join(rules, "rule_host")
    ranked = F.struct(F.length("rule").alias("size"), "starts", "rule", "verdict")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_list(ranked), asc=False).alias("rules"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Distinct links between different hosts: ``src, dst``."""
    target = F.explode(F.array_distinct(F.regexp_extract_all(col(html_col), F.lit(r"(?i)href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'<>\s]+)"), F.lit(1))))
    links = pages.select(url_host(col(url_col)).alias("src"), target.alias("dst")).withColumn("dst", F.translate("dst", *_LOWER))
    return links.where("src != '' and src != dst").distinct()


def spread(links: DataFrame, seeds: DataFrame, follow: float = FOLLOW, rounds: int = ROUNDS) -> DataFrame:
    """PageRank that restarts at ``seeds`` (``host, weight``): ``host, rank``.

    A host passes its rank in equal parts to the hosts it links to. Each round adds
    what has come one link further; it stops early when nothing flows. Ranks are
    scaled so that a seed of weight 1 without links into it has rank 1.
    """
    degree = links.groupBy("src").agg(F.count("*").alias("degree"))
    weighted = materialize(links.join(degree, "src").select("src", "dst", (F.lit(follow) / F.col("degree")).alias("part")), "host-links")
    flow = seeds.select("host", F.col("weight").alias("rank"))
    total = flow
    if weighted.isEmpty():
        return total
    for _ in range(rounds):
        moved = flow.join(weighted, flow["host"] == weighted["src"]).groupBy(F.col("dst").alias("host")).agg(F.sum(F.col("rank") * F.col("part")).alias("rank"))
        flow = materialize(moved, "flow")
        if flow.isEmpty():
            break
        total = total.unionByName(flow)
    return total.groupBy("host").agg(F.sum("rank").alias("rank"))


def judge_urls(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], url_col: str = "url", html_col: str = "html", min_distrust: float = MIN_DISTRUST
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to every page.

    ``rule`` is the rule that decided, or null where the hosts' ranks did. A host's
    seed weight is the share of its pages that rules allow or block. A URL that is
    null or has no ``://`` has an empty host, which belongs to nobody and is
    allowed. All other columns stay; ones that bear an added name are replaced.
    """
    added = ("host", "path", "rule", "trust", "distrust", "verdict")
    kept = [c for c in pages.columns if c.lower() not in added]
    seen = pages.select(url_host(col(url_col)).alias("host"), url_path(col(url_col)).alias("path"))
    counted = materialize(seen.groupBy("host").count(), "hosts")
    rules = materialize(_rules_by_host(counted, allow, block), "host-rules")

    def deciding(table: DataFrame) -> DataFrame:
        fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["starts"]))
        return table.join(rules, "host", "left").withColumn("_rule", F.get(fits, F.lit(0))).drop("rules")

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("_rule.verdict") == verdict, 1.0).otherwise(0.0))

    seeds = materialize(deciding(seen).groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "seeds")
    links = materialize(host_links(pages, url_col, html_col), "links")
    trust = spread(links, seeds.select("host", F.col("allowed").alias("weight")).where("weight > 0"))
    distrust = spread(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), seeds.select("host", F.col("blocked").alias("weight")).where("weight > 0"))
    ranks = counted.select("host").join(trust.withColumnRenamed("rank", "trust"), "host", "left")
    ranks = materialize(ranks.join(distrust.withColumnRenamed("rank", "distrust"), "host", "left").na.fill(0.0), "ranks")

    held = pages.select(F.struct(*[col(c) for c in kept]).alias("_page"), url_host(col(url_col)).alias("host"), url_path(col(url_col)).alias("path"))
    judged = deciding(held).join(ranks, "host", "left")
    by_links = F.when((F.col("host") != "") & (F.col("distrust") - F.col("trust") >= min_distrust), "block").otherwise("allow")
    return judged.select(
        *[col("_page")[c].alias(c) for c in kept],
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        "trust",
        "distrust",
        F.coalesce("_rule.verdict", by_links).alias("verdict"),
    )

"""Allow or block web addresses by rules and, where none fits, by how hosts link to each other."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitrelay.session import cut_lineage

_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*([a-z][a-z0-9+.-]*://[^"'\s>]+)"""
# Steps between written tables: bounds what a lost executor costs and how long plans get.
_STEPS_PER_TABLE = 5


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#`` in lower case, then up to ``?`` or ``#``.

    Both are empty for NULL and for text without ``://``.
    """
    host, path = (F.coalesce(F.regexp_extract(url, _URL, group), F.lit("")) for group in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` for each link with a full address in ``html``."""
    return pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))


def host_edges(links: DataFrame) -> DataFrame:
    """``(source, target, links)``: number of links from one host to another, without links to itself."""
    hosts = links.select(host_and_path(F.col("url"))[0].alias("source"), host_and_path(F.col("target"))[0].alias("target"))
    return (hosts.where("source <> '' AND target <> '' AND source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """Personalised PageRank: ``(kind, host, score)`` of all hosts that the seeds reach.

    ``edges(kind, source, target, links)`` holds one graph per kind and
    ``seeds(kind, host, weight)`` its starting points, whose weights are scaled to a
    sum of 1.  At each step a host passes ``damping`` of its score along its edges, in
    proportion to their links; seeds get the rest anew.  Hosts without edges pass
    nothing on, which scales all scores of a kind alike.

    Scores of all kinds move in one join per step, summed by target before they
    are shuffled.  They are written every few steps.
    """
    sources = edges.groupBy("kind", F.col("source").alias("host")).agg(F.sum("links").alias("all_links"))
    edges = cut_lineage(edges.withColumnRenamed("source", "host").join(sources, ["kind", "host"]).select(
        "kind", "host", "target", (damping * F.col("links") / F.col("all_links")).alias("share")), "host_edges")
    totals = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = cut_lineage(seeds.join(totals, "kind").select(
        "kind", "host", (F.col("weight") / F.col("total")).alias("score")), "host_seeds")
    anew = seeds.withColumn("score", (1 - damping) * F.col("score"))
    scores = seeds
    for step in range(1, steps + 1):
        passed = scores.join(edges, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = passed.unionByName(anew).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % _STEPS_PER_TABLE == 0 or step == steps:
            scores = cut_lineage(scores, "host_scores")
    return scores


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[UrlRule], max_distrust: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule``, ``verdict`` and ``distrust`` of every page.

    Without a rule the host decides.  Trust spreads along ``links(url, target)`` from
    hosts with allowed pages; distrust spreads against them from hosts with blocked
    pages, to those that link there.  A host is blocked if distrust is more than
    ``max_distrust`` of the two together.  Hosts that neither reaches, NULL addresses
    and text that is no address are allowed.  ``distrust`` is NULL for them.

    Repeated pages are judged one by one.  ``rules`` are tested in turn on every
    page, so they should be hundreds at most; of equally long ones the first wins.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for each in sorted(reversed(rules), key=lambda each: len(each.name)):
        fits = each.fits(F.col("host"), F.col("path"))
        rule, verdict = (F.when(fits, F.lit(new)).otherwise(old) for new, old in ((each.name, rule), (each.verdict, verdict)))
    pages = cut_lineage(pages.withColumns({"rule": rule, "verdict": verdict}), "urls")

    edges = cut_lineage(host_edges(links), "host_links")
    both = edges.withColumn("kind", F.lit("allow")).unionByName(edges.select(
        F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    seeds = pages.where("verdict IS NOT NULL").groupBy(F.col("verdict").alias("kind"), "host").agg(
        F.count("*").alias("weight"))
    scores = spread(both, seeds)
    # Sums of fractions differ in their last digits from run to run.
    distrust = F.round(F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(0)) / F.sum("score"), 9)
    hosts = scores.groupBy("host").agg(distrust.alias("distrust"))
    by_host = F.when(F.col("distrust") > max_distrust, F.lit("block")).otherwise(F.lit("allow"))
    return (pages.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "distrust"))

"""URL filtering by templates that are learned per host.

Paths are a tree of segments. A segment with a digit or over 40 characters becomes a wildcard, and so does
one that is rare below its parent, unless it has enough labelled pages to be judged by them alone. Other
sibling branches whose labelled shares do not differ significantly are merged, and a template is rejected
if its share of unwanted pages, smoothed by that of the template above it, is too high. Labels come from a
rule list that covers part of the pages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

ANY = "*"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and a path prefix, such as ``example.org/es/``; it holds for subdomains too."""

    pattern: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, _, prefix = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")


DEFAULT_RULES = [Rule("org/", True), Rule("example.org/es/", False), Rule("example.org/en/1", False), Rule("com/fr/", True), Rule("com/de/", False)]


def _split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) after the first ``://`` and path up to query or fragment; else both empty."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _learn(shapes: DataFrame, min_share: float, enough: float, smoothing: float, z: float) -> DataFrame:
    """``host, segments, share``: the smoothed unwanted share of every shape's template.

    ``shapes`` has one row per host and path with its pages ``n``, labelled pages ``seen`` and
    unwanted ones ``bad``. A segment with ``enough`` labelled pages is a branch of its own. The tree is walked
    level by level, below templates whose labels disagree, until no labelled page has further segments; each
    level aggregates shapes, not pages.
    """
    total = shapes.agg(F.sum("bad").alias("bad"), F.sum("seen").alias("seen")).first()
    prior = ((total["bad"] or 0) + smoothing * 0.5) / ((total["seen"] or 0) + smoothing)
    smoothed = (F.col("bad") + smoothing * F.col("share")) / (F.col("seen") + smoothing)
    # A branch with all labels of the template above it says nothing new, or long paths would count them many times.
    own_share = F.when(F.col("seen") == F.col("node_seen"), F.col("share")).otherwise(smoothed)
    mixed = (F.col("bad") > 0) & (F.col("bad") < F.col("seen"))
    counts = [F.sum(c).alias(c) for c in ("n", "seen", "bad")]
    hosts = shapes.groupBy("host").agg(*counts).withColumn("share", F.lit(prior)).select(
        "host", F.col("host").alias("node"), F.col("n").alias("node_n"), F.col("seen").alias("node_seen"), mixed.alias("mixed"), smoothed.alias("share"))
    tree, ended, depth = cut_lineage(shapes.join(hosts, "host")), [], 0
    while not tree.where(F.col("mixed") & (F.size("segments") > depth) & (F.col("seen") > 0)).isEmpty():
        going = F.col("mixed") & (F.size("segments") > depth)
        ended.append(tree.where(~going))
        tree = tree.where(going).withColumn("part", F.get("segments", F.lit(depth)))
        parts = tree.groupBy("node", "node_n", "node_seen", "share", "part").agg(*counts)
        varies = F.col("part").rlike("[0-9]") | (F.length("part") > 40)  # from page to page
        common = ~varies & (F.col("n") >= min_share * F.col("node_n"))
        kept = F.when(common | (F.col("seen") >= enough), F.col("part")).otherwise(ANY)
        # Only branches with few labels are merged: at most 1 / min_share and the wildcard below a node.
        alone = F.when(F.col("seen") >= enough, F.col("branch"))
        branches = parts.groupBy("node", "node_seen", "share", kept.alias("branch")).agg(*counts).withColumn("own", own_share).withColumn("alone", alone)
        order = Window.partitionBy("node", "alone").orderBy("own", "branch")
        weight = F.col("seen") + smoothing
        spread = F.sqrt(F.greatest(F.col("own") * (1 - F.col("own")), F.lit(0.01)) * (1 / weight + 1 / F.lag(weight).over(order)))
        apart = F.coalesce((F.col("own") - F.lag("own").over(order)) > z * spread, F.lit(True)).cast("int")
        grouped = branches.withColumn("apart", apart).withColumn("group", F.sum("apart").over(order))
        whole = Window.partitionBy("node", "alone", "group")
        merged = grouped.select(
            "node", "branch", F.concat_ws("/", "node", "alone", F.col("group").cast("string")).alias("below"),
            *(F.sum(c).over(whole).alias(c) for c in ("n", "seen", "bad")), "node_seen", "share",
        ).select("node", "branch", "below", F.col("n").alias("below_n"), F.col("seen").alias("below_seen"), mixed.alias("below_mixed"), own_share.alias("below_share"))
        names = parts.select("node", "part", kept.alias("branch")).join(merged, ["node", "branch"]).drop("branch")
        tree = cut_lineage(tree.join(names, ["node", "part"]).select(
            "host", "segments", "n", "seen", "bad", F.col("below").alias("node"), F.col("below_n").alias("node_n"),
            F.col("below_seen").alias("node_seen"), F.col("below_mixed").alias("mixed"), F.col("below_share").alias("share")))
        depth += 1
    return reduce(DataFrame.union, [x.select("host", "segments", "share") for x in [*ended, tree]])


def judge_urls(
    pages: DataFrame,
    rules: list[Rule] | None = None,
    max_share: float = 0.7,
    min_share: float = 0.02,
    smoothing: float = 5.0,
    z: float = 2.0,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides and labels its page; other pages follow their template, which blocks
    if its smoothed share of blocked pages is over ``max_share``. A NULL url or one without ``://`` has an
    empty host and path. Rows come back as they came, repeated ones too.
    """
    rules = DEFAULT_RULES if rules is None else rules
    host, path = _split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda r: -len(r.pattern))
    pick = lambda value: F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in ranked), F.lit(None))
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    judged = parsed.select("*", pick(lambda r: r.pattern).alias("rule"), pick(lambda r: r.allow).alias("allow"), parts.alias("segments"))
    shapes = judged.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count("allow").alias("seen"), F.count(F.when(~F.col("allow"), 1)).alias("bad"))
    # So many labels of one kind outweigh any template above.
    enough = smoothing * max(max_share / max(1 - max_share, 1e-9), (1 - max_share) / max(max_share, 1e-9))
    templates = _learn(shapes, min_share, enough, smoothing, z)
    allowed = F.coalesce("allow", F.col("share") <= max_share)
    return judged.join(templates, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "share")

"""URL filtering by rules and by path templates.

Rules judge the hosts and paths that they name.  Their verdicts also label the other pages
of each host: paths become templates in which variable segments are wildcards, sibling
templates with a like share of blocked pages are judged together, and a template is rejected
as a whole if rules name enough of its pages and, smoothed, block most of them.  A segment
that sets pages with a rule apart from those without is never a wildcard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import lower_ascii
from tessera.session import checkpointed

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
RARE = 0.01  # a segment of fewer of its host's pages at that depth is variable
PURITY = 0.8  # share of blocked pages from which a template is rejected
ENOUGH = 0.2  # share of a template's pages that rules must name before it is rejected
SURE = 1.96  # standard errors within which shares count as alike


@dataclass(frozen=True)
class Rule:
    """A verdict on a host, all its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    block: bool

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (Rule("net", "/", True), Rule("example.net", "/en/", False), Rule("example.com", "/de/", True), Rule("org", "/fr/", False))


def _templates(paths: DataFrame) -> DataFrame:
    """(host, path, template, branch): the path with ``*`` for variable segments, and the template without its last segment."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    nodes = paths.select("host", "path", "pages", "labelled", F.posexplode_outer(segments).alias("depth", "segment"))
    named = F.count_if(F.col("labelled") > 0) / F.count("*")
    level = nodes.groupBy("host", "depth").agg(F.sum("pages").alias("all"), named.alias("share"))
    own = nodes.groupBy("host", "depth", "segment").agg(F.sum("pages").alias("own"), F.count("*").alias("paths"), named.alias("named"))
    word, several = ~F.col("segment").rlike("[0-9]"), F.col("paths") > 1  # a single path always has a rule or none, which tells nothing
    apart = several & (F.abs(F.col("named") - F.col("share")) > SURE * F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("paths")))
    fixed = own.where(word | several).join(level, ["host", "depth"]).where((word & (F.col("own") >= F.col("all") * RARE)) | apart)
    fixed = fixed.select("host", "depth", "segment", F.col("segment").alias("kept"))
    part = F.struct("depth", F.when(F.col("segment").isNotNull(), F.coalesce("kept", F.lit("*"))).alias("part"))
    whole = nodes.join(fixed.transform(checkpointed), ["host", "depth", "segment"], "left").groupBy("host", "path").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    parts = F.transform("parts", lambda p: p["part"])
    return whole.select("host", "path", F.array_join(parts, "/").alias("template"), F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("branch"))


def _rejected(paths: DataFrame) -> DataFrame:
    """(host, path) of all paths whose template is rejected."""
    labelled = paths.join(_templates(paths), ["host", "path"])
    sums = [F.sum(c).alias(c) for c in ("blocked", "labelled", "pages")]
    leaves = labelled.groupBy("host", "branch", "template").agg(*sums).where("labelled > 0")
    around = leaves.groupBy("host", "branch").agg((F.sum("blocked") / F.sum("labelled")).alias("share"))
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / F.col("labelled"))
    alike = F.abs(F.col("blocked") / F.col("labelled") - F.col("share")) <= SURE * error
    leaves = leaves.join(around, ["host", "branch"]).withColumn("merged", F.when(alike, F.lit("*")).otherwise(F.col("template")))
    leaves = leaves.transform(checkpointed)
    purity = (F.sum("blocked") + 1) / (F.sum("labelled") + 2)
    bad = leaves.groupBy("host", "branch", "merged").agg(purity.alias("purity")).where(F.col("purity") >= PURITY)
    bad = leaves.where(F.col("labelled") >= F.col("pages") * ENOUGH).join(bad, ["host", "branch", "merged"]).select("host", "template")
    return labelled.join(bad, ["host", "template"], "left_semi").select("host", "path")


def url_verdicts(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict), one row per row of ``pages``.

    The longest fitting rule gives the verdict; without one, the page's template does, and
    what nothing speaks against is allowed.  A null URL, or one without ``://``, has an
    empty host and path and is allowed.  ``rules`` is a short list.
    """
    part = lambda group: F.coalesce(F.regexp_extract(url_col, URL, group), F.lit(""))
    urls = pages.select(F.col(id_col).alias("id"), lower_ascii(part(1)).alias("host"), part(2).alias("path"))
    fitting = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.block).alias("block"))) for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    urls = urls.withColumn("found", F.coalesce(*fitting)).select("id", "host", "path", "found.rule", "found.block")
    paths = urls.groupBy("host", "path").agg(F.count("*").alias("pages"), F.count("block").alias("labelled"), F.count_if("block").alias("blocked")).transform(checkpointed)
    rejected = _rejected(paths).withColumn("rejected", F.lit(True)).transform(checkpointed)
    blocked = F.coalesce("block", "rejected", F.lit(False))
    return urls.join(rejected, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict")
    )

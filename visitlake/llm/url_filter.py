"""Allowing and blocking web pages by their address.

Rules decide what they name. From the pages that they decide, a tree of path
templates is learned for every host: segments that vary, such as numbers and
long codes, become wildcards; branches whose share of blocked pages does not
differ significantly from that of their siblings are merged into one wildcard
branch. A page without a rule is judged by its template: it is blocked when
most of the template's decided pages are, smoothed by the share of the other
pages on the levels above, down to all hosts, so that each decided page counts
once. Where no page of a branch is decided, the template above it judges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_WILDCARD = "*"
_DIVIDED = "_k > 0 and _k < _n"  # the decided pages of a template disagree, so that its branches can differ


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def path_shape(path: Column) -> Column:
    """The segments of a path, with numbers, codes and long names as wildcards."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    varies = lambda s: s.rlike("[0-9]") | (F.length(s) > 30)
    return F.transform(segments, lambda s: F.when(varies(s), F.lit(_WILDCARD)).otherwise(s))


def judge_urls(
    pages: DataFrame, rules: list[Rule], url_col: str = "url", strength: float = 5.0, limit: float = 0.5
) -> DataFrame:
    """Add host, path, rule, template, blocked_share and verdict to every page.

    Of the rules that fit, the longest decides. ``template`` and
    ``blocked_share`` describe the page's branch of the learned tree, which
    decides where no rule fits. A missing url, or one without ``://``, has an
    empty host and path. Columns of these names are replaced; an empty table
    gives an empty result.
    """
    host, path = F.col("host"), F.col("path")
    pages = pages.withColumns({"_host": host_of(F.col(url_col)), "_path": path_of(F.col(url_col))})
    pages = pages.drop("host", "path", "rule", "template", "blocked_share", "verdict").withColumnsRenamed({"_host": "host", "_path": "path"})
    decided = F.coalesce(
        *(F.when(r.fits(host, path), F.lit(r.name)) for r in sorted(rules, key=lambda r: -len(r.name))), F.lit(None).cast("string")
    )
    blocking = [r.name for r in rules if r.verdict == "block"]
    pages = pages.withColumn("rule", decided).withColumn("_shape", path_shape(path))
    tree = stored(
        pages.groupBy("host", "_shape").agg(
            F.count("rule").alias("decided"), F.count(F.when(F.col("rule").isin(blocking), 1)).alias("blocked")
        ),
        "path_tree",
    )
    everywhere = tree.agg(F.coalesce(F.sum("decided"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    hosts = tree.groupBy("host").agg(F.sum("decided").alias("_n"), F.sum("blocked").alias("_k"))
    hosts = hosts.withColumn("_prior", smoothed(everywhere[1] - F.col("_k"), everywhere[0] - F.col("_n"), F.lit(0.5), 2.0))
    tree = tree.join(hosts, "host").withColumn("template", F.lit(""))
    level = 0
    while not tree.where(_DIVIDED).where((F.col("decided") > 0) & (F.size("_shape") > level)).isEmpty():
        tree = stored(split(tree.withColumn("_segment", F.get("_shape", F.lit(level))), strength), "path_tree")
        level += 1
    learned = tree.select("host", "_shape", "template", smoothed(F.col("_k"), F.col("_n"), F.col("_prior"), strength).alias("blocked_share"))
    by_rule = F.when(F.col("rule").isin(blocking), F.lit("block")).when(F.col("rule").isNotNull(), F.lit("allow"))
    by_tree = F.when(F.col("blocked_share") > limit, F.lit("block")).otherwise(F.lit("allow"))
    return pages.join(learned, ["host", "_shape"]).withColumn("verdict", F.coalesce(by_rule, by_tree)).drop("_shape")


def smoothed(blocked: Column, decided: Column, prior: Column, strength: float) -> Column:
    """The share of blocked pages, drawn towards ``prior`` as by ``strength`` more pages."""
    return (blocked + strength * prior) / (decided + strength)


def split(tree: DataFrame, strength: float, certainty: float = 3.0) -> DataFrame:
    """Add one level: branches that differ from their siblings keep their name, the others share a wildcard.

    _n and _k count the decided and the blocked pages of a row's template;
    _prior is the share expected from all others. Paths that end here, branches
    without a decided page and templates whose decided pages agree stay as they are.
    """
    here = ["host", "template"]
    share = F.col("_k") / F.col("_n")
    apart = F.abs(F.col("_blocked") / F.col("_decided") - share) > certainty * F.sqrt(share * (1 - share) / F.col("_decided"))
    branches = (
        tree.where(_DIVIDED)
        .where("_segment is not null")
        .groupBy(*here, "_segment", "_n", "_k", "_prior")
        .agg(F.sum("decided").alias("_decided"), F.sum("blocked").alias("_blocked"))
        .where("_decided > 0")
        .withColumn("_name", F.when(apart, F.col("_segment")).otherwise(F.lit(_WILDCARD)))
    )
    others = smoothed(F.col("_k") - F.col("_blocked"), F.col("_n") - F.col("_decided"), F.col("_prior"), strength)
    below = (
        branches.groupBy(*here, "_name", "_n", "_k", "_prior")
        .agg(F.sum("_decided").alias("_decided"), F.sum("_blocked").alias("_blocked"))
        .select(*here, "_name", F.struct(F.col("_decided").alias("_n"), F.col("_blocked").alias("_k"), others.alias("_prior")).alias("_below"))
    )
    named = branches.select(*here, "_segment", "_name").join(below, [*here, "_name"])
    moved = {c: F.coalesce(F.col(f"_below.{c}"), F.col(c)) for c in ("_n", "_k", "_prior")}
    moved["template"] = F.concat("template", F.coalesce(F.concat(F.lit("/"), "_name"), F.lit("")))
    return tree.join(named, [*here, "_segment"], "left").withColumns(moved).drop("_below", "_name", "_segment")


#: What a caller without rules of its own starts from.
SITE_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


@job
def judged_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, the rule that decides it, if any, and the verdict."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")

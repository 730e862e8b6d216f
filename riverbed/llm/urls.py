"""URL filtering by path templates, learned for each host from labelled pages.

The paths under a host form a tree of any depth. A segment with a digit is
variable. Another one is a branch of its own only if its share of good labels
differs from that of its siblings so clearly that the verdict does too; all
other branches merge into a wildcard. A template whose smoothed share of good
labels is low is rejected with all its pages. Given rules for hosts and paths
come first.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.samples import kept

WILDCARD = "*"
#: How many standard errors a branch's share of good labels must differ by to stay apart.
APART = 3.0
#: Labelled pages that the share over all pages counts for in a template's purity.
PRIOR_PAGES = 10
MIN_PURITY = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Covers ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*", 0), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def matched_rule(site: Column, place: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, NULL if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((site == rule.host) | site.endswith("." + rule.host)) & place.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def segments(place: Column) -> Column:
    """The parts of a path; a part with a digit is variable and becomes a wildcard."""
    return F.transform(F.array_remove(F.split(place, "/"), ""), lambda x: F.when(x.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(x))


def _apart(branches: DataFrame, min_purity: float) -> DataFrame:
    """Branches (``h``, ``t``, ``s``: host, template above, segment) that stay apart from their siblings."""
    sums = [F.sum(c).alias(c) for c in ("labelled", "good")]
    branch = branches.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*sums)
    around = branch.groupBy(F.col("host").alias("h"), F.col("template").alias("t")).agg(
        F.sum("labelled").alias("all_labelled"), F.sum("good").alias("all_good"))
    others = F.col("all_labelled") - F.col("labelled")
    pooled = F.col("all_good") / F.col("all_labelled")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others))
    own, rest = F.col("good") / F.col("labelled"), (F.col("all_good") - F.col("good")) / others
    differs = (F.abs(own - rest) > APART * error) & ((own < min_purity) != (rest < min_purity))
    return (branch.where(F.col("labelled") > 0)
            .join(around, (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")))
            .where((others > 0) & differs)
            .select(F.col("host").alias("h"), F.col("template").alias("t"), F.col("segment").alias("s")))


def _undecided(tree: DataFrame) -> bool:
    """Whether any template has both good and bad labels on paths that go on."""
    sums = tree.where("segment IS NOT NULL").groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    return not sums.where("good > 0 AND good < labelled").isEmpty()


def learn_templates(pages: DataFrame, min_purity: float = MIN_PURITY) -> DataFrame:
    """``host``, ``segments``, ``template`` and ``purity`` for all kinds of paths in ``pages``.

    ``pages`` has ``host``, ``segments`` and ``good``. Purity is NULL if no
    page at all is labelled. The tree is split level by level, as long as any
    template with good and bad labels has a further segment. Below that no
    branch can differ from its siblings, so all segments left are wildcards.
    """
    tree = pages.groupBy("host", "segments").agg(
        F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    tree = tree.withColumn("template", F.lit(""))
    for level in count():
        tree = kept(tree.withColumn("segment", F.get("segments", F.lit(level))), "url-tree")
        if not _undecided(tree):
            break
        fits = (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")) & (F.col("segment") == F.col("s"))
        step = F.when(F.col("segment").isNotNull(), F.concat(F.lit("/"), F.coalesce("s", F.lit(WILDCARD)))).otherwise("")
        tree = (tree.join(_apart(tree, min_purity), fits, "left").withColumn("template", F.concat("template", step))
                .drop("h", "t", "s", "segment"))
    rest = F.repeat(F.lit("/" + WILDCARD), F.size("segments") - level)
    tree = tree.withColumn("template", F.concat("template", rest))
    overall = tree.agg(F.sum("good") / F.nullif(F.sum("labelled"), F.lit(0))).first()[0]
    purity = (F.sum("good") + PRIOR_PAGES * F.lit(overall).cast("double")) / (F.sum("labelled") + PRIOR_PAGES)
    judged = tree.groupBy("host", "template").agg(purity.alias("purity"))
    return tree.select("host", "segments", "template").join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", good: str = "good",
               min_purity: float = MIN_PURITY) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every row.

    ``good`` is 1 or 0 for labelled pages and NULL for others. NULL addresses
    have an empty host and path, and are judged like others. With no labelled
    page at all, what no rule covers is allowed.
    """
    rows = pages.select(F.col(key).alias("key"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
                        F.when(F.col(good).isin(0, 1), F.col(good)).cast("int").alias("good"))
    rows = rows.withColumn("segments", segments(F.col("path")))
    learned = learn_templates(rows, min_purity)
    name, ruled = matched_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(ruled, F.when(F.col("purity") < min_purity, BLOCK).otherwise(ALLOW))
    return (rows.join(learned, ["host", "segments"])
            .select(F.col("key").alias(key), "host", "path", name.alias("rule"), verdict.alias("verdict"), "template", "purity"))

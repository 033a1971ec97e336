"""URL filter: explicit rules first, then templates of paths learned for each host.

A host's paths form a tree.  Numbers in path segments become wildcards at
once.  On each level, branches whose share of bad pages doesn't differ from
their parent's by more than chance are merged into one wildcard branch, which
takes in variable segments too, as each of their values has few labels.  A
template is rejected if its share of good pages, smoothed towards the host's,
is too low.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.llm.storage import stored

LEVELS = 3
SIGNIFICANT = 4.0  # standard errors between a branch and its parent
PRIOR_PAGES = 20.0
LEAST_GOOD = 0.5


class Rule(NamedTuple):
    """Holds for a host and its subdomains, and for paths that start with the given one."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; '' without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; '' without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits a row's host and path, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r)):
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(level: int) -> Column:
    """A path segment with its numbers as ``#``; '' below the path's end."""
    return F.regexp_replace(F.coalesce(F.get(F.split("path", "/", -1), F.lit(level)), F.lit("")), "[0-9]+", "#")


def _descend(df: DataFrame, branches: DataFrame, level: int) -> DataFrame:
    """Add column t<level>: the segment if it is a branch of its own, else ``*``."""
    keys = ["host", *(f"t{k}" for k in range(1, level)), f"s{level}"]
    return df.join(branches.withColumn("own", F.lit(True)), keys, "left").withColumn(
        f"t{level}", F.when(F.col("own"), F.col(f"s{level}")).otherwise("*")).drop("own")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule]) -> DataFrame:
    """Host, path, matching rule and verdict ('allow' or 'block') for each page.

    ``pages`` has page_id and url, ``labelled`` has url and good (1 or 0) of
    known pages; other columns are ignored, and labels without a value too.
    Null urls have no host, match nothing and are allowed.  Each row of
    ``pages`` gives one row.
    """
    segments = {f"s{k}": _segments(k) for k in range(1, LEVELS + 1)}
    known = stored(labelled.where("good IS NOT NULL").select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
                   .withColumns(segments).groupBy("host", *segments)
                   .agg(F.count("*").alias("n"), F.sum("good").cast("double").alias("good")), "url-paths")
    levels = []
    for level in range(1, LEVELS + 1):
        above = ["host", *(f"t{k}" for k in range(1, level))]
        counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
        parent = known.groupBy(*above).agg(*counts).withColumnsRenamed({"n": "all_n", "good": "all_good"})
        rate = (F.col("all_good") + 1) / (F.col("all_n") + 2)
        off = F.abs(F.col("good") - rate * F.col("n")) / F.sqrt(rate * (1 - rate) * F.col("n"))
        branches = stored(known.groupBy(*above, f"s{level}").agg(*counts).join(parent, above)
                          .where(off > SIGNIFICANT).select(*above, f"s{level}"), "url-branches")
        levels.append(branches)
        known = _descend(known, branches, level)
    template = ["host", *(f"t{k}" for k in range(1, LEVELS + 1))]
    hosts = known.groupBy("host").agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
    prior = (F.col("all_good") + 1) / (F.col("all_n") + 1)
    rejected = (known.groupBy(*template).agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(hosts, "host")
                .where((F.col("good") + PRIOR_PAGES * prior) / (F.col("n") + PRIOR_PAGES) < LEAST_GOOD)
                .select(*template, F.lit(True).alias("rejected")))
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumns(segments)
    for level, branches in enumerate(levels, 1):
        judged = _descend(judged, branches, level)
    judged = judged.join(rejected, template, "left").withColumn("match", _matching_rule(rules))
    return judged.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce(
        "match.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))

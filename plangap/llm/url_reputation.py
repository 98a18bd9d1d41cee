"""URL filter: hand-written rules first, then the reputation of the host.

A host's reputation is the share of bad pages among its labelled ones.  Few pages say
little, so each share is shrunk: a host's towards that of its registered domain, a
domain's towards its suffix, a suffix's towards all pages.  Each level has a beta prior
around the other pages of the level above, whose strength is estimated from how much the
shares of that level differ beyond chance.  A host is blocked if even a low bound of its posterior
share lies over the limit, so a host without evidence is let through.

Everything is built from DataFrame functions.  Pages are counted by host before anything
is shuffled, so a host with a large part of all pages is one row like any other.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plangap.session import new_work_dir

ALLOW, BLOCK = "allow", "block"
# Standard deviations that the bound lies under the mean: 1 in 20 posterior shares are lower.
DEVIATIONS = 1.645
# How alike the pages of a group are beyond chance: 0 not at all, 1 all the same.
LEAST_ALIKE, MOST_ALIKE = 0.001, 0.5


class Rule(NamedTuple):
    """A verdict for all pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Lower-case host with its port; empty for null and for texts without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct of ``name`` and ``verdict`` of the longest rule that fits, or null.

    The rules become one expression: a list to be kept by hand, not a table."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Suffix and registered domain of a host; an address of digits is its own domain."""
    known = "".join(f"{re.escape(s)}|" for s in suffixes)
    name = F.regexp_replace(host, r"\.?(:\d*)?$", "")
    digits = name.rlike(r"^[\d.]+$|:")
    return {
        "suffix": F.when(digits, "").otherwise(F.regexp_extract(name, rf"(?:^|\.)({known}[^.]*)$", 1)),
        "domain": F.when(digits, name).otherwise(F.regexp_extract(name, rf"(?:[^.]+\.)?(?:{known}[^.]*)$", 0)),
    }


def _with_prior(groups: DataFrame) -> DataFrame:
    """``groups`` with ``held``, the pages that the beta prior of each is worth.

    Each group has ``n`` pages, ``bad`` ones, and the ``mean`` and the ``worth`` of what is
    known about it from outside.  How alike the pages of a group are, beyond what that
    mean explains, is estimated by the method of moments over all groups."""
    chance = F.col("n") * F.col("mean") * (1 - F.col("mean"))
    beyond = F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) - chance)
    found = groups.select(F.try_divide(beyond, F.sum(chance * (F.col("n") - 1)))).first()[0]
    alike = min(max(found or 0.0, LEAST_ALIKE), MOST_ALIKE)
    unsure = 1 / (F.col("worth") + 1)
    return groups.withColumn("held", 1 / (unsure + alike * (1 - unsure)) - 1)


def low_bound(mean: Column, pages: Column) -> Column:
    """Share that a beta posterior of ``mean``, worth so many ``pages``, rarely falls below.

    A score bound: closed, and close to the exact quantile where half or more are bad."""
    z = DEVIATIONS
    return (mean + z * z / (2 * pages) - z * F.sqrt(mean * (1 - mean) / pages + z * z / (4 * pages * pages))) / (1 + z * z / pages)


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """``host``, ``n``, ``bad_share`` (posterior mean) and ``risk`` (its low bound) of each host.

    ``outcomes`` has ``host``, ``n`` labelled pages and how many of them are ``bad``, in
    any number of rows a host.  ``suffixes`` lists suffixes of several labels, under which
    each further label is a site of its own, such as ``co.uk``.
    """
    path = new_work_dir(outcomes.sparkSession, "hosts")
    summed = outcomes.groupBy("host").agg(F.sum("n").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
    summed.withColumns(_levels(F.col("host"), suffixes)).write.parquet(path)
    hosts = outcomes.sparkSession.read.parquet(path)
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    n, bad = (x or 0.0 for x in hosts.agg(*counts).first())

    def outside(mean: Column, held: Column, n: Column, bad: Column) -> dict[str, Column]:
        """What a group knows from the level above without its own pages."""
        worth = held + n - F.col("n")
        return {"mean": (held * mean + bad - F.col("bad")) / worth, "worth": worth}

    groups = _with_prior(hosts.groupBy("suffix").agg(*counts).withColumns(outside(*map(F.lit, (0.5, 1.0, n, bad)))))
    for level, above in (("domain", "suffix"), ("host", "domain")):
        outer = groups.select(above, *[F.col(c).alias(f"outer_{c}") for c in ("mean", "held", "n", "bad")])
        inner = hosts.groupBy(level, above).agg(*counts).join(outer, above)
        groups = _with_prior(inner.withColumns(outside(*[F.col(f"outer_{c}") for c in ("mean", "held", "n", "bad")])))
    worth = F.col("held") + F.col("n")
    shrunk = groups.select("host", F.col("n").cast("bigint").alias("n"), ((F.col("held") * F.col("mean") + F.col("bad")) / worth).alias("bad_share"), worth.alias("worth"))
    return shrunk.select("host", "n", "bad_share", low_bound(F.col("bad_share"), F.col("worth")).alias("risk"))


def judge_urls(
    pages: DataFrame, id_col: str, url_col: str, outcomes: DataFrame, rules: Sequence[Rule] = (), suffixes: Sequence[str] = (), limit: float = 0.5
) -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``risk``.

    The longest rule that fits decides and is named in ``rule``.  Other pages are blocked
    if the ``risk`` of their host is over ``limit``.  Null and malformed URLs have an empty
    host, with a reputation like any host.  See ``host_reputation`` for ``outcomes``.
    """
    judged = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    unlabelled = judged.select("host").distinct().select("host", F.lit(0).alias("n"), F.lit(0).alias("bad"))
    known = host_reputation(outcomes.select("host", "n", "bad").unionByName(unlabelled), suffixes)
    found = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).join(known.select("host", "risk"), "host", "left")
    by_host = F.when(F.col("risk") > limit, BLOCK).otherwise(ALLOW)
    return found.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"), "risk"
    )

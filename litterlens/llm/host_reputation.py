"""URL filtering by empirical-Bayes reputation of hosts.

Some pages carry a label, good or bad. A host with few labelled pages says little
by itself, so its share of good pages is shrunk towards that of its registered
domain, the domain's towards its suffix (``org``, ``co.uk``), and the suffix's
towards the overall share. Each step is a beta-binomial model: the parent's
estimate acts like a number of labelled pages seen before. How many follows from
the data of the level: the more its members differ from their parents beyond
chance, the fewer. A host is blocked when even the upper posterior bound of its
share of good pages is below the accepted one. Rules for hosts and paths come first.

Everything is grouped sums and joins. Pages are summed by host before anything
is shuffled, so that a host with a third of all pages is one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Second levels under which countries register domains (``co.uk``, ``com.cn``).
SECOND_LEVELS = ("com", "co", "net", "org", "gov", "edu", "ac", "ne", "or", "go")


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower
    case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Text and verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _strength(children: DataFrame) -> Column:
    """Aggregate: how many labelled pages a parent's estimate is worth. ``children``
    have ``n``, ``good`` and the parent's share ``prior``; the excess of their
    spread over that of chance gives the correlation within a group."""
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), 2) / F.col("n"))
    within = ((spread - F.sum(chance))
              / F.nullif(F.sum((F.col("n") - 1) * chance), F.lit(0.0)))
    return 1 / F.greatest(F.least(F.coalesce(within, F.lit(0.01)), F.lit(0.5)), F.lit(0.001)) - 1


def reputations(labelled: DataFrame) -> DataFrame:
    """``host``, ``n`` (labelled pages), ``share`` (posterior mean of the share of good
    pages) and ``upper`` weights for every host in ``labelled`` (``host``, ``n``,
    ``good``; hosts without labels have ``n`` 0)."""
    parts = F.split("host", r"\.")
    size = F.size(parts)
    last = F.when(F.col("host").rlike(rf"(^|\.)({'|'.join(SECOND_LEVELS)})\.[a-z]{{2}}$"), 2).otherwise(1)
    level = labelled.select(
        "host", "n", "good", F.array_join(F.slice(parts, F.greatest(size - last + 1, F.lit(1)), last),
                                          ".").alias("suffix"),
        F.array_join(F.slice(parts, F.greatest(size - last, F.lit(1)), last + 1), ".").alias("domain"))
    totals = (F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains = level.groupBy("suffix", "domain").agg(*totals)
    suffixes = domains.groupBy("suffix").agg(*totals)
    prior = suffixes.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("prior"))
    for children, by in ((suffixes, None), (domains, "suffix"), (level, "domain")):
        known = children.crossJoin(F.broadcast(prior)) if by is None else children.join(prior, by)
        weight = known.where("n > 0").agg(_strength(known).alias("weight"))
        known = known.crossJoin(F.broadcast(weight)).withColumn(
            "share", (F.col("good") + F.col("weight") * F.col("prior")) / (F.col("n") + F.col("weight")))
        if by != "domain":
            name = "suffix" if by is None else "domain"
            prior = known.select(name, F.col("share").alias("prior"))
    return known.select("host", "n", "share", (F.col("n") + F.col("weight")).alias("evidence"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least_share: float = 0.6,
               z: float = 1.645, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (the longest that
    fits, else null), ``verdict`` (``allow`` or ``block``), ``share`` and
    ``upper_bound`` of the host's good pages.

    ``outcomes`` has ``page_id`` and the boolean ``good``; a page may have none or
    several, and null ones are passed over. Without any label all hosts without a
    rule are judged by the overall share of one half. Null URLs and those without
    ``://`` count as pages of the host with the empty name.
    """
    url = pages[url_col]
    rows = pages.select(pages[id_col].alias("page_id"), host_of(url).alias("host"),
                        path_of(url).alias("path"))
    good = outcomes.where("good is not null").groupBy("page_id").agg(
        F.count(F.lit(1)).alias("labels"), F.sum(F.col("good").cast("long")).alias("good"))
    labelled = rows.join(good, "page_id", "left").groupBy("host").agg(
        F.coalesce(F.sum("labels"), F.lit(0)).alias("n"),
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    share, evidence = F.col("share"), F.col("evidence")
    known = reputations(labelled).select("host", "share", F.least(
        F.lit(1.0), share + z * F.sqrt(share * (1 - share) / (evidence + 1))).alias("upper_bound"))
    found = longest_rule(F.col("host"), F.col("path"), rules)
    allowed = F.coalesce(found["allow"], F.col("upper_bound") >= least_share)
    return rows.join(known, "host").select(
        "page_id", "host", "path", found["rule"].alias("rule"),
        F.when(allowed, "allow").otherwise("block").alias("verdict"), "share", "upper_bound")

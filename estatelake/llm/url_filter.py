"""Judging URLs by path rules and by the reputation of their hosts.

Labelled page outcomes (a page was bad or not) give each host a bad rate.
Few pages say little, so the rate is shrunk: all pages give a beta prior for
the suffixes, a suffix for its registered domains, a domain for its hosts. How
strong a prior is follows from how much the rates below it differ beyond
chance. A host is blocked when even the lower bound of its posterior rate is
above the limit. A host without labelled pages has the rate that its domain, else
its suffix, else all pages let expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.llm.suffixes import site_of

# Strength of a prior, in pages, where the rates below it can't tell it, and its bounds.
DEFAULT_STRENGTH, LEAST_STRENGTH, MOST_STRENGTH = 10.0, 1.0, 1000.0
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent of it, and the start of the path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at, _, start = rule.partition("/")
        fits = F.when(((host == at) | host.endswith("." + at)) & path.startswith("/" + start), F.lit(rule)).otherwise(fits)
    return fits


def _shrunk(rates: DataFrame, level: str, parents: DataFrame | None) -> DataFrame:
    """Posterior ``alpha`` and ``beta`` of the bad rate for each value of a level.

    Strength by moments: the between-group part of the variance of the rates,
    estimated over the groups below each parent.
    """
    above = LEVELS[:LEVELS.index(level)]
    own = rates.groupBy(*above, level).agg(F.sum("pages").alias("n"), F.sum("bad").alias("k"))
    # The suffixes have no parent: all of them, one row each, form one group.
    total = (lambda c: c) if above else (lambda c: c.over(Window.partitionBy(F.lit(1))))
    k, n, groups = total(F.sum("k")), total(F.sum("n")), total(F.count(F.when(F.col("n") > 0, 1)))
    mean = F.try_divide(k, n)
    chance = mean * (1 - mean)
    spread = total(F.sum(F.try_divide(F.col("k") * F.col("k"), F.col("n")))) - k * mean
    room = n - F.try_divide(total(F.sum(F.col("n") * F.col("n"))), n)
    between = F.try_divide(spread - (groups - 1) * chance, room * chance)
    strength = F.when(between > 0, F.greatest(F.lit(LEAST_STRENGTH), F.least(F.lit(MOST_STRENGTH), 1 / between - 1)))
    # No more spread than chance gives: the rates are alike, so the prior is as strong as it may be.
    strength = F.coalesce(strength, F.when((groups > 1) & (between <= 0), F.lit(MOST_STRENGTH)), F.lit(DEFAULT_STRENGTH))
    if above:  # a parent's own rate is shrunk too
        parent = above[-1]
        own = own.join(own.groupBy(parent).agg(strength.alias("strength")), parent).join(parents.select(
            parent, (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean")), parent)
    else:
        own = own.withColumns({"strength": strength, "mean": (k + 0.5) / (n + 1)})
    return own.select(
        *above, level, "n", (F.col("k") + F.col("strength") * F.col("mean")).alias("alpha"),
        (F.col("n") - F.col("k") + F.col("strength") * (1 - F.col("mean"))).alias("beta"))


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """(host, bad) for each page -> host, n_labelled, bad_rate and bad_rate_low of each host.

    Outcomes that are null count for nothing; a host that has no other gets
    what is known of its registered domain, else of its suffix. The lower bound
    lies so many standard deviations of the posterior below its mean.
    """
    site = F.udf(site_of, "suffix string, domain string")
    rates = (outcomes.filter(F.col("host").isNotNull())
             .groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("bad"))
             .select("*", site("host").alias("site")).select("host", "pages", "bad", "site.*"))
    known = None
    for level in LEVELS:
        known = _shrunk(rates, level, known)
    total = F.col("alpha") + F.col("beta")
    mean = F.col("alpha") / total
    return known.select("host", F.col("n").alias("n_labelled"), mean.alias("bad_rate"), F.greatest(
        F.lit(0.0), mean - deviations * F.sqrt(mean * (1 - mean) / (total + 1))).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, bad: Column, rules: dict[str, str], most_bad: float = 0.5, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``n_labelled``, ``bad_rate``, ``bad_rate_low`` and ``verdict`` to every page.

    ``bad`` is the labelled outcome of a page, null where there is none;
    ``rules`` maps ``host/path`` to ``allow`` or ``block``. The longest
    fitting rule decides; without one, the host is blocked when
    ``bad_rate_low`` is above ``most_bad``. A null URL or one without ``://``
    has an empty host and path.
    Input columns named as an added one are replaced.
    """
    kept = [c for c in pages.columns if c.lower() not in
            {"host", "path", "rule", "n_labelled", "bad_rate", "bad_rate_low", "verdict"}]
    rows = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    outcomes = pages.select(url_host(F.col(url)).alias("host"), bad.alias("bad"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    decided = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    return (rows.join(host_reputation(outcomes), "host", "left")
            .withColumn("n_labelled", F.coalesce("n_labelled", F.lit(0)))
            .withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(decided, F.when(F.col("bad_rate_low") > most_bad, "block").otherwise("allow"))))

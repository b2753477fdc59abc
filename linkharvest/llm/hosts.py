"""Filtering URLs by host reputation, estimated with empirical Bayes.

Labelled pages give good and bad counts for each host. A host's good rate is
shrunk towards that of its registered domain, that towards its suffix, and that
towards all pages; beta-binomial priors, whose strength is estimated from how much
siblings differ, say how far. A URL passes if the lower bound of its host's
posterior is high enough. Explicit rules go before the estimate.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkharvest.sources.scratch import shared_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """allow or block for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def with_levels(hosts: DataFrame) -> DataFrame:
    """hosts (host, ...) with domain, the registered domain, and suffix, the public suffix under which it is registered.

    The longest fitting rule of public_suffixes.txt gives the suffix; the last label is one if none fits. ``*`` stands
    for any label, and ``!`` marks a name that is no suffix although such a rule fits. A port does not count.
    """
    lines = (Path(__file__).parent / "public_suffixes.txt").read_text("utf-8").splitlines()
    rules = [line for line in lines if not line.startswith("//")]
    tail = lambda n: f"substring_index(__name, '.', -{n})"
    labels = "CASE"
    for n in range(max(rule.count(".") for rule in rules) + 1, 1, -1):
        here = [rule for rule in rules if rule.count(".") == n - 1]
        names = lambda kept: ", ".join(f"'{x}'" for x in kept) or "''"
        plain = names(r for r in here if r[0] not in "*!")
        any_label = names(r[2:] for r in here if r[0] == "*")
        no_suffix = names(r[1:] for r in here if r[0] == "!")
        labels += (f" WHEN {tail(n)} IN ({plain}) OR (size(split(__name, '[.]')) >= {n} AND {tail(n - 1)} IN ({any_label})"
                   f" AND {tail(n)} NOT IN ({no_suffix})) THEN {n}")
    name = F.regexp_replace("host", ":[0-9]*$", "")
    return hosts.withColumn("__name", name).withColumn("__labels", F.expr(labels + " ELSE 1 END")).select(
        *hosts.columns, F.expr("substring_index(__name, '.', -__labels - 1)").alias("domain"),
        F.expr("substring_index(__name, '.', -__labels)").alias("suffix"))


def _shrunk(counts: DataFrame, name: str, parents: DataFrame | None, parent: str | None) -> DataFrame:
    """(name, rate, strength): posterior good rates of a level, and the strength of the prior that it gives its children."""
    level = counts.groupBy(*filter(None, (name, parent))).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    if parents is None:
        mean = counts.agg((F.sum("good") + 1).alias("g"), (F.sum("n") + 2).alias("t")).select((F.col("g") / F.col("t")).alias("prior"))
        level = level.withColumn("prior", mean.scalar())
    else:
        level = level.join(parents.select(parent, F.col("rate").alias("prior")), parent)
    # method of moments: siblings vary by sampling, p(1-p)/n, plus p(1-p)/(strength+1)
    spread = F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2)
    noise = F.sum(F.col("prior") * (1 - F.col("prior")))
    room = F.sum(F.col("n") * F.col("prior") * (1 - F.col("prior")))
    strength = level.agg(F.least(F.lit(1e4), F.greatest(F.lit(2.0), F.coalesce(
        room / F.greatest(spread - noise, room * 1e-4) - 1, F.lit(2.0)))).alias("strength")).scalar()
    return level.withColumn("strength", strength).withColumn(
        "rate", (F.col("good") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength")))


def reputations(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Posteriors by host, registered domain and suffix from labelled pages (url, good: boolean).

    Rows without a host or a label are ignored. Pages are counted by host before
    anything is shuffled, so a host with most of the pages is one row.
    """
    host, _ = host_and_path()
    counts = with_levels(outcomes.select(host.alias("host"), "good").where("host != '' AND good IS NOT NULL").groupBy("host").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.count(F.lit(1)).alias("n")))
    shared_dir(outcomes.sparkSession)
    counts = counts.checkpoint()  # each level and its prior read it several times
    suffixes = _shrunk(counts, "suffix", None, None)
    domains = _shrunk(counts, "domain", suffixes, "suffix")
    return _shrunk(counts, "host", domains, "domain").checkpoint(), domains, suffixes


def judge(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], min_good: float = 0.6,
          deviations: float = 1.64) -> DataFrame:
    """page_id, host, path, rule, verdict and good_bound (the estimate's lower bound) of every page.

    pages: page_id, url; other columns are ignored. The longest fitting rule
    decides; otherwise the URL is allowed if its host's good rate, ``deviations``
    posterior standard deviations below the mean, is ``min_good`` or more. A host
    without labelled pages has its domain's posterior, or the suffix's; pages
    without any are blocked.
    """
    host, path = host_and_path()
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    fits = [(r, r.fits(F.col("host"), F.col("path"))) for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *(F.when(fit, value(r)) for r, fit in fits))
    by_host, by_domain, by_suffix = reputations(outcomes)
    mean = lambda p: F.col(f"{p}.rate")
    sd = lambda p, n: F.sqrt(mean(p) * (1 - mean(p)) / (n + F.col(f"{p}.strength") + 1))
    scores = by_host.alias("p").select("host", (mean("p") - deviations * sd("p", F.col("p.n"))).alias("own"))
    # an unseen host varies around its parent as much as known ones do
    spread = by_host.agg(F.first("strength")).scalar()
    above = lambda rows, name: rows.select(name, (F.col("rate") - deviations * F.sqrt(
        F.col("rate") * (1 - F.col("rate")) / (spread + 1))).alias(f"by_{name}"))
    hosts = with_levels(judged.select("host").distinct())
    bounds = hosts.join(scores, "host", "left").join(above(by_domain, "domain"), "domain", "left").join(
        above(by_suffix, "suffix"), "suffix", "left").select(
        "host", F.coalesce("own", "by_domain", "by_suffix").alias("good_bound"))
    return judged.join(bounds, "host", "left").select(
        "page_id", "host", "path", pick(lambda r: F.lit(r.host + r.path)).alias("rule"),
        F.coalesce(pick(lambda r: F.lit(r.verdict)),
                   F.when(F.col("good_bound") >= min_good, "allow").otherwise("block")).alias("verdict"), "good_bound")

"""URL filter: explicit rules first, then an empirical-Bayes reputation of the host.

Labelled page outcomes are counted per host, registered domain and public suffix.  Each
level's share of bad pages is shrunk towards the level above through a beta-binomial
prior: the parent's share is the prior mean, and the prior weight comes from how far
the level's shares scatter beyond chance.  A host without outcomes has what its domain,
or else its suffix, lets expect.  A host is blocked if even the lower bound of its share
of bad pages is above the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import staged

#: Suffixes of two labels under which names are registered; any other suffix is one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")

#: (host and path prefix, verdict): the longest rule that fits decides.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    name = F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)
    return F.when(host.rlike(r"^[0-9.]+(:[0-9]+)?$"), host).otherwise(name)


def _shrunk(level: DataFrame, key: str, parents: DataFrame, parent: str) -> DataFrame:
    """Posterior share and weight of each key, given the shares of the level above.

    The prior weight w solves, by moments, var(observed share) = m(1-m)(1/n + 1/(w+1)),
    summed over all keys with pages and kept between 1 and 10,000.  A key without pages
    has the parent's share, and scatters as the parent's own share and its keys do together.
    """
    above = parents.select(parent, F.col("share").alias("prior"), F.col("weight").alias("above"))
    known = staged(level.join(above, parent), f"{key}-outcomes")
    chance = "greatest(prior * (1 - prior), 1e-6)"
    spread = known.where("pages > 0").agg(
        F.expr(f"sum(pages * (pow(bad / pages - prior, 2) / ({chance}) - 1 / pages)) / sum(pages)").alias("excess")
    ).select(F.expr("least(greatest(1 / greatest(coalesce(excess, 0), 1e-4) - 1, 1), 10000)").alias("prior_weight"))
    known = known.withColumn("prior_weight", spread.scalar())
    return known.select(
        key, parent, F.expr("(bad + prior_weight * prior) / (pages + prior_weight)").alias("share"),
        F.expr("IF(pages > 0, pages + prior_weight, prior_weight * above / (prior_weight + above + 1))").alias("weight"),
    )


def host_reputations(outcomes: DataFrame, deviations: float = 1.645, others: DataFrame | None = None) -> DataFrame:
    """Posterior share of bad pages per host of ``outcomes`` (url, bad: 0 or 1).

    Hosts of ``others`` (host) are judged as well, by their domain or suffix if they have
    no outcomes themselves; those whose suffix has none either are left out.

    Returns host, share, weight and ``at_least``, the posterior's lower bound (its mean
    less ``deviations`` standard deviations).  Rows whose url or outcome is null, or whose
    url has no host, are not counted.
    """
    counted = outcomes.select(url_host(F.col("url")).alias("host"), F.col("bad").cast("double").alias("bad"))
    counted = counted.where("bad IS NOT NULL").withColumn("pages", F.lit(1))
    if others is not None:
        counted = counted.unionByName(others.select("host", F.lit(0.0).alias("bad"), F.lit(0).alias("pages")))
    hosts = counted.where("host != ''").groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
    hosts = hosts.withColumns({"domain": _domain(F.col("host")), "suffix": _suffix(F.col("host")), "everything": F.lit(1)})
    # Every level is summed from the hosts, so these are counted once and kept.
    hosts = staged(hosts, "hosts")
    sums = [F.sum("bad").alias("bad"), F.sum("pages").alias("pages")]
    everything = hosts.groupBy("everything").agg(F.expr("(sum(bad) + 1) / (sum(pages) + 2)").alias("share"), F.expr("sum(pages) + 2").alias("weight"))
    suffixes = _shrunk(hosts.where("pages > 0").groupBy("suffix", "everything").agg(*sums), "suffix", everything, "everything")
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums), "domain", suffixes, "suffix")
    found = _shrunk(hosts, "host", domains.drop("suffix"), "domain")
    return found.select("host", "share", "weight", F.expr(f"share - {deviations} * sqrt(share * (1 - share) / (weight + 1))").alias("at_least"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = URL_RULES, most_bad: float = 0.5
) -> DataFrame:
    """Allow or block every page by its url.

    A rule fits its host and all subdomains if the url's path starts with the rule's; the
    longest wins.  Without a rule, a page is blocked if its host's share of bad pages is
    above ``most_bad`` even at the lower bound of ``host_reputations``; a host without
    outcomes is judged by its domain or suffix.  Hosts whose suffix has no outcomes, and urls
    that are null or without ``://`` (host and path empty), are allowed.
    Returns page_id, host, path, rule, verdict and bad_share_at_least for every row.
    """
    host, path = F.col("host"), F.col("path")
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, by_rule = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, by_rule = F.when(fits, text).otherwise(rule), F.when(fits, verdict).otherwise(by_rule)
    known = host_reputations(outcomes, others=judged.select("host")).select("host", F.col("at_least").alias("bad_share_at_least"))
    return (
        judged.withColumns({"rule": rule, "by_rule": by_rule})
        .join(known, "host", "left")
        .withColumn("verdict", F.coalesce("by_rule", F.when(F.col("bad_share_at_least") > most_bad, "block").otherwise("allow")))
        .select("page_id", "host", "path", "rule", "verdict", "bad_share_at_least")
    )

"""URL filtering by rules and by the reputation of hosts.

Rules judge the pages they cover.  For all others, the host's reputation
decides: the share of its pages with a good outcome.  Most hosts have few
labelled pages, so their shares are shrunk.  A level's prior is a beta
distribution around the share of the level above (suffix, registered domain,
host), and its weight comes from how much the level's members differ in truth.
A host is blocked only if even the upper bound of its posterior is low: when in
doubt, pages stay.  Hosts without labelled pages are judged by what their
registered domain, or else their suffix, lets one expect of a new member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import saved

#: A host is blocked when its share of good pages lies below this with the confidence of BOUND_DEVIATIONS.
LEAST_SHARE = 0.5
#: Standard deviations between the posterior's mean and its bound (1.64: 95 % one-sided).
BOUND_DEVIATIONS = 1.64
#: Limits of a prior's weight in pages.
PRIOR_PAGES = (2.0, 1000.0)

LEVELS = ("suffix", "domain", "host")

#: Common suffixes of two labels, below which domains are registered.
TWO_LABEL_SUFFIXES = (
    "ac.jp", "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
    "com.hk", "com.mx", "com.sg", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk",
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers a page, or null.

    A rule is a host and the start of a path.  It covers the host and its
    subdomains where the page's path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        covers = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def with_levels(hosts: DataFrame, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Add ``suffix`` and ``domain`` to ``host``.

    The suffix is the last label, or the last two if ``suffixes`` has them
    (``co.uk``).  The registered domain has one label more.
    """
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    known = two.isin(*suffixes) if suffixes else F.lit(False)
    length = F.when((F.size(labels) >= 2) & known, 2).otherwise(1)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")

    return hosts.withColumn("suffix", last(length)).withColumn("domain", last(length + 1))


def reputations(outcomes: DataFrame, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> dict[str, DataFrame]:
    """Posteriors of the share of good pages: of each ``host``, and of a new member of each ``domain`` and ``suffix``.

    ``outcomes`` has a row per labelled page: host and good (boolean; null rows
    don't count).  Each table has its level's name, share (the posterior's mean)
    and upper_share (its upper bound); that of the hosts also pages and good_pages.
    """
    hosts = outcomes.where("good is not null").groupBy("host")
    hosts = with_levels(hosts.agg(F.count("*").alias("pages"), F.sum(F.col("good").cast("long")).alias("good_pages")), suffixes)
    hosts = saved(hosts)  # each level reads it, and outcomes can be costly
    hosts = hosts.withColumn("web", F.lit("web"))
    web = hosts.groupBy("web").agg(((F.sum("good_pages") + 1) / (F.sum("pages") + 2)).alias("prior"))
    above, key = hosts.join(F.broadcast(web.withColumn("doubt", F.lit(0.0))), "web"), ["web"]
    upper = F.least(F.col("share") + BOUND_DEVIATIONS * F.sqrt("doubt"), F.lit(1.0)).alias("upper_share")
    found = {}
    for level in LEVELS:
        parent, key = key, [*key, level]
        groups = above.groupBy(*key).agg(
            F.sum("pages").alias("n"), F.sum("good_pages").alias("k"), F.first("prior").alias("prior"), F.first("doubt").alias("doubt")
        )
        weights = groups.groupBy(*parent).agg(_prior_pages().alias("weight"), F.first("prior").alias("share"), F.first("doubt").alias("doubt"))
        # Nothing is known of a new member but the prior, so its doubt is the prior's spread and the level's own.
        spread = F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1)
        found[parent[-1]] = weights.withColumn("doubt", spread + F.col("doubt")).select(parent[-1], "share", upper)
        groups = groups.join(weights.select(*parent, "weight"), parent)
        a = F.col("k") + F.col("prior") * F.col("weight")
        total = F.col("n") + F.col("weight")
        groups = groups.select(*key, "n", "k", (a / total).alias("share"), total.alias("total"), (F.col("weight") / total).alias("lent"), "doubt")
        # The posterior's variance, and the part of the level above's that its share of the evidence lends.
        variance = F.col("share") * (1 - F.col("share")) / (F.col("total") + 1) + F.pow("lent", F.lit(2)) * F.col("doubt")
        groups = groups.withColumn("doubt", variance)
        if level != LEVELS[-1]:
            above = saved(above.drop("prior", "doubt").join(groups.select(*key, F.col("share").alias("prior"), "doubt"), key))
    found["host"] = groups.select("host", F.col("n").alias("pages"), F.col("k").alias("good_pages"), "share", upper)
    return {level: found[level] for level in LEVELS}


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Posterior of each labelled host's share of good pages: host, pages, good_pages, share and upper_share."""
    return reputations(outcomes, suffixes)["host"]


def expected_shares(hosts: DataFrame, outcomes: DataFrame, suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``upper_share`` of each ``host``: its own, or else a new member's of its domain, or else of its suffix, or null."""
    known = reputations(outcomes, suffixes)
    hosts = with_levels(hosts.select("host").distinct(), suffixes)
    for level in LEVELS:
        hosts = hosts.join(known[level].select(level, F.col("upper_share").alias(f"{level}_share")), level, "left")
    return hosts.select("host", F.coalesce("host_share", "domain_share", "suffix_share").alias("upper_share"))


def _prior_pages() -> Column:
    """The beta-binomial prior's weight by moments, over groups of n pages with k good ones around ``prior``.

    The groups' squared deviations beyond what chance gives show how much they
    truly differ; the less, the heavier the prior.
    """
    p, n, k = F.col("prior"), F.col("n"), F.col("k")
    spread = F.sum(F.pow(k - n * p, F.lit(2)) - n * p * (1 - p))
    possible = F.sum(n * (n - 1) * p * (1 - p))
    correlation = F.try_divide(spread, possible)
    low, high = PRIOR_PAGES
    weight = F.when(correlation > 0, 1 / correlation - 1).otherwise(high)
    return F.greatest(F.least(weight, F.lit(high)), F.lit(low))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: dict[str, str],
    id_column: str = "page_id",
    url_column: str = "url",
    least_share: float = LEAST_SHARE,
    suffixes: tuple[str, ...] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Judge every page: page_id, host, path, rule, verdict and the host's upper_share.

    ``rules`` maps a rule to ``allow`` or ``block``.  Without a rule the host's
    reputation decides, for new hosts their domain's or suffix's; pages are allowed
    where nothing is known.  A null url, or one without ``://``, has empty host and
    path.  Repeated rows are judged alike; without pages the result is empty.
    """
    judged = pages.select(F.col(id_column).alias("page_id"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    reputation = expected_shares(judged, outcomes, suffixes)
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_host = F.when(F.col("upper_share") < least_share, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "upper_share"
    )

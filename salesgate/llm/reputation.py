"""URL filter: a list of rules, and the reputation of hosts that no rule names.

The share of bad pages of a host is estimated from labelled pages. Few pages say little, so the
estimate is shrunk by beta-binomial priors: a host's towards its registered domain's, a domain's
towards its public suffix's, a suffix's towards that of all pages. How strongly is learned from how
much the groups of each level differ. A host is blocked when even the lower bound of its estimate
is above the limit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgate.llm.frames import stored

#: Second-level names under which the public registers domains in two-letter top-level domains.
SHARED_SUFFIXES = ("ac", "co", "com", "edu", "gov", "net", "or", "org")
#: A host is blocked when its share of bad pages is above LIMIT by BOUND standard deviations.
LIMIT = 0.5
BOUND = 1.64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits a host and its subdomains where the url's path starts with the rule's path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: str) -> Column:
    """What follows the first :// up to a slash, question mark or hash sign, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to a question mark or hash sign; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: str) -> Column:
    """The public suffix and the label before it."""
    shared = "|".join(SHARED_SUFFIXES)
    return F.regexp_extract(host, rf"((?:[^.]+\.)?(?:(?:{shared})\.[a-z]{{2}}|[^.]+))$", 1)


def public_suffix(domain: str) -> Column:
    """The registered domain without its first label; a lone label is its own suffix."""
    return F.regexp_replace(domain, r"^[^.]+\.", "")


def matching_rule(rules: tuple[Rule, ...], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none fits."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        inside = (F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(inside & F.col(path).startswith(rule.path), named).otherwise(found)
    return found


def _prior_weight(groups: DataFrame) -> float:
    """How many pages a level's prior counts for, from the spread of its groups (n, bad) by moments.

    The more the groups differ beyond what chance explains, the less the prior counts. The figure
    stays between 1 and 1000.
    """
    rate = F.col("bad") / F.col("n")
    sums = groups.agg(
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        F.count("n").alias("groups"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * rate * rate).alias("rates"),
    ).first()
    if not sums.n or sums.groups < 2:
        return 1000.0
    mean = sums.bad / sums.n
    chance = mean * (1 - mean)
    spread = sums.rates - sums.n * mean * mean - (sums.groups - 1) * chance
    between = spread / max(sums.n - sums.squares / sums.n - (sums.groups - 1), 1e-9)
    return min(max(chance / between - 1 if between > 0 else 1000.0, 1.0), 1000.0)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """host, bad_share and its lower bound, from labelled pages (host, bad: 0 or 1).

    Rows without host or outcome don't count.
    """
    known = outcomes.where((F.col("host") != "") & F.col("bad").isNotNull())
    hosts = known.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("double")).alias("bad"))
    hosts = hosts.withColumn("domain", registered_domain("host")).withColumn("suffix", public_suffix("domain"))
    hosts = stored(hosts, "host-outcomes")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = suffixes.agg((F.sum("bad") + 1) / (F.sum("n") + 2)).first()[0]

    def shrunk(groups: DataFrame, prior: Column | str) -> Column:
        weight = _prior_weight(groups)
        return (F.col("bad") + weight * (F.lit(prior) if isinstance(prior, float) else F.col(prior))) / (F.col("n") + weight)

    suffixes = suffixes.select("suffix", shrunk(suffixes, 0.5 if overall is None else overall).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(domains, "suffix_share").alias("domain_share"))
    weight = _prior_weight(hosts)
    share = (F.col("bad") + weight * F.col("domain_share")) / (F.col("n") + weight)
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + weight + 1))
    return (
        hosts.join(domains, "domain")
        .withColumn("bad_share", share)
        .select("host", "bad_share", (F.col("bad_share") - BOUND * deviation).alias("least_bad_share"))
    )


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES, limit: float = LIMIT) -> DataFrame:
    """Append host, path, rule, verdict and bad_share to pages (url).

    The verdict is the longest fitting rule's; without one, it is block for hosts of bad reputation
    and allow for all others, hosts without labelled pages included. Input columns of these names
    are replaced.
    """
    reputation = stored(host_reputation(outcomes), "host-reputation").withColumnRenamed("host", "_host")
    kept = [f"`{c}`" for c in pages.columns if c not in ("host", "path", "rule", "verdict", "bad_share")]
    judged = pages.select(*kept, host_of("url").alias("host"), path_of("url").alias("path"))
    judged = judged.withColumn("_rule", matching_rule(rules))
    judged = judged.join(reputation, judged["host"] == reputation["_host"], "left")
    earned = F.when(F.col("least_bad_share") > limit, "block").otherwise("allow")
    verdict = F.coalesce("_rule.verdict", earned).alias("verdict")
    return judged.select(*kept, "host", "path", F.col("_rule.rule").alias("rule"), verdict, "bad_share")

"""URL filtering by explicit rules, then by the reputation of the host.

Reputation is learned from pages whose outcome is known.  A host's share of
bad pages has a beta prior centred on its registered domain's share, the
domain's on its public suffix's, and the suffix's on the share over all
outcomes.  How strongly each level holds to the one above follows from how
much its members differ (the intraclass correlation of the outcomes).  A host
is blocked when the lower credible bound of its bad share exceeds a limit, so
hosts with few outcomes are judged by their domain and not by chance.

Everything is DataFrame expressions.  Null URLs and URLs without ``://`` have
empty host and path; they match no rule and are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import ascii_lower

#: Public suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.nz", "co.jp", "co.kr", "co.in", "com.br", "com.mx", "com.ar", "com.tr", "com.cn", "co.za")
#: Bounds of a prior's weight, in pages.
WEIGHTS = (1.0, 10_000.0)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def public_suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column) -> Column:
    """The public suffix and one label more."""
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(two)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule (verdict, host, path) that fits, else null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return name, verdict


def _prior_weight(groups: DataFrame) -> float:
    """Pages that a group's prior counts for, from the spread of ``bad / n`` between groups."""
    seen = groups.where("n > 0")
    k, n, bad, squares, n_squares = seen.agg(
        F.count("*"), F.sum("n"), F.sum("bad"), F.sum(F.col("bad") ** 2 / F.col("n")), F.sum(F.col("n").cast("double") ** 2)
    ).first()
    if not k or k < 2 or n <= k:
        return WEIGHTS[0]
    between = (squares - bad**2 / n) / (k - 1)
    within = (bad - squares) / (n - k)
    size = (n - n_squares / n) / (k - 1)
    total = between + (size - 1) * within
    correlation = (between - within) / total if total > 0 else 0.0
    return min(max(1 / correlation - 1, WEIGHTS[0]), WEIGHTS[1]) if correlation > 0 else WEIGHTS[1]


def host_reputation(outcomes: DataFrame, credibility: float = 1.645) -> DataFrame:
    """One row per host of ``outcomes`` (host, bad: true, false or null where unknown).

    Returns host, n and bad (outcomes known and bad), share (posterior mean of
    the bad share) and lowest (its lower bound, ``credibility`` standard
    deviations below).  Hosts without known outcomes take their domain's share.
    """
    count = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    known = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("bigint")), F.lit(0)).alias("bad"))
    hosts = known.withColumns({"domain": registered_domain(F.col("host")), "suffix": public_suffix(F.col("host"))})
    domains = hosts.groupBy("suffix", "domain").agg(*count)
    suffixes = domains.groupBy("suffix").agg(*count)
    n, bad = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    share: Column = F.lit((bad + 1.0) / (n + 2.0))

    def posterior(groups: DataFrame, prior: Column) -> DataFrame:
        weight = _prior_weight(groups)
        mean = (F.col("bad") + weight * prior) / (F.col("n") + weight)
        return groups.withColumns({"share": mean, "held": F.col("n") + F.lit(weight)})

    suffixes = posterior(suffixes, share).select("suffix", F.col("share").alias("above"))
    domains = posterior(domains.join(suffixes, "suffix"), F.col("above")).select("domain", F.col("share").alias("above"))
    hosts = posterior(hosts.join(domains, "domain"), F.col("above"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("held") + 1))
    return hosts.select("host", "n", "bad", "share", F.greatest(F.lit(0.0), F.col("share") - credibility * spread).alias("lowest"))


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    max_bad: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every page's URL: page_id, host, path, rule, verdict (``allow`` or ``block``).

    ``outcomes`` has ``host`` and ``bad`` for pages seen before.  The longest
    fitting rule decides; without one, a host is blocked when at least
    ``max_bad`` of its pages are bad even at the lower bound.
    """
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    blocked = host_reputation(outcomes).where((F.col("lowest") >= max_bad) & (F.col("host") != "")).select("host", F.lit("block").alias("by_host"))
    return parts.join(blocked, "host", "left").select(
        "page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, F.col("by_host"), F.lit("allow")).alias("verdict")
    )

"""Judge page addresses by rules and by the reputation of their hosts.

Labelled page outcomes give each host a share of good pages. Few hosts have many
labels, so shares are shrunk through a chain of beta-binomial priors: all pages to
the suffix (``org``), the suffix to the registered domain (``example.org``), and the
domain to the host. The weight of each prior is estimated from how much the groups
of its level differ (method of moments). A host is blocked when even the upper bound
of its posterior share of good pages stays below a threshold, so a host with little
evidence is judged by what is known of its domain, and never blocked for lack of it.

Explicit rules come first. Everything runs as DataFrame expressions; counts are
aggregated before they are joined, so a host with a third of all pages costs one row
per task. NULL addresses and those without ``://`` have an empty host and path and are
judged by the overall prior. Repeated rows are judged alike. Outcomes that are NULL
are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import broadcast_limit

ALLOW, BLOCK = "allow", "block"
#: Suffixes under which domains are registered one level deeper.
COMPOUND_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp")
#: Standard deviations between the posterior mean and its upper bound.
BOUND = 1.645
LEVELS = ("suffix", "domain", "host")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of an address."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER), F.regexp_extract(text, pattern, 2)


def _rule(rules: Mapping[str, str]) -> Column:
    """The longest rule ``host/path`` that fits; a rule fits subdomains and longer paths too."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_levels(rows: DataFrame) -> DataFrame:
    """Add the ``suffix`` and the registered ``domain`` of each ``host``."""
    labels = F.split("host", r"\.")
    compound = F.array_join(F.slice(labels, -2, 2), ".").isin(*COMPOUND_SUFFIXES) & (F.size(labels) > 2)
    depth = F.when(compound, 2).otherwise(1)
    last = [None, *[F.substring_index("host", ".", -n) for n in (1, 2, 3)]]
    return rows.withColumn("suffix", F.when(depth == 2, last[2]).otherwise(last[1])).withColumn(
        "domain", F.when(depth == 2, last[3]).otherwise(last[2])
    )


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages for each of ``hosts`` (distinct ``host``).

    ``outcomes`` has one row per labelled page: ``host`` and ``good`` (0 or 1). Returns
    ``host``, ``labelled``, ``reputation`` (posterior mean) and ``upper`` (its bound).
    """
    counts = with_levels(
        outcomes.where("good IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("g"))
    ).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("g"), F.lit(0)).alias("g")).first()
    mean = (total["g"] + 1.0) / (total["n"] + 2.0)
    scored = with_levels(hosts.select("host")).withColumn("mean", F.lit(mean)).withColumn("weight", F.lit(2.0))
    for level in LEVELS:
        groups = counts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("g").alias("g")).checkpoint()
        # Groups differ by their sampling error and by a true spread; the rest is the spread.
        spread = groups.where("n > 1").agg(
            F.avg(F.pow(F.col("g") / F.col("n") - mean, 2) - mean * (1 - mean) / F.col("n")).alias("v")
        ).first()["v"]
        weight = min(max(mean * (1 - mean) / spread - 1, 2.0), 1000.0) if spread and spread > 0 else 1000.0
        scored = (
            scored.join(groups, level, "left")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .withColumn("mean", (F.coalesce("g", F.lit(0)) + weight * F.col("mean")) / (F.col("n") + weight))
            .withColumn("weight", F.col("n") + weight)
            .withColumn("labelled", F.col("n"))
            .drop("n", "g")
        )
    return scored.select(
        "host", "labelled", F.col("mean").alias("reputation"),
        (F.col("mean") + BOUND * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))).alias("upper"),
    )


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str], least_good: float = 0.5) -> DataFrame:
    """The verdict on every page address.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` has ``page_id`` and ``good`` (0 or
    1) for some pages; ``rules`` maps ``host/path`` to ``allow`` or ``block``. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (NULL where none fits), ``verdict``,
    ``reputation`` and ``upper``.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path")).checkpoint()
    labelled = split.join(outcomes.select("page_id", "good"), "page_id").select("host", "good")
    known = host_reputation(split.select("host").distinct(), labelled).checkpoint()
    size = known.agg(F.coalesce(F.sum(F.length("host") + 64), F.lit(0))).first()[0]
    judged = split.join(F.broadcast(known) if size <= broadcast_limit(spark) else known, "host", "left")
    verdict = F.when(F.col("upper") < least_good, BLOCK).otherwise(ALLOW)
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    return judged.withColumn("rule", _rule(rules)).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "reputation", "upper"
    )

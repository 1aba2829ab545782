"""Allowing or blocking pages by their URL: explicit rules, then boosted trees.

The rules decide for the hosts and paths that they name. All other URLs are
judged by gradient-boosted trees over lexical features: lengths, path depth,
digit share, character entropy, parameters, hyphens, and how common the host's
last part is among all URLs. The trees learn from URLs that a rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.scratch import small_side, stored
from sluice.llm.trees import share, with_probability
from sluice.session import read_table

#: Host and path prefix of each rule with its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "depth", "digits", "entropy", "parameters", "hyphens", "host_parts", "suffix_share"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that names the host or a parent domain, and a prefix of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character of a short text."""
    n = F.length(text)
    count = lambda c: n - F.length(F.replace(text, c, F.lit("")))
    bits = lambda c: -(count(c) / n) * F.log2(count(c) / n)
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.when(n > 0, F.aggregate(letters, F.lit(0.0), lambda total, c: total + bits(c))).otherwise(0.0)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, threshold: float = 0.5) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``; other columns are ignored):
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    A null URL or one without ``://`` has an empty host and path, and only the
    trees judge it. If no URL is decided by a rule, the others are allowed.
    Repeated rows are judged each; an empty table gives an empty result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select("page_id", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn(
        "suffix", F.substring_index("host", ".", -1)
    )
    length = F.length("url")
    count = lambda text, c: F.length(text) - F.length(F.replace(text, F.lit(c), F.lit("")))
    measured = stored(
        parts.select(
            "page_id", "host", "path", "rule", "suffix", length.alias("url_length"), F.length("host").alias("host_length"),
            F.length("path").alias("path_length"), count(F.col("path"), "/").alias("depth"),
            share(length - F.length(F.translate("url", "0123456789", "")), length).alias("digits"),
            entropy(F.col("host")).alias("entropy"), count(F.col("url"), "=").alias("parameters"),
            count(F.col("host"), "-").alias("hyphens"), count(F.col("host"), ".").alias("host_parts"),
        ),
        "urls",
    )
    total = measured.count()
    suffixes = stored(measured.groupBy("suffix").agg((F.count("*") / F.lit(max(total, 1))).alias("suffix_share")), "suffixes")
    rows = measured.join(small_side(suffixes), "suffix")
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    rows = rows.withColumn("told", verdict)
    training = rows.where("told is not null").withColumn("label", F.col("told") == "block").withColumn("key", F.col("page_id"))
    judged = with_probability(rows, training, FEATURES)
    own = F.when(F.col("probability") >= threshold, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("told", own).alias("verdict"), F.col("probability").alias("block_probability"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts on every URL of the ``pages`` table."""
    return judge_urls(read_table(spark, source_dir, "pages"))

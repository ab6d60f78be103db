"""Allow and block rules for URLs by host suffix and path prefix."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the first join uses.
_SHORT = 8


def ascii_lower(value: Column) -> Column:
    """A-Z as a-z; other letters stay."""
    plain = F.octet_length(value) == F.char_length(value)
    return F.when(plain, F.lower(value)).otherwise(F.translate(value, string.ascii_uppercase, string.ascii_lowercase))


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, paths: Column) -> Column:
    """All pairs of a suffix of the host, cut at dots, and one of the paths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(paths, lambda path: F.concat(suffix, path))))


def judge(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """The rows of pages with host, path, rule and verdict.

    `rules` holds (host, path, action) with action `allow` or `block`.  A rule fits
    its host and all subdomains if the URL's path starts with the rule's path.  The
    longest fitting rule gives the verdict; of equally long ones that with the
    longer host, and of the same rule with both actions `block`.  If none fits, the
    rule is null and the verdict is `otherwise`.  A null URL or one without `://`
    has an empty host and path.  Columns of pages called like a new one are replaced.

    Each distinct host and path is judged once, so a frequent URL costs no more
    than a rare one.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL AND action IS NOT NULL")
    rules = rules.groupBy(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")).agg(F.max("action").alias("verdict"))
    rules = rules.withColumn("rule", F.concat("rule_host", "rule_path")).withColumn("digest", F.sha2("rule", 256))
    # A path has only as many prefixes to look up as there are lengths of rule paths.
    lengths = [x["length"] for x in rules.select(F.char_length("rule_path").alias("length")).distinct().collect()]

    judged = pages.withColumns({"host": host_of(F.col(url_column)), "path": path_of(F.col(url_column))})
    places = judged.select("host", "path").distinct()
    fitting = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.char_length("path"))
    prefixes = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    looked_up = places.select("host", "path", F.explode(_expressions(F.col("host"), prefixes)).alias("expression")).withColumn("full", F.sha2("expression", 256))
    short = F.substring("full", 1, _SHORT) == F.substring("digest", 1, _SHORT)
    fits = looked_up.join(rules, short).where(F.col("full") == F.col("digest"))
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.char_length("rule"), F.char_length("rule_host")))
    verdicts = fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", F.col("best.rule").alias("_rule"), F.col("best.verdict").alias("_verdict"))
    known = [x for x in judged.columns if x not in ("rule", "verdict")]
    return judged.join(verdicts, ["host", "path"], "left").select(*known, F.col("_rule").alias("rule"), F.coalesce("_verdict", F.lit(otherwise)).alias("verdict"))

"""Judge URLs by a list of host and path rules.

A URL is expanded into every expression that a rule for it could have: each
suffix of its host followed by each prefix of its path.  Expressions meet the
rules in an equi-join on a short hash prefix; the full digest then confirms,
and the longest rule decides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join compares.
SHORT = 8


def url_host(url: str | Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, longest_host: int, longest_path: int) -> Column:
    """Host suffixes at label borders times path prefixes that end in ``/``, none longer than any rule."""
    hosts = F.transform(
        F.filter(F.sequence(F.lit(1), F.least(F.char_length(host), F.lit(longest_host)) + 1),
                 lambda n: (n <= F.least(F.char_length(host), F.lit(longest_host))) & (
                     (n == F.char_length(host)) | (F.substr(host, F.char_length(host) - n, F.lit(1)) == "."))),
        lambda n: F.substr(host, F.char_length(host) - n + 1, n))
    paths = F.transform(
        F.filter(F.sequence(F.lit(1), F.least(F.char_length(path), F.lit(longest_path)) + 1),
                 lambda n: F.substr(path, n, F.lit(1)) == "/"),
        lambda n: F.substr(path, F.lit(1), n))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judged_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` has ``host``, ``path`` (which starts and ends with ``/``) and
    ``verdict``.  A rule fits its host and all subdomains when the URL's path
    starts with its path.  The rule with the longest text wins; of equal
    rules with different verdicts, ``block`` does.  Without a rule, ``rule``
    is NULL and the verdict ``otherwise``.  All other columns and rows of
    ``pages`` stay.  Each distinct URL is judged once.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruling"), F.char_length("host").alias("_h"),
        F.char_length("path").alias("_p"))
    longest = rules.agg(F.coalesce(F.max("_h"), F.lit(0)), F.coalesce(F.max("_p"), F.lit(0))).first()
    digest = F.sha2("rule", 256)
    rules = rules.groupBy("rule").agg(F.max("ruling").alias("ruling")).withColumn("_full", digest).withColumn(
        "_short", F.substring("_full", 1, SHORT))
    urls = pages.select(F.col("url").alias("_url")).where("_url is not null").distinct()
    asked = urls.select("_url", F.explode(F.array_distinct(_expressions(
        url_host("_url"), url_path("_url"), *longest))).alias("_text")).select(
        "_url", F.sha2("_text", 256).alias("_asked"))
    fitting = asked.withColumn("_short", F.substring("_asked", 1, SHORT)).join(rules, "_short").where("_asked = _full")
    best = fitting.groupBy("_url").agg(F.max(F.struct(F.char_length("rule").alias("n"), "rule", "ruling")).alias("_best"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.select(*kept).join(best, F.col("url") == F.col("_url"), "left").select(
        *kept, url_host("url").alias("host"), url_path("url").alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.ruling", F.lit(otherwise)).alias("verdict"))

"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule is a host and a path, such as ``example.net`` and ``/en/``.  It fits a
URL whose host is the rule's host or a subdomain of it and whose path starts
with the rule's path.  Each distinct (host, path) is expanded into every host
suffix combined with every path prefix as long as some rule's path.  These
expressions meet the rules in an equi-join on the first hex digits of their
SHA-256 digest; the full digest then confirms a match.  The work per URL
depends on its labels and on the distinct lengths of rule paths, not on the
number of rules.

The longest rule (host and path together) wins; among equally long ones the
one with the longer host, then block over allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Every row of ``pages`` with host, path, rule (``host`` followed by
    ``path``, or null) and verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A URL that
    no rule fits gets ``default``.  Null URLs have an empty host and path, which
    no rule fits; repeated rows stay repeated.  Columns of ``pages`` named like
    one of the four results are replaced.
    """
    pages = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    rules = (rules.filter("host IS NOT NULL AND path IS NOT NULL")
             .select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("digest", _digest(F.col("host"), F.col("path"))))
    lengths = rules.agg(F.collect_set(F.length("path")).alias("lengths"))

    urls = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    wide = (urls.crossJoin(F.broadcast(lengths))  # one row: the distinct lengths of rule paths
            .withColumn("suffix", F.explode(F.transform(
                F.sequence(F.lit(1), F.size(labels)),
                lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))))
            .withColumn("length", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))))
            .withColumn("prefix", F.expr("substring(path, 1, length)"))
            .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest")))
    best = F.struct(F.length("r.host") + F.length("r.path"), F.length("r.host"), "r.verdict",
                    F.concat("r.host", "r.path").alias("rule"))
    found = (wide.alias("u").join(rules.alias("r"), _short("u.digest") == _short("r.digest"))
             .filter("u.digest = r.digest")
             .groupBy("u.host", "u.path").agg(F.max(best).alias("best")))
    same = (F.col("p.host") == F.col("f.host")) & (F.col("p.path") == F.col("f.path"))
    return (pages.alias("p").join(found.alias("f"), same, "left")
            .select("p.*", F.col("f.best.rule").alias("rule"),
                    F.coalesce("f.best.verdict", F.lit(default)).alias("verdict")))


def _digest(host: Column, path: Column) -> Column:
    # A line feed can be in neither a host label nor the join of the two unseen.
    return F.sha2(F.concat_ws("\n", host, path), 256)


def _short(digest: str) -> Column:
    return F.substring(digest, 1, PREFIX_DIGITS)

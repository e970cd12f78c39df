"""URL rules looked up by hash: host-suffix and path-prefix expressions against a rule table.

Each URL is expanded into the expressions (a host suffix and a directory prefix)
that a rule could be listed under. They meet the rules in an equi-join on a short hash
prefix; the full SHA-256 digest of the rule's host and path confirms a hit, and the longest
rule decides. The expansion goes no deeper than the deepest rule, which two aggregates over
the rule table tell. Hits are reduced to one for each URL where they are found, so a URL
that fills much of the table is not gathered in one place.

A rule fits its host and every subdomain, for paths that start with the rule's path. Of
rules equally long, the one with the longer host wins, then block over allow. A URL that is
null or has no ``://`` has an empty host and path, fits no rule and gets the default verdict.
An empty rule table gives every URL the default. Columns of the input that have the name of
a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefolio.llm.columns import let

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Hexadecimal digits of the digest that the join compares: 32 bits, as a lookup service would publish.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def _directory(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Every (host suffix, directory prefix) of a URL, up to the given numbers of labels and slashes."""
    def suffixes(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                           lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))

    def prefixes(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(slashes))),
                           lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))

    return let(prefixes(F.split(path, "/")), lambda paths: F.flatten(F.transform(
        suffixes(F.split(host, r"\.")),
        lambda h: F.transform(paths, lambda p: F.struct(h.alias("suffix"), p.alias("directory"))))))


def url_verdicts(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null) and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); rows with
    a null among them are ignored.
    """
    listed = (rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                           F.col("verdict").alias("rule_verdict")).dropna()
              .withColumn("directory", _directory(F.col("rule_path"))))
    depth = listed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("directory", "/")) - 1)).first()
    listed = listed.select(
        F.substring(_digest(F.col("rule_host"), F.col("directory")), 1, PREFIX_DIGITS).alias("short"),
        _digest(F.col("rule_host"), F.col("rule_path")).alias("full"), F.length("rule_path").alias("path_chars"),
        F.struct((F.length("rule_host") + F.length("rule_path")).alias("chars"), F.length("rule_host").alias("host_chars"),
                 (F.col("rule_verdict") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"),
                 F.col("rule_verdict").alias("verdict")).alias("found"))
    looked_up = (
        pages.select(F.col(url).alias("__url")).dropna()
        .select("__url", url_path(F.col("__url")).alias("path"), F.explode(_expressions(
            url_host(F.col("__url")), url_path(F.col("__url")), depth[0] or 1, depth[1] or 0)).alias("e"))
        .withColumn("short", F.substring(_digest(F.col("e.suffix"), F.col("e.directory")), 1, PREFIX_DIGITS))
        .join(listed, "short")
        .where(_digest(F.col("e.suffix"), F.expr("left(path, path_chars)")) == F.col("full"))
        .groupBy("__url").agg(F.max("found").alias("__found")))
    new = ["host", "path", "rule", "verdict"]
    carried = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new or c == url]
    return (pages.join(looked_up, F.col(url) == F.col("__url"), "left")
            .select(*carried, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                    F.col("__found.rule").alias("rule"), F.coalesce("__found.verdict", F.lit(default)).alias("verdict")))

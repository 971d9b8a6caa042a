"""Allow and block lists for URLs, matched by hashed host and path expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits of the short hash: 4 bytes


def url_host(url: Column) -> Column:
    """Text between the first :// and the next /, ? or #, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text between the host and the next ? or #; empty without a host part."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _directory(path: Column) -> Column:
    """Path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _expressions(host: Column, path: Column) -> Column:
    """Every host suffix joined to every path prefix that ends in a slash, and to no path."""
    labels, steps = F.split(host, r"\."), F.split(_directory(path), "/")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda i: F.when(
        i > 0, F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/"))).otherwise(""))
    return F.array_distinct(F.flatten(F.transform(
        hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `urls`.

    `rules` has host, path and verdict.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's path.  The longest
    fitting rule wins; of equally long ones that with the longer host, then
    `block`.  URLs without a rule get the default verdict and a NULL rule; a
    NULL URL, or one without ://, has an empty host and path and no rule.
    Repeated rows stay repeated; columns of those four names are replaced.

    A rule is looked up by a 4-byte hash of its host and directory, which
    thins out a large list cheaply; the full digest and the rest of the path
    confirm the hit.  Each distinct address is judged once.
    """
    rows = urls.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    digest = F.sha2(F.col("expression"), 256)
    listed = (rules.select(
        F.struct(F.length(F.concat("host", "path")).alias("length"),
                 F.length("host").alias("host_length"),
                 (F.col("verdict") == "block").alias("blocks"),
                 F.concat("host", "path").alias("rule"),
                 F.col("path").alias("rule_path"), F.col("verdict")).alias("hit"),
        F.concat(F.col("host"), _directory(F.col("path"))).alias("expression"))
        .withColumn("rule_digest", digest)
        .withColumn("short", F.substring("rule_digest", 1, PREFIX_DIGITS)).drop("expression"))
    asked = (rows.select("host", "path").distinct()
             .withColumn("expression", F.explode(_expressions(F.col("host"), F.col("path"))))
             .withColumn("digest", digest)
             .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    hits = (asked.join(listed, "short")
            .where((F.col("digest") == F.col("rule_digest"))
                   & F.startswith(F.col("path"), F.col("hit.rule_path")))
            .groupBy("host", "path").agg(F.max("hit").alias("hit")))
    return (rows.drop("rule", "verdict").join(hits, ["host", "path"], "left")
            .select(*[c for c in urls.columns if c not in ("host", "path", "rule", "verdict")],
                    "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", F.lit(default)).alias("verdict")))

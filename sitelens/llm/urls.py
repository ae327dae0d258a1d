"""URL filters: rules for hosts and paths, found by hashed expressions.

A URL is expanded into expressions: each suffix of its host at a dot, joined to each prefix
of its path at a slash. Rules are expressions too. They are joined on a short prefix of
their digests, which keeps the join key small; the full digests then confirm the match. The
longest matching rule decides, and a URL without one is allowed.

Expressions are made once for each distinct host and path, so a URL that fills the table is
judged once. A null URL, or one without ``://``, has an empty host and path, fits no rule and
is allowed. Rows that repeat get equal verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
KEY_BYTES = 4


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark or hash, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffixes(host: Column, longest: Column) -> Column:
    """The host and what follows each of its dots, as long as a rule's host can be."""
    labels = F.split(host, r"\.")
    size = F.size(labels)
    few = F.least(size, longest)
    return F.transform(F.sequence(F.lit(1), few), lambda n: F.array_join(F.slice(labels, size - n + 1, n), "."))


def _prefixes(path: Column, longest: Column) -> Column:
    """The path up to each of its slashes, as deep as a rule's path can be."""
    parts = F.split(path, "/", -1)
    few = F.least(F.size(parts) - 1, longest)
    deep = F.transform(F.sequence(F.lit(1), F.greatest(few, F.lit(1))),
                       lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    return F.when(few >= 1, deep).otherwise(F.array().cast("array<string>"))


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path).cast("binary"), 256))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, the ``rule`` that decides (or null) and the ``verdict``.

    ``rules`` has ``host``, ``path`` (from a slash to a slash) and ``verdict``. Columns of
    ``pages`` with one of the new names are replaced. Of equally long rules the one with the
    longer host decides, then one that blocks.
    """
    rules = rules.select(
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("ruling"), F.length("host").alias("host_length"),
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/", -1)) - 1).alias("slashes"))
    depth = rules.agg(F.coalesce(F.max("labels"), F.lit(0)).alias("labels"),
                      F.coalesce(F.max("slashes"), F.lit(0)).alias("slashes")).first()

    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    suffixes = F.explode(_suffixes(F.col("host"), F.greatest(F.lit(depth.labels), F.lit(1)))).alias("suffix")
    expressions = (
        parsed.select("host", "path").distinct().select("host", "path", suffixes)
        .select("host", "path", "suffix", F.explode(_prefixes(F.col("path"), F.lit(depth.slashes))).alias("prefix"))
        .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
        .withColumn("digest_key", F.substring("digest", 1, KEY_BYTES)))
    keyed = rules.withColumn("digest_key", F.substring("rule_digest", 1, KEY_BYTES))
    rank = F.struct(F.length("rule"), "host_length", F.col("ruling") == BLOCK, "rule")
    rulings = (
        # As a range, the comparison of whole digests stays out of the join key.
        expressions.join(keyed, "digest_key").where(F.col("digest").between(F.col("rule_digest"), F.col("rule_digest")))
        .groupBy("host", "path").agg(F.max_by(F.struct("rule", "ruling"), rank).alias("best")))
    return (parsed.join(rulings, ["host", "path"], "left")
            .select(*[parsed[c] for c in parsed.columns], F.col("best.rule").alias("rule"),
                    F.coalesce("best.ruling", F.lit(ALLOW)).alias("verdict")))

"""Allow and block rules for URLs, matched by host suffix and path prefix.

Every URL is expanded into the expressions a rule could be written as: each
suffix of its host with each prefix of its path. The expressions meet the rules
in an equi-join on the first eight hex digits of their SHA-256 digest; the full
digest then confirms the match, and the most specific rule decides. Only
expressions shaped like some rule (so many host labels, so many path characters)
are made, so a long URL costs no more than the rule list calls for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored_rows

#: Separates host and path in a digest; neither a host nor a rule's host holds it.
_GAP = "/"


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(_GAP), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``(host, path, verdict)``. A rule fits a URL whose host is the
    rule's or a subdomain of it and whose path starts with the rule's. The longest
    fitting rule (host and path together, then the longer host, then ``block``)
    gives the verdict, and ``rule`` shows it as host and path in one string.
    Without a fitting rule, ``rule`` is NULL and the verdict is ``default``.
    NULL URLs and those without ``://`` have empty host and path and fit no rule
    with a host. Columns of ``pages`` with the names of the added ones are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    named = pages.select(*[c for c in pages.columns if c not in added],
                         url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    listed = rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.concat("host", "path").alias("rule"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("chars"),
        F.char_length("host").alias("host_chars"),
        _digest(F.col("host"), F.col("path")).alias("digest"),
    ).withColumn("short", F.substring("digest", 1, 8))
    # A host has at most 127 labels and a path a few thousand characters.
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.chars).alias("chars"))
              for r in listed.select("labels", "chars").distinct().orderBy("labels", "chars").collect()]
    if not shapes:
        return named.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    expressions = (
        named.select("host", "path").distinct()
        .withColumn("shape", F.explode(F.array(*shapes)))
        .filter((F.size(F.split("host", r"\.")) >= F.col("shape.labels"))
                & (F.char_length("path") >= F.col("shape.chars")))
        .withColumn("expression", _digest(
            F.array_join(F.slice(F.split("host", r"\."), -F.col("shape.labels"), F.col("shape.labels")), "."),
            F.substring(F.col("path"), F.lit(1), F.col("shape.chars"))))
        .withColumn("short", F.substring("expression", 1, 8))
    )
    fits = expressions.join(listed, "short").filter(F.col("expression") == F.col("digest"))
    order = F.struct(F.char_length("rule"), "host_chars", F.col("verdict") == "block", "rule")
    # Stored, so that the join below sees a plain table: a URL that many pages share
    # can then be split over several tasks.
    best = stored_rows(
        fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best"))
        .select("host", "path", "best.rule", "best.verdict"), "url-rules")
    return named.join(best, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default)))

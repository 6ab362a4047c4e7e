"""The most similar known text for each typed one, by their runs of three letters.

Not all pairs are compared. Two texts can only be similar enough if they share one of
their rarest runs, so just those few runs of each text are joined on equality, and only
texts that meet there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pieces(text: Column) -> Column:
    """The distinct runs of three characters, with two spaces before the text and one after it."""
    padded = F.concat(F.lit("  "), text, F.lit(" "))
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.char_length(text) + 1), lambda i: F.substr(padded, i, F.lit(3))))


def _rarest(texts: DataFrame, least: float) -> DataFrame:
    """``texts`` (``known``, ``text``) with their pieces and one row per ``piece`` to join on.

    Of ``n`` pieces, similar texts share at least ``least * n``, so they share one of
    the ``n - least * n + 1`` rarest.
    """
    each = texts.withColumn("pieces", pieces(F.col("text")))
    rows = each.select("known", "text", F.explode("pieces").alias("piece"))
    uses = rows.groupBy("piece").agg(F.count("*").alias("uses"))
    needed = F.size("sorted") - F.ceil(F.size("sorted") * least - 1e-9) + 1
    return (
        rows.join(uses, "piece").groupBy("known", "text")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "piece"))).alias("sorted"))
        .select("known", "text", F.col("sorted.piece").alias("pieces"),
                F.explode(F.slice("sorted.piece", F.lit(1), needed.cast("int"))).alias("piece"))
    )


def most_similar(texts: DataFrame, known: DataFrame, least: float = 0.5) -> DataFrame:
    """``(text, match, similarity)`` for each text that has one most similar known text.

    Both inputs have one column ``text``. Similarity is the number of pieces in both
    texts divided by the number in either, and must be ``least`` or more. A text whose
    best similarity is shared by several known texts is left out, as are NULL and empty
    texts. Repeated rows change nothing.
    """
    both = texts.select("text", F.lit(False).alias("known")).unionByName(
        known.select("text", F.lit(True).alias("known"))).filter("text <> ''").distinct()
    rows = _rarest(both, least)
    left = rows.filter("not known").select("text", "piece", "pieces")
    right = rows.filter("known").select(F.col("text").alias("match"), "piece", F.col("pieces").alias("others"))
    shared = F.size(F.array_intersect("pieces", "others"))
    return (
        left.join(right, "piece")
        .select("text", "match", (shared / (F.size("pieces") + F.size("others") - shared)).alias("similarity"))
        .filter(F.col("similarity") >= least).distinct()
        .groupBy("text", "similarity").agg(F.count("*").alias("ties"), F.min("match").alias("match"))
        .groupBy("text").agg(F.max(F.struct("similarity", "ties", "match")).alias("best"))
        .filter("best.ties = 1").select("text", "best.match", "best.similarity")
    )

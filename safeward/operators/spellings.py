"""One standard spelling for names that were typed in many ways.

Spellings that differ only in case, spaces or punctuation are the same from the start.
Misspellings are found without comparing all spellings: two that are one letter apart
become equal when each leaves out the right letter, or when only the longer one does.
So each spelling is entered once for every letter it can leave out, and the entries
meet on equality. Each meeting place keeps just its most frequent spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import reduced
from ..sources.tables import stored_rows
from .joins import grouped_apart

#: How many times as frequent a spelling must be to count as the right one.
MARGIN = 10


def _first(weight: str, name: str) -> Column:
    """The heaviest name, the first in code point order among equals."""
    return F.min(F.struct((-F.col(weight)).alias("minus"), F.col(name).alias("name")))


def _better_spellings(keys: DataFrame, margin: int) -> DataFrame:
    """``(key, standard)``: for each misspelled key the heaviest one that is one letter away."""
    entries = keys.withColumn("at", F.explode(F.sequence(F.lit(1), F.char_length("key")))).withColumn(
        "rest", F.concat(F.expr("substr(key, 1, at - 1)"), F.expr("substr(key, at + 1)")))
    whole = keys.select(F.col("key").alias("rest"), F.col("weight").alias("rest_weight"))
    replaced = entries.join(grouped_apart(entries, ["rest", "at"], _first("weight", "key").alias("other")), ["rest", "at"])
    longer = keys.join(grouped_apart(entries.withColumnRenamed("key", "long"), ["rest"], _first("weight", "long").alias("other")),
                       F.col("key") == F.col("rest"))
    shorter = entries.join(whole, "rest").withColumn(
        "other", F.struct((-F.col("rest_weight")).alias("minus"), F.col("rest").alias("name")))
    found = [df.select("key", "weight", "other") for df in (replaced, longer, shorter)]
    return (
        found[0].unionByName(found[1]).unionByName(found[2])
        .groupBy("key", "weight").agg(F.min("other").alias("other"))
        .filter(-F.col("other.minus") >= margin * F.col("weight"))
        .select("key", F.col("other.name").alias("standard"))
    )


def standard_spellings(df: DataFrame, column: str, margin: int = MARGIN) -> DataFrame:
    """``(column, standard)``: the standard form of every form typed in ``column``.

    The key of a form is what :func:`~safeward.functions.parsing.reduced` leaves of it.
    A key is a misspelling if another one, a single letter away, is at least ``margin``
    times as frequent; of several such, the most frequent counts. This is followed until
    no better key is found. The standard form is the most frequent one typed for the last
    key. NULL and forms without a letter or digit are not listed.
    """
    forms = stored_rows(
        df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
        .withColumn("key", reduced(F.col(column))).filter("key <> ''"), "spellings")
    keys = stored_rows(forms.groupBy("key").agg(F.sum("n").alias("weight")), "spellings")
    links = stored_rows(_better_spellings(keys, margin), "spellings")

    def ahead() -> DataFrame:
        return links.select(F.col("key").alias("standard"), F.col("standard").alias("further"))

    # Every step leads to a much more frequent key, so few are needed; each round doubles them.
    while not links.join(ahead(), "standard", "left_semi").isEmpty():
        links = stored_rows(links.join(ahead(), "standard", "left").select(
            "key", F.coalesce("further", "standard").alias("standard")), "spellings")
    labels = forms.groupBy(F.col("key").alias("last")).agg(_first("n", column)["name"].alias("label"))
    named = forms.join(links, "key", "left").withColumn("last", F.coalesce("standard", "key"))
    return named.join(labels, "last").select(column, F.col("label").alias("standard"))

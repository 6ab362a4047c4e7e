"""Removing passages that other documents already hold, by hashing lines and sentences.

A text is cut into units: its lines, and within a line its sentences, so that a
passage is found wherever it was pasted. Units are normalised (lower case, runs of
blanks as one) and hashed to 128 bits. Equal digests are grouped over the whole
corpus; the earliest occurrence stays, by document key and then by position.
Later occurrences go where they stand side by side for at least ``min_words``
words: a repeated passage goes, a stock phrase in the middle of own text stays.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored_rows

_UNIT = re.compile(r"[^\n]*?(?:[.!?][ \t]+|\n|\Z)")


def units(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, end, words, normalised text)`` of each unit that holds a word, in order."""
    found = []
    for match in _UNIT.finditer(text):
        words = match.group().lower().split()
        if words:
            found.append((match.start(), match.end(), len(words), " ".join(words)))
    return found


def _occurrences(batches):
    for batch in batches:
        for key, text_hash, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = units(text or "")
            if not found:
                continue
            digests = [xxhash.xxh3_128_intdigest(u[3].encode("utf-8", "surrogatepass")) for u in found]
            low = [(d & (2 ** 64 - 1)) - 2 ** 63 for d in digests]
            high = [(d >> 64) - 2 ** 63 for d in digests]
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * n, pa.int64()), pa.array([text_hash] * n, pa.int64()),
                 pa.array(range(n), pa.int32()), pa.array([u[0] for u in found], pa.int32()),
                 pa.array([u[1] for u in found], pa.int32()),
                 pa.array([u[2] for u in found], pa.int32()),
                 pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                names=["key", "text_hash", "unit", "start", "end", "words", "low", "high"])


def repeated_spans(docs: DataFrame, min_words: int = 30, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The passages to remove: ``(key, text_hash, start, end, words)``.

    Offsets count characters in the original text. Rows with the same key and text
    are one document. NULL keys rank last.
    """
    rows = stored_rows(
        docs.select(F.col(key).cast("long"), F.xxhash64(text), F.col(text))
        .mapInArrow(_occurrences, "key long, text_hash long, unit int, start int, end int, "
                                  "words int, low long, high long"), "repeated-passages")
    place = F.struct(F.col("key").isNull().alias("none"), "key", "text_hash", "unit")
    first = stored_rows(
        rows.groupBy("low", "high")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .filter(F.col("n") > 1).drop("n"), "repeated-passages")
    # Digests hardly compress and neither side is bounded, so both are always shuffled.
    # What is left then moves once, by document, for all the steps that follow.
    later = (
        rows.join(first.hint("merge"), ["low", "high"]).filter(place != F.col("first"))
        .select("key", "text_hash", "unit", "start", "end", "words")
        .repartition("key", "text_hash")
        .groupBy("key", "text_hash", "unit")
        .agg(*(F.first(c).alias(c) for c in ("start", "end", "words")))
    )
    # Neighbouring units have neighbouring numbers, so the number less the rank is
    # the same along an unbroken run.
    order = Window.partitionBy("key", "text_hash").orderBy("unit")
    return (
        later.withColumn("run", F.col("unit") - F.row_number().over(order))
        .groupBy("key", "text_hash", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"))
        .filter(F.col("words") >= min_words).drop("run")
    )


def without_repeats(docs: DataFrame, min_words: int = 30, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed`` listing them.

    ``removed`` holds ``(start, end, words)`` of each cut in the original text, in
    order, and is empty where nothing was cut. Every row of ``docs`` is returned,
    also one whose text is empty after the cuts; NULL and empty texts stay as they are.
    """
    cuts = stored_rows(
        repeated_spans(docs, min_words, key, text).groupBy("key", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "words"))).alias("removed")),
        "repeated-passages")
    rows = docs.drop("removed")
    same = rows[key].cast("long").eqNullSafe(cuts["key"]) & (F.xxhash64(rows[text]) == cuts["text_hash"])
    # What stays lies between the end of one cut and the start of the next.
    stays = F.transform(
        F.arrays_zip(
            F.concat(F.array(F.lit(0)), F.col("removed.end")).alias("from"),
            F.concat(F.col("removed.start"), F.array(F.char_length(text))).alias("to")),
        lambda s: F.substring(F.col(text), s["from"] + 1, s["to"] - s["from"]))
    return (
        rows.join(cuts.hint("merge"), same, "left").drop(cuts["key"], cuts["text_hash"])
        .withColumn(text, F.when(F.col("removed").isNull(), F.col(text))
                    .otherwise(F.array_join(stays, "")))
        .withColumn("removed", F.coalesce(
            "removed", F.array().cast("array<struct<start:int,end:int,words:bigint>>")))
    )

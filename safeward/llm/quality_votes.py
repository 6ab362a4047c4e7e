"""Text quality from rules that vote, weighed by how far they can be trusted.

Every rule looks at one measure of a text and votes good, bad or not at all. How
often each rule is right is not known beforehand; expectation-maximisation
estimates it from how the rules agree over the whole corpus, and turns the votes of
each document into a probability that it is good. One doubtful rule then no longer
throws a document out. Texts that fail one of two plain limits are always dropped.

Everything is a DataFrame expression. The texts are read once; the estimates run
over the distinct vote patterns, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored_rows
from .words import WORD

#: Words in a window that counts as repeated when it comes twice.
WINDOW = 8
#: A word of letters, with at most one mark behind it.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}'’-]++[.,;:!?)]?(?![^\x20\x09-\x0D])"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of 8 words found twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(
        F.slice(h, F.lit(1), F.size(h) - WINDOW + 1),
        lambda first, i: F.xxhash64(first, *(F.get(h, i + n) for n in range(1, WINDOW)))))

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = _let(placed, lambda p: F.filter(p, lambda e, i: F.coalesce(
            F.get(p, i + 1)["w"] == e["w"], F.lit(False)) | ((i > 0) & F.coalesce(
                F.get(p, i - 1)["w"] == e["w"], F.lit(False)))))
        at = F.array_sort(F.transform(twice, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto"))
        return F.aggregate(at, start, lambda sum_, i: F.struct(
            (sum_["total"] + i + WINDOW - F.greatest(sum_["upto"], i)).alias("total"),
            (i + WINDOW).alias("upto")))["total"]

    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))).cast("long")


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures that the rules look at, one row for each row of ``docs``; NULL has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    return (
        docs.select(F.col(key).alias("key"), whole.alias("text"),
                    F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("words"))
        .select(
            F.col("key").alias(key),
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
            F.regexp_count("text", F.lit(PLAIN_WORD)).cast("long").alias("n_plain"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count("text", F.lit(r"[!?]{2}")).cast("long").alias("n_shouts"),
            F.regexp_count("text", F.lit(r"\p{L}[.!?](?:[\x20\x09-\x0D]|\z)")).cast("long").alias("n_sentences"),
        ))


def votes() -> dict[str, Column]:
    """Each rule's vote on the measures: 1 good, 0 bad, NULL abstains."""
    words = F.greatest(F.col("n_words"), F.lit(1))

    def rule(good: Column, bad: Column) -> Column:
        return F.when(F.col("n_words") == 0, 0).when(good, 1).when(bad, 0)

    def at_most(column: str, good: float, bad: float) -> Column:
        value = F.col(column) / words
        return rule(value <= good, value > bad)

    length = F.col("word_chars") / words
    sentence = words / F.greatest(F.col("n_sentences"), F.lit(1))
    return {
        "long_enough": rule(words >= 40, words < 20),
        "word_length": rule(length.between(3, 12), (length < 2) | (length > 18)),
        "few_symbols": at_most("n_symbols", 0.02, 0.1),
        "plain_words": rule(F.col("n_plain") / words >= 0.95, F.col("n_plain") / words < 0.85),
        "few_repeats": at_most("n_repeat_words", 0.1, 0.3),
        "few_capitals": at_most("n_capitals", 0.6, 1.5),
        "no_shouting": at_most("n_shouts", 0.01, 0.05),
        "sentences": rule(sentence <= 40, sentence > 80),
    }


def estimate(patterns: DataFrame, rules: list[str], rounds: int = 15) -> dict[tuple[str, int], float]:
    """What each vote adds to the log-odds that a document is good, by ``(rule, vote)``.

    ``patterns`` holds the votes and how many ``documents`` cast them. Under the name
    ``""`` every document casts a vote that stands for the share of good documents.
    A rule looks for one fault: at the start a good document is taken to show it in 2 of
    100 cases and a bad one in 30, and four fifths of all documents to be good.
    """
    spark = patterns.sparkSession
    # In one partition: there are few patterns, and no round needs a shuffle.
    votes_cast = stored_rows(
        patterns.withColumn("pattern", F.concat_ws(",", *(F.coalesce(F.col(r), F.lit(-1)) for r in rules)))
        .select("pattern", "documents", F.explode(F.array(
            F.struct(F.lit("").alias("rule"), F.lit(1).alias("vote")),
            *(F.struct(F.lit(r).alias("rule"), F.col(r).alias("vote")) for r in rules))).alias("cast"))
        .select("pattern", "documents", "cast.rule", "cast.vote").filter("vote is not null")
        .coalesce(1), "quality-votes").coalesce(1)
    odds = {("", 1): math.log(4)}
    odds |= {(r, v): x for r in rules for v, x in ((1, math.log(98 / 70)), (0, math.log(2 / 30)))}
    together = Window.partitionBy("pattern")
    for _ in range(rounds):
        known = spark.createDataFrame([(*k, x) for k, x in odds.items()], "rule string, vote int, odds double")
        chance = 1 / (1 + F.exp(-F.sum("odds").over(together)))
        sums = {(r.rule, r.vote): (r.good, r.documents - r.good) for r in
                votes_cast.join(F.broadcast(known), ["rule", "vote"]).withColumn("good", chance)
                .groupBy("rule", "vote").agg(F.sum(F.col("documents") * F.col("good")).alias("good"),
                                             F.sum("documents").alias("documents")).collect()}
        # What was assumed at the start keeps the weight of a tenth of all documents, so that
        # no rule is turned into its opposite by documents that only it finds fault with.
        some = 1 + 0.1 * sums.get(("", 1), (0, 0))[0] + 0.1 * sums.get(("", 1), (0, 0))[1]
        for r in rules:
            (good1, bad1), (good0, bad0) = sums.get((r, 1), (0, 0)), sums.get((r, 0), (0, 0))
            good = (good1 + 0.98 * some) / (good1 + good0 + some)
            bad = (bad1 + 0.70 * some) / (bad1 + bad0 + some)
            odds[r, 1], odds[r, 0] = math.log(good / bad), math.log((1 - good) / (1 - bad))
        good, bad = sums.get(("", 1), (0, 0))
        odds["", 1] = math.log((good + 0.8 * some) / (bad + 0.2 * some))
    return odds


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  threshold: float = 0.5) -> DataFrame:
    """Measures, votes, ``quality`` (0 to 1), ``base_failed`` and ``kept`` for every row.

    ``base_failed`` marks texts of under 20 words and those with over 30% of their
    words in repeated windows. ``kept`` documents passed and are good with a
    probability of ``threshold`` or more. Other columns of ``docs`` are ignored.
    """
    rules = votes()
    measured = stored_rows(measure(docs, key, text).withColumns(rules), "quality-votes")
    patterns = stored_rows(measured.groupBy(*rules).agg(F.count("*").alias("documents")), "quality-votes")
    odds = estimate(patterns, list(rules))
    total = F.lit(odds["", 1])
    for r in rules:
        total += F.when(F.col(r) == 1, odds[r, 1]).when(F.col(r) == 0, odds[r, 0]).otherwise(0.0)
    return (
        measured.withColumn("quality", 1 / (1 + F.exp(-total)))
        .withColumn("base_failed", (F.col("n_words") < 20)
                    | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )

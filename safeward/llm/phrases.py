"""Phrases of two or three words that stand together more often than their words do.

A phrase's strength says how tightly its parts hold together: with its count ``a``
and the counts ``l`` and ``r`` of its two parts, ``a * a / (l * r)``, taken at the
weakest place to cut it.

Method: best-first branch and bound. Words and pairs are counted in full, but only
pairs whose words are both frequent enough. Three-word phrases are counted just for
pairs that are expanded. No phrase that begins with a pair can be stronger than the
pair's count divided by the count of its first word, so pairs are expanded in the
order of this bound. When a language has enough surviving phrases that are stronger
than the bound of every pair not yet expanded, nothing that is left can change its
list.

Every pass reads all texts and combines counts in each task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored_rows

#: Pairs that are expanded in the first round, for each phrase wanted; later rounds take more.
FIRST = 4
#: Times the pairs of the round before.
GROWTH = 4
#: Pairs expanded in one round, in all languages together; what every task gets.
ROUND_PAIRS = 1_000_000
#: Bytes of text that a task reads before it hands on the counts.
BLOCK = 500_000
#: Bits of the filter of frequent words.
FILTER_BITS = 1 << 26

#: A-Z become lower case, what ends a piece becomes a full stop, a tab a blank.
_FOLD = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
              for b in range(256))
_SCALE = 1_000_000
#: Two odd bases for hashes.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(4)
def _powers(base: int, many: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(many - 1, base, np.uint64))))


def _word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of each word: its bytes as the digits of a number to an odd base."""
    powers = _powers(base, max(2 * BLOCK, len(text)) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers[:len(text)])))
    top = len(powers) - 1  # every word is shifted up to there, and then back by the same step
    return (sums[ends] - sums[starts]) * powers[top - starts] * np.uint64(pow(base, -top, 2**64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(_BASES[1])
    return values ^ (values >> np.uint64(29))


def _lang_hash(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang)


class _Tally:
    """Counts runs of ``size`` words in the texts of one task, a block of texts at a time.

    Runs are told apart by two 64-bit hashes. Should copies of a run be handed on in
    two rows, later sums bring them together.
    """

    size = 1

    def __init__(self):
        self.texts: list[bytes] = []
        self.langs: list[str] = []
        self.held = 0

    def add(self, lang: str, text: bytes | None) -> Iterator[pa.RecordBatch]:
        """Take in a text; gives the counts of each block that it fills.

        Long texts are cut where a piece ends, so only a single piece can exceed a block.
        """
        # One blank between words, and a full stop as a word of its own where a piece ends.
        folded = b" ".join((text or b"").translate(_FOLD).replace(b".", b" . ").split()) + b" . "
        start = 0
        while start < len(folded):
            end = folded.find(b" . ", start + BLOCK) + 3 if len(folded) - start > BLOCK else len(folded)
            self.texts.append(folded[start:end].lstrip())
            self.langs.append(lang)
            self.held += end - start
            start = end
            if self.held > BLOCK:
                yield self.finish()

    def wanted(self, words: np.ndarray) -> np.ndarray:
        """At which words a run begins that is to be counted, by the words' hashes."""
        return np.ones(len(words), bool)

    def finish(self) -> pa.RecordBatch:
        """The block's counts; then a new one begins."""
        text, langs = b"".join(self.texts), self.langs
        raw = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(raw == 32)
        starts = np.concatenate((np.zeros(1, np.int64), ends + 1))[:len(ends)]
        stop = (raw[starts] == 46) if len(ends) else np.zeros(0, bool)  # no word holds a full stop
        of_text = np.searchsorted(np.cumsum([len(t) for t in self.texts]), starts, side="right")
        seeds = np.array([_lang_hash(lang) for lang in langs], np.uint64)[of_text] if langs else np.zeros(0, np.uint64)
        hashes = [_mixed(_word_hashes(raw, starts, ends, base) + seeds) for base in _BASES] if langs else [seeds] * 2
        runs = len(starts) - self.size + 1
        keep = self.wanted(hashes[0])[:max(runs, 0)]
        for k in range(self.size):
            keep = keep & ~stop[k:k + len(keep)]
        at = np.flatnonzero(keep)
        keys = [sum(_mixed(h[at + k] + np.uint64(k)) for k in range(self.size)) if len(at) else h[:0] for h in hashes]
        order = np.argsort(keys[0])
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
        first = np.flatnonzero(new)
        at = at[order[first]]
        spans = zip(starts[at].tolist(), ends[at + self.size - 1].tolist(), strict=True)
        batch = pa.RecordBatch.from_arrays(
            [pa.array([langs[i] for i in of_text[at].tolist()], pa.string()),
             pa.array([text[a:b] for a, b in spans], pa.binary()),
             pa.array(np.diff(np.append(first, len(order))), pa.int64())], names=["lang", "words", "n"])
        self.texts, self.langs, self.held = [], [], 0
        return batch


class _PairTally(_Tally):
    """Pairs of words that are both in the filter of frequent ones."""

    size = 2

    def __init__(self, bits: np.ndarray):
        super().__init__()
        self.bits = bits

    def wanted(self, words: np.ndarray) -> np.ndarray:
        at = words % np.uint64(FILTER_BITS)
        often = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return often & np.append(often[1:], False)


class _TripleTally(_Tally):
    """Three words that begin or end with a chosen pair, given by the pairs' hashes."""

    size = 3

    def __init__(self, pairs: np.ndarray):
        super().__init__()
        self.pairs = pairs

    def wanted(self, words: np.ndarray) -> np.ndarray:
        pair = _pair_hashes(words[:-1], words[1:])
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        hit = np.append(self.pairs[place] == pair, False)
        return hit | np.append(hit[1:], False)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mixed(first) + second


def _hashes(langs: list[str], words: list[bytes]) -> np.ndarray:
    """The hashes that a tally gives to these words."""
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate((np.zeros(1, np.int64), ends[:-1] + 1))
    raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    return _mixed(_word_hashes(raw, starts, ends, _BASES[0]) + np.array(list(map(_lang_hash, langs)), np.uint64))


def _count(docs: DataFrame, tally: Callable[[], _Tally]) -> DataFrame:
    """``(lang, words, n)`` of all runs of words that ``tally`` counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = tally()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                yield from counts.add(lang, text.as_py())
        yield counts.finish()

    return (docs.mapInArrow(run, "lang string, words binary, n long")
            .groupBy("lang", "words").agg(F.sum("n").alias("n")))


def _word_filter(words: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits with one set for each word, brought together 4,096 bytes at a time."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = _hashes(batch["lang"].to_pylist(), batch["words"].to_pylist()) % np.uint64(FILTER_BITS)
                yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64))], names=["at"])

    blocks = (words.select("lang", "words").mapInArrow(place, "at long")
              .groupBy((F.col("at") / 32768).cast("int").alias("block"))
              .agg(F.bitmap_construct_agg(F.col("at") % 32768).alias("bits")))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in blocks.collect():  # at most FILTER_BITS / 32,768 rows
        bits[row.block * 4096:(row.block + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _ratio(a: str, left: str, right: str) -> Column:
    """``a * a / (left * right)`` in millionths, rounded down; exact for counts below 10**15."""
    a, left, right = (f"cast({c} as decimal(15,0))" for c in (a, left, right))
    return F.expr(f"cast({a} * {a} * {_SCALE}BD div ({left} * {right}) as bigint)")


def _best(df: DataFrame, limit: int, *order: Column) -> DataFrame:
    """The first ``limit`` rows of each language, numbered in ``rank``."""
    by = Window.partitionBy("lang").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(by)).filter(F.col("rank") <= limit)


def _pairs(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All words with their counts, and frequent pairs with the counts of their words."""
    words = stored_rows(_count(docs, _Tally), "phrases")
    often = words.filter(F.col("n") >= least)
    bits = docs.sparkSession.sparkContext.broadcast(_word_filter(often))
    found = _count(docs, lambda: _PairTally(bits.value)).filter(F.col("n") >= least).select(
        "lang", F.split(F.col("words").cast("string"), " ").alias("w"), F.col("n").alias("a"))
    found = found.select("lang", F.get("w", F.lit(0)).alias("w1"), F.get("w", F.lit(1)).alias("w2"), "a")
    for side, count in (("w1", "l"), ("w2", "r")):
        found = found.join(often.select("lang", F.col("words").cast("string").alias(side), F.col("n").alias(count)),
                           ["lang", side])
    bound = F.expr(f"cast(a as decimal(15,0)) * {_SCALE}BD div cast(l as decimal(15,0))").cast("long")
    return words, stored_rows(found.withColumns({"score": _ratio("a", "l", "r"), "bound": bound}), "phrases")


def _triples(docs: DataFrame, expanded: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """Frequent three-word phrases that begin or end with an expanded pair, with their weakest cut."""
    chosen = expanded.select("lang", F.col("w1").cast("binary"), F.col("w2").cast("binary")).toArrow()
    langs, first, second = (c.to_pylist() for c in chosen.columns)
    pairs_hashes = np.sort(_pair_hashes(_hashes(langs, first), _hashes(langs, second)))
    shared = docs.sparkSession.sparkContext.broadcast(pairs_hashes)
    counted = _count(docs.join(expanded.select("lang").distinct(), "lang", "left_semi"),
                     lambda: _TripleTally(shared.value))
    words = F.split(F.col("words").cast("string"), " ")
    found = counted.filter(F.col("n") >= least).select(
        "lang", *(F.get(words, F.lit(i)).alias(f"w{i + 1}") for i in range(3)), F.col("n").alias("a"))
    found = found.join(pairs.select("lang", "w1", "w2", F.col("a").alias("head"), F.col("l").alias("first")),
                       ["lang", "w1", "w2"])
    found = found.join(pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                                    F.col("a").alias("tail"), F.col("r").alias("last")), ["lang", "w2", "w3"])
    early, late = _ratio("a", "first", "tail"), _ratio("a", "head", "last")
    cut = F.when(late < early, F.struct(F.col("head").alias("l"), F.col("last").alias("r"), late.alias("score")))
    return found.select("lang", "w1", "w2", "w3", "a", F.inline(F.array(cut.otherwise(
        F.struct(F.col("first").alias("l"), F.col("tail").alias("r"), early.alias("score"))))))


def strongest_phrases(docs: DataFrame, limit: int = 2000, least: int = 10) -> DataFrame:
    """The ``limit`` strongest phrases of each language that occur ``least`` times or more.

    ``docs`` has ``text`` and ``lang``. Returned are ``lang``, ``rank`` (from 1),
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts at the weakest
    cut (the first of equals), the number ``n`` of words in the language, and ``score``
    in millionths. Equal scores go by count, then by phrase in byte order. A pair is
    left out when at least half of its occurrences lie in one frequent longer phrase.

    Letters A-Z are lower-cased, phrases do not cross ``.,;:!?`` or a line break, and
    overlapping occurrences all count. NULL texts have no words, and NULL for ``lang``
    is ``und``. Copies count as often as they come, texts are read whole, and without
    rows there are no phrases. Other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words, pairs = _pairs(docs, least)
    best_first = (F.desc("bound"), F.desc("a"), F.col("w1"), F.col("w2"))
    open_langs = stored_rows(pairs.select("lang").distinct(), "phrases")
    triples, settled, done, quota = [], [], 0, FIRST * limit
    while langs := open_langs.count():
        upto = done + max(1, min(quota, ROUND_PAIRS // langs))
        queue = stored_rows(_best(pairs.join(open_langs, "lang", "left_semi"), upto + 1, *best_first), "phrases")
        expanded = queue.filter(F.col("rank") <= upto)
        triples.append(stored_rows(_triples(docs, expanded.filter(F.col("rank") > done), pairs, least), "phrases"))
        known = reduce(DataFrame.unionByName, triples).join(open_langs, "lang", "left_semi").distinct()
        inside = known.select("lang", "a", F.explode(F.array(
            F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"))
        inside = inside.groupBy("lang", "p.w1", "p.w2").agg(F.max("a").alias("longer"))
        alone = expanded.join(inside, ["lang", "w1", "w2"], "left").filter(
            F.col("longer").isNull() | (2 * F.col("longer") < F.col("a")))
        columns = ["lang", "a", "l", "r", "score"]
        found = _best(
            alone.select(*columns, F.concat_ws(" ", "w1", "w2").alias("phrase"))
            .unionByName(known.select(*columns, F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"))),
            limit, F.desc("score"), F.desc("a"), F.col("phrase"))
        # The list stands once its last phrase is stronger than the best bound that is left.
        rest = queue.filter(F.col("rank") > upto).select("lang", F.struct("bound", "a").alias("rest"))
        last = found.filter(F.col("rank") == limit).select("lang", F.struct(F.col("score").alias("bound"), "a").alias("last"))
        still_open = stored_rows(rest.join(last, "lang", "left").filter(
            F.col("last").isNull() | (F.col("last") <= F.col("rest"))).select("lang"), "phrases")
        settled.append(stored_rows(found.join(still_open, "lang", "left_anti"), "phrases"))
        open_langs, done, quota = still_open, upto, quota * GROWTH
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    if not settled:
        settled = [totals.limit(0).selectExpr("lang", "n as a", "n as l", "n as r", "n as score", "lang as phrase", "0 as rank")]
    return reduce(DataFrame.unionByName, settled).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

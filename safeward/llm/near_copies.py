"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A fingerprint is 64 bits long; two documents are linked when theirs differ in at
most ``max_bits`` places, and linked documents form groups.

Search. The fingerprint is cut into just enough blocks that two linked
fingerprints differ by at most one bit in some block: three for four bits. The
wider the blocks, the fewer strangers come within reach as the corpus grows. Within a block, a
vantage-point tree divides the fingerprints by their Hamming distance to chosen
vantage points. By the triangle inequality a fingerprint only has to visit the
side of a split that holds something within reach, which is both sides when it
lies at the boundary. The top of the tree deals fingerprints to shards, each
fingerprint to one home and to the shards it visits; inside a shard the tree
goes on until a few dozen are left, which are compared on all 64 bits. The search
is exact: the sample that the top tree is fitted on only decides how even the
shards are. Where the tree cannot divide a crowd, because all of it has one block
value, the crowd is cut into parts and every two parts meet in a shard of their own.

Copies share one fingerprint and enter the search once. A shard returns a
spanning forest of the links it finds, not all pairs.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.tables import stored_rows
from .words import with_columns

#: Distinct fingerprints that the top tree is fitted on, at most.
TREE_SAMPLE = 20_000
#: Distinct fingerprints with their home in one shard, about.
SHARD_ROWS = 32_768
#: Fingerprints that are compared directly at the bottom of the tree.
LEAF_ROWS = 48


def simhash(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """The fingerprint of UTF-8 text as a signed 64-bit number.

    A bit is 1 if it is set in over half of the hashes of all runs of
    ``shingle_words`` words, repeats included. Fewer words make one run; no words,
    fingerprint zero.
    """
    words = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    run = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(words) - run + 1].tolist(), ends[run - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64,
                         len(words) - run + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at:at + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """``docs`` without its text, with column ``fingerprint`` (64-bit number)."""
    rows = docs.withColumn("_bytes", F.col(text).cast("binary")).drop(text)
    return with_columns(rows, ["_bytes"], "fingerprint long", lambda batch: {
        "fingerprint": [simhash(t, shingle_words) for t in batch["_bytes"]]})


def _block(fingerprints: np.ndarray, low: int, high: int) -> np.ndarray:
    return (fingerprints.view(np.uint64) >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)


def _split(values: np.ndarray) -> tuple[int, int] | None:
    """A vantage point and a distance that halve ``values`` with few at the boundary."""
    best = None
    for vantage in values[:: max(1, len(values) // 8)][:8]:
        counts = np.bincount(np.bitwise_count(values ^ vantage), minlength=2)
        inside = np.cumsum(counts)[:-1]
        for radius in np.flatnonzero((inside >= 0.35 * len(values))
                                     & (inside <= 0.65 * len(values))):
            edge = counts[radius] + counts[radius + 1]
            if best is None or edge < best[0]:
                best = (edge, int(vantage), int(radius))
    if best:
        return best[1:]
    distance = np.bitwise_count(values ^ values[0])
    middle = min(int(np.median(distance)), int(distance.max()) - 1)
    return (int(values[0]), middle) if middle >= 0 else None


def _grow(values: np.ndarray, depth: int, leaves: list) -> tuple | int:
    """A tree of ``(vantage, radius, inside, outside)``; its leaves are places in ``leaves``,
    which lists how many of ``values`` each one holds."""
    split = _split(values) if depth and len(values) > 1 else None
    if split is None:
        leaves.append(len(values))
        return len(leaves) - 1
    near = np.bitwise_count(values ^ np.uint64(split[0])) <= split[1]
    return (*split, _grow(values[near], depth - 1, leaves), _grow(values[~near], depth - 1, leaves))


def _visits(tree, values: np.ndarray, rows: np.ndarray, home: np.ndarray, reach: int, out: list):
    """Append ``(leaf, rows, whether at home)`` for every leaf that holds something in reach."""
    if not len(rows):
        return
    if isinstance(tree, int):
        out.append((tree, rows, home))
        return
    vantage, radius, inside, outside = tree
    distance = np.bitwise_count(values[rows] ^ np.uint64(vantage)).astype(np.int16)
    for side, near, visit in ((inside, distance <= radius, distance - reach <= radius),
                              (outside, distance > radius, distance + reach > radius)):
        _visits(side, values, rows[visit], home[visit] & near[visit], reach, out)


class _Forest:
    """Groups of linked rows, kept as each row's smallest known partner."""

    def __init__(self, size: int):
        self.label = np.arange(size)
        self.waiting: list = []

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        self.waiting.append((a, b))
        if sum(len(x) for x, _ in self.waiting) > 1_000_000:
            self.settle()

    def settle(self) -> np.ndarray:
        if self.waiting:
            a, b = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
            self.waiting = []
            while True:
                low = np.minimum(self.label[a], self.label[b])
                before = self.label.copy()
                for side in (a, b):
                    np.minimum.at(self.label, self.label[side], low)
                    np.minimum.at(self.label, side, low)
                self.label = self.label[self.label]
                if np.array_equal(before, self.label):
                    break
        return self.label


def _search(full, block, homes, visitors, reach, max_bits, forest) -> None:
    """Link every home row to every visitor within ``max_bits``, by a tree in the block."""
    if not len(homes) or not len(visitors):
        return
    distance = None
    if len(homes) > LEAF_ROWS:
        vantage = block[homes[len(homes) // 2]]
        distance = np.bitwise_count(block[homes] ^ vantage).astype(np.int16)
        radius = min(int(np.median(distance)), int(distance.max()) - 1)
    if distance is None or radius < 0:
        for at in range(0, len(homes), LEAF_ROWS):
            part = homes[at:at + LEAF_ROWS]
            for start in range(0, len(visitors), 50_000):
                other = visitors[start:start + 50_000]
                a, b = np.nonzero(np.bitwise_count(full[part][:, None] ^ full[other]) <= max_bits)
                distinct = part[a] != other[b]
                forest.link(part[a][distinct], other[b][distinct])
        return
    theirs = np.bitwise_count(block[visitors] ^ vantage).astype(np.int16)
    _search(full, block, homes[distance <= radius], visitors[theirs - reach <= radius],
            reach, max_bits, forest)
    _search(full, block, homes[distance > radius], visitors[theirs + reach > radius],
            reach, max_bits, forest)


def linked_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(src, dst)`` that join all fingerprints within ``max_bits`` of each other.

    ``distinct`` holds each fingerprint once, in column ``fingerprint``. The links
    returned connect exactly the groups that all such pairs would connect.
    """
    spark = distinct.sparkSession
    count = min(8, max_bits // 2 + 1)
    blocks = [(64 * n // count, 64 * (n + 1) // count) for n in range(count)]
    reach, total = max_bits // count, max(1, distinct.count())
    depth = max(0, math.ceil(math.log2(total / SHARD_ROWS)))
    sample = np.array([r[0] for r in distinct.orderBy(F.xxhash64("fingerprint"))
                       .limit(TREE_SAMPLE).collect()], np.int64)
    trees = []
    for block in blocks:
        held: list[int] = []
        tree = _grow(_block(sample, *block), depth, held)
        parts = [max(1, math.ceil(n * total / max(1, len(sample)) / (4 * SHARD_ROWS))) for n in held]
        trees.append((tree, parts, [0, *itertools.accumulate(p * p for p in parts)]))

    def deal(batches):
        for batch in batches:
            full = batch.column(0).to_numpy()
            mixed = (full.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            for number, (tree, parts, first) in enumerate(trees):
                found: list = []
                _visits(tree, _block(full, *blocks[number]), np.arange(len(full)),
                        np.ones(len(full), bool), reach, found)
                for leaf, rows, home in found:
                    part = mixed[rows] % np.uint64(parts[leaf])
                    for shard, (own, other) in enumerate(itertools.product(range(parts[leaf]), repeat=2),
                                                         number * 2 ** 40 + first[leaf]):
                        homes, visits = home & (part == own), part == other
                        sent = homes | visits
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(sent.sum(), shard, np.int64)), pa.array(full[rows[sent]]),
                             pa.array(homes[sent]), pa.array(visits[sent])],
                            names=["shard", "fingerprint", "home", "visits"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        full = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        forest = _Forest(len(full))
        _search(full, _block(full, *blocks[int(shard["shard"].iloc[0]) >> 40]),
                np.flatnonzero(shard["home"].to_numpy()), np.flatnonzero(shard["visits"].to_numpy()),
                reach, max_bits, forest)
        label = forest.settle()
        own = np.flatnonzero(label != np.arange(len(full)))
        return pd.DataFrame({"src": full[own].view(np.int64), "dst": full[label[own]].view(np.int64)})

    return (
        distinct.select("fingerprint")
        .mapInArrow(deal, "shard long, fingerprint long, home boolean, visits boolean")
        .groupBy("shard").applyInPandas(search, "src long, dst long")
    )


def near_copy_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document its group of near copies.

    Returns one row per row of ``docs`` with ``key``, ``text_hash``,
    ``fingerprint`` (64-bit number), ``group`` (the smallest fingerprint of the
    group) and ``component_id``, the smallest key of the group. Texts are read whole,
    however long. Those without words (NULL, empty, blank) have fingerprint zero and are
    linked like any other. No rows give no rows. A NULL key is never a group's smallest key unless the
    group has no other. Repeated rows are returned as often as they come; other
    columns of ``docs`` are ignored, whatever their names.
    """
    rows = stored_rows(with_fingerprint(
        docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                    F.col(text).alias("text")), shingle_words), "near-copies")
    distinct = stored_rows(rows.groupBy("fingerprint").agg(F.min("key").alias("first")),
                           "near-copies")
    linked = connected_components(linked_fingerprints(distinct, max_bits))
    members = stored_rows(
        distinct.join(linked, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")),
        "near-copies")
    firsts = stored_rows(members.groupBy("group").agg(F.min("first").alias("component_id")),
                         "near-copies")
    named = stored_rows(members.join(firsts, "group").drop("first"), "near-copies")
    return rows.join(named, "fingerprint").select(
        F.col("key").alias(key), "text_hash", "fingerprint", "group", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest key.

    Among rows that share that key, the smallest text hash stays, once.
    """
    groups = near_copy_groups(docs, shingle_words, max_bits, key, text)
    order = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), "text_hash")
    kept = stored_rows(groups.groupBy("group").agg(F.min(order).alias("kept"))
                       .select("kept.key", "kept.text_hash"), "near-copies")
    stays = docs[key].eqNullSafe(kept["key"]) & (F.xxhash64(docs[text]) == kept["text_hash"])
    return (
        docs.join(kept, stays, "left_semi")
        .withColumn("_text_hash", F.xxhash64(text))
        .dropDuplicates([key, "_text_hash"]).drop("_text_hash")
    )

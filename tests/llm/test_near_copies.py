"""SimHash fingerprints and groups, against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from safeward.llm import near_copies

SCHEMA = "doc_id long, text string, fingerprint int, group string"


def _plain_fingerprint(text, run=4):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + run]) for i in range(max(1, len(words) - run + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


def test_fingerprints():
    for text in (None, "", " \t\n", "One", "a b c", "A b\vC  d e a b c d e Ünï", "x " * 9000):
        got = near_copies.simhash(None if text is None else text.encode(), 4)
        assert got % 2 ** 64 == _plain_fingerprint(text), text


def test_search_finds_every_link(spark, monkeypatch):
    """Small shards, so that the tree is deep; dense clusters around a few centres."""
    monkeypatch.setattr(near_copies, "SHARD_ROWS", 100)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {rng.getrandbits(64) for _ in range(1500)}
    for centre in centres:
        for _ in range(30):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))))
    for _ in range(1500):  # a crowd that agrees in a whole block
        prints.add(rng.getrandbits(40) << 24 | 0xABCDEF)
    values = np.array(sorted(prints), np.uint64)
    label = np.arange(len(values))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        if np.array_equal(before, label):
            break
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = near_copies.linked_fingerprints(rows).collect()
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    found = np.arange(len(values))
    ends = np.array([(place[r.src], place[r.dst]) for r in links]).T
    ends = np.hstack((ends, ends[::-1]))
    while True:
        before = found.copy()
        np.minimum.at(found, ends[0], found[ends[1]])
        if np.array_equal(before, found):
            break
    assert np.array_equal(label, found)
    assert len(links) < 8 * len(values)


def test_groups_of_odd_rows(spark):
    words = " ".join(f"word{i}" for i in range(400))
    docs = spark.createDataFrame([
        (7, words, 1, "x"), (3, words + " more", 1, "x"), (3, words + " more", 1, "x"),
        (9, "something else altogether in this text", 1, "x"),
        (4, None, 1, "x"), (5, "", None, None), (6, " \n", 1, "x"), (None, words, 1, "x"),
    ], SCHEMA)
    got = sorted((str(r.doc_id), r.component_id) for r in near_copies.near_copy_groups(docs).collect())
    assert got == [("3", 3), ("3", 3), ("4", 4), ("5", 4), ("6", 4), ("7", 3), ("9", 9), ("None", 3)]
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0

"""The trie of shared beginnings against plain dictionaries, and round trips of the chat format.

All turns here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from safeward.llm import chat_format, prefix_trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth int, path string"


def plain_trie(rows):
    members = defaultdict(list)
    for conv, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv, len(turns) == d))
    kids, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            kids[path[:-1]] += 1
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not kids[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    low = {p: min(c for c, _ in m) for p, m in members.items()}
    nodes = {(low[p], len(p), low[p[:-1]] if p else None, len(m), kids[p], leaves[p], saved[p])
             for p, m in members.items()}
    return nodes, {(low[p], len(p)): sorted(c for c, ends in m if ends) for p, m in members.items()
                   if any(ends for _, ends in m)}


@pytest.mark.parametrize("flush, partitions", [(20_000, 4), (3, 40)])
def test_trie_equals_plain_dictionaries(spark, monkeypatch, flush, partitions):
    monkeypatch.setattr(prefix_trie, "FLUSH", flush)
    monkeypatch.setattr(prefix_trie, "ENDINGS", 7)
    rng = random.Random(1)
    rows = [(i, [(rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "", None, "long " * 50]))
                 for _ in range(rng.randrange(7))]) for i in range(1500)]
    rows += [(i, [("user", "hello"), ("assistant", "hi")]) for i in range(2000, 3000)]  # copies
    rows += [(i, [("user", "hello")] * (i - 3000)) for i in range(3000, 3040)]
    rows += [(-5, None), (10**15, [])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in [*rows, (None, [("user", "a")])]], TURNS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        nodes, endings = prefix_trie.prefix_trie(frame)
        got = [tuple(r) for r in nodes.collect()]
        ends = defaultdict(list)
        for r in endings.orderBy(F.get("conv_ids", F.lit(0))).collect():
            assert len(r.conv_ids) <= 7
            ends[r.conv_id, r.depth] += r.conv_ids
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    wanted, wanted_ends = plain_trie(rows)
    assert len(got) == len(set(got)) and set(got) == wanted
    assert dict(ends) == wanted_ends


def test_trie_without_conversations(spark):
    nodes, endings = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == endings.count() == 0


def test_splitters_keep_copies_apart():
    one, two = b"a" * prefix_trie.STEP, b"b" * prefix_trie.STEP
    cuts = prefix_trie.splitters([(one, i) for i in range(8)] + [(two + one, 9)] * 8, 4)
    assert cuts == sorted(cuts) and len(cuts) == 3
    assert any(path == one and key > 0 for path, key in cuts)
    assert prefix_trie.splitters([(one, 1), (two + one, 9)], 2) == [(two, -2**63)]  # no longer than needed


ODD = ["", None, "plain", "<turn user>", "</turn>\n", "<\\/turn>", "<\\\\turn", "\\", "<", "a<b></turn", "<<turn",
       "<attachment image>", "\n\n", "ü😀</turn>😀", "$1 \\1", "x" * 200_000]


def test_formatted_chats_read_back(spark):
    rows = [(c, t, role, text, 0) for c, texts in enumerate([ODD, ODD[::-1], ODD[3:4]])
            for t, text in enumerate(texts) for role in [["user", "assistant", "a b>\n", None][t % 4]]]
    rows += [(7, None, "user", "first", 0), (7, 1, "user", "b", 0), (7, 1, "user", "a", 0), (7, 1, "user", "a", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    chats = chat_format.format_chats(frame.withColumn("parts", chat_format.text_part(F.col("text"))))
    got = {r[0]: r for r in chats.select(
        "conv_id", chat_format.read_turns(F.col("formatted")), "formatted",
        chat_format.learned_texts(F.col("formatted"), F.col("loss")), "loss").collect()}
    for conv in range(3):
        turns = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        assert [tuple(t) for t in got[conv][1]] == turns
        assert got[conv][3] == [t for r, t in turns if r == "assistant"]
        assert got[conv][2].count("</turn>") == len(turns)
    assert [t.text for t in got[7][1]] == ["first", "a", "a", "b"]


def test_attachments_stand_in_order(spark):
    parts = [("text", "look: ", None, None), ("image", None, "a.png", 784.0 * 10 + 1), ("text", " and <attachment audio>", None, None),
             ("audio", None, "b.wav", 2.0), (None, "!", None, None), ("document", "ignored", None, None), ("video clip", None, "c", 9.0)]
    frame = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None), (1, 2, "user", [])],
                                  f"conv_id long, turn long, role string, parts {chat_format.PARTS}")
    row = chat_format.format_chats(frame).first()
    assert row.formatted == ("<turn user>look: <attachment image> and <\\attachment audio><attachment audio>!"
                             "<attachment document><attachment video+clip></turn>\n<turn assistant></turn>\n<turn user></turn>\n")
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 11), ("audio", "b.wav", 50), ("document", None, 1), ("video clip", "c", 1)]
    assert [tuple(s) for s in row.loss] == [(row.formatted.index("assistant>") + 11, 0)]
    assert chat_format.format_chats(frame.limit(0)).count() == 0
    plan = chat_format.format_chats(frame)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan

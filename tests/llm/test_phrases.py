"""Strongest phrases against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from safeward.llm import phrases


def plain(rows, limit, least):
    """All phrases counted and scored one by one."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            found = re.findall(rb"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in (1, 2, 3):
                counts[lang].update(zip(*(found[i:] for i in range(k)), strict=False))
    result = set()
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        held = {q for p, a in often.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= n[q]}
        scored = []
        for p, a in often.items():
            if p not in held:
                score, cut = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p).decode(), n[p[:cut]], n[p[cut:]]))
        result |= {(lang, i, p, -a, left, right, words[lang], -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(scored, key=lambda r: (*r[:2], r[2].encode()))[:limit], 1)}
    return result


def made_up_rows():
    rng = random.Random(3)
    names = ["A", "b", "cé", "d#", "e", "E", "f\x00", "g h", "i", "j"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(names))]
    rows = []
    for i in range(400):
        text = ""
        for word in rng.choices(names, weights, k=rng.randrange(40)):
            text += word + rng.choice([" "] * 8 + ["\t", "  ", ", ", "\n", ".", "!? ", " "])
        rows.append((text, rng.choice(["en", "en", "de", None, ""])))
    rows += [("the same line again and again", "en")] * 300  # a large group of copies
    return rows + [(None, "en"), ("", None), (" \t\n.", "xx"), ("a a a a a a a a a a a a a a", "en"), ("x " * 20_000, "de")]


@pytest.mark.parametrize("first, limit, least", [(4, 2000, 10), (0.01, 20, 3), (1, 5, 2)])
def test_equals_a_plain_count(spark, monkeypatch, first, limit, least):
    """Also when pairs are expanded a few at a time."""
    monkeypatch.setattr(phrases, "FIRST", first)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, words int, n int")
    assert {tuple(r) for r in phrases.strongest_phrases(docs, limit, least).collect()} == plain(rows, limit, least)


def test_no_text_has_no_phrases(spark):
    for rows in ([], [(None, None)], [("one two", "en")]):
        docs = spark.createDataFrame(rows, "text string, lang string")
        found = phrases.strongest_phrases(docs)
        assert found.count() == 0
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_blocks_add_up(monkeypatch):
    """Texts that fill several blocks are counted as if they were read at once."""
    monkeypatch.setattr(phrases, "BLOCK", 50)
    found, tally = Counter(), phrases._Tally()
    text = b"One two. " * 100 + b"three " * 40
    batches = [*tally.add("en", text), *tally.add("de", None), *tally.add("de", b"one"), tally.finish()]
    for lang, word, n in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)):
        found[lang, word] += n
    assert len(batches) > 10
    assert found == {("en", b"one"): 100, ("en", b"two"): 100, ("en", b"three"): 40, ("de", b"one"): 1}

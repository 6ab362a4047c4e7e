"""Typed names, places and persons that belong together, against plain comparisons of all pairs.

All names here are made up.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from safeward.operators import persons, similar_texts, spellings


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:] and len(a) == len(b)


def plain_standards(typed: list, margin: int) -> dict:
    forms = Counter(t for t in typed if t is not None)
    key = {f: "".join(c for c in f.lower() if c.isalpha() or c in "0123456789") for f in forms}
    weight = Counter()
    for form, n in forms.items():
        weight[key[form]] += n

    def last(k: str) -> str:
        better = [(-w, other) for other, w in weight.items() if w >= margin * weight[k] and one_letter_apart(k, other)]
        return last(min(better)[1]) if better else k

    return {f: min((-n, g) for g, n in forms.items() if key[g] == last(k))[1] for f, k in key.items() if k}


@pytest.mark.parametrize("seed, margin", [(1, 10), (2, 2), (3, 3)])
def test_spellings_equal_a_comparison_of_all_pairs(spark, seed, margin):
    rng = random.Random(seed)
    typed = []
    for name, n in (("Älvena", 900), ("Helm-sa", 300), ("helmsan", 90), ("ab", 200), ("a", 15), ("Łódka 7", 40)):
        for _ in range(n):
            form = list(name)
            for _ in range(rng.choice([0, 0, 0, 0, 0, 1, 1, 2])):
                at = rng.randrange(len(form) + 1)
                form[at:at + rng.randrange(2)] = rng.choice(["", "x", "ä", " ", ".", "X"])
            typed.append("".join(form))
    typed += [None, "", "-.-", "ba"] * 3
    frame = spark.createDataFrame([(t,) for t in typed], "typed string")
    got = {r.typed: r.standard for r in spellings.standard_spellings(frame, "typed", margin).collect()}
    assert got == plain_standards(typed, margin)


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abc1", k=rng.randrange(9))) for _ in range(300)] + [None, "ö", "x"]
    known = sorted({"".join(rng.choices("abc1", k=rng.randrange(2, 9))) for _ in range(60)}) + ["", "ö"]

    def parts(t):
        return {f"  {t} "[i:i + 3] for i in range(len(t) + 1)}

    for least in (0.3, 0.5, 1.0):
        wanted = {}
        for t in filter(None, texts):
            scored = [(len(parts(t) & parts(k)) / len(parts(t) | parts(k)), k) for k in known if k]
            top = [k for s, k in scored if s == max(scored)[0]]
            if len(top) == 1 and max(scored)[0] >= least:
                wanted[t] = (top[0], max(scored)[0])
        got = similar_texts.most_similar(*(spark.createDataFrame([(t,) for t in rows], "text string")
                                           for rows in (texts, known)), least).collect()
        assert {r.text: (r.match, r.similarity) for r in got} == wanted and len(got) == len(wanted)


COLUMNS = "person_id long, full_name string, dob string, phone string, address string"


def made_up_persons(rng: random.Random, many: int) -> list[tuple]:
    def word(n):
        return "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(n)).title()

    return [(i, f"{word(2)} {'Mesalo' if i % 3 == 0 else word(3)}",  # a frequent surname
             f"{rng.randrange(1930, 2020)}-{rng.randrange(1, 13):02d}-{rng.randrange(1, 29):02d}",
             "000 000 00 00" if i % 3 == 1 else f"0{rng.randrange(10**8)}",  # a placeholder that many share
             f"{word(3)} Street {rng.randrange(200)}") for i in range(1, many + 1)]


def test_planted_double_entries_are_found(spark):
    rng = random.Random(7)
    rows = made_up_persons(rng, 3000)
    doubles = []
    for i, name, dob, phone, address in rows[::10]:
        year, month, day = dob.split("-")
        at = rng.randrange(len(name))
        doubles.append((10_000 + i, (name[:at] + name[at + 1:]).upper(), f"{day}.{month}.{year}",
                        None if i % 3 == 0 else phone.replace(" ", "/"), address.lower() if i % 2 else " "))
    copies = [(20_000 + k, *rows[4][1:]) for k in range(300)]
    blank = [(30_000 + k, None, "00.00.0000", "n/a", " ") for k in range(300)]
    frame = spark.createDataFrame(rows + doubles + copies + blank, COLUMNS)
    found = {(r.person_a, r.person_b): r.match_probability for r in persons.link_double_entries(frame).collect()}
    assert all(a < b and 0.5 <= p <= 1 for (a, b), p in found.items())
    planted = {(i, 10_000 + i) for i, *_ in rows[::10]}
    other = {(a, b) for a, b in found if b < 20_000}
    assert len(planted & other) >= 0.95 * len(planted)
    assert len(planted & other) >= 0.95 * len(other)
    # Copies are linked to the first of them, once each.
    assert {(a, b) for a, b in found if b >= 20_000} == {(rows[4][0], c[0]) for c in copies}


def test_crowded_combinations_need_one_more_value(spark, monkeypatch):
    """With room for two entries only, those that agree in more still meet."""
    monkeypatch.setattr(persons, "CROWD", 2)
    rows = [(i, f"Anna Nr{i:03d}", "1990-01-01", "1", f"street {i // 2}") for i in range(40)]
    entries = persons._fields(spark.createDataFrame(rows, COLUMNS))
    met = {tuple(r) for r in persons._meeting_pairs(entries).collect()}
    assert {(i, i + 1) for i in range(0, 40, 2)} <= met
    assert len(met) < 40 * 39 / 2 / 4


def test_no_persons(spark):
    for rows in ([], [(1, "A B", None, "5", None)], [(1, None, None, None, None)] * 2):
        assert persons.link_double_entries(spark.createDataFrame(rows, COLUMNS)).count() == 0
    empty = spark.createDataFrame([], "typed string")
    assert spellings.standard_spellings(empty, "typed").count() == 0
    text = empty.select(F.col("typed").alias("text"))
    assert similar_texts.most_similar(text, text).count() == 0

"""Duplicate marks and clusters against brute force over every pair."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from safeward.operators import components, duplicates

_SCHEMA = "incident_id long, patient_id long, location_id long, category string, event_ts timestamp_ntz"


def _score(a, b):
    s = 0
    if a[2] is not None and a[2] == b[2]:
        s += 1
    if a[3] is not None and a[3] == b[3]:
        s += 1
    if a[4] is not None and b[4] is not None and abs((a[4].date() - b[4].date()).days) <= 1:
        s += 1
    return s


def brute_marks(rows):
    best = {}
    for a, b in itertools.combinations(sorted(rows), 2):
        if a[1] is None or a[1] != b[1]:
            continue
        s = _score(a, b)
        if s >= 2:
            cur = best.get(a[0])
            if cur is None or (s, -b[0]) > (cur[0], -cur[1]):
                best[a[0]] = (s, b[0])
    return {r[0]: best.get(r[0], (None, None))[1] for r in rows}


def brute_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for a, b in itertools.combinations(rows, 2):
        if a[1] is not None and a[1] == b[1] and _score(a, b) >= 2:
            linked |= {a[0], b[0]}
            ra, rb = find(a[0]), find(b[0])
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in linked:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def random_incidents(n, seed, patients=6):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, 8, 0)
    rows = []
    for i in rnd.sample(range(1, 10 * n), n):
        rows.append((
            i,
            rnd.choice([None] + list(range(patients))),
            rnd.choice([None, 1, 2]),
            rnd.choice([None, "fall", "delay"]),
            rnd.choice([None, base + dt.timedelta(days=rnd.randint(0, 6), hours=rnd.randint(0, 23))]),
        ))
    return rows


def test_hand_cases(spark):
    t = dt.datetime
    rows = [
        # same patient and category, no locations, one day apart: score 2
        (1, 7, None, "fall", t(2024, 1, 1, 23, 0)),
        (2, 7, None, "fall", t(2024, 1, 2, 1, 0)),
        # two days apart: score 1, not marked
        (3, 8, None, "fall", t(2024, 1, 1)),
        (4, 8, None, "fall", t(2024, 1, 3)),
        # all pairs score 3: 10 -> 11, 11 -> 12, 12 unmarked
        (10, 9, 1, "delay", t(2024, 1, 1)),
        (11, 9, 1, "delay", t(2024, 1, 1)),
        (12, 9, 1, "delay", t(2024, 1, 1)),
        # higher score beats a smaller id: 20 pairs with 21 (score 2) and 22 (score 3);
        # 21 and 22 share the category a day apart (score 2)
        (20, 5, 1, "fall", t(2024, 1, 1)),
        (21, 5, 2, "fall", t(2024, 1, 1)),
        (22, 5, 1, "fall", t(2024, 1, 2)),
        # NULL patient never pairs
        (30, None, 1, "fall", t(2024, 1, 1)),
        (31, None, 1, "fall", t(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, _SCHEMA)
    got = {r.incident_id: r.duplicate_of_incident_id for r in duplicates.mark_duplicates(df).collect()}
    assert got == {1: 2, 2: None, 3: None, 4: None, 10: 11, 11: 12, 12: None,
                   20: 22, 21: 22, 22: None, 30: None, 31: None}
    marked = {r.incident_id: r.suspected_duplicate for r in duplicates.mark_duplicates(df).collect()}
    assert marked[10] and not marked[12] and marked[12] is False


@pytest.mark.parametrize("seed,bits", [(1, 20), (2, 3), (3, 1), (4, 0)])
def test_marks_match_brute_force(spark, seed, bits):
    rows = random_incidents(120, seed)
    df = spark.createDataFrame(rows, _SCHEMA).repartition(3)
    got = {r.incident_id: r.duplicate_of_incident_id
           for r in duplicates.mark_duplicates(df, bucket_bits=bits).collect()}
    assert got == brute_marks(rows)


@pytest.mark.parametrize("bits", [20, 1])
def test_search_keys_may_hold_copies(spark, bits):
    rows = random_incidents(100, 7)
    df = spark.createDataFrame(rows, _SCHEMA)
    keys = duplicates.duplicate_keys(df.union(df).union(df))
    marked = duplicates.mark_duplicates(df, bits, keys=keys).collect()
    assert len(marked) == len(rows)
    assert {r.incident_id: r.duplicate_of_incident_id for r in marked} == brute_marks(rows)


def test_best_partner_scores(spark):
    rows = random_incidents(80, 11, patients=3)
    df = spark.createDataFrame(rows, _SCHEMA)
    by_id = {r[0]: r for r in rows}
    for r in duplicates.best_partners(df, bucket_bits=2).collect():
        assert r.match_score == _score(by_id[r.incident_id], by_id[r.duplicate_of_incident_id])


@pytest.mark.parametrize("seed", [5, 6])
def test_clusters_match_brute_force(spark, seed):
    rows = random_incidents(90, seed, patients=4)
    df = spark.createDataFrame(rows, _SCHEMA)
    got = {r.incident_id: (r.cluster_id, r.cluster_size)
           for r in duplicates.duplicate_clusters(df).collect()}
    assert got == brute_clusters(rows)


def test_connected_components_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501)],
                                  "src long, dst long")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert all(got[i] == 1 for i in range(1, 201)) and got[501] == 500 and len(got) == 202

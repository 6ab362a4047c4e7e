"""Trends: hand-worked curves, all divisions of short series, planted shifts and known phrases."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from safeward.functions import rules
from safeward.plans import trends
from safeward.plans.workspace import Workspace
from safeward.sources import tables


def test_open_shares_by_hand(spark):
    """Five actions: finished after 2, 2 and 6 days, open since 4 and 9 days."""
    rows = [("A", 2, True), ("A", 2, True), ("A", 4, False), ("A", 6, True), ("A", 9, False),
            ("B", 3, True), ("C", 5, False)]
    got = trends.open_shares(spark.createDataFrame(rows, "department string, days int, finished boolean"))
    got = {(r.department, r.days): (r.at_risk, r.completed, round(r.open_share, 12)) for r in got.collect()}
    assert got == {("A", 2): (5, 2, 0.6), ("A", 6): (2, 1, 0.3), ("B", 3): (1, 1, 0.0)}


def _all_divisions(counts, least):
    many = len(counts)
    v = sum((a - b) ** 2 for a, b in zip(counts, counts[1:], strict=False)) / (many - 1) / 2

    def total(cuts):
        parts = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, many), strict=True)]
        if min(map(len, parts)) < least:
            return math.inf
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + 3 * v * math.log(many) for p in parts)

    return min(total(c) for k in range(many // least) for c in combinations(range(1, many), k)), total


def test_steady_periods_are_the_best_of_all_divisions():
    rng = random.Random(2)
    for _ in range(60):
        counts = [rng.randrange(20) + rng.choice([0, 15]) * (i > 7) for i in range(rng.randrange(6, 15))]
        best, total = _all_divisions(counts, 3)
        periods = trends.steady_periods(counts, 3)
        assert periods[0][0] == 0 and periods[-1][1] == len(counts) - 1
        assert math.isclose(total([a for a, _ in periods[1:]]), best)


def test_lasting_shifts_are_found_and_single_weeks_are_not():
    rng = random.Random(4)
    level = [100] * 40 + [160] * 30 + [130] * 50
    counts = [c + rng.randrange(-8, 9) for c in level]
    counts[20] += 90  # one busy week
    assert [a for a, _ in trends.steady_periods(counts)] == [0, 40, 70]
    assert trends.steady_periods([5] * 100) == [(0, 99)]
    assert trends.steady_periods([1, 9] * 7) == [(0, 13)] and trends.steady_periods([]) == []


def test_level_shifts_hold_every_incident(spark, small):
    rows = trends.reporting_level_shifts(spark, small).collect()
    dated = Workspace(spark, small).incidents("parsed").filter("event_ts is not null")
    assert sum(r.incident_count for r in rows) == dated.count()
    assert all(r.first_week.weekday() == r.last_week.weekday() == 0 and r.weeks >= 8 for r in rows)


def test_summaries_answer_any_period(spark, small, tmp_path):
    trends.rolling_reporting_delay(spark, small, str(tmp_path))
    stored = tables.read_table(spark, str(tmp_path), "delay_summaries")
    start, end = dt.date(2024, 2, 10), dt.date(2024, 7, 3)
    period = stored.filter(F.col("event_date").between(start, end)).withColumn("period", F.lit(1))
    got = trends.delay_quantiles(period, "period", low=0.25, high=0.99).first()
    delays = sorted(r.delay_days for r in Workspace(spark, small).incidents("linked").filter(
        F.to_date("event_ts").between(start, end) & F.col("delay_days").isNotNull()).collect())
    n = len(delays)
    assert (got.delays, got.low, got.high) == (n, delays[math.ceil(n * 0.25) - 1], delays[math.ceil(n * 0.99) - 1])


def test_known_phrases_are_found_again(spark, medium):
    """Without the present rules, every phrase that gives a category away is proposed."""
    from safeward.operators import cleaning
    raw = Workspace(spark, medium).raw("raw_incidents").select("incident_id", "category", "description")
    found = trends.keyword_rules(cleaning.standardize_category(raw), known_rules=[("no such phrase", "other")]).collect()
    proposed = {r.phrase: r.category for r in found}
    assert all(r.new_incidents >= r.incident_count for r in found)
    for phrase, category in rules.KEYWORD_RULES:
        words = phrase.split()[:3]
        assert proposed.get(" ".join(words)) == category, phrase

"""Reports: exact rounding, spikes, week grouping, and every job with reference
SQL checked against DuckDB on the small and odd-row folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from safeward.functions.exprs import pct, ratio_half_up
from safeward.plans import casework, jobs, matching, reports, trends
from safeward.plans.sql import reference_queries

REFS = reference_queries()


def test_exact_rounding(spark):
    df = spark.createDataFrame([(23, 80), (201, 200), (1, 0), (0, 5), (1, 8)], "n long, d long")
    got = [tuple(r) for r in df.select(pct("n", "d"), ratio_half_up("n", "d", 2),
                                       pct("n", "d", 2)).collect()]
    assert got == [(28.8, 0.29, 28.75), (100.5, 1.01, 100.5), (None, None, None),
                   (0.0, 0.0, 0.0), (12.5, 0.13, 12.5)]


def _incidents_on(spark, days):
    rows = [(i, dt.datetime.combine(d, dt.time(9, 0))) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "incident_id long, event_ts timestamp_ntz")


def test_daily_spikes_threshold(spark):
    d = [dt.date(2024, 1, k) for k in range(1, 5)] + [dt.date(2024, 1, 5)] * 6
    out = reports.daily_spikes(_incidents_on(spark, d)).collect()
    assert [(r.incident_date, r.incident_count, r.p95, r.avg_daily) for r in out] == [
        (dt.date(2024, 1, 5), 6, 5.0, 2.0)]
    flat = [dt.date(2024, 1, k) for k in range(1, 6)] * 2
    assert reports.daily_spikes(_incidents_on(spark, flat)).count() == 0


def test_weekly_volume_pairs_calendar_year_with_iso_week(spark):
    days = [dt.date(2025, 1, 1), dt.date(2025, 12, 29), dt.date(2023, 1, 1)]
    inc = _incidents_on(spark, days)
    plain = {(r.year, r.week_number): r.incident_count
             for r in reports.weekly_volume(inc).collect()}
    assert plain == {(2025, 1): 2, (2023, 52): 1}
    iso = {(r.iso_year, r.week_number): r.incident_count
           for r in reports.weekly_volume(inc, iso_year=True).collect()}
    assert iso == {(2025, 1): 1, (2026, 1): 1, (2022, 52): 1}


def test_completion_rate_without_known_status(spark):
    act = spark.createDataFrame([(1, "unknown"), (2, "unknown")], "action_id long, status string")
    r = reports.completion_rate(act).first()
    assert (r.total_actions, r.completed, r.unknown, r.completion_rate_pct) == (2, 0, 2, None)


def test_empty_inputs_give_zero_counts_and_null_rates(spark):
    inc = spark.createDataFrame([], "incident_id long, patient_id long, delay_days int")
    r = reports.missing_patient_rate(inc).first()
    assert (r.total_incidents, r.missing_patient_ids, r.missing_pct) == (0, 0, None)
    s = reports.delay_summary(inc).first()
    assert tuple(s) == (None, None, None, None)


def test_under_reporting_keeps_silent_departments(spark):
    staff = spark.createDataFrame(
        [(1, "A"), (2, "A"), (3, "Silent"), (4, None)], "staff_id long, department string")
    inc = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 4), (14, None)],
                                "incident_id long, staff_id long")
    got = {r.department: (r.incident_count, r.total_staff, r.incidents_per_staff,
                          r.avg_incidents_per_staff)
           for r in reports.under_reporting(inc, staff).collect()}
    assert got == {"A": (3, 2, 1.5, 0.75), "Silent": (0, 1, 0.0, 0.75)}


def _check(spark, name, folder):
    df = next(getattr(m, name) for m in (casework, matching, trends, jobs) if hasattr(m, name))(spark, folder)
    cols, expected = compare.duck_rows(REFS[name], folder)
    assert df.columns == cols
    problem = compare.diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(REFS))
def test_job_matches_reference_sql_small(spark, small, name):
    _check(spark, name, small)


@pytest.mark.parametrize("name", sorted(REFS))
def test_job_matches_reference_sql_odd_rows(spark, odd, name):
    _check(spark, name, odd)


def test_sorted_listings(spark, small):
    rows = jobs.patient_listing(spark, small).collect()
    keys = [(r.mrn_v2 is None, r.mrn_v2 or "", r.patient_id) for r in rows]
    assert keys == sorted(keys)
    shares = [r.incident_count for r in jobs.category_share(spark, small).collect()]
    assert shares == sorted(shares, reverse=True)


def test_no_python_evaluation_or_cartesian_product(spark, small):
    for name in ("clean_incidents", "daily_spikes", "under_reporting", "followup_coverage"):
        df = getattr(jobs, name)(spark, small)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

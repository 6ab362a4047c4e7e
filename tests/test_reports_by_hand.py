"""Reports on six incidents and five follow-up actions, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from safeward.functions import rules
from safeward.plans import reports

NOON = dt.datetime(2024, 3, 4, 12)
LATER, EARLIER = NOON + dt.timedelta(days=1), NOON - dt.timedelta(days=1)


@pytest.fixture(scope="module")
def inc(spark):
    missing, other = rules.MISSING, rules.NON_STANDARD
    return spark.createDataFrame([
        (1, 1, 1, 7, "high", None, "fall", "fall", None, 0, NOON, LATER, True, True, 2),
        (2, 1, 1, None, "low", None, "fall", "medication", None, 16, NOON, LATER, True, False, None),
        (3, None, 2, 8, None, missing, None, "fall", missing, 61, NOON, None, False, False, None),
        (4, 2, 3, 7, "critical", None, "medication", "medication", None, None, NOON, EARLIER, False, False, None),
        (5, 3, None, 7, "medium", None, "fall", None, None, 200, None, LATER, False, False, None),
        (6, 4, 99, 7, "high", None, "fall", "fall", other, 3, NOON, NOON, False, False, None),
    ], "incident_id long, patient_id long, staff_id long, location_id long, severity string, severity_flag string, "
       "category string, category_reclassified string, category_flag string, delay_days int, "
       "event_ts timestamp_ntz, reported_ts timestamp_ntz, no_harm boolean, suspected_duplicate boolean, "
       "duplicate_of_incident_id long")


@pytest.fixture(scope="module")
def act(spark):
    return spark.createDataFrame([
        (1, 1, "done", "overdue", False), (2, 1, "pending", "overdue", False), (3, 4, "done", "on time", False),
        (4, None, "unknown", "indeterminate", True), (5, 77, None, None, True),
    ], "action_id long, incident_id long, status string, overdue_status string, orphan_flag boolean")


@pytest.fixture(scope="module")
def staff(spark):
    return spark.createDataFrame([(1, "ER"), (2, "ER"), (3, "ICU")], "staff_id long, department string")


def _row(df):
    return df.first().asDict()


def _shares(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_one_row_reports_on_incidents(inc):
    assert _row(reports.excluded_incidents(inc)) == {"excluded_incidents": 1}
    assert _row(reports.missing_patient_rate(inc)) == {
        "total_incidents": 6, "missing_patient_ids": 1, "missing_pct": 16.7}
    assert _row(reports.unknown_location_rate(inc)) == {
        "total_incidents": 6, "unknown_location": 1, "unknown_pct": 16.7}
    assert _row(reports.category_quality(inc)) == {
        "total_incidents": 6, "unknown_category": 1, "standard_category": 4, "non_standard_category": 1,
        "non_standard_pct": 16.7}
    assert _row(reports.severity_quality(inc)) == {
        "total_incidents": 6, "unknown_severity": 1, "standard_severity": 5, "non_standard_severity": 0,
        "non_standard_pct": 0.0}
    # A category that is missing on either side disagrees with nothing.
    assert _row(reports.category_mismatch(inc)) == {
        "total_incident": 6, "category_mismatch_count": 1, "mismatch_pct": 16.7}
    assert _row(reports.severity_mismatch(inc)) == {
        "total_incidents": 6, "severity_mismatch_count": 1, "mismatch_pct": 16.7}
    assert _row(reports.chronology_violations(inc)) == {
        "total_incident": 6, "illogical_incident": 1, "illogical_incident_pct": 16.7}


def test_delays(inc):
    assert _row(reports.delay_summary(inc)) == {
        "mean_delay": 56.0, "median_delay": 16.0, "min_delay": 0, "max_delay": 200}
    assert _row(reports.delay_exceedance(inc)) == {
        "total": 5, "over_15_pct": 60.0, "over_60_pct": 40.0, "over_180_pct": 20.0}


def test_departments(inc, staff):
    assert _row(reports.department_linkage(inc, staff)) == {
        "linked_to_department": 4, "total_incidents": 6, "linked_pct": 66.7}
    by_severity = [r.asDict() for r in reports.severity_by_department(inc, staff).collect()]
    assert by_severity == [
        {"department": "ER", "total_incidents": 3, "low": 1, "medium": 0, "high": 1, "critical": 0, "unknown": 1},
        {"department": "ICU", "total_incidents": 1, "low": 0, "medium": 0, "high": 0, "critical": 1, "unknown": 0}]
    assert [tuple(r) for r in reports.severe_ratio_by_department(inc, staff).collect()] == [
        ("ICU", 1, 1, 100.0), ("ER", 3, 1, 33.3)]


def test_follow_up(inc, act):
    assert _row(reports.followup_coverage(inc, act)) == {
        "total_incidents": 6, "incidents_with_actions": 2, "incidents_without_actions": 4, "pct_with_actions": 33.3}
    assert _row(reports.severe_followup_coverage(inc, act)) == {
        "total_high_critical": 3, "with_action_count": 2, "with_action_pct": 66.7}
    assert _row(reports.orphan_rate(act)) == {"total_actions": 5, "orphan_count": 2, "orphan_pct": 40.0}
    assert _row(reports.incomplete_tracking(act)) == {
        "total_actions": 5, "incomplete_count": 2, "incomplete_pct": 40.0}


def test_shares_and_listing(inc, act):
    assert _shares(reports.category_share(inc)) == {"fall": (4, 66.7), "medication": (1, 16.7), None: (1, 16.7)}
    assert _shares(reports.overdue_share(act)) == {
        "overdue": (2, 40.0), "on time": (1, 20.0), "indeterminate": (1, 20.0), None: (1, 20.0)}
    assert _shares(reports.overdue_share_known(act)) == {"overdue": (2, 66.7), "on time": (1, 33.3)}
    assert _shares(reports.status_share(act)) == {
        "done": (2, 40.0), "pending": (1, 20.0), "unknown": (1, 20.0), None: (1, 20.0)}
    assert [r.incident_id for r in reports.duplicate_listing(inc).collect()] == [1, 2]

"""Casework jobs on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from safeward.operators import joins
from safeward.plans import casework, jobs
from safeward.sources import tables
from safeward.sources.schemas import RAW_TABLES


@pytest.fixture
def folder(spark, tmp_path):
    """Write the given rows (column name to value) as the six raw tables; the rest is NULL."""
    def write(**rows):
        for name, schema in RAW_TABLES.items():
            data = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows.get(name, [])]
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_event_log_takes_the_first_basis_that_applies(spark, folder):
    typed = ["2024-03-01 10:30", "  29.02.2024 about noon", "30.02.2024", "YESTERDAY evening",
             "around 9am", "last week", None, "2024-03-01 24:10"]
    root = folder(raw_incidents=[
        {"incident_id": i, "event_ts": t, "reported_ts": "2024-03-01 08:00"} for i, t in enumerate(typed)])
    got = {r.incident_id: (r.event_date, r.date_basis)
           for r in casework.standardized_event_log(spark, root).collect()}
    first, leap = dt.date(2024, 3, 1), dt.date(2024, 2, 29)
    assert got == {0: (first, "exact"), 1: (leap, "date"), 2: (None, None), 3: (leap, "relative"),
                   4: (first, "relative"), 5: (None, None), 6: (None, None), 7: (first, "date")}


def test_badges_agree_whatever_surrounds_their_digits(spark, folder):
    root = folder(
        staff=[{"staff_id": 9, "staff_key": "NU-000120"}, {"staff_id": 5, "staff_key": "ST 120"},
               {"staff_id": 7, "staff_key": "000"}],
        raw_incidents=[{"incident_id": 1, "reported_by_raw": "staff 12/0"},
                       {"incident_id": 2, "reported_by_raw": "000"},
                       {"incident_id": 3, "staff_id": 77, "reported_by_raw": "120"}],
        raw_actions=[{"action_id": 1, "assigned_to_raw": "0120"}, {"action_id": 2}])
    got = {(r.record_type, r.record_id): (r.staff_id, r.link_basis)
           for r in casework.link_staff_by_badge(spark, root).collect()}
    assert got == {("incident", 1): (5, "badge"), ("incident", 2): (None, None),
                   ("incident", 3): (77, "id"), ("action", 1): (5, "badge"), ("action", 2): (None, None)}


def _reports(*days):
    return [{"incident_id": i, "event_ts": f"2024-03-{d:02d} 10:00", "patient_id": 1, "location_id": 2,
             "category": "fall", "severity": "low" if i == 1 else None} for i, d in enumerate(days, 1)]


def test_merging_follows_chains_and_moves_actions(spark, folder):
    root = folder(raw_incidents=[*_reports(1, 3, 2, 9), {"incident_id": 8}],
                  raw_actions=[{"action_id": 1, "incident_id": 1}, {"action_id": 2, "incident_id": 3},
                               {"action_id": 3, "incident_id": 99}, {"action_id": 4}])
    out = f"{root}/out"
    for _ in range(2):  # a second run replaces the first
        merged = casework.merge_duplicate_incidents(spark, root, out)
    got = {r.incident_id: (r.report_count, r.severity, r.action_count) for r in merged.collect()}
    assert got == {3: (3, "low", 2), 4: (1, None, 0), 8: (1, None, 0)}
    moved = tables.read_table(spark, out, "merged_actions").collect()
    assert {r.action_id: r.incident_id for r in moved} == {1: 3, 2: 3, 3: 99, 4: None}


def test_case_file_gathers_all_that_is_linked(spark, folder):
    root = folder(
        persons=[{"person_id": 4, "full_name": "Made Up"}],
        patients=[{"patient_id": 1, "person_id": 4, "mrn_norm": "0000000001"}],
        locations=[{"location_id": 2, "location_code": "W-2"}],
        staff=[{"staff_id": 3, "department": "Surgery"}],
        raw_incidents=[{"incident_id": 1, "patient_id": 1, "location_id": 2, "staff_id": 3,
                        "description": " as typed "}, {"incident_id": 2, "patient_id": 50}],
        raw_actions=[{"action_id": a, "incident_id": i, "status": "done", "note": f"n{a}"}
                     for a, i in ((12, 1), (11, 1), (11, 1), (13, 99), (14, None))])
    full, bare = casework.incident_case_files(spark, root).orderBy("incident_id").collect()
    assert full[5:10] == (" as typed ", "0000000001", "Made Up", "W-2", "Surgery")
    assert [(a.action_id, a.status, a.note) for a in full.actions] == [(11, "done", "n11"), (12, "done", "n12")]
    assert bare[5:] == (None, None, None, None, None, [])


def test_case_files_hold_every_action_that_is_no_orphan(spark, odd):
    files = casework.incident_case_files(spark, odd).selectExpr("count(*)", "sum(size(actions))").first()
    assert tuple(files) == (jobs.parse_incident_times(spark, odd).count(),
                            jobs.flag_orphan_actions(spark, odd).filter("not orphan_flag").count())


def test_extract_withholds_patients_who_stand_out(spark, folder):
    """Five patients of one decade may be shared, the sixth was born in another one."""
    root = folder(
        persons=[{"person_id": p, "dob": f"{1980 + p}-01-01"} for p in range(1, 6)] + [{"person_id": 6, "dob": "01.01.1975"}],
        patients=[{"patient_id": p, "person_id": p} for p in range(1, 7)],
        raw_incidents=[{"incident_id": i, "patient_id": p, "event_ts": "2024-05-01 10:00", "severity": "LOW"}
                       for i, p in enumerate((1, 1, 2, 3, 4, 5, 6, None), 1)])
    for _ in range(2):  # a second run replaces the first
        got = [tuple(r) for r in casework.anonymous_incident_extract(spark, root, f"{root}/out").collect()]
    assert sorted(got, key=repr) == [(2024, None, 1980, None, None, "low")] * 6 + [(2024, None, None, None, None, "low")]


def test_all_jobs_accept_empty_tables(spark, folder):
    root = folder()
    for job in (casework.link_staff_by_badge, casework.standardized_event_log, casework.uninterpreted_values,
                casework.master_patient_index, casework.merge_duplicate_incidents,
                casework.incident_case_files, casework.anonymous_incident_extract):
        assert job(spark, root).count() == 0


def test_join_with_a_grouped_side_shuffles_both_sides(spark):
    """Only then can adaptive execution split a key that very many rows share."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("id % 7 as k", "id")
        joined = rows.join(joins.unique_lookup(rows, rows["k"], "id", "k", "low"), "k")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(k") == 3, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

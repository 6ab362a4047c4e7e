"""Back-fills, delays, status, overdue class and orphan flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from safeward.operators import lifecycle, linking
from safeward.plans import pipeline


def _patients(spark, rows):
    df = spark.createDataFrame(rows, "patient_id long, mrn_v2 string")
    return df


def test_backfill_patient(spark):
    pats = _patients(spark, [(73, "0000000073"), (74, "0000000073"), (75, "000000007O"),
                             (9, "0000000000")])
    inc = spark.createDataFrame([
        (1, None, "mrn 73"),          # digits padded to ten: smallest id of two wins
        (2, None, "MRN-000000007O"),  # capital O: not looked up
        (3, 5, "73"),                 # existing id kept
        (4, None, "unknown"),         # no digits: all zeros
        (5, None, None),
        (6, None, "123456789012345"),  # cut to its first ten digits
        (7, 404, "mrn 73"),           # an id naming no patient is kept
    ], "incident_id long, patient_id long, patient_key_raw string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    for threshold in (usual, "-1"):  # a broadcast and a shuffled lookup
        spark.conf.set(setting, threshold)
        try:
            out = linking.backfill_patient(inc, pats)
            got = {r.incident_id: r.patient_id for r in out.collect()}
            assert got == {1: 73, 2: None, 3: 5, 4: 9, 5: None, 6: None, 7: 404}
            assert out.count() == inc.count()
        finally:
            spark.conf.set(setting, usual)


def test_backfill_patient_looks_up_only_rows_that_need_it(spark):
    pats = _patients(spark, [(73, "0000000073")])
    inc = spark.createDataFrame([
        (1, None, "mrn 73"), (2, 5, "73"), (3, None, None), (4, None, "7O"), (5, 6, None), (6, None, "74"),
    ], "incident_id long, patient_id long, patient_key_raw string")
    out = linking.backfill_patient(inc, pats, split=True)
    assert sorted((r.incident_id, r.patient_id) for r in out.collect()) == [
        (1, 73), (2, 5), (3, None), (4, None), (5, 6), (6, None)]
    assert "Union" in out._jdf.queryExecution().executedPlan().toString()


def test_backfill_location(spark):
    locs = spark.createDataFrame(
        [(11, "EM-01"), (10, "EM-01"), (12, "TH-02")],
        "location_id long, location_code string")
    inc = spark.createDataFrame([
        (1, None, "EM-01"), (2, None, "em-01"), (3, None, "EM 01"), (4, 3, "TH-02"),
        (5, None, None), (6, None, "TH-02"),
    ], "incident_id long, location_id long, location_raw string")
    got = {r.incident_id: r.location_id for r in linking.backfill_location(inc, locs).collect()}
    assert got == {1: 10, 2: None, 3: None, 4: 3, 5: None, 6: 12}


def test_delay_days(spark):
    df = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1)),
        (2, dt.datetime(2024, 1, 1, 8, 0), dt.datetime(2024, 1, 1, 8, 0)),
        (3, dt.datetime(2024, 1, 1, 8, 0), dt.datetime(2024, 1, 1, 7, 59)),
        (4, None, dt.datetime(2024, 1, 1, 7, 59)),
    ], "i long, event_ts timestamp_ntz, reported_ts timestamp_ntz")
    got = [r.delay_days for r in lifecycle.derive_delay(df).orderBy("i").collect()]
    assert got == [1, 0, None, None]


def test_status_and_overdue(spark):
    as_of = "2025-10-01"
    d = dt.date
    rows = [
        # status raw, completed, due -> status, overdue
        ("open", d(2025, 9, 1), d(2025, 9, 5), "done", "on_time"),
        ("DONE", None, d(2025, 9, 5), "unknown", "indeterminate"),
        ("done", None, d(2025, 9, 5), "done", "indeterminate"),
        ("done", d(2025, 9, 6), d(2025, 9, 5), "done", "late_completed"),
        ("done", d(2025, 9, 5), d(2025, 9, 5), "done", "on_time"),
        ("wip", None, d(2025, 10, 1), "pending", "on_time"),
        ("open", None, d(2025, 9, 30), "pending", "overdue"),
        ("open", None, None, "pending", "indeterminate"),
        (" open", None, d(2025, 9, 30), "unknown", "indeterminate"),
        (None, None, None, "unknown", "indeterminate"),
    ]
    df = spark.createDataFrame([(i, r[0], r[1], r[2]) for i, r in enumerate(rows)],
                               "i long, raw_status string, completed_date date, due_date date")
    out = lifecycle.derive_overdue(lifecycle.derive_status(df, raw_status="raw_status"), as_of)
    got = [(r.status, r.overdue_status) for r in out.orderBy("i").collect()]
    assert got == [(r[3], r[4]) for r in rows]


def test_orphan_flags(spark):
    acts = spark.createDataFrame([(1, None), (2, 99), (3, 7), (4, 7)],
                                 "action_id long, incident_id long")
    incs = spark.createDataFrame([(7,), (7,), (8,)], "incident_id long")
    got = {r.action_id: r.orphan_flag for r in lifecycle.flag_orphans(acts, incs).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False}


def test_clean_tables_keep_every_id(spark, odd):
    from safeward.plans.workspace import Workspace
    ws = Workspace(spark, odd)
    raw = ws.raw("raw_incidents")
    inc = ws.clean_incidents()
    assert inc.count() == raw.select("incident_id").distinct().count()
    assert inc.groupBy("incident_id").count().filter("count > 1").count() == 0
    act = ws.clean_actions()
    assert act.count() == ws.raw("raw_actions").select("action_id").distinct().count()
    assert act.filter(F.col("orphan_flag").isNull()).count() == 0
    assert inc.filter(F.col("delay_days") < 0).count() == 0
    assert inc.filter(F.col("duplicate_of_incident_id") <= F.col("incident_id")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    from safeward.plans.workspace import Workspace
    ws = Workspace(spark, small)
    a = sorted(map(tuple, ws.clean_incidents().collect()), key=repr)
    raw = ws.raw("raw_incidents").repartition(7)
    b = sorted(map(tuple, pipeline.build_incidents(raw, ws.raw("patients"), ws.locations())
                   .collect()), key=repr)
    assert a == b

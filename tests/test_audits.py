"""Integrity audits find planted violations and nothing in clean tables."""

from __future__ import annotations

from safeward.operators import audits
from safeward.plans import jobs


def test_primary_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k long")
    r = audits.audit_primary_keys({"t": df}, {"t": "k"}).first()
    assert (r.rows_checked, r.violations) == (6, 4)


def test_foreign_key_violations(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "p long")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "p long")
    r = audits.audit_foreign_keys({"c": child, "par": parent}, [("c", "p", "par", "p")]).first()
    assert (r.table_name, r.rule, r.rows_checked, r.violations) == ("c", "c.p->par", 4, 1)


def test_references_are_checked_without_sorting(spark):
    ids = spark.range(100).withColumnRenamed("id", "p")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with parents of any size
    try:
        checked = audits.reference_violations(ids, "p", ids.filter("p < 90"), "p")
        plan = checked._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Sort " not in plan
        assert tuple(checked.first()) == (100, 10)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_domain_violations(spark):
    inc = spark.createDataFrame([("missing", "fall"), ("bogus", "Fall"), (None, None)],
                                "event_ts_flag string, category string")
    act = spark.createDataFrame([("done",), ("closed",)], "status string")
    domains = [("incidents", "event_ts_flag", ("missing", "unparsable")),
               ("incidents", "category", ("fall",)), ("actions", "status", ("done",))]
    got = {(r.table_name, r.rule): (r.rows_checked, r.violations)
           for r in audits.audit_domains(inc, act, domains).collect()}
    assert got == {("incidents", "event_ts_flag"): (2, 1), ("incidents", "category"): (2, 1),
                   ("actions", "status"): (2, 1)}


def test_audits_on_data(spark, small):
    pk = {r.table_name: r.violations for r in jobs.audit_primary_keys(spark, small).collect()}
    assert len(pk) == 8 and pk["incidents"] == 0 and pk["actions"] == 0
    dom = jobs.audit_domains(spark, small).collect()
    assert len(dom) == 10 and all(r.violations == 0 for r in dom)
    fk = jobs.audit_foreign_keys(spark, small).collect()
    assert len(fk) == 8
    fk = {r.rule: r for r in fk}
    assert fk["incidents.incident_id->raw_incidents"].violations == 0


def test_patient_clusters(spark):
    pats = spark.createDataFrame(
        [(1, 100, "0000000001"), (2, 100, "x"), (3, None, "x"), (4, None, ""), (5, None, ""),
         (6, None, None)],
        "patient_id long, person_id long, mrn_v2 string")
    got = {r.patient_id: (r.cluster_id, r.cluster_size)
           for r in audits.patient_clusters(pats).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}

"""Bucketed tables: merges rewrite only what they touch and equal a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import compare
from safeward.plans import pipeline, store
from safeward.plans.workspace import Workspace
from safeward.sources.buckets import BucketedTable, range_bucket


def test_replacing_buckets_leaves_the_others(spark, tmp_path):
    table, bucket = BucketedTable(spark, str(tmp_path), "t"), range_bucket(10, F.col("id"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(40), bucket, tag="1")
    before = set(table.folders())
    table.replace(spark.range(10, 15), bucket, [1, 2], tag="2")  # bucket 2 is left empty
    assert table.tag == "2" and {r.id for r in table.read().collect()} == {*range(15), *range(30, 40)}
    assert len(before & set(table.folders())) == 2
    assert table.read([2]).count() == 0 and table.read([0, 7]).count() == 10
    with pytest.raises(ValueError):
        table.replace(spark.range(5), bucket, [3])
    assert table.read().count() == 25  # a failed change is not committed
    table.replace(spark.range(0), bucket)
    assert table.read().count() == 0


def test_reports_of_few_patients_rewrite_only_their_buckets(spark, small, tmp_path):
    ws = Workspace(spark, small)
    raw = ws.raw("raw_incidents")
    late = F.col("patient_id") % 75 == 0  # about one patient in a hundred
    base, batch = raw.filter(~F.coalesce(late, F.lit(False))), raw.filter(late)
    kept = store.IncidentStore(spark, str(tmp_path), buckets=64)
    kept.rebuild(pipeline.build_incidents(base, ws.raw("patients"), ws.locations()))
    before = set(kept.table.folders())
    resent = base.filter(F.col("incident_id") % 7 == 0)
    touched = kept.merge(batch.unionByName(resent), ws.patients_v2, ws.locations())
    assert 0 < len(touched) <= batch.select("patient_id").distinct().count() < 20
    assert len(before & set(kept.table.folders())) == len(before) - len(touched)
    assert not compare.diff(kept.read().collect(), ws.clean_incidents().collect())
    assert kept.merge(batch, ws.patients_v2, ws.locations()) == []  # all known by now


def test_late_incidents_rewrite_only_their_actions(spark, small, tmp_path):
    ws = Workspace(spark, small)
    acts, incs = ws.raw("raw_actions"), ws.raw("raw_incidents")
    ids = sorted(r[0] for r in incs.select("incident_id").distinct().collect())
    old, late = F.col("incident_id") < ids[-200], F.col("incident_id") >= ids[-200]
    cut = acts.agg(F.percentile_approx("action_id", 0.9)).first()[0]
    kept = store.ActionStore(spark, str(tmp_path), width=50)
    kept.rebuild(pipeline.build_actions(acts.filter(F.col("action_id") <= cut), incs.filter(old), ws.as_of))
    before = set(kept.table.folders())
    resent = acts.filter(F.col("action_id") == cut)
    touched = kept.merge(acts.filter(F.col("action_id") > cut).unionByName(resent), incs.filter(old), incs.filter(late), ws.as_of)
    assert 0 < len(touched) and len(before & set(kept.table.folders())) >= len(before) - len(touched)
    assert not compare.diff(kept.read().collect(), ws.clean_actions().collect())
    waiting = kept.read().filter("orphan_flag and incident_id is not null").select("incident_id", "action_id")
    assert not compare.diff(kept.waiting.read().collect(), waiting.collect())

"""Stored tables: atomic replacement, schema validation, rebuild and merges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import compare
from safeward.plans import jobs, pipeline, store
from safeward.plans.workspace import Workspace
from safeward.sources import tables
from safeward.sources.schemas import ACTIONS, INCIDENTS, RAW_INCIDENTS


def test_write_table_replaces_whole_versions(spark):
    root = tempfile.mkdtemp(prefix="safeward-store-")
    tables.write_table(spark.range(5), root, "t")
    first = tables.current_version(spark, root, "t")
    tables.write_table(spark.range(3), root, "t", tag="7")
    assert tables.read_table(spark, root, "t").count() == 3
    assert tables.current_tag(spark, root, "t") == "7"
    assert tables.current_version(spark, root, "t") != first
    # An abandoned write (a version folder never published) stays invisible.
    spark.range(100).write.parquet(f"{root}/t/v-abandoned")
    assert tables.read_table(spark, root, "t").count() == 3


def test_schema_mismatch_is_rejected(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="safeward-bad-"), "raw_incidents.parquet")
    spark.range(3).withColumnRenamed("id", "incident_id").write.parquet(path)
    with pytest.raises(tables.SchemaMismatch):
        tables.load_table(spark, path, RAW_INCIDENTS)


def test_load_raw_tables_profiles(spark, small):
    out = tempfile.mkdtemp(prefix="safeward-raw-")
    prof = {r.table_name: r for r in store.load_raw_tables(spark, small, out).collect()}
    assert set(prof) == {"persons", "patients", "staff", "locations", "raw_incidents", "raw_actions"}
    cols, rows = compare.duck_rows(
        "SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_incidents)),"
        " (SELECT count(*) FROM (SELECT incident_id FROM raw_incidents GROUP BY 1 HAVING count(*) > 1))"
        " FROM raw_incidents", small)
    r = prof["raw_incidents"]
    assert (r.rows_read, r.distinct_rows, r.repeated_keys, r.null_keys) == (*rows[0], 0)
    assert tables.read_table(spark, out, "raw_incidents").count() == r.rows_read


def test_rebuild_is_repeatable(spark, small):
    out = tempfile.mkdtemp(prefix="safeward-rebuild-")
    first = {r.table_name: r.row_count for r in store.rebuild_clean_tables(spark, small, out).collect()}
    inc1 = sorted(map(tuple, tables.read_table(spark, out, "incidents", INCIDENTS).collect()), key=repr)
    second = {r.table_name: r.row_count for r in store.rebuild_clean_tables(spark, small, out).collect()}
    inc2 = sorted(map(tuple, tables.read_table(spark, out, "incidents", INCIDENTS).collect()), key=repr)
    assert first == second and inc1 == inc2
    ws = Workspace(spark, small)
    assert first["incidents"] == ws.raw("raw_incidents").select("incident_id").distinct().count()
    expected = sorted(map(tuple, ws.clean_incidents().collect()), key=repr)
    assert inc1 == expected


def test_upserts_equal_full_builds(spark, small):
    ws = Workspace(spark, small)
    raw, acts = ws.raw("raw_incidents"), ws.raw("raw_actions")
    # Split by arrival: the first two thirds of ids are stored, the rest arrive late,
    # together with re-sent copies of some stored rows.
    cut = raw.agg(F.percentile_approx("incident_id", 0.66)).first()[0]
    base, batch = raw.filter(F.col("incident_id") <= cut), raw.filter(F.col("incident_id") > cut)
    resent = base.filter(F.col("incident_id") % 7 == 0)
    stored = pipeline.build_incidents(base, ws.raw("patients"), ws.locations())
    merged = store.upsert_incidents(stored, batch.unionByName(resent), ws.patients_v2, ws.locations())
    assert not compare.diff(merged.collect(), ws.clean_incidents().collect())

    acut = acts.agg(F.percentile_approx("action_id", 0.5)).first()[0]
    abase, abatch = acts.filter(F.col("action_id") <= acut), acts.filter(F.col("action_id") > acut)
    stored_a = pipeline.build_actions(abase, base, ws.as_of)
    merged_a = store.upsert_actions(stored_a, abatch.unionByName(abase.filter(F.col("action_id") % 50 == 0)), base, batch,
                                    ws.as_of)
    assert merged_a.schema.fieldNames() == ACTIONS.fieldNames()
    assert not compare.diff(merged_a.collect(), ws.clean_actions().collect())


def test_report_pack_holds_every_report(spark, small):
    pack = jobs.publish_report_pack(spark, small).collect()
    assert len(pack) == len({r.report for r in pack}) == 29
    for r in pack:
        written, alone = spark.read.parquet(r.path), getattr(jobs, r.report)(spark, small)
        assert written.columns == alone.columns, r.report
        rows = written.collect()
        assert len(rows) == r.row_count, r.report
        assert not compare.diff(rows, alone.collect()), r.report


def test_duplicates_can_be_read_apart(spark, small):
    out = tempfile.mkdtemp(prefix="safeward-apart-")
    store.rebuild_clean_tables(spark, small, out, duplicates_apart=True)
    inc = tables.read_table(spark, out, "incidents", INCIDENTS)
    assert not compare.diff(inc.collect(), Workspace(spark, small).clean_incidents().collect())
    listed = tables.read_apart(spark, out, "incidents", store.LISTED)
    pointed = {r.duplicate_of_incident_id for r in inc.collect()} - {None}
    wanted = [r for r in inc.collect() if r.suspected_duplicate or r.incident_id in pointed]
    assert 0 < len(wanted) < inc.count() / 2 and not compare.diff(listed.collect(), wanted)


def test_empty_table_keeps_its_columns(spark):
    out = tempfile.mkdtemp(prefix="safeward-empty-")
    tables.write_table(spark.range(0).withColumn("odd", F.lit(True)), out, "t", apart="odd")
    assert tables.read_table(spark, out, "t").columns == ["id"]
    assert tables.read_apart(spark, out, "t", "odd").count() == 0

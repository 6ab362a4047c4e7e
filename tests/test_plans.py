"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from safeward.operators import duplicates
from safeward.plans import jobs, trends
from safeward.plans.workspace import Workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.daily_volume(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<incident_id:bigint,event_ts:string>"]
    plan = _plan(jobs.category_share(spark, small))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == [
        "struct<incident_id:bigint,category:string>"]


def test_duplicate_search_windows_are_bounded_by_id_bucket(spark, small):
    linked = Workspace(spark, small).linked
    plan = _plan(duplicates.best_partners(linked))
    windows = [line for line in plan.splitlines() if "Window [" in line or "Window(" in line]
    assert windows, plan
    # Every window over candidate rows is partitioned by the id bucket, except
    # the one over per-bucket first ids (one row per group and bucket).
    over_rows = [w for w in windows if "lead(id" in w]
    assert over_rows and all("_bucket" in w for w in over_rows)


def test_duplicate_search_copies_only_incidents_of_very_busy_patients(spark, small):
    """Other incidents are shuffled once, as one row each, whatever they may have in common."""
    plan = _plan(duplicates.best_partners(Workspace(spark, small).linked)).splitlines()
    copied = [i for i, line in enumerate(plan) if "Generate explode" in line]
    assert copied
    for i in copied:  # what is copied was first joined to the list of these patients
        assert "Inner" in next(line for line in plan[i + 1:] if "Join" in line or "Scan" in line)


def test_warnings_are_counted_without_going_over_a_stretch_for_each_incident(spark, small):
    """A frame that moves at both ends is summed anew for every row."""
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", _plan(trends.warnings_before_severe_incidents(spark, small)))
    assert frames and all(start.startswith("unboundedpreceding") for start in frames)


def test_reports_pre_aggregate_before_staff_join(spark, small):
    lines = _plan(jobs.severity_by_department(spark, small)).splitlines()
    first_join = next(i for i, line in enumerate(lines) if "Join" in line)
    # Children print below their parent: incidents are counted per staff id
    # before they meet the staff table.
    assert any("HashAggregate" in line and "staff_id" in line for line in lines[first_join + 1:])


def _below(df, join: str) -> list[str]:
    """The plan from the first ``join`` down to where copies are removed or rows are read."""
    lines = _plan(df).splitlines()
    start = next(i for i, line in enumerate(lines) if join in line)
    end = next(i for i in range(start, len(lines)) if "Aggregate" in lines[i] or "Scan" in lines[i])
    return lines[start:end + 1]


def test_clean_rows_are_shuffled_once_by_their_own_id(spark, small):
    """Marks and flags come to the rows where these lie once their copies are removed."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        ws = Workspace(spark, small)
        for df, key in ((ws.clean_incidents(), "incident_id"), (ws.clean_actions(), "action_id")):
            found = _below(df, f"SortMergeJoin [{key}")
            assert "HashAggregate" in found[-1] and not any("Exchange" in line for line in found), found
    finally:
        spark.conf.set(setting, usual)


def test_incident_ids_are_shuffled_once_to_find_orphans(spark, small):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = _plan(Workspace(spark, small).clean_actions())
    finally:
        spark.conf.set(setting, usual)
    # One shuffle of the incidents' ids and one of those that actions name.
    assert plan.count("Exchange hashpartitioning(incident_id") == 2, plan


def test_clean_rows_are_not_packed_into_few_partitions(spark, small):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ws = Workspace(spark, small)
    for rows in (ws.clean_incidents(), ws.clean_actions()):
        assert rows.groupBy(F.spark_partition_id()).count().count() == parts > 1

"""Streaming intake: results after a stop and restart equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import compare
from safeward.plans import jobs
from safeward.plans.workspace import Workspace
from safeward.streaming import intake


def _chunks(src: str, n: int) -> list:
    """The rows of a Parquet file in file order, cut into ``n`` consecutive pieces."""
    table = pq.read_table(src)
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _land(folder: str, pieces, start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces, start):
        pq.write_table(piece, os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="safeward-stream-")


def test_incident_intake_resumes_exactly_once(spark, small, scratch):
    ws = Workspace(spark, small)
    pieces = _chunks(f"{small}/raw_incidents.parquet", 5)
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(src, pieces[:2], 0)
    intake.incident_intake(spark, src, ws.patients_v2, ws.locations(), sink, ckpt,
                           max_files_per_trigger=1).awaitTermination()
    first = intake.read_intake(spark, sink).count()
    _land(src, pieces[2:], 2)
    intake.incident_intake(spark, src, ws.patients_v2, ws.locations(), sink, ckpt,
                           max_files_per_trigger=1).awaitTermination()
    got = intake.read_intake(spark, sink)
    expected = ws.clean_incidents().select(*intake.INTAKE_COLUMNS)
    assert 0 < first < got.count()
    assert not compare.diff(got.collect(), expected.collect())


def test_daily_volume_stream_counts_late_reports_once(spark, small, scratch):
    pieces = _chunks(f"{small}/raw_incidents.parquet", 4)
    src, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"
    alerts = f"{scratch}/alerts"
    _land(src, pieces[:3], 0)
    intake.daily_volume_stream(spark, src, store, ckpt, alerts=alerts,
                               max_files_per_trigger=1).awaitTermination()
    _land(src, pieces[3:] + pieces[:1], 3)  # the first piece arrives again: copies
    intake.daily_volume_stream(spark, src, store, ckpt, alerts=alerts,
                               max_files_per_trigger=1).awaitTermination()
    got = intake.read_daily_volume(spark, store)
    assert not compare.diff(got.collect(), jobs.daily_volume(spark, small).collect())
    raised = intake.read_alerts(spark, alerts)
    assert raised.filter(F.col("incident_count") <= F.col("threshold")).count() == 0
    assert raised.count() > 0


def test_action_intake_clears_orphans_when_incidents_arrive(spark, small, scratch):
    ws = Workspace(spark, small)
    acts = _chunks(f"{small}/raw_actions.parquet", 3)
    incs = _chunks(f"{small}/raw_incidents.parquet", 3)
    a_src, i_src = f"{scratch}/actions", f"{scratch}/incidents"
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    _land(a_src, acts, 0)          # every action arrives before most incidents
    _land(i_src, incs[:1], 0)
    intake.action_intake(spark, a_src, i_src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    early_orphans = intake.read_actions(spark, sink).filter("orphan_flag").count()
    _land(i_src, incs[1:], 1)
    intake.action_intake(spark, a_src, i_src, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    got = intake.read_actions(spark, sink)
    expected = ws.clean_actions()
    assert early_orphans > expected.filter("orphan_flag").count()
    assert not compare.diff(got.collect(), expected.collect())


def test_duplicate_marking_stream_updates_earlier_marks(spark, small, scratch):
    ws = Workspace(spark, small)
    pieces = _chunks(f"{small}/raw_incidents.parquet", 4)
    src, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(src, pieces[:2], 0)
    intake.duplicate_marking(spark, src, ws.patients_v2, ws.locations(), sink, ckpt,
                             max_files_per_trigger=1).awaitTermination()
    _land(src, pieces[2:], 2)
    intake.duplicate_marking(spark, src, ws.patients_v2, ws.locations(), sink, ckpt,
                             max_files_per_trigger=1).awaitTermination()
    got = intake.read_marks(spark, sink)
    expected = ws.marked.select("incident_id", "suspected_duplicate", "duplicate_of_incident_id")
    assert not compare.diff(got.collect(), expected.collect())


def test_duplicate_marking_carries_only_what_marks_depend_on(spark, small, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(intake, "_run", lambda stream, *_: seen.extend(stream.columns))
    ws = Workspace(spark, small)
    intake.duplicate_marking(spark, f"{small}/raw_incidents.parquet", ws.patients_v2, ws.locations(), scratch, scratch)
    assert set(seen) == {"incident_id", "patient_id", "patient_key_raw", "location_id", "location_raw", "category", "event_ts"}


def test_work_near_given_ids_stays_flat(spark, scratch):
    """However many batches came before, a batch reads only its own range and the batches in it."""
    log = intake.RangeLog(spark, f"{scratch}/log", StructType.fromDDL("id long"), "id", width=10)
    read = []
    for n in range(50):
        new = spark.range(5 * n, 5 * n + 5)
        log.write(new, n)
        if n % 7 == 0:
            log.write(new, n)  # the batch is replayed
        near = log.near(new, n)
        assert near.count() == 5 * (n % 2 + 1)
        read.append(len(near.inputFiles()))
    assert max(read[40:]) <= max(read[:10])
    assert log.near(spark.range(1000, 1001), 50).count() == 0
    assert log.near(spark.range(5), 0).count() == 5 and log.near(spark.range(5, 10), 0).count() == 5


@pytest.mark.parametrize("name", ["stream_incident_intake", "stream_daily_volume", "stream_action_intake",
                                  "stream_duplicate_marking"])
def test_streams_go_on_in_the_same_folder(spark, small, scratch, name):
    """A second run finds nothing new, and what was read before is still there once."""
    first = getattr(jobs, name)(spark, small, scratch).collect()
    assert first and not compare.diff(getattr(jobs, name)(spark, small, scratch).collect(), first)

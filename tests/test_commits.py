"""A stored table stays readable at every step of being replaced."""

from __future__ import annotations

import pytest

from safeward.sources import tables
from safeward.streaming import intake


def _value(spark, root):
    return tables.read_table(spark, root, "t").first()[0]


def test_stopped_write_keeps_old_table(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    tables.write_table(spark.range(1, 2), root, "t", tag="1")

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "commit", stopped)  # rows are written, the commit is not
        with pytest.raises(KeyboardInterrupt):
            tables.write_table(spark.range(2, 3), root, "t", tag="2")
    assert (_value(spark, root), tables.current_tag(spark, root, "t")) == (1, "1")
    tables.write_table(spark.range(3, 4), root, "t", tag="3")
    assert (_value(spark, root), tables.current_tag(spark, root, "t")) == (3, "3")


def test_alerts_survive_a_stop_after_the_counts(spark, small, tmp_path, monkeypatch):
    raw = tables.table_path(small, "raw_incidents")

    def run(name):
        root = tmp_path / name
        intake.daily_volume_stream(spark, raw, str(root / "store"), str(root / "ckpt"),
                                   alerts=str(root / "alerts")).awaitTermination()
        return (intake.read_daily_volume(spark, str(root / "store")).collect(),
                intake.read_alerts(spark, str(root / "alerts")).count())

    whole = run("whole")
    assert whole[1] > 0

    def stopped(*_):
        raise RuntimeError("stopped between the counts and the alerts")

    with monkeypatch.context() as m:
        m.setattr(intake.BatchLog, "write", stopped)
        with pytest.raises(Exception, match="stopped between"):
            run("stopped")
    assert run("stopped") == whole

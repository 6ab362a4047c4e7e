"""Sampling bounds and reproducibility; classifier accuracy and case invariance."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from safeward.functions import rules
from safeward.operators import models, sampling
from safeward.plans import jobs


def test_sample_sizes_and_reproducibility(spark, medium):
    inc = jobs._ws(spark, medium).incidents("parsed").select("incident_id", "severity")
    s1 = jobs.sample_incidents_for_review(spark, medium, seed=7)
    s2 = jobs.sample_incidents_for_review(spark, medium, seed=7)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    assert s1.groupBy("incident_id").count().filter("count > 1").count() == 0
    sizes = {r.severity: r["count"] for r in inc.groupBy("severity").count().collect()}
    kept = {r.severity: r["count"] for r in s1.groupBy("severity").count().collect()}
    for sev, n in sizes.items():
        p = 0.10 if sev in ("high", "critical") else 0.02
        assert abs(kept.get(sev, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    other = jobs.sample_incidents_for_review(spark, medium, seed=8)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, s1.collect()))


def test_sample_ignores_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k").withColumn("s", F.lit("x"))
    a = sampling.stratified_sample(df, "k", "s", {}, 0.1, 3).collect()
    b = sampling.stratified_sample(df.repartition(7), "k", "s", {}, 0.1, 3).collect()
    assert sorted(a) == sorted(b)


def _held_out_accuracy(pred, inc, col, flag, out):
    held = (pred.join(inc, "incident_id")
            .filter((F.col("incident_id") % 5 == 0) & F.col(flag).isNull() & F.col(col).isNotNull()))
    acc = held.agg(F.avg((F.col(out) == F.col(col)).cast("double"))).first()[0]
    top = held.groupBy(col).count().agg(F.max("count")).first()[0] / held.count()
    return acc, top


def test_category_classifier_quality(spark, medium):
    inc = jobs._ws(spark, medium).incidents("parsed")
    pred = jobs.category_classifier(spark, medium).cache()
    assert pred.filter(~F.col("predicted_category").isin(*rules.CATEGORIES)).count() == 0
    acc, _ = _held_out_accuracy(pred, inc, "category", "category_flag", "predicted_category")
    assert acc >= 0.75


def test_severity_classifier_quality(spark, medium):
    inc = jobs._ws(spark, medium).incidents("parsed")
    pred = jobs.severity_classifier(spark, medium).cache()
    assert pred.filter(~F.col("predicted_severity").isin(*rules.SEVERITIES)).count() == 0
    acc, top = _held_out_accuracy(pred, inc, "severity", "severity_flag", "predicted_severity")
    assert acc >= top + 0.06


def test_predictions_ignore_letter_case(spark):
    # Made-up descriptions for the test.
    rows = [(i, t, lab) for i, (t, lab) in enumerate([
        ("Patient found on the floor next to the bed", "fall"),
        ("Patient slipped and fell in the bathroom", "fall"),
        ("Wrong dose prepared for the evening round", "medication error"),
        ("Infusion rate set to twice the order", "medication error"),
    ] * 10, start=1)]
    df = spark.createDataFrame(rows, "incident_id long, description string, label string")
    upper = df.withColumn("description", F.upper("description"))
    holdout = F.lit(False)
    a = models.train_text_classifier(df, "description", "label", rules.CATEGORIES, holdout, "p")
    b = models.train_text_classifier(df, "description", "label", rules.CATEGORIES, holdout, "p")
    pa = {r.incident_id: r.p for r in a.collect()}
    model_rows = models.train_text_classifier(df.unionByName(upper.withColumn(
        "incident_id", F.col("incident_id") + 1000).withColumn("label", F.lit(None).cast("string"))),
        "description", "label", rules.CATEGORIES, holdout, "p").collect()
    pu = {r.incident_id: r.p for r in model_rows}
    assert pa == {r.incident_id: r.p for r in b.collect()}
    assert all(pu[i] == pu[i + 1000] for i in pa)


def test_overdue_risk_scores_pending_actions(spark, small):
    risk = jobs.overdue_risk_model(spark, small)
    ws = jobs._ws(spark, small)
    pending = ws.action_facts().filter((F.col("status") == "pending") & F.col("due_date").isNotNull())
    assert risk.count() == pending.count()
    assert risk.filter((F.col("late_risk") < 0) | (F.col("late_risk") > 1)).count() == 0

"""Sketch-based estimates stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from safeward.plans import jobs


def test_approx_daily_spikes_bounds(spark, medium):
    approx = jobs.approx_daily_spikes(spark, medium).collect()
    days = jobs.daily_volume(spark, medium)
    counts = sorted(r.incident_count for r in days.collect())
    n = len(counts)

    def cont(q):
        r = q * (n - 1)
        lo = int(r)
        hi = min(lo + 1, n - 1)
        return counts[lo] + (r - lo) * (counts[hi] - counts[lo])

    p = {r.p95 for r in approx}
    assert len(p) == 1
    (p95,) = p
    assert cont(0.94) <= p95 <= cont(0.96)
    assert sorted(r.incident_count for r in approx) == sorted(c for c in counts if c > p95)
    exact = {r.incident_date: r.avg_daily for r in jobs.daily_spikes(spark, medium).collect()}
    assert {r.avg_daily for r in approx} == set(exact.values())


def test_approx_distinct_patients_bounds(spark, medium):
    est = {r.department: (r.incident_count, r.approx_patients)
           for r in jobs.approx_distinct_patients_by_department(spark, medium).collect()}
    ws = jobs._ws(spark, medium)
    staff = ws.staff().filter(F.col("department").isNotNull())
    exact = (ws.incidents("linked").join(staff, "staff_id").groupBy("department")
             .agg(F.count("*").alias("n"), F.count_distinct("patient_id").alias("d")).collect())
    assert len(exact) == len(est)
    for r in exact:
        n, a = est[r.department]
        assert n == r.n
        assert (a == r.d) if r.d < 100 else abs(a - r.d) <= 0.1 * r.d


def test_approx_delay_quantiles_bounds(spark, medium):
    ws = jobs._ws(spark, medium)
    from safeward.operators import lifecycle
    inc = lifecycle.derive_delay(ws.incidents("parsed")).filter(F.col("delay_days").isNotNull())
    staff = ws.staff().filter(F.col("department").isNotNull())
    delays = {}
    for r in inc.join(staff, "staff_id").select("department", "delay_days").collect():
        delays.setdefault(r.department, []).append(r.delay_days)
    for r in jobs.approx_delay_quantiles_by_department(spark, medium).collect():
        vals = delays[r.department]
        assert r.delays == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in vals)
            at_most = sum(x <= v for x in vals)
            assert below <= q * len(vals) + 0.01 * len(vals)
            assert at_most >= q * len(vals) - 0.01 * len(vals)

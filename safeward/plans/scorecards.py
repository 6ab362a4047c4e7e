"""Further reports on the clean tables: scorecards, hotspots, listings,
per-department delay and punctuality, and sketch-based estimates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.exprs import (
    count_where,
    exact_percentile,
    mean_half_up,
    month_start,
    pct,
    ratio_half_up,
)
from ..operators import cleaning
from ..operators.joins import spread_join
from ..operators.lifecycle import as_of_literal
from . import reports


def data_quality_summary(inc: DataFrame, act: DataFrame,
                         raw_incidents: DataFrame | None = None) -> DataFrame:
    """Every data-quality rate of both clean tables in one row and one pass.

    Incident and action rows are tagged and unioned, so a single global
    aggregate computes all counts; no join is needed to put them side by side.
    """
    inc = reports.with_no_harm(inc, raw_incidents)
    i = inc.select(
        F.lit(True).alias("_inc"),
        F.col("patient_id").isNull().alias("missing_patient"),
        F.col("location_id").isNull().alias("unknown_location"),
        (F.col("category_flag") == rules.NON_STANDARD).alias("non_standard_category"),
        (F.col("severity_flag") == rules.NON_STANDARD).alias("non_standard_severity"),
        (F.col("category") != F.col("category_reclassified")).alias("category_mismatch"),
        (F.col("no_harm") & F.col("severity").isin(*rules.SEVERE)).alias("severity_mismatch"),
        (F.col("reported_ts") < F.col("event_ts")).alias("illogical"),
        F.col("event_ts").isNull().alias("excluded"),
    )
    a = act.select(
        F.lit(False).alias("_inc"),
        F.col("orphan_flag").alias("orphan"),
        ((F.col("status") == "unknown") | F.col("status").isNull()).alias("incomplete"),
    )
    rows = i.unionByName(a, allowMissingColumns=True)
    is_inc, is_act = F.col("_inc"), ~F.col("_inc")
    inc_rates = ["missing_patient", "unknown_location", "non_standard_category",
                 "non_standard_severity", "category_mismatch", "severity_mismatch", "illogical"]
    agg = rows.agg(
        count_where(is_inc).alias("total_incidents"),
        count_where(is_inc & F.col("excluded")).alias("excluded_incidents"),
        count_where(is_act).alias("total_actions"),
        *[count_where(is_inc & F.col(c)).alias(c) for c in inc_rates],
        *[count_where(is_act & F.col(c)).alias(c) for c in ("orphan", "incomplete")],
    )
    return agg.select(
        "total_incidents",
        *[pct(c, "total_incidents").alias(f"{c}_pct") for c in inc_rates],
        "excluded_incidents", "total_actions",
        *[pct(c, "total_actions").alias(f"{c}_pct") for c in ("orphan", "incomplete")],
    )


def monthly_quality_scorecard(inc: DataFrame) -> DataFrame:
    """Data-quality rates per event month; NULL event times form one NULL month."""
    agg = inc.groupBy(month_start("event_ts").alias("event_month")).agg(
        F.count("*").alias("total_incidents"),
        count_where(F.col("patient_id").isNull()).alias("mp"),
        count_where(F.col("location_id").isNull()).alias("ul"),
        count_where(F.col("category_flag") == rules.NON_STANDARD).alias("nc"),
        count_where(F.col("severity_flag") == rules.NON_STANDARD).alias("ns"),
        count_where(F.col("reported_ts") < F.col("event_ts")).alias("il"),
    )
    names = {"mp": "missing_patient_pct", "ul": "unknown_location_pct",
             "nc": "non_standard_category_pct", "ns": "non_standard_severity_pct",
             "il": "illogical_pct"}
    return agg.select(
        "event_month", "total_incidents",
        *[pct(k, "total_incidents").alias(v) for k, v in names.items()],
    ).orderBy(F.asc_nulls_last("event_month"))


def department_safety_scorecard(inc: DataFrame, act: DataFrame, staff: DataFrame) -> DataFrame:
    """Per department: staff, incidents per staff, severity mix and follow-up coverage."""
    flagged = reports._with_action(inc.select("incident_id", "staff_id", "severity"), act)
    per_staff = flagged.filter(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.count("*").alias("n"),
        count_where(F.col("severity").isin(*rules.SEVERE)).alias("hc"),
        count_where(F.col("has_action")).alias("wa"),
    )
    per_dept = (
        reports._departments(staff).join(per_staff, "staff_id", "left")
        .groupBy("department").agg(
            F.count("*").alias("total_staff"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("incident_count"),
            F.coalesce(F.sum("hc"), F.lit(0)).cast("long").alias("high_critical_count"),
            F.coalesce(F.sum("wa"), F.lit(0)).cast("long").alias("wa"),
        )
    )
    return per_dept.select(
        "department", "total_staff", "incident_count",
        ratio_half_up("incident_count", "total_staff", 2).alias("incidents_per_staff"),
        "high_critical_count",
        pct("high_critical_count", "incident_count").alias("severity_ratio_pct"),
        pct("wa", "incident_count").alias("with_action_pct"),
    ).orderBy("department")


def location_hotspots(inc: DataFrame, locations: DataFrame, top: int = 10) -> DataFrame:
    """Per event month, the ``top`` known locations with the most incidents.

    Counts are aggregated per (month, location) before ranking, so each
    ranking window holds at most one row per location of one month.
    """
    counts = (
        inc.filter(F.col("event_ts").isNotNull() & F.col("location_id").isNotNull())
        .groupBy(month_start("event_ts").alias("event_month"), "location_id")
        .agg(F.count("*").alias("incident_count"))
    )
    locs = locations.select("location_id", "location_code")
    known = counts.join(locs, "location_id")
    w = Window.partitionBy("event_month").orderBy(F.desc("incident_count"), "location_id")
    return (
        known.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("event_month", "rank", "location_id", "location_code", "incident_count")
        .orderBy("event_month", "rank")
    )


def frequent_patients(inc: DataFrame, min_incidents: int = 5) -> DataFrame:
    """Patients with at least ``min_incidents`` incidents, their date span and variety.

    Distinct categories are counted with a bit mask over the ten canonical
    values (a bitwise-OR aggregate), which combines map-side like a sum.
    """
    bit = F.lit(None).cast("int")
    for i, c in enumerate(rules.CATEGORIES):
        bit = F.when(F.col("category") == c, F.lit(1 << i)).otherwise(bit)
    day = F.to_date("event_ts")
    agg = inc.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count("*").alias("incident_count"),
        F.min(day).alias("first_event_date"),
        F.max(day).alias("last_event_date"),
        F.coalesce(F.bit_or(bit), F.lit(0)).alias("_mask"),
        count_where(F.col("suspected_duplicate")).alias("suspected_duplicates"),
    )
    return (
        agg.filter(F.col("incident_count") >= min_incidents)
        .select("patient_id", "incident_count", "first_event_date", "last_event_date",
                F.bit_count("_mask").cast("long").alias("distinct_categories"),
                "suspected_duplicates")
        .orderBy(F.desc("incident_count"), "patient_id")
    )


def category_mismatch_matrix(inc: DataFrame) -> DataFrame:
    """Incidents per (typed category, description category), NULLs kept."""
    a, b = F.col("category"), F.col("category_reclassified")
    return (
        inc.groupBy("category", "category_reclassified").agg(F.count("*").alias("incident_count"))
        .withColumn("agrees", F.when(a.isNotNull() & b.isNotNull(), a == b))
        .orderBy(F.desc("incident_count"), F.asc_nulls_last("category"),
                 F.asc_nulls_last("category_reclassified"))
    )


def severity_mismatch_listing(inc: DataFrame, raw_incidents: DataFrame) -> DataFrame:
    """High or critical incidents whose description says no harm, with that description."""
    raw = (
        raw_incidents.filter(cleaning.contains_phrase(F.col("description")))
        .select("incident_id", "description").dropDuplicates(["incident_id"])
    )
    severe = inc.filter(F.col("severity").isin(*rules.SEVERE)).select(
        "incident_id", "severity", "category", "event_ts")
    return (
        severe.join(raw, "incident_id")
        .orderBy(F.asc_nulls_last("event_ts"), "incident_id")
    )


def category_trend_monthly(inc: DataFrame) -> DataFrame:
    """Incidents per event month and category, with the category's share of the month."""
    counts = (
        inc.filter(F.col("event_ts").isNotNull())
        .groupBy(month_start("event_ts").alias("event_month"), "category")
        .agg(F.count("*").alias("incident_count"))
    )
    month_total = F.sum("incident_count").over(Window.partitionBy("event_month"))
    return (
        counts.withColumn("month_pct", pct(F.col("incident_count"), month_total))
        .orderBy("event_month", F.desc("incident_count"), F.asc_nulls_last("category"))
    )


def staff_followup_workload(act: DataFrame, staff: DataFrame) -> DataFrame:
    """Pending, overdue, done and late actions per known assigned staff member."""
    per_staff = act.filter(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.count("*").alias("total_actions"),
        count_where(F.col("status") == "pending").alias("pending_actions"),
        count_where(F.col("overdue_status") == "overdue").alias("overdue_actions"),
        count_where(F.col("status") == "done").alias("done_actions"),
        count_where(F.col("overdue_status") == "late_completed").alias("late_completed"),
    )
    members = staff.select("staff_id", "department")
    return (
        per_staff.join(members, "staff_id")
        .select("staff_id", "department", "total_actions", "pending_actions",
                "overdue_actions", "done_actions", "late_completed")
        .orderBy("staff_id")
    )


def overdue_action_worklist(act: DataFrame, inc: DataFrame,
                            as_of: str | _dt.date | None = rules.DEFAULT_AS_OF) -> DataFrame:
    """Every overdue action with its incident's severity and category and days overdue."""
    overdue = act.filter(F.col("overdue_status") == "overdue").select(
        "action_id", "incident_id", "staff_id", "due_date")
    details = inc.select("incident_id", "severity", "category")
    return (
        spread_join(overdue, details, "incident_id")
        .withColumn("days_overdue", F.datediff(as_of_literal(as_of), F.col("due_date")).cast("int"))
        .select("action_id", "incident_id", "staff_id", "due_date", "days_overdue",
                "severity", "category")
        .orderBy(F.desc("days_overdue"), "action_id")
    )


def _delays_per_department(inc: DataFrame, staff: DataFrame) -> DataFrame:
    """``(department, delay_days, n)``: delay frequencies pre-aggregated per staff id."""
    per_staff = (
        inc.filter(F.col("delay_days").isNotNull() & F.col("staff_id").isNotNull())
        .groupBy("staff_id", "delay_days").agg(F.count("*").alias("n"))
    )
    return (
        per_staff.join(reports._staff_side(staff), "staff_id")
        .groupBy("department", "delay_days").agg(F.sum("n").alias("n"))
    )


def delay_by_department(inc: DataFrame, staff: DataFrame) -> DataFrame:
    """Reporting-delay statistics per department of the reporting staff member.

    Delays are reduced to (department, delay, frequency) first; the exact
    percentiles then weigh each distinct delay by its frequency.
    """
    freq = _delays_per_department(inc, staff)
    return freq.groupBy("department").agg(
        F.sum("n").cast("long").alias("incidents"),
        mean_half_up(F.sum(F.col("delay_days") * F.col("n")), F.sum("n")).alias("mean_delay"),
        exact_percentile("delay_days", 0.5, "n").alias("median_delay"),
        exact_percentile("delay_days", 0.9, "n").alias("p90_delay"),
        F.max("delay_days").cast("int").alias("max_delay"),
    ).orderBy("department")


def approx_delay_quantiles_by_department(inc: DataFrame, staff: DataFrame,
                                         accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile delay per department."""
    d = inc.filter(F.col("delay_days").isNotNull() & F.col("staff_id").isNotNull()).select(
        "staff_id", "delay_days")
    joined = d.join(reports._staff_side(staff), "staff_id")
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("department")
        .agg(F.count("*").alias("delays"), q.alias("_q"))
        .select("department", "delays",
                *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
        .orderBy("department")
    )


def approx_distinct_patients_by_department(inc: DataFrame, staff: DataFrame,
                                           lg_k: int = 14) -> DataFrame:
    """Exact incident count and HyperLogLog estimate of distinct patients per department.

    Sketches are built per staff member and merged per department, so the
    join moves one small sketch per staff member rather than every incident.
    Small sets are counted exactly by the sketch's list mode.
    """
    per_staff = inc.filter(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("patient_id", lg_k).alias("sk"),
    )
    return (
        per_staff.join(reports._staff_side(staff), "staff_id")
        .groupBy("department")
        .agg(F.sum("n").cast("long").alias("incident_count"),
             F.hll_union_agg("sk", True).alias("sk"))
        .select("department", "incident_count",
                F.hll_sketch_estimate("sk").cast("long").alias("approx_patients"))
        .orderBy("department")
    )


def action_completion_time(act: DataFrame, staff: DataFrame) -> DataFrame:
    """Punctuality of completed actions per department of the assigned staff member."""
    done = act.filter(
        (F.col("status") == "done") & F.col("due_date").isNotNull()
        & F.col("completed_date").isNotNull() & F.col("staff_id").isNotNull()
    )
    late_days = F.datediff("completed_date", "due_date")
    per_staff = done.groupBy("staff_id").agg(
        F.count("*").alias("n"),
        count_where(F.col("completed_date") <= F.col("due_date")).alias("on_time"),
        count_where(late_days > 0).alias("late"),
        F.coalesce(F.sum(F.when(late_days > 0, late_days)), F.lit(0)).alias("late_days"),
    )
    return (
        per_staff.join(reports._staff_side(staff), "staff_id")
        .groupBy("department").agg(
            F.sum("n").cast("long").alias("completed"),
            F.sum("on_time").alias("on_time"),
            F.sum("late").alias("late"),
            F.sum("late_days").alias("late_days"),
        )
        .select("department", "completed",
                pct("on_time", "completed").alias("on_time_pct"),
                mean_half_up("late_days", "late").alias("mean_days_late"))
        .orderBy("department")
    )

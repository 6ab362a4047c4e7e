"""Reports on the clean incident and action tables.

Each report is a pure function of DataFrames. Shares and means are rounded
half up on exact integers (:mod:`safeward.functions.exprs`). Where a report
needs staff departments, incidents are first counted per staff id (a map-side
combined aggregate), so the join to the staff table sees one row per staff
member instead of one per incident. Global thresholds (percentiles, totals)
are taken over already aggregated rows, one per day, week, category or
department, whose number does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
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



def _all() -> Window:
    """The whole (already aggregated) result as one window."""
    return Window.partitionBy()


def _share(df: DataFrame, key: str, count_name: str, pct_name: str, scale: int = 1) -> DataFrame:
    """Count per ``key`` (NULL its own group) and its share of all rows, largest first."""
    counted = df.groupBy(key).agg(F.count("*").alias(count_name))
    return (
        counted.withColumn(pct_name, pct(F.col(count_name), F.sum(count_name).over(_all()), scale))
        .orderBy(F.desc(count_name), F.asc_nulls_last(key))
    )


def _one_row_rate(df: DataFrame, total: str, count: str, cond: Column, pct_name: str,
                  count_first: bool = False) -> DataFrame:
    agg = df.agg(F.count("*").alias(total), count_where(cond).alias(count))
    cols = [count, total] if count_first else [total, count]
    return agg.select(*cols, pct(F.col(count), F.col(total)).alias(pct_name))


def _departments(staff: DataFrame) -> DataFrame:
    """Staff members with a department, as stored (no trimming or case folding)."""
    return staff.select("staff_id", "department").filter(F.col("department").isNotNull())


def _staff_side(staff: DataFrame) -> DataFrame:
    return _departments(staff)


# --- volume and spikes ------------------------------------------------------


def excluded_incidents(inc: DataFrame) -> DataFrame:
    """Incidents left out of trend reports because their event time is NULL."""
    return inc.agg(count_where(F.col("event_ts").isNull()).alias("excluded_incidents"))


def _daily_counts(inc: DataFrame) -> DataFrame:
    return (
        inc.filter(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("incident_date"))
        .agg(F.count("*").alias("incident_count"))
    )


def daily_volume(inc: DataFrame) -> DataFrame:
    """Incidents per calendar day of the event; empty days are absent."""
    return _daily_counts(inc).orderBy("incident_date")


def weekly_volume(inc: DataFrame, iso_year: bool = False) -> DataFrame:
    """Incidents per (calendar year, ISO week), or per (ISO week-year, ISO week)."""
    ts = F.col("event_ts")
    year = (F.extract(F.lit("YEAROFWEEK"), ts) if iso_year else F.year(ts)).cast("int")
    name = "iso_year" if iso_year else "year"
    return (
        inc.filter(ts.isNotNull())
        .groupBy(year.alias(name), F.weekofyear(ts).cast("int").alias("week_number"))
        .agg(F.count("*").alias("incident_count"))
        .orderBy(F.desc("incident_count"), name, "week_number")
    )


def _spikes(counts: DataFrame, key: str, q: float, avg_name: str, round_threshold: bool,
            threshold: Column | None = None) -> DataFrame:
    p = threshold if threshold is not None else exact_percentile("incident_count", q, window=_all())
    if round_threshold:
        p = F.round(p.cast("decimal(24,6)"), 1).cast("double")
    return (
        counts.withColumns({
            avg_name: mean_half_up(F.sum("incident_count").over(_all()), F.count("*").over(_all())),
            "p95": p.cast("double"),
        })
        .filter(F.col("incident_count") > F.col("p95"))
        .select(key, "incident_count", avg_name, "p95")
        .orderBy(F.desc("incident_count"), key)
    )


def daily_spikes(inc: DataFrame, q: float = 0.95) -> DataFrame:
    """Days with more incidents than the exact ``q`` percentile of non-empty days."""
    return _spikes(_daily_counts(inc), "incident_date", q, "avg_daily", round_threshold=False)


def approx_daily_spikes(inc: DataFrame, q: float = 0.95) -> DataFrame:
    """As :func:`daily_spikes`, for callers that accept an estimated percentile.

    There is one row per day, so the exact percentile costs no more than a sketch,
    which would be off by up to a whole day's count on a short history.
    """
    return daily_spikes(inc, q)


def weekly_spikes(inc: DataFrame, q: float = 0.95) -> DataFrame:
    """ISO week numbers (all years merged) above the one-decimal ``q`` percentile."""
    counts = (
        inc.filter(F.col("event_ts").isNotNull())
        .groupBy(F.weekofyear("event_ts").cast("int").alias("week_number"))
        .agg(F.count("*").alias("incident_count"))
    )
    return _spikes(counts, "week_number", q, "avg_weekly", round_threshold=True)


# --- category and severity --------------------------------------------------


def category_share(inc: DataFrame) -> DataFrame:
    """Incidents per canonical category (NULL included) and share of all incidents."""
    return _share(inc, "category", "incident_count", "percentage")


def department_linkage(inc: DataFrame, staff: DataFrame) -> DataFrame:
    """How many incidents reach a department through their reporting staff member."""
    per_staff = inc.groupBy("staff_id").agg(F.count("*").alias("n"))
    joined = per_staff.join(_staff_side(staff), "staff_id", "left")
    agg = joined.agg(
        F.coalesce(F.sum(F.when(F.col("department").isNotNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("linked_to_department"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_incidents"),
    )
    return agg.withColumn("linked_pct", pct("linked_to_department", "total_incidents"))


def _per_staff_severity(inc: DataFrame) -> DataFrame:
    sev = F.col("severity")
    return inc.filter(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.count("*").alias("total"),
        *[count_where(sev == s).alias(s) for s in rules.SEVERITIES],
        count_where(sev.isNull()).alias("unknown"),
    )


def severity_by_department(inc: DataFrame, staff: DataFrame) -> DataFrame:
    """Attributed incidents per department by standard severity, plus unknown."""
    joined = _per_staff_severity(inc).join(_staff_side(staff), "staff_id")
    return (
        joined.groupBy("department").agg(
            F.sum("total").cast("long").alias("total_incidents"),
            *[F.sum(c).cast("long").alias(c) for c in (*rules.SEVERITIES, "unknown")],
        )
        .orderBy(F.desc("total_incidents"), "department")
    )


def severe_ratio_by_department(inc: DataFrame, staff: DataFrame) -> DataFrame:
    """Share of high or critical incidents per department; unknown severity counts in the total."""
    joined = _per_staff_severity(inc).join(_staff_side(staff), "staff_id")
    agg = joined.groupBy("department").agg(
        F.sum("total").cast("long").alias("total_incidents"),
        F.sum(F.col("high") + F.col("critical")).cast("long").alias("high_critical_count"),
    )
    return (
        agg.withColumn("severity_ratio_pct", pct("high_critical_count", "total_incidents"))
        .orderBy(F.desc_nulls_last("severity_ratio_pct"), "department")
    )


# --- follow-up ---------------------------------------------------------------


def _with_action(inc: DataFrame, act: DataFrame) -> DataFrame:
    """Incidents with ``has_action``: some action carries their id."""
    keys = (
        act.select("incident_id").filter(F.col("incident_id").isNotNull()).distinct()
        .withColumn("has_action", F.lit(True))
    )
    return inc.join(keys, "incident_id", "left").withColumn(
        "has_action", F.coalesce("has_action", F.lit(False))
    )


def followup_coverage(inc: DataFrame, act: DataFrame) -> DataFrame:
    """Incidents with at least one follow-up action, and those with none."""
    agg = _with_action(inc.select("incident_id"), act).agg(
        F.count("*").alias("total_incidents"),
        count_where(F.col("has_action")).alias("incidents_with_actions"),
    )
    return agg.select(
        "total_incidents", "incidents_with_actions",
        (F.col("total_incidents") - F.col("incidents_with_actions")).alias("incidents_without_actions"),
        pct("incidents_with_actions", "total_incidents").alias("pct_with_actions"),
    )


def severe_followup_coverage(inc: DataFrame, act: DataFrame) -> DataFrame:
    """High and critical incidents and how many of them have a follow-up action."""
    severe = inc.filter(F.col("severity").isin(*rules.SEVERE)).select("incident_id")
    agg = _with_action(severe, act).agg(
        F.count("*").alias("total_high_critical"),
        count_where(F.col("has_action")).alias("with_action_count"),
    )
    return agg.withColumn("with_action_pct", pct("with_action_count", "total_high_critical"))


def completion_rate(act: DataFrame) -> DataFrame:
    """Actions by status and the completion rate among done and pending ones."""
    s = F.col("status")
    agg = act.agg(
        F.count("*").alias("total_actions"),
        count_where(s == "done").alias("completed"),
        count_where(s == "pending").alias("pending"),
        count_where(s == "unknown").alias("unknown"),
    )
    return agg.withColumn(
        "completion_rate_pct", pct("completed", F.col("completed") + F.col("pending"))
    )


def overdue_share(act: DataFrame) -> DataFrame:
    """Share of actions in each overdue class, out of all actions."""
    return _share(act, "overdue_status", "action_count", "percentage")


def overdue_share_known(act: DataFrame) -> DataFrame:
    """Share of each determinate overdue class among determinate actions."""
    known = act.filter(F.col("overdue_status").isNotNull()
                       & (F.col("overdue_status") != "indeterminate"))
    return _share(known, "overdue_status", "action_count", "percentage")


# --- delay, listings and under-reporting ------------------------------------


def delay_summary(inc: DataFrame) -> DataFrame:
    """Mean (one decimal), exact median, minimum and maximum of known delays."""
    d = inc.filter(F.col("delay_days").isNotNull())
    return d.agg(
        mean_half_up(F.sum("delay_days"), F.count("*")).alias("mean_delay"),
        exact_percentile("delay_days", 0.5).alias("median_delay"),
        F.min("delay_days").cast("int").alias("min_delay"),
        F.max("delay_days").cast("int").alias("max_delay"),
    )


def delay_exceedance(inc: DataFrame, limits: Sequence[int] = (15, 60, 180)) -> DataFrame:
    """Share of known delays strictly above each limit; the bands overlap."""
    d = inc.filter(F.col("delay_days").isNotNull())
    agg = d.agg(
        F.count("*").alias("total"),
        *[count_where(F.col("delay_days") > t).alias(f"n{t}") for t in limits],
    )
    return agg.select("total", *[pct(f"n{t}", "total").alias(f"over_{t}_pct") for t in limits])


def patient_listing(patients_v2: DataFrame) -> DataFrame:
    """All patients by repaired MRN (NULL last), ties by patient id."""
    return patients_v2.orderBy(F.asc_nulls_last("mrn_v2"), "patient_id")


def under_reporting(inc: DataFrame, staff: DataFrame) -> DataFrame:
    """Incidents per staff member per department, beside the mean over departments.

    Departments whose staff report nothing are kept with 0.0. The benchmark is
    the unweighted mean of the rounded per-department ratios, rounded again.
    """
    per_staff = inc.filter(F.col("staff_id").isNotNull()).groupBy("staff_id").agg(
        F.count("*").alias("n"))
    per_dept = (
        _departments(staff).join(per_staff, "staff_id", "left")
        .groupBy("department")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("incident_count"),
             F.count("*").alias("total_staff"))
    )
    hundredths = F.call_function(
        "div", F.col("incident_count") * 200 + F.col("total_staff"), F.col("total_staff") * 2)
    return (
        per_dept.withColumn("_h", hundredths)
        .withColumns({
            "incidents_per_staff": ratio_half_up("incident_count", "total_staff", 2),
            "avg_incidents_per_staff": ratio_half_up(
                F.sum("_h").over(_all()), F.count("*").over(_all()) * 100, 2),
        })
        .select("department", "incident_count", "total_staff", "incidents_per_staff",
                "avg_incidents_per_staff")
        .orderBy("incidents_per_staff", "department")
    )


def duplicate_listing(inc: DataFrame) -> DataFrame:
    """Marked incidents and the incidents they point at, by patient and id."""
    targets = (
        inc.select(F.col("duplicate_of_incident_id").alias("incident_id"))
        .filter(F.col("incident_id").isNotNull()).distinct()
        .withColumn("_is_target", F.lit(True))
    )
    cols = inc.columns
    return (
        inc.join(targets, "incident_id", "left")
        .filter(F.col("suspected_duplicate") | F.col("_is_target").isNotNull())
        .select(*cols)
        .orderBy(F.asc_nulls_last("patient_id"), "incident_id")
    )


# --- data quality -------------------------------------------------------------


def missing_patient_rate(inc: DataFrame) -> DataFrame:
    """Share of incidents still without a patient id after back-fill."""
    return _one_row_rate(inc, "total_incidents", "missing_patient_ids",
                         F.col("patient_id").isNull(), "missing_pct")


def unknown_location_rate(inc: DataFrame) -> DataFrame:
    """Share of incidents still without a location id after back-fill."""
    return _one_row_rate(inc, "total_incidents", "unknown_location",
                         F.col("location_id").isNull(), "unknown_pct")


def _flag_quality(inc: DataFrame, flag: str, noun: str) -> DataFrame:
    f = F.col(flag)
    agg = inc.agg(
        F.count("*").alias("total_incidents"),
        count_where(f == rules.MISSING).alias(f"unknown_{noun}"),
        count_where(f.isNull()).alias(f"standard_{noun}"),
        count_where(f == rules.NON_STANDARD).alias(f"non_standard_{noun}"),
    )
    return agg.withColumn("non_standard_pct", pct(f"non_standard_{noun}", "total_incidents"))


def category_quality(inc: DataFrame) -> DataFrame:
    """Incidents whose typed category was missing, standard or non-standard."""
    return _flag_quality(inc, "category_flag", "category")


def severity_quality(inc: DataFrame) -> DataFrame:
    """Incidents whose typed severity was missing, standard or non-standard."""
    return _flag_quality(inc, "severity_flag", "severity")


def category_mismatch(inc: DataFrame) -> DataFrame:
    """Incidents whose typed category differs from the description's category."""
    cond = F.col("category") != F.col("category_reclassified")
    return _one_row_rate(inc, "total_incident", "category_mismatch_count", cond,
                         "mismatch_pct", count_first=True)


def with_no_harm(inc: DataFrame, raw_incidents: DataFrame | None) -> DataFrame:
    """``inc`` with boolean ``no_harm``: the raw description says there was no harm."""
    if "no_harm" in inc.columns:
        return inc
    if raw_incidents is None:
        raise ValueError("no_harm needs the raw incidents")
    ids = (
        raw_incidents.filter(cleaning.contains_phrase(F.col("description")))
        .select("incident_id").distinct().withColumn("no_harm", F.lit(True))
    )
    return inc.join(ids, "incident_id", "left").withColumn(
        "no_harm", F.coalesce("no_harm", F.lit(False)))


def _severity_contradiction(inc: DataFrame) -> Column:
    return F.col("no_harm") & F.col("severity").isin(*rules.SEVERE)


def severity_mismatch(inc: DataFrame, raw_incidents: DataFrame | None = None) -> DataFrame:
    """Incidents rated high or critical although the description says no harm."""
    if "no_harm" not in inc.columns:
        # Only severe incidents have to meet the descriptions.
        severe = F.coalesce(F.col("severity").isin(*rules.SEVERE), F.lit(False))
        inc = with_no_harm(inc.filter(severe), raw_incidents).unionByName(
            inc.filter(~severe).withColumn("no_harm", F.lit(False)))
    return _one_row_rate(inc, "total_incidents", "severity_mismatch_count",
                         _severity_contradiction(inc), "mismatch_pct", count_first=True)


def orphan_rate(act: DataFrame) -> DataFrame:
    """Share of follow-up actions that belong to no known incident."""
    return _one_row_rate(act, "total_actions", "orphan_count", F.col("orphan_flag"), "orphan_pct")


def incomplete_tracking(act: DataFrame) -> DataFrame:
    """Share of actions whose status cannot be told; pending ones do not count."""
    s = F.col("status")
    return _one_row_rate(act, "total_actions", "incomplete_count",
                         (s == "unknown") | s.isNull(), "incomplete_pct")


def status_share(act: DataFrame) -> DataFrame:
    """Share of actions per standard status, to two decimals."""
    return _share(act, "status", "action", "action_pct", scale=2)


def _illogical(inc: DataFrame) -> Column:
    return F.col("reported_ts") < F.col("event_ts")


def chronology_violations(inc: DataFrame) -> DataFrame:
    """Incidents reported strictly before they happened."""
    return _one_row_rate(inc, "total_incident", "illogical_incident", _illogical(inc),
                         "illogical_incident_pct", count_first=True)

"""Runnable jobs: each takes a Spark session and a data folder holding the six
raw tables and returns the job's result as a DataFrame.

Every job reads the whole of the tables it needs and composes only the clean
stages its result depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits, cleaning, duplicates, lifecycle, linking
from ..sources import tables
from ..sources.schemas import RAW_TABLES
from . import reports, scorecards
from .workspace import Workspace


def _ws(spark: SparkSession, root: str) -> Workspace:
    return Workspace(spark, root)


# --- row-wise cleaning -------------------------------------------------------


def _replace(df: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write ``df`` as table ``name`` in folder ``out``, replacing its earlier version.

    Without ``out``, the table goes to a new folder beside the session's checkpoints.
    """
    spark = df.sparkSession
    folder = out or tables.scratch_root(spark, name)
    tables.write_table(df, folder, name)
    return tables.read_table(spark, folder, name)


def repair_patient_mrns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store patients with the repaired medical record number ``mrn_v2`` as ``patients_v2``."""
    return _replace(_ws(spark, root).patients_v2, "patients_v2", out)


def parse_incident_times(spark: SparkSession, root: str) -> DataFrame:
    """Event and report times of each incident as timestamps, with a reason flag when missing."""
    return _ws(spark, root).incidents("parsed").select(
        "incident_id", "event_ts", "event_ts_flag", "reported_ts", "reported_ts_flag")


def standardize_category(spark: SparkSession, root: str) -> DataFrame:
    """Each incident's canonical category and its missing/non-standard flag."""
    return _ws(spark, root).incidents("parsed").select("incident_id", "category", "category_flag")


def standardize_severity(spark: SparkSession, root: str) -> DataFrame:
    """Each incident's canonical severity and its missing/non-standard flag."""
    return _ws(spark, root).incidents("parsed").select("incident_id", "severity", "severity_flag")


def reclassify_by_keywords(spark: SparkSession, root: str) -> DataFrame:
    """A second category for each incident, derived from phrases in its description."""
    return _ws(spark, root).incidents("parsed").select("incident_id", "category_reclassified")


def backfill_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids filled from typed patient keys matched to repaired MRNs."""
    ws = _ws(spark, root)
    raw = ws.raw("raw_incidents").select("incident_id", "patient_id", "patient_key_raw")
    return linking.backfill_patient(raw.dropDuplicates(["incident_id"]), ws.patients_v2).select(
        "incident_id", "patient_id")


def backfill_location_ids(spark: SparkSession, root: str) -> DataFrame:
    """Location ids filled where the typed location equals a location code exactly."""
    ws = _ws(spark, root)
    raw = ws.raw("raw_incidents").select("incident_id", "location_id", "location_raw")
    return linking.backfill_location(raw.dropDuplicates(["incident_id"]), ws.locations()).select(
        "incident_id", "location_id")


def reporting_delay(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days from each incident's event to its report."""
    inc = _ws(spark, root).incidents("parsed")
    return lifecycle.derive_delay(inc).select("incident_id", "delay_days")


def parse_action_dates(spark: SparkSession, root: str) -> DataFrame:
    """Due and completion dates of each action, with a reason flag when missing."""
    return _ws(spark, root).action_facts().select(
        "action_id", "due_date", "due_date_flag", "completed_date", "completed_date_flag")


def derive_action_status(spark: SparkSession, root: str) -> DataFrame:
    """Standard status (done, pending, unknown) of each action."""
    return _ws(spark, root).action_facts().select("action_id", "status")


def derive_overdue_status(spark: SparkSession, root: str) -> DataFrame:
    """Overdue class of each action on the reference day."""
    return _ws(spark, root).action_facts().select("action_id", "overdue_status")


def flag_orphan_actions(spark: SparkSession, root: str) -> DataFrame:
    """Actions whose incident id is missing or names no incident."""
    ws = _ws(spark, root)
    acts = ws.raw("raw_actions").select("action_id", "incident_id").dropDuplicates(["action_id"])
    return lifecycle.flag_orphans(acts, ws.raw("raw_incidents")).select(
        "action_id", "incident_id", "orphan_flag")


# --- clean tables and duplicates -----------------------------------------------


def clean_incidents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the clean, typed, flagged, linked and duplicate-marked incidents as ``incidents``."""
    return _replace(_ws(spark, root).clean_incidents(), "incidents", out)


def clean_actions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the actions with dates, flags, status, overdue class and orphan flag as ``actions``."""
    return _replace(_ws(spark, root).clean_actions(), "actions", out)


def best_duplicate_partner(spark: SparkSession, root: str) -> DataFrame:
    """Each incident's best later report of the same patient, with its match score of 2 or 3."""
    return duplicates.best_partners(_ws(spark, root).linked).select(
        "incident_id", F.col("duplicate_of_incident_id").alias("partner_incident_id"), "match_score")


def mark_duplicate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Suspected-duplicate marks and the later report each marked incident points at."""
    return _ws(spark, root).marked.select(
        "incident_id", "suspected_duplicate", "duplicate_of_incident_id")


def duplicate_incident_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of incidents linked transitively as likely duplicates."""
    return duplicates.duplicate_clusters(_ws(spark, root).linked)


def patient_record_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of patient registrations sharing a person or a repaired MRN."""
    return audits.patient_clusters(_ws(spark, root).patients_v2)


# --- audits ---------------------------------------------------------------------


def _clean_tables(ws: Workspace, stored: str | None) -> dict[str, DataFrame]:
    """Both clean tables: those in folder ``stored``, or else built and stored for this audit."""
    if stored:
        return {"incidents": tables.read_table(ws.spark, stored, "incidents"),
                "actions": tables.read_table(ws.spark, stored, "actions")}
    return {"incidents": tables.stored_rows(ws.clean_incidents(), "audit"),
            "actions": tables.stored_rows(ws.clean_actions(), "audit")}


def audit_primary_keys(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """NULL and repeated keys in every raw and clean table.

    All audits check the clean tables that :func:`rebuild_clean_tables` left in folder
    ``stored``, and without one build them first.
    """
    ws = _ws(spark, root)
    return audits.audit_primary_keys({n: ws.raw(n) for n in RAW_TABLES} | _clean_tables(ws, stored))


def audit_foreign_keys(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Non-NULL ids that name no parent row, per reference between tables."""
    ws = _ws(spark, root)
    return audits.audit_foreign_keys({n: ws.raw(n) for n in RAW_TABLES} | _clean_tables(ws, stored))


def audit_domains(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Clean values outside their allowed vocabularies, per checked column."""
    return audits.audit_domains(**_clean_tables(_ws(spark, root), stored))


# --- reports ------------------------------------------------------------------------


def excluded_incidents(spark, root):
    """Incidents left out of trend reports because their event time is missing."""
    return reports.excluded_incidents(_ws(spark, root).incidents("parsed"))


def daily_volume(spark, root):
    """Incidents per calendar day of the event."""
    return reports.daily_volume(_ws(spark, root).incidents("parsed"))


def weekly_volume(spark, root):
    """Incidents per calendar year and ISO week of the event, largest first."""
    return reports.weekly_volume(_ws(spark, root).incidents("parsed"))


def weekly_volume_iso_year(spark, root):
    """Incidents per ISO week-year and ISO week of the event."""
    return reports.weekly_volume(_ws(spark, root).incidents("parsed"), iso_year=True)


def daily_spikes(spark, root):
    """Days with more incidents than the 95th percentile of non-empty days."""
    return reports.daily_spikes(_ws(spark, root).incidents("parsed"))


def approx_daily_spikes(spark, root):
    """Busy days judged against an estimated 95th percentile of daily counts."""
    return reports.approx_daily_spikes(_ws(spark, root).incidents("parsed"))


def weekly_spikes(spark, root):
    """ISO week numbers (years merged) above the rounded 95th percentile of week counts."""
    return reports.weekly_spikes(_ws(spark, root).incidents("parsed"))


def category_share(spark, root):
    """Incidents per canonical category and each category's share."""
    return reports.category_share(_ws(spark, root).incidents("parsed"))


def department_linkage(spark, root):
    """How many incidents reach a department through their reporting staff member."""
    ws = _ws(spark, root)
    return reports.department_linkage(ws.incidents("parsed"), ws.staff())


def severity_by_department(spark, root):
    """Attributed incidents per department by standard severity."""
    ws = _ws(spark, root)
    return reports.severity_by_department(ws.incidents("parsed"), ws.staff())


def severe_ratio_by_department(spark, root):
    """Share of high or critical incidents per department."""
    ws = _ws(spark, root)
    return reports.severe_ratio_by_department(ws.incidents("parsed"), ws.staff())


def followup_coverage(spark, root):
    """Incidents with and without at least one follow-up action."""
    ws = _ws(spark, root)
    return reports.followup_coverage(ws.incidents("parsed"), ws.action_facts())


def severe_followup_coverage(spark, root):
    """High and critical incidents and how many have a follow-up action."""
    ws = _ws(spark, root)
    return reports.severe_followup_coverage(ws.incidents("parsed"), ws.action_facts())


def completion_rate(spark, root):
    """Actions by status and the completion rate among done and pending ones."""
    return reports.completion_rate(_ws(spark, root).action_facts())


def overdue_share(spark, root):
    """Share of actions in each overdue class, out of all actions."""
    return reports.overdue_share(_ws(spark, root).action_facts())


def overdue_share_known(spark, root):
    """Share of each determinate overdue class among determinate actions."""
    return reports.overdue_share_known(_ws(spark, root).action_facts())


def delay_summary(spark, root):
    """Mean, median, minimum and maximum reporting delay."""
    return reports.delay_summary(lifecycle.derive_delay(_ws(spark, root).incidents("parsed")))


def delay_exceedance(spark, root):
    """Share of known delays above 15, 60 and 180 days."""
    return reports.delay_exceedance(lifecycle.derive_delay(_ws(spark, root).incidents("parsed")))


def patient_listing(spark, root):
    """All patients with their repaired MRN, ordered by it."""
    return reports.patient_listing(_ws(spark, root).patients_v2)


def under_reporting(spark, root):
    """Incidents per staff member per department beside the mean over departments."""
    ws = _ws(spark, root)
    return reports.under_reporting(ws.incidents("parsed"), ws.staff())


def duplicate_listing(spark, root):
    """Suspected duplicates and the incidents they point at, for review."""
    return reports.duplicate_listing(_ws(spark, root).clean_incidents())


def missing_patient_rate(spark, root):
    """Share of incidents still without a patient id after back-fill."""
    return reports.missing_patient_rate(_ws(spark, root).incidents("linked"))


def unknown_location_rate(spark, root):
    """Share of incidents still without a location id after back-fill."""
    return reports.unknown_location_rate(_ws(spark, root).incidents("linked"))


def category_quality(spark, root):
    """Incidents whose typed category was missing, standard or non-standard."""
    return reports.category_quality(_ws(spark, root).incidents("parsed"))


def severity_quality(spark, root):
    """Incidents whose typed severity was missing, standard or non-standard."""
    return reports.severity_quality(_ws(spark, root).incidents("parsed"))


def category_mismatch(spark, root):
    """Incidents whose typed category disagrees with their description."""
    return reports.category_mismatch(_ws(spark, root).incidents("parsed"))


def severity_mismatch(spark, root):
    """High or critical incidents whose description says no harm."""
    return reports.severity_mismatch(_ws(spark, root).incidents("parsed", no_harm=True))


def orphan_rate(spark, root):
    """Share of actions that belong to no known incident."""
    return reports.orphan_rate(_ws(spark, root).actions)


def incomplete_tracking(spark, root):
    """Share of actions whose status cannot be told."""
    return reports.incomplete_tracking(_ws(spark, root).action_facts())


def status_share(spark, root):
    """Share of actions per standard status, to two decimals."""
    return reports.status_share(_ws(spark, root).action_facts())


def chronology_violations(spark, root):
    """Incidents reported before they happened."""
    return reports.chronology_violations(_ws(spark, root).incidents("parsed"))


# --- scorecards and further reports -----------------------------------------------------


def data_quality_summary(spark, root):
    """Every data-quality rate of both clean tables in one row."""
    ws = _ws(spark, root)
    return scorecards.data_quality_summary(ws.incidents("linked", no_harm=True), ws.actions)


def monthly_quality_scorecard(spark, root):
    """Data-quality rates per event month."""
    return scorecards.monthly_quality_scorecard(_ws(spark, root).incidents("linked"))


def department_safety_scorecard(spark, root):
    """Per department: staff, incidents per staff, severity mix, follow-up coverage."""
    ws = _ws(spark, root)
    return scorecards.department_safety_scorecard(ws.incidents("parsed"), ws.action_facts(),
                                                  ws.staff())


def location_hotspots(spark, root):
    """For each month, the ten locations with the most incidents."""
    ws = _ws(spark, root)
    return scorecards.location_hotspots(ws.incidents("linked"), ws.locations())


def frequent_patients(spark, root):
    """Patients with five or more incidents, their date span and category variety."""
    return scorecards.frequent_patients(_ws(spark, root).clean_incidents())


def category_mismatch_matrix(spark, root):
    """Incidents per pair of typed and description-derived category."""
    return scorecards.category_mismatch_matrix(_ws(spark, root).incidents("parsed"))


def severity_mismatch_listing(spark, root):
    """High or critical incidents whose description says no harm, with the text."""
    ws = _ws(spark, root)
    return scorecards.severity_mismatch_listing(ws.incidents("parsed"), ws.raw("raw_incidents"))


def category_trend_monthly(spark, root):
    """Incidents per month and category, with the category's share of the month."""
    return scorecards.category_trend_monthly(_ws(spark, root).incidents("parsed"))


def staff_followup_workload(spark, root):
    """Pending, overdue, done and late actions per assigned staff member."""
    ws = _ws(spark, root)
    return scorecards.staff_followup_workload(ws.action_facts(), ws.staff())


def overdue_action_worklist(spark, root):
    """Every overdue action with its incident's severity, category and days overdue."""
    ws = _ws(spark, root)
    return scorecards.overdue_action_worklist(ws.action_facts(), ws.incidents("parsed"), ws.as_of)


def delay_by_department(spark, root):
    """Reporting-delay statistics per department of the reporting staff member."""
    ws = _ws(spark, root)
    inc = lifecycle.derive_delay(ws.incidents("parsed"))
    return scorecards.delay_by_department(inc, ws.staff())


def approx_delay_quantiles_by_department(spark, root):
    """Estimated median, 90th and 99th percentile delay per department."""
    ws = _ws(spark, root)
    inc = lifecycle.derive_delay(ws.incidents("parsed"))
    return scorecards.approx_delay_quantiles_by_department(inc, ws.staff())


def approx_distinct_patients_by_department(spark, root):
    """Estimated distinct patients reported per department."""
    ws = _ws(spark, root)
    return scorecards.approx_distinct_patients_by_department(ws.incidents("linked"), ws.staff())


def action_completion_time(spark, root):
    """Punctuality of completed actions per department of the assignee."""
    ws = _ws(spark, root)
    return scorecards.action_completion_time(ws.action_facts(), ws.staff())


# --- streams ------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, purpose: str, out: str | None) -> tuple[str, str]:
    """Folders for a stream's tables and its progress, within ``out``.

    A stream started again with the same ``out`` goes on where it stopped. Without one
    it starts afresh in a new folder beside the session's checkpoints.
    """
    root = out.rstrip("/") if out else tables.scratch_root(spark, purpose)
    return f"{root}/data", f"{root}/_checkpoint"


def stream_incident_intake(spark, root, out: str | None = None):
    """Stream the raw reports through intake cleaning and read back the appended table."""
    from ..streaming import intake
    ws = _ws(spark, root)
    sink, ckpt = _stream_dirs(spark, "stream_incident_intake", out)
    intake.incident_intake(spark, tables.table_path(root, "raw_incidents"), ws.patients_v2,
                           ws.locations(), sink, ckpt).awaitTermination()
    return intake.read_intake(spark, sink)


def stream_daily_volume(spark, root, out: str | None = None):
    """Stream reports into running per-day counts and read the counts back."""
    from ..streaming import intake
    store, ckpt = _stream_dirs(spark, "stream_daily_volume", out)
    intake.daily_volume_stream(spark, tables.table_path(root, "raw_incidents"), store,
                               ckpt).awaitTermination()
    return intake.read_daily_volume(spark, store)


def stream_spike_alerts(spark, root, out: str | None = None):
    """Stream reports into day counts and read back the spike alerts raised."""
    from ..streaming import intake
    store, ckpt = _stream_dirs(spark, "stream_spike_alerts", out)
    alerts = f"{store}/_alerts"
    intake.daily_volume_stream(spark, tables.table_path(root, "raw_incidents"), store, ckpt,
                               alerts=alerts).awaitTermination()
    return intake.read_alerts(spark, alerts)


def stream_action_intake(spark, root, out: str | None = None):
    """Stream actions and incidents into clean actions with correct orphan flags."""
    from ..streaming import intake
    sink, ckpt = _stream_dirs(spark, "stream_action_intake", out)
    intake.action_intake(spark, tables.table_path(root, "raw_actions"), tables.table_path(root, "raw_incidents"),
                         sink, ckpt).awaitTermination()
    return intake.read_actions(spark, sink)


def stream_duplicate_marking(spark, root, out: str | None = None):
    """Stream reports into duplicate marks that update earlier incidents."""
    from ..streaming import intake
    ws = _ws(spark, root)
    sink, ckpt = _stream_dirs(spark, "stream_duplicate_marking", out)
    intake.duplicate_marking(spark, tables.table_path(root, "raw_incidents"), ws.patients_v2,
                             ws.locations(), sink, ckpt).awaitTermination()
    return intake.read_marks(spark, sink)


# --- stored tables ------------------------------------------------------------------------


def load_raw_tables(spark, root, out: str | None = None):
    """Validate and store typed copies of the six raw tables; profile each."""
    from . import store
    return store.load_raw_tables(spark, root, out or tables.scratch_root(spark, "load_raw_tables"))


def rebuild_clean_tables(spark, root, out: str | None = None):
    """Rebuild the stored patient, incident and action tables end to end."""
    from . import store
    return store.rebuild_clean_tables(spark, root, out or tables.scratch_root(spark, "rebuild_clean_tables"))


def publish_report_pack(spark, root, out: str | None = None):
    """Rebuild the clean tables and write each of the twenty-nine reports to its folder."""
    from . import store
    return store.publish_report_pack(spark, root, out or tables.scratch_root(spark, "publish_report_pack"))


# --- sampling and learned models ----------------------------------------------------------


def sample_incidents_for_review(spark, root, seed: int = 20240901):
    """A reproducible audit sample: 10% of high and critical incidents, 2% of the rest."""
    from ..operators import sampling
    inc = _ws(spark, root).incidents("parsed").select("incident_id", "severity")
    return sampling.stratified_sample(inc, "incident_id", "severity",
                                      {"high": 0.10, "critical": 0.10}, 0.02, seed)


def _described(ws: Workspace) -> DataFrame:
    """Every incident's description with its standard category and severity, in one pass."""
    raw = ws.raw("raw_incidents").select("incident_id", "category", "severity", "description")
    return cleaning.standardize_severity(cleaning.standardize_category(raw)).dropDuplicates(["incident_id"])


def category_classifier(spark, root):
    """Predict the category of every described incident from its description."""
    from ..functions import rules
    from ..operators import models
    df = _described(_ws(spark, root)).withColumn(
        "label", F.when(F.col("category_flag").isNull(), F.col("category")))
    return models.train_text_classifier(df, "description", "label", rules.CATEGORIES,
                                        models.default_holdout(), "predicted_category")


def severity_classifier(spark, root):
    """Predict the severity of every described incident, missing severities included."""
    from ..functions import rules
    from ..operators import models
    df = _described(_ws(spark, root)).withColumn(
        "label", F.when(F.col("severity_flag").isNull(), F.col("severity")))
    return models.train_text_classifier(df, "description", "label", rules.SEVERITIES,
                                        models.default_holdout(), "predicted_severity")


def overdue_risk_model(spark, root):
    """Score pending follow-up actions by their learned risk of finishing late."""
    from ..operators import models
    ws = _ws(spark, root)
    return models.late_risk(ws.action_facts(), ws.incidents("parsed"), ws.staff())

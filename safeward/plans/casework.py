"""Jobs for people who work on single cases: case files, merged events, one record
per patient, and the typed entries that the cleaning rules leave open.

Each job takes a Spark session and the folder of the six raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing, rules
from ..operators import audits, cleaning, duplicates, linking, staffing
from ..operators.joins import spread_join
from ..sources import tables
from .workspace import Workspace

#: A date at the start of a typed time, whatever follows it.
_LEADING_DATE = r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})"


def link_staff_by_badge(spark: SparkSession, root: str) -> DataFrame:
    """Staff ids of incidents and actions, filled from the typed badge where none was given."""
    ws = Workspace(spark, root)

    def linked(table: str, kind: str, key: str, staff_id: str, typed: str) -> DataFrame:
        records = ws.raw(table).select(
            F.col(key).alias("record_id"), F.col(staff_id).alias("staff_id"), typed,
        ).dropDuplicates(["record_id"])
        return staffing.link_by_badge(records, ws.staff(), typed).select(
            F.lit(kind).alias("record_type"), "record_id", "staff_id", "link_basis")

    return linked("raw_incidents", "incident", "incident_id", "staff_id", "reported_by_raw").unionByName(
        linked("raw_actions", "action", "action_id", "assigned_staff_id", "assigned_to_raw"))


def standardized_event_log(spark: SparkSession, root: str) -> DataFrame:
    """The best known date of each incident, vague entries included, and what it rests on.

    ``date_basis`` is ``exact`` for a full time, ``date`` for a date without a usable
    time, and ``relative`` for words such as "yesterday", counted from the report.
    """
    typed, low = F.col("event_ts"), F.lower("event_ts")
    reported = F.to_date(parsing.parse_time(F.col("reported_ts")))
    dates = {
        "exact": F.to_date(parsing.parse_time(typed)),
        "date": parsing.typed_day(F.regexp_extract(typed, _LEADING_DATE, 1)),
        "relative": F.when(low.contains("yesterday"), F.date_sub(reported, 1))
        .when(low.contains("around"), reported),
    }
    return (
        Workspace(spark, root).raw("raw_incidents")
        .select("incident_id", *(d.alias(basis) for basis, d in dates.items()))
        .select("incident_id", F.coalesce(*dates).alias("event_date"),
                F.coalesce(*(F.when(F.col(b).isNotNull(), b) for b in dates)).alias("date_basis"))
        .dropDuplicates(["incident_id"])
    )


def _open_values(**values: tuple[Column, Column]) -> Column:
    """``(source_column, value)`` of each typed value that is not NULL and still open."""
    return F.filter(
        F.array(*(F.struct(F.lit(name).alias("source_column"),
                           F.when(is_open, typed).alias("value"))
                  for name, (typed, is_open) in values.items())),
        lambda v: v["value"].isNotNull())


def uninterpreted_values(spark: SparkSession, root: str) -> DataFrame:
    """Forms of typed values that no cleaning rule could read, with their frequency.

    A form is the value with every digit written as 9, so all dates of one layout
    share a form.
    """
    ws = Workspace(spark, root)

    def unread(value: str, flag: str) -> Column:
        return F.col(value).isNull() & ~F.col(flag).eqNullSafe(rules.MISSING)

    times, words = ["event_ts", "reported_ts"], ["category", "severity"]
    reports = ws.raw("raw_incidents").withColumns({f"typed_{c}": F.col(c) for c in times + words})
    reports = cleaning.standardize_severity(cleaning.standardize_category(
        cleaning.parse_timestamps(reports, times)))
    reports = reports.select(
        "incident_id", "patient_id", "patient_key_raw", "location_id", "location_raw",
        _open_values(**{c: (F.col(f"typed_{c}"), unread(c, f"{c}_flag")) for c in times + words})
        .alias("open")).dropDuplicates(["incident_id"])
    reports = linking.backfill_location(
        linking.backfill_patient(reports, ws.patients_v2), ws.locations())
    reports = reports.select(F.concat("open", _open_values(
        patient_key_raw=(F.col("patient_key_raw"), F.col("patient_id").isNull()),
        location_raw=(F.col("location_raw"), F.col("location_id").isNull()))).alias("open"))

    actions = cleaning.parse_dates(
        ws.raw("raw_actions"), {"due_date": "due", "completed_on": "completed"})
    actions = actions.select("action_id", _open_values(
        due_date=(F.col("due_date"), unread("due", "due_flag")),
        completed_on=(F.col("completed_on"), unread("completed", "completed_flag")),
        status=(F.col("status"), ~F.col("status").isin("done", "wip", "open")),
    ).alias("open")).dropDuplicates(["action_id"])
    return (
        reports.unionByName(actions.select("open")).select(F.inline("open"))
        .groupBy("source_column", F.translate("value", "012345678", "9" * 9).alias("value_form"))
        .agg(F.count("*").alias("occurrences"), F.min("value").alias("example"))
    )


def _register(ws: Workspace) -> DataFrame:
    """Patients with their repaired record number and the person behind them."""
    persons = ws.raw("persons").select("person_id", "full_name", "dob")
    return spread_join(ws.patients_v2.select("patient_id", "person_id", "mrn_v2"), persons, "person_id")


def master_patient_index(spark: SparkSession, root: str) -> DataFrame:
    """One record per real patient, put together from all of the patient's registrations.

    Record number, name and birth date each come from the earliest registration
    that has one.
    """
    ws = Workspace(spark, root)
    values = {
        "mrn": F.nullif("mrn_v2", F.lit("")),
        "full_name": F.nullif(F.trim("full_name"), F.lit("")),
        "birth_date": parsing.birth_date(F.col("dob")),
    }
    known = _register(ws).select("patient_id", *(v.alias(c) for c, v in values.items()))
    clusters = audits.patient_clusters(ws.patients_v2).select("patient_id", "cluster_id")
    return known.join(clusters, "patient_id").groupBy(F.col("cluster_id").alias("master_patient_id")).agg(
        F.count("*").alias("registration_count"),
        *(F.min(F.when(F.col(c).isNotNull(), F.struct("patient_id", c)))[c].alias(c) for c in values))


def merge_duplicate_incidents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all reports of one event into the latest one, and move their actions to it.

    Stores ``merged_incidents``, which is returned, and ``merged_actions`` in folder
    ``out``, replacing earlier versions; without ``out``, in a new folder beside the
    session's checkpoints. Each value of a merged incident comes from its latest
    report that has one. Actions of unknown incidents keep the id they have.
    """
    ws = Workspace(spark, root)
    folder = out or tables.scratch_root(spark, "merged")
    values = ["event_ts", "reported_ts", "patient_id", "location_id", "staff_id", "category", "severity"]
    reports = tables.stored_rows(ws.linked.select("incident_id", *values), "merge")
    survivors = tables.stored_rows(duplicates.surviving_reports(reports), "merge")

    actions = ws.clean_actions()
    moved = spread_join(actions, survivors, "incident_id").withColumn(
        "incident_id", F.coalesce("survivor_id", "incident_id")).select(*actions.columns)
    tables.write_table(moved, folder, "merged_actions")
    counts = (
        tables.read_table(spark, folder, "merged_actions").filter("not orphan_flag")
        .groupBy("incident_id").agg(F.count("*").alias("action_count")))

    latest = (F.max(F.when(F.col(c).isNotNull(), F.struct("report_id", c)))[c].alias(c) for c in values)
    merged = (
        reports.join(survivors, "incident_id").withColumnRenamed("incident_id", "report_id")
        .groupBy(F.col("survivor_id").alias("incident_id"))
        .agg(F.count("*").alias("report_count"), *latest)
        .join(counts, "incident_id", "left")
        .select("incident_id", "report_count", *values,
                F.coalesce("action_count", F.lit(0)).cast("long").alias("action_count"))
    )
    tables.write_table(merged, folder, "merged_incidents")
    return tables.read_table(spark, folder, "merged_incidents")


def incident_case_files(spark: SparkSession, root: str) -> DataFrame:
    """One case file per incident: report, patient, place, department and follow-up actions."""
    ws = Workspace(spark, root)
    patients = _register(ws).select("patient_id", F.col("mrn_v2").alias("mrn"),
                                    F.col("full_name").alias("patient_name"))
    # The long texts join last, on the incident's own id.
    facts = ws.linked.select("incident_id", "event_ts", "reported_ts", "category", "severity",
                             "patient_id", "location_id", "staff_id")
    facts = spread_join(facts, patients, "patient_id")
    facts = spread_join(facts, ws.locations().select("location_id", "location_code"), "location_id")
    facts = spread_join(facts, ws.staff().select("staff_id", "department"), "staff_id")
    texts = ws.raw("raw_incidents").select("incident_id", "description").dropDuplicates(["incident_id"])
    notes = ws.raw("raw_actions").select("action_id", "note").dropDuplicates(["action_id"])
    entry = ["action_id", "status", "overdue_status", "due_date", "completed_date", "note"]
    actions = (
        # Orphans go first: many may share an id that names no incident.
        ws.clean_actions().filter("not orphan_flag").join(notes, "action_id")
        .groupBy("incident_id").agg(F.array_sort(F.collect_list(F.struct(*entry))).alias("actions"))
    )
    none = F.array().cast(actions.schema["actions"].dataType)
    return (
        facts.join(texts, "incident_id").join(actions, "incident_id", "left")
        .select("incident_id", "event_ts", "reported_ts", "category", "severity", "description", "mrn",
                "patient_name", "location_code", "department", F.coalesce("actions", none).alias("actions"))
    )


#: Patients that must share a year, department and birth decade before an incident is given away.
SHARED_BY = 5


def anonymous_incident_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Incidents for other hospitals and researchers, in which no patient can be singled out.

    Ids, names, times and free text are left out. An incident of a patient is withheld
    unless at least ``SHARED_BY`` patients have incidents of the same year, department and
    birth decade; a missing value counts as a value of its own. Stores
    ``anonymous_incidents`` in folder ``out``, replacing an earlier version, or in a new
    folder beside the session's checkpoints.
    """
    ws = Workspace(spark, root)
    born = F.year(parsing.birth_date(F.col("dob")))
    patients = _register(ws).select("patient_id", (born - born % 10).alias("birth_decade"))
    facts = ws.linked.select("incident_id", F.year("event_ts").alias("event_year"), "patient_id", "location_id",
                             "staff_id", "category", "severity")
    facts = spread_join(facts, patients, "patient_id")
    facts = spread_join(facts, ws.locations().select("location_id", "location_type"), "location_id")
    facts = tables.stored_rows(
        spread_join(facts, ws.staff().select("staff_id", "department"), "staff_id"), "anonymous-extract")

    known = ["event_year", "department", "birth_decade"]
    shared = (facts.filter(F.col("patient_id").isNotNull()).select(*known, "patient_id").distinct()
              .groupBy(*known).agg(F.count("*").alias("patients")).filter(F.col("patients") >= SHARED_BY))
    same = [facts[c].eqNullSafe(shared[c]) for c in known]
    open_facts = facts.filter(F.col("patient_id").isNotNull()).join(shared, same, "left_semi").unionByName(
        facts.filter(F.col("patient_id").isNull()))
    folder = out or tables.scratch_root(spark, "anonymous-extract")
    tables.write_table(open_facts.select(*known, "location_type", "category", "severity"), folder, "anonymous_incidents")
    return tables.read_table(spark, folder, "anonymous_incidents")

"""Jobs that write tables: typed raw copies, the clean-table rebuild, the
report pack, and incremental merges of new batches into stored clean tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators import duplicates, lifecycle
from ..operators.joins import spread_join
from ..sources import tables
from ..sources.buckets import BucketedTable, hash_bucket, numbers, range_bucket
from ..sources.schemas import (
    ACTION_COLUMNS,
    ACTIONS,
    INCIDENT_COLUMNS,
    INCIDENTS,
    PATIENTS_V2,
    RAW_TABLES,
)
from . import pipeline, reports, scorecards

# --- typed raw copies -----------------------------------------------------------------


def raw_table_profile(df: DataFrame, name: str) -> DataFrame:
    """``rows_read``, ``distinct_rows``, ``null_keys`` and ``repeated_keys`` of one table."""
    key = df.columns[0]
    per_key = df.groupBy(key).agg(F.count("*").alias("_rows"))
    keys = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
    )
    distinct = df.distinct().agg(F.count("*").alias("distinct_rows"))
    # Both sides are single-row aggregates; tag them and aggregate once more
    # instead of joining.
    both = keys.select(F.lit(1).alias("_p"), "rows_read", "null_keys", "repeated_keys",
                       F.lit(None).cast("long").alias("distinct_rows")).unionByName(
        distinct.select(F.lit(2).alias("_p"), F.lit(None).cast("long").alias("rows_read"),
                        F.lit(None).cast("long").alias("null_keys"),
                        F.lit(None).cast("long").alias("repeated_keys"), "distinct_rows"))
    return both.agg(
        F.lit(name).alias("table_name"),
        F.max("rows_read").cast("long").alias("rows_read"),
        F.max("distinct_rows").cast("long").alias("distinct_rows"),
        F.max("null_keys").cast("long").alias("null_keys"),
        F.max("repeated_keys").cast("long").alias("repeated_keys"),
    )


def load_raw_tables(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Validate the six raw tables of ``src``, store typed copies under ``out``, profile them.

    A file whose columns or types differ from the declared schema raises
    :class:`~safeward.sources.tables.SchemaMismatch`. The profile is computed
    from the stored copies.
    """
    frames = []
    for name in RAW_TABLES:
        df = tables.load_raw(spark, src, name)
        tables.write_table(df, out, name)
        frames.append(raw_table_profile(tables.read_table(spark, out, name, RAW_TABLES[name]), name))
    return reduce(DataFrame.unionByName, frames)


# --- clean-table rebuild --------------------------------------------------------------------


#: Tells incidents that are suspected duplicates, or that one points at, from all others.
LISTED = "listed"


def rebuild_clean_tables(spark: SparkSession, src: str, out: str,
                         as_of: str | _dt.date | None = rules.DEFAULT_AS_OF,
                         duplicates_apart: bool = False) -> DataFrame:
    """Rebuild ``patients_v2``, ``incidents`` and ``actions`` under ``out`` from ``src``.

    Steps run in dependency order and each table replaces its previous version
    as a whole (see :func:`~safeward.sources.tables.write_table`).
    A run stopped part way leaves the earlier versions readable; running again
    recomputes the same content. Returns ``(table_name, row_count)``. With
    ``duplicates_apart``, ``LISTED`` incidents can be read without the others.
    """
    raw = {n: tables.load_raw(spark, src, n) for n in RAW_TABLES}
    patients_v2 = pipeline.repair_patients(raw["patients"])
    tables.write_table(patients_v2, out, "patients_v2")
    patients_v2 = tables.read_table(spark, out, "patients_v2", PATIENTS_V2)

    incidents = pipeline.mark_incidents(raw["raw_incidents"], patients_v2, raw["locations"],
                                        named=LISTED if duplicates_apart else None)
    if duplicates_apart:
        listed = (F.col("suspected_duplicate") | F.col(LISTED)).alias(LISTED)
        tables.write_table(incidents.select(*INCIDENT_COLUMNS, listed), out, "incidents", apart=LISTED)
    else:
        tables.write_table(incidents.select(*INCIDENT_COLUMNS), out, "incidents")
    incidents = tables.read_table(spark, out, "incidents", INCIDENTS)

    actions = pipeline.build_actions(raw["raw_actions"], incidents, as_of)
    tables.write_table(actions, out, "actions")
    actions = tables.read_table(spark, out, "actions", ACTIONS)

    counts = [
        patients_v2.agg(F.lit("patients_v2").alias("table_name"), F.count("*").alias("row_count")),
        incidents.agg(F.lit("incidents").alias("table_name"), F.count("*").alias("row_count")),
        actions.agg(F.lit("actions").alias("table_name"), F.count("*").alias("row_count")),
    ]
    return reduce(DataFrame.unionByName, counts)


# --- report pack ------------------------------------------------------------------------

#: Reports that are written at the same time.
REPORTS_AT_ONCE = 6


def report_catalog(inc: DataFrame, act: DataFrame, patients_v2: DataFrame, staff: DataFrame,
                   raw_incidents: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The twenty-nine standard reports over stored clean tables, by name."""
    return {
        "excluded_incidents": lambda: reports.excluded_incidents(inc),
        "daily_volume": lambda: reports.daily_volume(inc),
        "weekly_volume": lambda: reports.weekly_volume(inc),
        "daily_spikes": lambda: reports.daily_spikes(inc),
        "weekly_spikes": lambda: reports.weekly_spikes(inc),
        "category_share": lambda: reports.category_share(inc),
        "department_linkage": lambda: reports.department_linkage(inc, staff),
        "severity_by_department": lambda: reports.severity_by_department(inc, staff),
        "severe_ratio_by_department": lambda: reports.severe_ratio_by_department(inc, staff),
        "followup_coverage": lambda: reports.followup_coverage(inc, act),
        "severe_followup_coverage": lambda: reports.severe_followup_coverage(inc, act),
        "completion_rate": lambda: reports.completion_rate(act),
        "overdue_share": lambda: reports.overdue_share(act),
        "overdue_share_known": lambda: reports.overdue_share_known(act),
        "delay_summary": lambda: reports.delay_summary(inc),
        "delay_exceedance": lambda: reports.delay_exceedance(inc),
        "patient_listing": lambda: reports.patient_listing(patients_v2),
        "under_reporting": lambda: reports.under_reporting(inc, staff),
        "duplicate_listing": lambda: reports.duplicate_listing(inc),
        "missing_patient_rate": lambda: reports.missing_patient_rate(inc),
        "unknown_location_rate": lambda: reports.unknown_location_rate(inc),
        "category_quality": lambda: reports.category_quality(inc),
        "severity_quality": lambda: reports.severity_quality(inc),
        "category_mismatch": lambda: reports.category_mismatch(inc),
        "severity_mismatch": lambda: reports.severity_mismatch(inc, raw_incidents),
        "orphan_rate": lambda: reports.orphan_rate(act),
        "incomplete_tracking": lambda: reports.incomplete_tracking(act),
        "status_share": lambda: reports.status_share(act),
        "chronology_violations": lambda: reports.chronology_violations(inc),
    }


def publish_report_pack(spark: SparkSession, src: str, out: str,
                        as_of: str | _dt.date | None = rules.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the clean tables, then write each standard report to ``out/reports/<name>``.

    Returns ``(report, row_count, path)`` read back from the written reports.
    """
    # Writes eagerly; the counts are not needed.
    rebuild_clean_tables(spark, src, out, as_of, duplicates_apart=True)
    inc = tables.read_table(spark, out, "incidents", INCIDENTS)
    act = tables.read_table(spark, out, "actions", ACTIONS)
    patients_v2 = tables.read_table(spark, out, "patients_v2", PATIENTS_V2)
    staff = tables.load_raw(spark, src, "staff")
    raw_incidents = tables.load_raw(spark, src, "raw_incidents")
    catalog = report_catalog(inc, act, patients_v2, staff, raw_incidents)
    # This report joins whole rows, so it gets only those that it can list.
    listed = tables.read_apart(spark, out, "incidents", LISTED)
    catalog["duplicate_listing"] = lambda: reports.duplicate_listing(listed)

    def write(name: str) -> str:
        return tables.write_table(catalog[name](), f"{out.rstrip('/')}/reports", name)

    # Most reports are small jobs; a few at a time keep the executors busy.
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        paths = dict(zip(catalog, pool.map(write, catalog), strict=True))
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(path).agg(F.lit(name).alias("report"), F.count("*").alias("row_count"),
                                     F.lit(path).alias("path"))
        for name, path in paths.items()))


# --- incremental merges -----------------------------------------------------------------------


def upsert_incidents(stored: DataFrame, batch_raw: DataFrame, patients_v2: DataFrame,
                     locations: DataFrame) -> DataFrame:
    """Merge a batch of raw reports into the stored clean incidents.

    Unknown ids are cleaned and inserted; re-sent reports of stored ids are
    left as they are. Duplicate marks depend only on incidents of the same
    patient, so marks are recomputed for exactly the patients that received a
    new incident and kept for everyone else. The result equals a full rebuild
    over the old and new reports together.
    """
    return merge_incidents(stored, pipeline.link_incidents(pipeline.incident_facts(batch_raw), patients_v2, locations))


def merge_incidents(stored: DataFrame, new: DataFrame) -> DataFrame:
    """:func:`upsert_incidents` for reports that are cleaned and linked already."""
    new = new.join(stored.select("incident_id"), "incident_id", "left_anti")
    unmarked = [c for c in INCIDENT_COLUMNS if c not in ("suspected_duplicate",
                                                         "duplicate_of_incident_id")]
    touched = new.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    everyone = stored.select(*unmarked).unionByName(new.select(*unmarked))
    affected = spread_join(everyone, touched, "patient_id", "left_semi")
    remarked = duplicates.mark_duplicates(affected).select(*INCIDENT_COLUMNS)
    kept = spread_join(stored, touched, "patient_id", "left_anti").select(*INCIDENT_COLUMNS)
    # New incidents without a patient cannot be duplicates and are not in
    # ``affected``; they enter unmarked.
    lone = (
        new.filter(F.col("patient_id").isNull())
        .withColumn("suspected_duplicate", F.lit(False))
        .withColumn("duplicate_of_incident_id", F.lit(None).cast("long"))
        .select(*INCIDENT_COLUMNS)
    )
    return kept.unionByName(remarked).unionByName(lone)


def upsert_actions(stored: DataFrame, batch_raw_actions: DataFrame, known_incidents: DataFrame,
                   batch_raw_incidents: DataFrame,
                   as_of: str | _dt.date | None = rules.DEFAULT_AS_OF) -> DataFrame:
    """Merge a batch of raw actions, and newly arrived incidents, into stored clean actions.

    New action ids are cleaned and flagged against every incident id known
    after the batch (``known_incidents`` plus the batch's incidents); re-sent
    copies of stored actions change nothing; stored orphans whose incident
    arrived in the batch lose their flag.
    """
    arrived = batch_raw_incidents.select("incident_id").distinct()
    all_ids = known_incidents.select("incident_id").unionByName(arrived)
    new = pipeline.action_facts(batch_raw_actions, as_of).join(
        stored.select("action_id"), "action_id", "left_anti")
    new = lifecycle.flag_orphans(new, all_ids).select(*ACTION_COLUMNS)
    # Only stored orphans with an id can change; they alone meet the new ids.
    waiting = F.col("orphan_flag") & F.col("incident_id").isNotNull()
    found = arrived.withColumn("_arrived", F.lit(True))
    rechecked = (
        spread_join(stored.filter(waiting), found, "incident_id")
        .withColumn("orphan_flag", F.col("_arrived").isNull())
        .select(*ACTION_COLUMNS)
    )
    unchanged = stored.filter(~F.coalesce(waiting, F.lit(False))).select(*ACTION_COLUMNS)
    return unchanged.unionByName(rechecked).unionByName(new)


# --- merges into bucketed tables ---------------------------------------------------------------

#: Buckets of the stored incidents when the table is made.
PATIENT_BUCKETS = 256
#: Neighbouring ids in one bucket of the stored actions and of the orphans that wait.
ID_WIDTH = 1 << 20


class IncidentStore:
    """Stored clean incidents in buckets by patient.

    Duplicate marks depend on incidents of the same patient only, so a batch of reports
    changes nothing outside the buckets of its patients. Incidents without a patient lie
    in buckets by their own id. ``buckets`` must stay the same for the life of a table.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = PATIENT_BUCKETS):
        self.table = BucketedTable(spark, root, "incidents_by_patient")
        self.bucket = hash_bucket(buckets, F.col("patient_id"), F.col("incident_id"))
        self.alone = hash_bucket(buckets, F.lit(None), F.col("incident_id"))

    def read(self) -> DataFrame:
        return self.table.read()

    def rebuild(self, incidents: DataFrame) -> None:
        """Store ``incidents`` in place of all earlier ones."""
        self.table.replace(incidents.select(*INCIDENT_COLUMNS), self.bucket)

    def merge(self, batch_raw: DataFrame, patients_v2: DataFrame, locations: DataFrame) -> list[int]:
        """Merge raw reports as :func:`upsert_incidents` does; returns the buckets rewritten.

        A report that was stored before its patient was known lies in the bucket of its
        own id, so a copy of it that arrives later is looked for there as well.
        """
        new = tables.stored_rows(pipeline.link_incidents(
            pipeline.incident_facts(batch_raw), patients_v2, locations), "incident-batch")
        places = sorted({*numbers(new, self.bucket), *numbers(new, self.alone)})
        known = self.table.read(places).select("incident_id")
        new = tables.stored_rows(new.join(known, "incident_id", "left_anti"), "incident-batch")
        touched = numbers(new, self.bucket)
        if touched:
            self.table.replace(merge_incidents(self.table.read(touched), new), self.bucket, touched)
        return touched


class ActionStore:
    """Stored clean actions in buckets of neighbouring ids, and a list of orphans that wait.

    The list has the id and incident id of each orphan that names an incident, in buckets
    of neighbouring incident ids. Newly arrived incidents are looked up only there.
    """

    def __init__(self, spark: SparkSession, root: str, width: int = ID_WIDTH):
        self.table = BucketedTable(spark, root, "actions_by_id")
        self.waiting = BucketedTable(spark, root, "waiting_actions")
        self.bucket = range_bucket(width, F.col("action_id"))
        self.place = range_bucket(width, F.col("incident_id"))

    def read(self) -> DataFrame:
        return self.table.read()

    def _waiting(self, actions: DataFrame) -> DataFrame:
        return actions.filter(F.col("orphan_flag") & F.col("incident_id").isNotNull()).select("incident_id", "action_id")

    def rebuild(self, actions: DataFrame) -> None:
        """Store ``actions`` in place of all earlier ones."""
        self.table.replace(actions.select(*ACTION_COLUMNS), self.bucket)
        self.waiting.replace(self._waiting(self.table.read()), self.place)

    def merge(self, batch_raw_actions: DataFrame, known_incidents: DataFrame, batch_raw_incidents: DataFrame,
              as_of: str | _dt.date | None = rules.DEFAULT_AS_OF) -> list[int]:
        """Merge actions and incidents as :func:`upsert_actions` does; returns the buckets rewritten.

        The actions are committed before the list, and an entry of the list that no longer
        waits does no harm, so a merge that was stopped can be run again.
        """
        arrived = batch_raw_incidents.select("incident_id").distinct()
        found = self.waiting.read(numbers(arrived, self.place)).join(arrived, "incident_id", "left_semi")
        touched = sorted({*numbers(batch_raw_actions, self.bucket), *numbers(found, self.bucket)})
        if touched:
            self.table.replace(upsert_actions(
                self.table.read(touched), batch_raw_actions, known_incidents, batch_raw_incidents, as_of), self.bucket, touched)
            now = self._waiting(self.table.read(touched))
            places = sorted({*numbers(now, self.place), *numbers(found, self.place)})
            elsewhere = self.waiting.read(places).filter(~self.bucket.isin(touched))
            self.waiting.replace(elsewhere.unionByName(now), self.place, places)
        return touched

"""The clean-table builds: raw reports to clean incidents, raw follow-ups to
clean actions, and the repaired patient register.

Every row-wise step (parsing, standardising, keyword classification) runs
*before* repeated copies are removed, so the one shuffle that removes them
carries compact typed columns instead of long free text. Nothing is dropped:
the clean tables hold one row per distinct id of their raw table.

The full tables move each whole row once, by its own id, with its times and
vocabulary columns as one or two numbers. What has to meet other keys, such as a patient or a parent
incident, is read from the raw table once more as a few narrow columns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.exprs import DATES, SECONDS, Numbered, from_code, to_code
from ..operators import cleaning, duplicates, lifecycle, linking
from ..sources.schemas import ACTION_COLUMNS, INCIDENT_COLUMNS, PATIENTS
from ..sources.tables import stored_rows

_FACT_COLUMNS = (
    "incident_id", "event_ts", "event_ts_flag", "reported_ts", "reported_ts_flag",
    "patient_id", "patient_key_raw", "location_id", "location_raw", "staff_id",
    "category", "category_flag", "severity", "severity_flag", "category_reclassified",
    "no_harm",
)

#: What the cleaning rules put into the columns that travel as numbers, by number.
_INCIDENT_CODES = {"_words": {
    "event_ts_flag": rules.TIMESTAMP_FLAGS,
    "reported_ts_flag": rules.TIMESTAMP_FLAGS,
    "category": tuple(dict.fromkeys(cleaning.category_synonyms().values())),
    "category_flag": rules.VOCABULARY_FLAGS,
    "severity": tuple(dict.fromkeys(rules.SEVERITY_SYNONYMS.values())),
    "severity_flag": rules.VOCABULARY_FLAGS,
    "category_reclassified": tuple(dict.fromkeys(label for _, label in rules.KEYWORD_RULES)),
    "event_ts": SECONDS,
}, "_reported": {"reported_ts": SECONDS}}
_ACTION_CODES = {"_words": {
    "due_date_flag": rules.TIMESTAMP_FLAGS,
    "completed_date_flag": rules.TIMESTAMP_FLAGS,
    "status": rules.STATUSES,
    "overdue_status": rules.OVERDUE_CLASSES,
    "due_date": DATES,
    "completed_date": DATES,
}}


def repair_patients(patients: DataFrame, width: int = rules.MRN_WIDTH) -> DataFrame:
    """The patient register with ``mrn_v2`` added; the seven input columns unchanged."""
    return cleaning.repair_identifiers(
        patients.select(*PATIENTS.fieldNames()), "mrn_norm", "patient_id", "mrn_v2", width
    )


def incident_rows(raw_incidents: DataFrame) -> DataFrame:
    """Every row-wise clean column of each raw report row (copies not removed).

    Also carries the typed patient and location keys for the back-fill and
    ``no_harm`` (the description mentions no harm), which the severity check
    needs after the free text itself has been dropped. Works on batch and
    streaming frames alike.
    """
    df = raw_incidents.select(
        "incident_id", "event_ts", "reported_ts", "patient_id", "patient_key_raw",
        "location_id", "location_raw", "staff_id", "category", "severity", "description",
    )
    df = cleaning.parse_timestamps(df, ["event_ts", "reported_ts"])
    df = cleaning.standardize_category(df)
    df = cleaning.standardize_severity(df)
    df = cleaning.classify_by_keywords(df)
    df = df.withColumn("no_harm", cleaning.contains_phrase(F.col("description")))
    return df.select(*_FACT_COLUMNS)


def incident_facts(raw_incidents: DataFrame) -> DataFrame:
    """One row per distinct incident id with every row-wise clean column."""
    return incident_rows(raw_incidents).dropDuplicates(["incident_id"])


def link_incidents(facts: DataFrame, patients_v2: DataFrame, locations: DataFrame,
                   split: bool = False) -> DataFrame:
    """Back-fill patient and location ids, then derive the reporting delay.

    ``split`` is that of :func:`~safeward.operators.linking.backfill_patient`.
    """
    df = linking.backfill_patient(facts, patients_v2, split=split)
    df = linking.backfill_location(df, locations)
    df = lifecycle.derive_delay(df)
    return df.drop("patient_key_raw", "location_raw")


_Codes = dict[str, dict[str, tuple[str, ...] | Numbered]]


def _one_per_id(rows: DataFrame, key: str, codes: _Codes) -> DataFrame:
    """One row per ``key``, with the columns that ``codes`` lists as the numbers it names.

    The rows lie in as many partitions as the session sets for shuffles. Left to itself, Spark
    merges partitions by their packed size; these rows take many times that in memory,
    and sorting them would spill.
    """
    coded = rows.withColumns({name: to_code(columns) for name, columns in codes.items()})
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (coded.drop(*(c for columns in codes.values() for c in columns))
            .repartition(parts, key).dropDuplicates([key]))


def _decoded(rows: DataFrame, codes: _Codes) -> DataFrame:
    """``rows`` with the columns that :func:`_one_per_id` turned into numbers."""
    return rows.withColumns({column: value for name, columns in codes.items()
                             for column, value in from_code(F.col(name), columns).items()}).drop(*codes)


def mark_incidents(raw_incidents: DataFrame, patients_v2: DataFrame, locations: DataFrame,
                   named: str | None = None) -> DataFrame:
    """The clean incidents with their duplicate marks, and ``no_harm``.

    ``named`` is that of :func:`~safeward.operators.duplicates.mark_duplicates`.
    """
    rows = link_incidents(incident_rows(raw_incidents), patients_v2, locations, split=True)
    category = {"category": _INCIDENT_CODES["_words"]["category"]}
    short = F.when(F.col("category").isNotNull(), to_code(category).cast("string"))
    keys = stored_rows(duplicates.duplicate_keys(rows.withColumn("category", short)), "duplicates")
    facts = _one_per_id(rows.drop("delay_days"), "incident_id", _INCIDENT_CODES)
    marked = duplicates.mark_duplicates(facts, keys=keys, named=named)
    return lifecycle.derive_delay(_decoded(marked, _INCIDENT_CODES))


def build_incidents(raw_incidents: DataFrame, patients: DataFrame, locations: DataFrame,
                    keep_no_harm: bool = False) -> DataFrame:
    """The sixteen-column clean incident table."""
    marked = mark_incidents(raw_incidents, repair_patients(patients), locations)
    cols = list(INCIDENT_COLUMNS) + (["no_harm"] if keep_no_harm else [])
    return marked.select(*cols)


def action_rows(raw_actions: DataFrame,
                as_of: str | _dt.date | None = rules.DEFAULT_AS_OF) -> DataFrame:
    """Parsed dates, status and overdue class of each raw action row (batch or stream)."""
    df = raw_actions.select(
        "action_id", "incident_id", F.col("assigned_staff_id").alias("staff_id"),
        "due_date", "completed_on", F.col("status").alias("raw_status"),
    )
    df = cleaning.parse_dates(df, {"due_date": "due_date", "completed_on": "completed_date"})
    df = lifecycle.derive_status(df, "completed_date", "raw_status", "status")
    df = lifecycle.derive_overdue(df, as_of)
    return df.select(*[c for c in ACTION_COLUMNS if c != "orphan_flag"])


def action_facts(raw_actions: DataFrame,
                 as_of: str | _dt.date | None = rules.DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct action id with parsed dates, status and overdue class."""
    return action_rows(raw_actions, as_of).dropDuplicates(["action_id"])


def build_actions(raw_actions: DataFrame, incidents: DataFrame,
                  as_of: str | _dt.date | None = rules.DEFAULT_AS_OF) -> DataFrame:
    """The ten-column clean action table.

    ``incidents`` supplies the known incident ids (raw or clean; cleaning keeps
    every id). ``as_of`` is the reference day of the overdue class; ``None``
    means the day the job runs.
    """
    facts = _one_per_id(action_rows(raw_actions, as_of), "action_id", _ACTION_CODES)
    named = raw_actions.select("action_id", "incident_id").filter(F.col("incident_id").isNotNull())
    lost = lifecycle.orphans(named, incidents).select("action_id", F.lit(True).alias("orphan_flag"))
    flagged = (
        facts.join(lost.distinct(), "action_id", "left")
        .withColumn("orphan_flag", F.col("incident_id").isNull() | F.col("orphan_flag").isNotNull())
    )
    return _decoded(flagged, _ACTION_CODES).select(*ACTION_COLUMNS)

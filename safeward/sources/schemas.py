"""Declared schemas of the raw input tables and the clean output tables.

Ids are 64-bit integers; every other raw column is text exactly as typed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L = StringType(), LongType()

PERSONS = _struct(
    ("person_id", L), ("full_name", S), ("dob", S), ("phone", S), ("address", S)
)
PATIENTS = _struct(
    ("patient_id", L), ("person_id", L), ("mrn_raw", S), ("mrn_norm", S),
    ("insurer_raw", S), ("insurance_model", S), ("ward_class", S),
)
PATIENTS_V2 = StructType(PATIENTS.fields + [StructField("mrn_v2", S, True)])
STAFF = _struct(
    ("staff_id", L), ("staff_key", S), ("full_name", S), ("role", S), ("department", S)
)
LOCATIONS = _struct(
    ("location_id", L), ("location_code", S), ("location_type", S), ("description", S)
)
RAW_INCIDENTS = _struct(
    ("incident_id", L), ("reported_ts", S), ("event_ts", S), ("patient_id", L),
    ("patient_key_raw", S), ("location_id", L), ("location_raw", S), ("staff_id", L),
    ("reported_by_raw", S), ("category", S), ("severity", S), ("description", S),
)
RAW_ACTIONS = _struct(
    ("action_id", L), ("incident_id", L), ("assigned_staff_id", L),
    ("assigned_to_raw", S), ("due_date", S), ("completed_on", S), ("status", S),
    ("note", S),
)

INCIDENTS = _struct(
    ("incident_id", L), ("event_ts", TimestampNTZType()), ("event_ts_flag", S),
    ("reported_ts", TimestampNTZType()), ("reported_ts_flag", S),
    ("delay_days", IntegerType()), ("patient_id", L), ("location_id", L),
    ("staff_id", L), ("category", S), ("category_flag", S), ("severity", S),
    ("severity_flag", S), ("category_reclassified", S),
    ("suspected_duplicate", BooleanType()), ("duplicate_of_incident_id", L),
)
ACTIONS = _struct(
    ("action_id", L), ("incident_id", L), ("staff_id", L), ("due_date", DateType()),
    ("due_date_flag", S), ("completed_date", DateType()), ("completed_date_flag", S),
    ("status", S), ("overdue_status", S), ("orphan_flag", BooleanType()),
)

#: The six raw tables, by name, with their declared schemas.
RAW_TABLES: dict[str, StructType] = {
    "persons": PERSONS,
    "patients": PATIENTS,
    "staff": STAFF,
    "locations": LOCATIONS,
    "raw_incidents": RAW_INCIDENTS,
    "raw_actions": RAW_ACTIONS,
}

#: Primary key of every raw and clean table.
PRIMARY_KEYS: dict[str, str] = {
    "persons": "person_id",
    "patients": "patient_id",
    "patients_v2": "patient_id",
    "staff": "staff_id",
    "locations": "location_id",
    "raw_incidents": "incident_id",
    "raw_actions": "action_id",
    "incidents": "incident_id",
    "actions": "action_id",
}

INCIDENT_COLUMNS = INCIDENTS.fieldNames()
ACTION_COLUMNS = ACTIONS.fieldNames()

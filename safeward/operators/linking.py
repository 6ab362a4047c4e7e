"""Back-fill of missing patient and location ids from their typed twins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from . import joins


def patient_key_probe(key_raw, width: int = rules.MRN_WIDTH):
    """Lookup key of a typed patient key: its digits, left-padded (or cut) to ``width``.

    Keys containing a capital ``O`` are not looked up. The key is carried as a
    64-bit number; two ``width``-digit strings are equal exactly when their
    numbers are, and numbers hash and compare faster than text.
    """
    digits = F.lpad(F.regexp_replace(key_raw, "[^0-9]", ""), width, "0")
    return F.when(key_raw.isNotNull() & ~key_raw.contains("O"), digits.cast("long"))


def mrn_lookup(patients_v2: DataFrame, width: int = rules.MRN_WIDTH) -> DataFrame:
    """One row per repaired MRN that could match a probe key, with the smallest patient id."""
    mrn = F.col("mrn_v2")
    key = F.when(mrn.rlike(f"^[0-9]{{{width}}}$") & (F.length(mrn) == width), mrn.cast("long"))
    return joins.unique_lookup(patients_v2, key, "patient_id")


def backfill_patient(incidents: DataFrame, patients_v2: DataFrame,
                     key_col: str = "patient_key_raw",
                     width: int = rules.MRN_WIDTH, split: bool = False) -> DataFrame:
    """Fill a NULL ``patient_id`` from the typed patient key and the repaired MRNs.

    The register grows with the data, so Spark decides by its size how to join
    it. The one key many rows share (no digits typed) is spread over the tasks.
    ``split`` is that of :func:`~safeward.operators.joins.fill_from_lookup`.
    """
    return joins.fill_from_lookup(
        incidents, "patient_id",
        needs=F.col("patient_id").isNull(),
        probe_key=patient_key_probe(F.col(key_col), width),
        lookup=mrn_lookup(patients_v2, width),
        # Every key without digits ("unknown", empty) probes the all-zero MRN.
        hot_keys=(0,),
        split=split,
    )


def backfill_location(incidents: DataFrame, locations: DataFrame,
                      raw_col: str = "location_raw") -> DataFrame:
    """Fill a NULL ``location_id`` where the typed location equals a code exactly."""
    lookup = joins.unique_lookup(locations, F.col("location_code"), "location_id")
    return joins.fill_from_lookup(
        incidents, "location_id",
        needs=F.col("location_id").isNull(),
        probe_key=F.col(raw_col),
        lookup=lookup,
    )

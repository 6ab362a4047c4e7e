"""Integrity audits: key uniqueness, references between tables and allowed
vocabularies, each reported as ``(table_name, rule, rows_checked, violations)``.

They replace the write-time constraints of a transactional store: instead of
rejecting a load, the audits count what would have been rejected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..sources.schemas import PRIMARY_KEYS
from . import components
from .duplicates import cluster_sizes
from .joins import grouped_apart

#: References between tables: (child table, child column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("patients", "person_id", "persons", "person_id"),
    ("incidents", "incident_id", "raw_incidents", "incident_id"),
    ("incidents", "patient_id", "patients", "patient_id"),
    ("incidents", "location_id", "locations", "location_id"),
    ("incidents", "staff_id", "staff", "staff_id"),
    ("actions", "action_id", "raw_actions", "action_id"),
    ("actions", "incident_id", "incidents", "incident_id"),
    ("actions", "staff_id", "staff", "staff_id"),
)

#: Allowed values of the clean columns: (table, column, allowed values).
DOMAINS: tuple[tuple[str, str, Sequence[str]], ...] = (
    ("incidents", "event_ts_flag", rules.TIMESTAMP_FLAGS),
    ("incidents", "reported_ts_flag", rules.TIMESTAMP_FLAGS),
    ("incidents", "category_flag", rules.VOCABULARY_FLAGS),
    ("incidents", "severity_flag", rules.VOCABULARY_FLAGS),
    ("incidents", "category", rules.CATEGORIES),
    ("incidents", "severity", rules.SEVERITIES),
    ("actions", "due_date_flag", rules.TIMESTAMP_FLAGS),
    ("actions", "completed_date_flag", rules.TIMESTAMP_FLAGS),
    ("actions", "status", rules.STATUSES),
    ("actions", "overdue_status", rules.OVERDUE_CLASSES),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _result(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.col("rows_checked").cast("long"), F.col("violations").cast("long"),
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """``rows_checked`` and ``violations``: NULL keys plus ``k - 1`` per key seen ``k > 1`` times.

    Counted as all rows minus distinct non-NULL keys; the keys are first
    reduced per value (map-side combined), so no value is gathered twice.
    """
    per_key = df.groupBy(key).agg(F.count("*").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_checked"),
        (F.coalesce(F.sum("_rows"), F.lit(0))
         - F.count(F.when(F.col(key).isNotNull(), F.lit(1)))).alias("violations"),
    )


def audit_primary_keys(named: Mapping[str, DataFrame],
                       keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """One ``primary_key`` row per table in ``named``."""
    return _union([
        _result(key_violations(df.select(keys[name]), keys[name]), name, "primary_key")
        for name, df in named.items()
    ])


def reference_violations(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values, and those that equal no parent key.

    Both sides are counted per value in one aggregate, so nothing is sorted or joined and
    a frequent value is reduced before it is shuffled.
    """
    values = child.select(F.col(column).alias("_v"), F.lit(1).alias("_rows"), F.lit(False).alias("_found"))
    parents = parent.select(F.col(key).alias("_v"), F.lit(0).alias("_rows"), F.lit(True).alias("_found"))
    per_value = (values.unionByName(parents).filter(F.col("_v").isNotNull())
                 .groupBy("_v").agg(F.sum("_rows").alias("_rows"), F.bool_or("_found").alias("_found")))
    return per_value.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(~F.col("_found"), F.col("_rows"))), F.lit(0)).alias("violations"),
    )


def audit_foreign_keys(named: Mapping[str, DataFrame],
                       refs: Sequence[tuple[str, str, str, str]] = FOREIGN_KEYS) -> DataFrame:
    """One row per reference, rule ``child.column->parent``."""
    return _union([
        _result(reference_violations(named[c], col, named[p], k), c, f"{c}.{col}->{p}")
        for c, col, p, k in refs
    ])


def audit_domains(incidents: DataFrame, actions: DataFrame,
                  domains: Sequence[tuple[str, str, Sequence[str]]] = DOMAINS) -> DataFrame:
    """Non-NULL values and those outside their allowed list, one row per column.

    Each table is scanned once: all its checks are computed in one aggregate,
    then unpivoted into rows.
    """
    frames = {"incidents": incidents, "actions": actions}
    out = []
    for table, df in frames.items():
        checks = [(col, allowed) for t, col, allowed in domains if t == table]
        if not checks:
            continue
        agg = df.agg(*[
            e for col, allowed in checks for e in (
                F.count(col).alias(f"{col}__n"),
                F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*allowed)).alias(f"{col}__v"),
            )
        ])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(col).alias("rule"),
                     F.col(f"{col}__n").alias("rows_checked"),
                     F.coalesce(F.col(f"{col}__v"), F.lit(0)).alias("violations"))
            for col, _ in checks
        ])).alias("r")).select("r.*")
        out.append(stacked.select(F.lit(table).alias("table_name"), "rule",
                                  F.col("rows_checked").cast("long"),
                                  F.col("violations").cast("long")))
    return _union(out)


def patient_clusters(patients_v2: DataFrame) -> DataFrame:
    """Patient registrations linked by a shared person or repaired MRN, transitively.

    Every patient is listed; one that shares nothing is its own cluster of one.
    Links are drawn as stars from each member to the smallest patient id
    sharing the value, then joined into components.
    """
    def stars(value: str) -> DataFrame:
        members = patients_v2.select("patient_id", F.col(value).alias("_v")).filter(
            F.col("_v").isNotNull() & (F.col("_v").cast("string") != ""))
        centre = grouped_apart(members, ["_v"], F.min("patient_id").alias("centre"))
        return members.join(centre, "_v").filter(F.col("patient_id") != F.col("centre")).select(
            F.col("patient_id").alias("src"), F.col("centre").alias("dst"))

    labels = components.connected_components(stars("person_id").unionByName(stars("mrn_v2")))
    everyone = (
        patients_v2.select(F.col("patient_id").alias("node")).distinct()
        .join(labels, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    return cluster_sizes(everyone, "node", "patient_id")

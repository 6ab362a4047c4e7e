"""Suspected duplicate reports of the same patient.

Two incidents of the same patient score one point each for the same location,
the same canonical category, and event dates at most one day apart (a NULL on
either side scores nothing). A pair scoring two or more is a likely duplicate;
the lower id is marked and points at its best later partner: highest score,
then smallest id.

Enumerating every pair of a patient's incidents is quadratic in the patient's
incident count, and one frequent patient can hold a large share of all rows.
Nothing here enumerates pairs. A pair scores at least two exactly when it agrees
on one of three key pairs, so the best later partner of incident ``a`` is the
smallest greater id among the incidents sharing

* patient, location and category, with the date within a day (score 3); else
* patient, location and category, any date (score 2);
* patient and location, date within a day (score 2);
* patient and category, date within a day (score 2),

and each of these is a :func:`~safeward.operators.successor.next_greater`
query. "Within a day" is expressed by pairs of days: two days are at most one
apart exactly when they are the same pair of an even day and the next, or of an
odd day and the next. Each incident is in one pair of either kind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import stored_rows
from . import components, successor
from .joins import grouped_apart

def duplicate_keys(incidents: DataFrame) -> DataFrame:
    """Narrow projection the scoring needs: id, patient, location, category, event day."""
    return incidents.select(
        F.col("incident_id").alias("id"),
        F.col("patient_id").alias("p"),
        F.col("location_id").alias("l"),
        F.col("category").alias("c"),
        F.unix_date(F.to_date("event_ts")).alias("d"),
    ).filter(F.col("p").isNotNull())


def _shared(location: bool, category: bool, days: Column | None = None) -> Column:
    """What incidents of a group share; NULL for an incident that lacks a part of it."""
    parts = {"l": F.col("l") if location else None, "c": F.col("c") if category else None, "t": days}
    key = F.struct(*(F.lit(None).cast(kind).alias(name) if parts[name] is None else parts[name].alias(name)
                     for name, kind in (("l", "long"), ("c", "string"), ("t", "int"))))
    needed = [part.isNotNull() for part in parts.values() if part is not None]
    return F.when(reduce(Column.__and__, needed), key)


def _cut(df: DataFrame) -> DataFrame:
    """Store the narrow scoring keys once in the checkpoint folder.

    The keys feed several shuffles; reading them back avoids recomputing the
    cleaning and back-fills for each, and a lost executor then costs only the
    stages after this point.
    """
    return stored_rows(df, "duplicates")


def best_partners(incidents: DataFrame, bucket_bits: int = successor.BUCKET_BITS) -> DataFrame:
    """``(incident_id, duplicate_of_incident_id, match_score)`` for every marked incident."""
    return _partners(_cut(duplicate_keys(incidents)), bucket_bits)


def _partners(keys: DataFrame, bucket_bits: int) -> DataFrame:
    """:func:`best_partners` from stored :func:`duplicate_keys`, which may hold copies."""
    from_even, from_odd = F.shiftright("d", 1), F.shiftright(F.col("d") + 1, 1)
    following = successor.next_greater(keys, "p", {
        "all_even": _shared(True, True, from_even),
        "all_odd": _shared(True, True, from_odd),
        "both": _shared(True, True),
        "location_even": _shared(True, False, from_even),
        "location_odd": _shared(True, False, from_odd),
        "category_even": _shared(False, True, from_even),
        "category_odd": _shared(False, True, from_odd),
    }, bucket_bits=bucket_bits)
    three = F.least("all_even", "all_odd")
    two = F.least("both", "location_even", "location_odd", "category_even", "category_odd")
    return following.select(
        F.col("id").alias("incident_id"),
        F.coalesce(three, two).alias("duplicate_of_incident_id"),
        F.when(three.isNotNull(), F.lit(3)).otherwise(F.lit(2)).alias("match_score"),
    ).filter(F.col("duplicate_of_incident_id").isNotNull())


def mark_duplicates(incidents: DataFrame, bucket_bits: int = successor.BUCKET_BITS,
                    keys: DataFrame | None = None, named: str | None = None) -> DataFrame:
    """Add ``suspected_duplicate`` (never NULL) and ``duplicate_of_incident_id``.

    Only the lower id of a pair is marked; the relation is not made transitive
    and no row is removed. ``keys`` are the stored :func:`duplicate_keys` of
    ``incidents``, copies allowed. Given them, ``incidents`` is read only once and
    needs just its id, and it is not shuffled again if it lies by that id.
    ``named`` adds a boolean column of that name: some marked incident points at this one.
    """
    base = incidents.drop("suspected_duplicate", "duplicate_of_incident_id")
    if keys is None:
        # Stored once: the search and the final join both read these rows,
        # which are narrow typed columns, instead of re-running the cleaning.
        base = _cut(base)
        keys = duplicate_keys(base)
    marks = _partners(keys, bucket_bits).select("incident_id", "duplicate_of_incident_id")
    if named:
        pointed_at = F.struct(F.col("duplicate_of_incident_id").alias("incident_id"),
                              F.lit(None).cast("long").alias("duplicate_of_incident_id"))
        marks = marks.select(F.inline(F.array(F.struct(*marks.columns), pointed_at)))
    found = [F.min("duplicate_of_incident_id").alias("duplicate_of_incident_id")]
    if named:
        found.append(F.bool_or(F.col("duplicate_of_incident_id").isNull()).alias(named))
    marked = base.join(marks.groupBy("incident_id").agg(*found), "incident_id", "left").withColumn(
        "suspected_duplicate", F.col("duplicate_of_incident_id").isNotNull())
    return marked.withColumn(named, F.coalesce(named, F.lit(False))) if named else marked


def _day_runs(keys: DataFrame, group: list[str]) -> DataFrame:
    """Label each incident with the first day of its run of consecutive event days.

    Incidents of a group whose days chain with gaps of at most one day are all
    linked to each other. Runs are found on the distinct days of each group,
    which the calendar bounds however many incidents a group has.
    """
    days = keys.select(*group, "d").distinct()
    w = Window.partitionBy(*group).orderBy("d")
    starts = (
        days.withColumn("_gap", F.col("d") - F.lag("d").over(w))
        .withColumn("_start", F.when(F.col("_gap").isNull() | (F.col("_gap") > 1), F.col("d")))
        .withColumn("run", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .select(*group, "d", "run")
    )
    return keys.join(starts, group + ["d"])


def _stars(members: DataFrame, group: list[str]) -> DataFrame:
    """Edges from every member of a group to the group's smallest id."""
    centre = grouped_apart(members, group, F.min("id").alias("centre"), F.count("*").alias("n"))
    return (
        members.join(centre.filter(F.col("n") > 1), group)
        .filter(F.col("id") != F.col("centre"))
        .select(F.col("id").alias("src"), F.col("centre").alias("dst"))
    )


def duplicate_edges(incidents: DataFrame) -> DataFrame:
    """Edges whose connected components equal those of the pairs scoring two or more."""
    keys = _cut(duplicate_keys(incidents))
    same_lc = keys.filter(F.col("l").isNotNull() & F.col("c").isNotNull())
    near_l = _day_runs(keys.filter(F.col("l").isNotNull() & F.col("d").isNotNull()), ["p", "l"])
    near_c = _day_runs(keys.filter(F.col("c").isNotNull() & F.col("d").isNotNull()), ["p", "c"])
    return (
        _stars(same_lc, ["p", "l", "c"])
        .unionByName(_stars(near_l, ["p", "l", "run"]))
        .unionByName(_stars(near_c, ["p", "c", "run"]))
    )


def surviving_reports(incidents: DataFrame) -> DataFrame:
    """``(incident_id, survivor_id)``: the latest report of the event each incident reports.

    Reports of one event agree on patient, location and category, and their event
    days follow each other without a gap. An incident that lacks one of these, or
    has no other report, survives itself.
    """
    event = ["p", "l", "c", "run"]
    full = duplicate_keys(incidents).dropna(subset=["l", "c", "d"])
    members = _day_runs(full, ["p", "l", "c"])
    last = grouped_apart(members, event, F.max("id").alias("survivor_id"))
    survivors = members.join(last, event).select(F.col("id").alias("incident_id"), "survivor_id")
    return incidents.select("incident_id").join(survivors, "incident_id", "left").withColumn(
        "survivor_id", F.coalesce("survivor_id", "incident_id"))


def cluster_sizes(labels: DataFrame, node: str, out_id: str) -> DataFrame:
    """``(out_id, cluster_id, cluster_size)`` from ``(node, component)`` labels."""
    sizes = grouped_apart(labels, ["component"], F.count("*").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias(out_id),
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )


def duplicate_clusters(incidents: DataFrame) -> DataFrame:
    """Clusters of incidents linked transitively by pairs scoring two or more."""
    labels = components.connected_components(duplicate_edges(incidents))
    return cluster_sizes(labels, "node", "incident_id")

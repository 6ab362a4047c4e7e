"""Jobs that bring together what was typed differently: insurers, places and persons.

Each job takes a Spark session and the folder of the six raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import reduced
from ..operators import linking, persons, similar_texts, spellings
from ..operators.joins import spread_join
from .workspace import Workspace


def standardize_insurers(spark: SparkSession, root: str) -> DataFrame:
    """One standard insurer name per patient, learned from how often each spelling occurs."""
    patients = Workspace(spark, root).raw("patients").select("patient_id", "insurer_raw")
    return spread_join(patients, spellings.standard_spellings(patients, "insurer_raw"), "insurer_raw").select(
        "patient_id", F.col("standard").alias("insurer"))


def propose_locations(spark: SparkSession, root: str) -> DataFrame:
    """A known location for each typed place that exact matching left open, with its similarity.

    Case, spaces and punctuation do not matter. Places that are equally similar to
    several locations, or to none, get no proposal.
    """
    ws = Workspace(spark, root)
    reports = ws.raw("raw_incidents").select("incident_id", "location_id", "location_raw").dropDuplicates(["incident_id"])
    typed = (
        linking.backfill_location(reports, ws.locations())
        .filter(F.col("location_id").isNull() & F.col("location_raw").isNotNull())
        .groupBy("location_raw").agg(F.count("*").alias("incident_count"))
        .withColumn("text", reduced(F.col("location_raw"))))
    known = ws.locations().groupBy(reduced(F.col("location_code")).alias("text")).agg(
        F.min("location_id").alias("location_id"))
    found = similar_texts.most_similar(typed.select("text"), known.select("text"))
    found = found.join(known.withColumnRenamed("text", "match"), "match").select("text", "location_id", "similarity")
    return typed.join(found, "text", "left").select("location_raw", "incident_count", "location_id", "similarity")


def link_double_persons(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of entries that are judged to be one person, with the probability of that."""
    return persons.link_double_entries(Workspace(spark, root).raw("persons"))

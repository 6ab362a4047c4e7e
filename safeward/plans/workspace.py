"""Lazily composed tables of one data folder.

A :class:`Workspace` loads the six raw tables of a folder under their declared
schemas and builds the clean tables from them on demand. Each report asks only
for the stage it needs (``parsed``, ``linked`` or ``marked`` incidents), so a
report that counts days never pays for the patient back-fill or the duplicate
search. Nothing is evaluated until an action runs.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions import rules
from ..sources import tables
from ..sources.schemas import ACTION_COLUMNS, INCIDENT_COLUMNS
from . import pipeline

_STAGES = ("parsed", "linked", "marked")


class Workspace:
    """The raw and clean tables of the data folder ``root``."""

    def __init__(self, spark: SparkSession, root: str,
                 as_of: str | _dt.date | None = rules.DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return tables.load_raw(self.spark, self.root, name)

    @cached_property
    def patients_v2(self) -> DataFrame:
        return pipeline.repair_patients(self.raw("patients"))

    @cached_property
    def facts(self) -> DataFrame:
        return pipeline.incident_facts(self.raw("raw_incidents"))

    @cached_property
    def linked(self) -> DataFrame:
        return pipeline.link_incidents(self.facts, self.patients_v2, self.raw("locations"))

    @cached_property
    def marked(self) -> DataFrame:
        return pipeline.mark_incidents(self.raw("raw_incidents"), self.patients_v2, self.raw("locations"))

    def incidents(self, stage: str = "marked", no_harm: bool = False) -> DataFrame:
        """Clean incidents up to ``stage``.

        ``parsed`` has raw patient and location ids and no duplicate marks;
        ``linked`` adds the back-fills and the delay; ``marked`` is the full
        sixteen-column table. Columns a stage has not computed are absent, so a
        report cannot read them by mistake.
        """
        if stage not in _STAGES:
            raise ValueError(f"stage must be one of {_STAGES}")
        df = getattr(self, {"parsed": "facts", "linked": "linked", "marked": "marked"}[stage])
        cols = [c for c in INCIDENT_COLUMNS if c in df.columns]
        if stage == "parsed":
            cols = [c for c in cols if c not in ("patient_id", "location_id")]
        return df.select(*cols, *(["no_harm"] if no_harm else []))

    @cached_property
    def actions(self) -> DataFrame:
        return pipeline.build_actions(self.raw("raw_actions"), self.raw("raw_incidents"),
                                      self.as_of)

    def action_facts(self) -> DataFrame:
        """Clean actions without the orphan flag (no join to incidents)."""
        return pipeline.action_facts(self.raw("raw_actions"), self.as_of)

    def clean_incidents(self) -> DataFrame:
        return self.marked.select(*INCIDENT_COLUMNS)

    def clean_actions(self) -> DataFrame:
        return self.actions.select(*ACTION_COLUMNS)

    def staff(self) -> DataFrame:
        return self.raw("staff")

    def locations(self) -> DataFrame:
        return self.raw("locations")

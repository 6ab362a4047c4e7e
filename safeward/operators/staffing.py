"""Staff ids filled from the badge typed beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import joins


def badge_number(text: Column) -> Column:
    """All digits of ``text`` in order, without leading zeros; NULL when none is left.

    ``NU-000123``, ``ST 123`` and ``staff 123`` all carry badge 123.
    """
    return F.nullif(F.regexp_replace(text, "^[^1-9]+|[^0-9]", ""), F.lit(""))


def link_by_badge(records: DataFrame, staff: DataFrame, typed: str) -> DataFrame:
    """Fill a NULL ``staff_id`` from the badge in column ``typed``, and say how it is known.

    Adds ``link_basis``: ``id`` where a staff id was given, ``badge`` where it was
    filled, NULL where it stays unknown. Of several staff members with one badge,
    the smallest id counts.
    """
    given = records.withColumn("link_basis", F.when(F.col("staff_id").isNotNull(), "id"))
    filled = joins.fill_from_lookup(
        given, "staff_id", needs=F.col("staff_id").isNull(),
        probe_key=badge_number(F.col(typed)),
        lookup=joins.unique_lookup(staff, badge_number(F.col("staff_key")), "staff_id"))
    return filled.withColumn("link_basis", F.coalesce(
        "link_basis", F.when(F.col("staff_id").isNotNull(), "badge")))

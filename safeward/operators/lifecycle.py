"""Derived fields: reporting delay, action status and overdue class, orphans."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.exprs import days_between
from . import joins


def delay_days(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end``; NULL if either is NULL or ``end`` is earlier."""
    return F.when(end >= start, days_between(start, end)).cast("int")


def derive_delay(df: DataFrame, start: str = "event_ts", end: str = "reported_ts",
                 out: str = "delay_days") -> DataFrame:
    return df.withColumn(out, delay_days(F.col(start), F.col(end)))


def action_status(completed: Column, raw_status: Column) -> Column:
    """``done`` / ``pending`` / ``unknown``; raw status compared as typed."""
    return (
        F.when(completed.isNotNull() | raw_status.isin(*rules.DONE_STATUS), F.lit("done"))
        .when(raw_status.isin(*rules.PENDING_STATUS), F.lit("pending"))
        .otherwise(F.lit("unknown"))
    )


def derive_status(df: DataFrame, completed: str = "completed_date",
                  raw_status: str = "status", out: str = "status") -> DataFrame:
    return df.withColumn(out, action_status(F.col(completed), F.col(raw_status)))


def as_of_literal(as_of: str | _dt.date | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def overdue_class(status: Column, due: Column, completed: Column, as_of: Column) -> Column:
    """Overdue class of an action on day ``as_of``."""
    done = (
        F.when(due.isNull() | completed.isNull(), F.lit("indeterminate"))
        .when(completed <= due, F.lit("on_time"))
        .otherwise(F.lit("late_completed"))
    )
    pending = (
        F.when(due.isNull(), F.lit("indeterminate"))
        .when(due < as_of, F.lit("overdue"))
        .otherwise(F.lit("on_time"))
    )
    return (
        F.when(status == "done", done)
        .when(status == "pending", pending)
        .otherwise(F.lit("indeterminate"))
    )


def derive_overdue(df: DataFrame, as_of: str | _dt.date | None = rules.DEFAULT_AS_OF,
                   status: str = "status", due: str = "due_date",
                   completed: str = "completed_date", out: str = "overdue_status") -> DataFrame:
    """Add ``out``; ``as_of=None`` means the day the job runs."""
    return df.withColumn(
        out, overdue_class(F.col(status), F.col(due), F.col(completed), as_of_literal(as_of))
    )


def flag_orphans(actions: DataFrame, incidents: DataFrame, key: str = "incident_id",
                 out: str = "orphan_flag") -> DataFrame:
    """``out`` is true when an action's incident id is NULL or names no incident."""
    return joins.flag_missing_parent(actions, key, incidents, out)


def orphans(actions: DataFrame, incidents: DataFrame, key: str = "incident_id") -> DataFrame:
    """The actions whose incident id, which all of them have, names no incident.

    Unlike :func:`flag_orphans` it needs no distinct incident ids, so they are shuffled once.
    """
    return actions.join(incidents.select(key), key, "left_anti")

"""Parsing of hand-typed times and dates into typed values plus a reason flag.

A clean value comes with a flag that is NULL when nothing was wrong, or says
why the value is missing: ``missing`` (nothing usable was typed) or
``unparsable`` (something was typed but is not a real time or date).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules

# A time is well shaped when it starts with DD.MM.YYYY HH:MI or YYYY-MM-DD HH:MI,
# optionally followed by :SS; anything may follow the matched prefix. Both
# layouts are 16 characters long (19 with seconds), so after one regex match the
# fields sit at fixed positions.
_WELL_SHAPED = (
    r"^(?:[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}(?::[0-9]{2})?"
)
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def time_prefix(c: Column) -> Column:
    """The well-shaped prefix of a typed time, or ``''`` when there is none."""
    return F.regexp_extract(c, _WELL_SHAPED, 0)


def _iso_text(m: Column) -> Column:
    """Rewrite a well-shaped prefix as ``YYYY-MM-DD HH:MI:SS`` text."""
    dotted = F.concat(
        F.substring(m, 7, 4), F.lit("-"), F.substring(m, 4, 2), F.lit("-"),
        F.substring(m, 1, 2), F.substring(m, 11, 6),
    )
    date_part = F.when(F.substring(m, 3, 1) == ".", dotted).otherwise(F.substring(m, 1, 16))
    seconds = F.when(F.length(m) == 19, F.substring(m, 17, 3)).otherwise(F.lit(":00"))
    return F.concat(date_part, seconds)


def well_shaped_time(c: Column) -> Column:
    return c.rlike(_WELL_SHAPED)


def parse_time(c: Column, prefix: Column | None = None) -> Column:
    """Wall-clock ``timestamp_ntz`` of a well-shaped, real time; else NULL.

    The typed text is reordered to ISO and cast with ``try_cast``, which returns
    NULL for month 13, 30 February or hour 24 instead of raising, and involves
    no session time zone. ``prefix`` may pass an already extracted
    :func:`time_prefix`.
    """
    m = time_prefix(c) if prefix is None else prefix
    return F.when(m != "", _iso_text(m).try_cast("timestamp_ntz"))


def time_flag(c: Column, parsed: Column, strict: bool = False,
              missing: Sequence[str] = rules.TIMESTAMP_MISSING,
              vague: Sequence[str] = rules.VAGUE_TIME_WORDS,
              prefix: Column | None = None) -> Column:
    """Why ``parsed`` is NULL: ``missing``, ``unparsable`` or NULL (first match wins).

    With ``strict`` any other unparsed text (a date without a time, ``last
    week``) is ``unparsable`` too instead of being left unflagged.
    """
    low = F.lower(c)
    is_vague = F.lit(False)
    for word in vague:
        is_vague = is_vague | low.contains(word)
    flag = (
        F.when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(c.isNull() | F.trim(c).isin(*missing), F.lit(rules.MISSING))
        .when(is_vague, F.lit(rules.UNPARSABLE))
        .when(well_shaped_time(c) if prefix is None else prefix != "", F.lit(rules.UNPARSABLE))
    )
    if strict:
        flag = flag.otherwise(F.lit(rules.UNPARSABLE))
    return flag


def parse_date(c: Column) -> Column:
    """The date of text that is exactly ``YYYY-MM-DD`` and a real day; else NULL."""
    return F.when((F.length(c) == 10) & c.rlike(_ISO_DATE), c.try_cast("date"))


def date_flag(c: Column, parsed: Column,
              missing: Sequence[str] = rules.DATE_MISSING) -> Column:
    """``missing`` for NULL, blank or ``n/a``; ``unparsable`` for any other unparsed text."""
    return (
        F.when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(c.isNull() | F.trim(c).isin(*missing), F.lit(rules.MISSING))
        .otherwise(F.lit(rules.UNPARSABLE))
    )


#: The three ways in which birth dates are typed.
_BIRTH_DATE = (r"\A(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}"
               r"|[0-9]{2}\.[0-9]{2}\.[0-9]{4})\z")


def typed_day(text: Column) -> Column:
    """The date that ``YYYY-MM-DD``, ``YYYY/MM/DD`` or ``DD.MM.YYYY`` names, if it is real."""
    dotted = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(F.substring(text, 3, 1) == ".", dotted).otherwise(
        F.translate(text, "/", "-")).try_cast("date")


def birth_date(text: Column) -> Column:
    """A typed birth date, or NULL if it is no real date."""
    return F.when(text.rlike(_BIRTH_DATE), typed_day(text))


def reduced(text: Column) -> Column:
    """``text`` in lower case with nothing but its letters, of any alphabet, and digits 0-9."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}0-9]", "")

"""Column expressions shared by the operators and reports.

Percentages and means are computed on exact integers and rounded half up, so a
share such as 201/200 rounds to 1.01 rather than to whatever the nearest double
happens to give.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 1,
                  factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up to ``scale`` decimals, as a double.

    ``num`` and ``den`` are non-negative integer columns. Integer arithmetic
    (``(2*k*num + den) div (2*den)``) keeps the rounding exact; the result is
    NULL when ``den`` is 0 or NULL.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    k = factor * 10 ** scale
    q = F.call_function("div", n * F.lit(2 * k) + d, d * F.lit(2))
    return F.when(d != 0, q / F.lit(float(10 ** scale))).cast("double")


def pct(num: Column | str, den: Column | str, scale: int = 1) -> Column:
    """``100 * num / den`` rounded half up to ``scale`` decimals; NULL if ``den`` is 0."""
    return ratio_half_up(num, den, scale=scale, factor=100)


def mean_half_up(total: Column | str, count: Column | str, scale: int = 1) -> Column:
    """Mean ``total / count`` of non-negative integers, rounded half up."""
    return ratio_half_up(total, count, scale=scale)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false); 0 on empty input."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("long")


def exact_percentile(c: Column | str, q: float, frequency: Column | str | None = None,
                     window=None) -> Column:
    """Continuous percentile (linear interpolation at rank ``q * (n - 1)``).

    On integer input the exact answer has few decimals, so rounding Spark's
    double result to six places removes floating-point noise before values are
    compared with it.
    """
    args = [_col(c), F.lit(q)] + ([_col(frequency)] if frequency is not None else [])
    p = F.percentile(*args)
    return F.round(p if window is None else p.over(window), 6)


class Numbered(NamedTuple):
    """Values that are numbered from 0 to ``size - 1`` instead of being listed."""

    size: int
    number: Callable[[Column], Column]
    value: Callable[[Column], Column]


_DAYS, _DAY_0 = 3_652_425, -719_528  # the days of the years 0 to 9999, and the first of them


def _day_number(day: Column) -> Column:
    return F.unix_date(day).cast("long") - _DAY_0


def _day(number: Column) -> Column:
    return F.date_from_unix_date((number + _DAY_0).cast("int"))


def _second_number(ts: Column) -> Column:
    return _day_number(F.to_date(ts)) * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts)


def _second(number: Column) -> Column:
    time = F.make_dt_interval(secs=(number % 86_400).cast("decimal(18,6)"))
    return _day(F.call_function("div", number, F.lit(86_400))).cast("timestamp_ntz") + time


#: Dates, and ``timestamp_ntz`` values in whole seconds, of years with up to four digits.
DATES = Numbered(_DAYS, _day_number, _day)
SECONDS = Numbered(_DAYS * 86_400, _second_number, _second)


def _size(words: Sequence[str] | Numbered) -> int:
    return words.size if isinstance(words, Numbered) else len(words)


def to_code(vocabularies: Mapping[str, Sequence[str] | Numbered]) -> Column:
    """One number for the values of several columns, each from its own vocabulary.

    It takes far less room in a shuffle than the words do, and unlike them it can be
    aggregated without sorting. :func:`from_code` gives the words back; NULL stays NULL.
    A value outside its vocabulary raises an error.
    """
    code, radix = F.lit(0).cast("long"), 1
    for name, words in vocabularies.items():
        place = (words.number(F.col(name)) + 1 if isinstance(words, Numbered)
                 else F.array_position(F.array(*map(F.lit, words)), F.col(name)))
        place = F.coalesce(place, F.lit(0).cast("long"))
        known = F.when(F.col(name).isNull() | place.between(1, _size(words)), place).otherwise(
            F.raise_error(F.concat(F.lit(f"unexpected {name}: "), F.col(name).cast("string"))).cast("long"))
        code, radix = code + known * F.lit(radix), radix * (_size(words) + 1)
    if radix >= 1 << 63:
        raise ValueError(f"too many values for one number: {', '.join(vocabularies)}")
    return code


def from_code(code: Column, vocabularies: Mapping[str, Sequence[str] | Numbered]) -> dict[str, Column]:
    """The columns that :func:`to_code` made ``code`` of, by name."""
    out, radix = {}, 1
    for name, words in vocabularies.items():
        place = F.call_function("div", code, F.lit(radix)) % F.lit(_size(words) + 1)
        out[name] = (F.when(place > 0, words.value(place - 1)) if isinstance(words, Numbered)
                     else F.get(F.array(*map(F.lit, words)), (place - 1).cast("int")))
        radix *= _size(words) + 1
    return out


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")

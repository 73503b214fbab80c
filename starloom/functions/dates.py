"""Date rules: yyyymmdd integers, future dates and today's date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


#: The only text form of a date; Spark's casts would also take a year alone or text behind the date.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_date(c: Column | str) -> Column:
    """A ``yyyymmdd`` integer as a date: only eight digits naming a real calendar day convert,
    anything else (0, 4- or 6-digit values, 31 February, negatives) is NULL.

    Written with integer arithmetic and ``make_date`` (each branch is evaluated only when its
    guard holds), which is several times faster than parsing text with a date pattern."""
    c = _col(c)
    year = (c / F.lit(10000)).cast("int")
    month = ((c / F.lit(100)).cast("int") % F.lit(100)).cast("int")
    day = (c % F.lit(100)).cast("int")
    eight_digits = (c >= F.lit(10000000)) & (c <= F.lit(99999999))
    month_ok = (month >= F.lit(1)) & (month <= F.lit(12)) & (day >= F.lit(1))
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        eight_digits & month_ok,
        F.when(day <= days_in_month, F.make_date(year, month, day)),
    )


def date_to_int(c: Column | str) -> Column:
    """A date as a ``yyyymmdd`` integer."""
    c = _col(c)
    return (F.year(c) * F.lit(10000) + F.month(c) * F.lit(100) + F.dayofmonth(c)).cast("int")


def parse_date(c: Column | str) -> Column:
    """Text as a date (``yyyy-MM-dd``), NULL when it is not a valid date."""
    return F.when(_col(c).rlike(ISO_DATE), F.try_to_date(_col(c)))


def today() -> Column:
    return F.current_date()


def _as_date(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return today()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def null_if_future(c: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Keep a date unless it is strictly after ``as_of`` (default: today); the row is kept."""
    c = _col(c)
    return F.when(c <= _as_date(as_of), c)

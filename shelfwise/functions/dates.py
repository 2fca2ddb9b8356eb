"""Date ranges, calendar parts and the names reports print for them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTHS_EN = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# French month names, Janvier first.
MONTHS_FR = [
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
]

# French weekday names, numbered 1 (Sunday) to 7 (Saturday) like dayofweek.
WEEKDAYS_FR = ["Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi"]


def ts(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, which Parquet filters can use."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def day(value: dt.date | str) -> Column:
    """A ``date`` literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def in_year(c: Column, year: int) -> Column:
    """Half-open range over one year; unlike ``year(c) = y`` it reaches the scan."""
    return (c >= ts(dt.datetime(year, 1, 1))) & (c < ts(dt.datetime(year + 1, 1, 1)))


def in_month(c: Column, year: int, month: int) -> Column:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return (c >= ts(start)) & (c < ts(end))


def seconds_between(start: Column, end: Column) -> Column:
    """From one local time to another, as a decimal with microseconds; no time zone plays a part."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def month_name(month: Column, names=MONTHS_EN) -> Column:
    """Name of a month number 1-12 from a list of twelve names."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), month)


def year_month(c: Column) -> Column:
    """Sortable ``YYYY-MM`` key of a date or timestamp."""
    return F.date_format(c, "yyyy-MM")

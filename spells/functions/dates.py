"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_label(d: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def days_in_year(year: Column) -> Column:
    """365 or 366 for the given year."""
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))


def plus_days(d: Column, n: Column) -> Column:
    """``d + n`` days for a count of any integral type."""
    return F.date_add(d, n.cast("int"))

"""Clock and date expressions.

A run reads the clock once: every job takes ``as_of`` and turns it into one
``timestamp_ntz`` literal, so a retried or re-planned run computes the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_timestamp_value(as_of: str | dt.datetime | dt.date) -> dt.datetime:
    """Normalise a user-supplied clock value to a naive datetime."""
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of).strip()).replace(tzinfo=None)


def as_of_literal(as_of: str | dt.datetime | dt.date) -> Column:
    """The run clock as a wall-clock ``timestamp_ntz`` literal."""
    return F.lit(to_timestamp_value(as_of).isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_date(as_of: str | dt.datetime | dt.date) -> Column:
    return F.lit(to_timestamp_value(as_of).date().isoformat()).cast("date")


def day_of_month(as_of: str | dt.datetime | dt.date) -> Column:
    """Day of the month of the run clock, as smallint."""
    return F.dayofmonth(as_of_date(as_of)).cast("smallint")


def plus_one_month_yyyymmdd(as_of: str | dt.datetime | dt.date) -> Column:
    """The run date plus one calendar month, clamped to the month's end, as yyyyMMdd."""
    return F.date_format(F.add_months(as_of_date(as_of), 1), "yyyyMMdd")


def minus_years(d: Column, years: int) -> Column:
    """``d`` minus whole years; 29 February becomes 28 February."""
    return F.add_months(d, -12 * years)


def parse_yyyymmdd(c: str | Column) -> Column:
    """Parse yyyyMMdd text; NULL, empty and impossible dates give NULL instead of failing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(col) == 8, F.try_to_date(col, "yyyyMMdd"))

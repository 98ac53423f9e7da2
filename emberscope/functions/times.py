"""Timestamp parsing and calendar-quarter arithmetic.

Times carry no zone in the sources, so they are parsed to ``timestamp_ntz``
through a string cast, which does not depend on the session time zone. Each
accepted layout is matched by an anchored pattern first, so padded text,
partial dates and placeholder values such as ``'0000-00-00'`` or
``'NOT RECORDED'`` become null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_OR_DATETIME = r"^\d{4}-\d{2}-\d{2}(?:T\d{2}:\d{2}:\d{2})?\z"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
US_MINUTES = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"


def _iso(c: Column) -> Column:
    return F.when(c.rlike(ISO_DATE_OR_DATETIME), c.try_cast("timestamp_ntz"))


def parse_inspection_time(c: Column) -> Column:
    """'YYYY-MM-DD' (midnight) or 'YYYY-MM-DDTHH:MM:SS'; anything else is null."""
    return _iso(c)


def parse_alarm_time(c: Column) -> Column:
    """'MM/DD/YYYY HH:MM' (seconds 0) or 'YYYY-MM-DDTHH:MM:SS'; anything else is null."""
    part = lambda start, length: F.substring(c, start, length)
    us = F.when(c.rlike(US_MINUTES), F.concat(part(7, 4), F.lit("-"), part(1, 2), F.lit("-"), part(4, 2), F.lit("T"),
                                              part(12, 5), F.lit(":00")).try_cast("timestamp_ntz"))
    iso = F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp_ntz"))
    return F.coalesce(iso, us)


QUARTER = 3  # months


def period_end(ts: Column, months: int = QUARTER) -> Column:
    """Last day of the calendar period holding a timestamp or date; periods of ``months`` months fill a year."""
    day = ts.cast("date")
    into_period = F.pmod(F.month(day) - 1, F.lit(months))
    return F.last_day(F.add_months(day, F.lit(months - 1) - into_period))


def shifted_period(period: Column, months: int) -> Column:
    """The month end ``months`` later, or earlier if negative (2015-09-30 and 3 -> 2015-12-31)."""
    return F.last_day(F.add_months(period, months))


def period_ends(first, last, months: int = QUARTER) -> Column:
    """Array of the ends of all periods from the one holding ``first`` to the one holding ``last``."""
    month_starts = [F.trunc(period_end(F.lit(day), months), "month") for day in (first, last)]
    starts = F.sequence(*month_starts, F.expr(f"INTERVAL {int(months)} MONTHS"))
    return F.transform(starts, F.last_day)


def quarter_end(ts: Column) -> Column:
    """Last day of the calendar quarter holding a timestamp or date."""
    return period_end(ts, QUARTER)


def next_quarter_end(period: Column) -> Column:
    """Quarter end three months later, snapped to month end (2015-09-30 -> 2015-12-31)."""
    return shifted_period(period, QUARTER)

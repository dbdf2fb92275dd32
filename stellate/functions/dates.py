"""Date repairs and the calendar bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stellate.functions.columns import replace_value

# The calendar numbers its days from 1 after 1970-01-01, so it covers
# 1970-01-02 through 2021-12-31 (18,992 days).
CALENDAR_START = dt.date(1970, 1, 2)
CALENDAR_DAYS = 18992
CALENDAR_END = CALENDAR_START + dt.timedelta(days=CALENDAR_DAYS - 1)


def repaired_part(col: str) -> Column:
    """Month or day 0 (an unknown part) is read as 1."""
    return replace_value(col, 0, 1)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Calendar date of the parts; NULL when a part is NULL or the parts form no date."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def date_status(year: Column, month: Column, day: Column, date: Column) -> Column:
    """'ok' when a date was formed, 'missing' when a part is NULL, else 'impossible'."""
    return (
        F.when(date.isNotNull(), F.lit("ok"))
        .when(year.isNull() | month.isNull() | day.isNull(), F.lit("missing"))
        .otherwise(F.lit("impossible"))
    )


def in_calendar(date: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """Whether the date has a row in the calendar."""
    return date.between(F.lit(start), F.lit(end))


def calendar_year(date: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The calendar's year of a date; NULL for NULL dates and dates outside the calendar.

    Equal to a left join with the calendar on the date, without the join.
    """
    return F.when(in_calendar(date, start, end), F.year(date))

"""ISO-week and 4-5-4 fiscal calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default span of the fiscal calendar (calendar dates, inclusive).
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2031-12-31"


def _weekday0(d: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return (F.dayofweek(d) + 5) % 7


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(d, 3 - _weekday0(d)))


def iso_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week ``week`` of ``year``; null when that week does not exist."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday = F.date_add(jan4, (week - 1) * 7 - _weekday0(jan4))
    ok = (week >= 1) & (week <= 53) & (F.weekofyear(monday) == week) & (iso_year(monday) == year)
    return F.when(ok, monday)


def fiscal_year_start(d: Column) -> Column:
    """1 February of the fiscal year holding ``d`` (fiscal years take the number
    of the calendar year in which they start)."""
    y = F.year(d)
    fy = F.when(F.month(d) >= 2, y).otherwise(y - 1)
    return F.make_date(fy, F.lit(2), F.lit(1))


def fiscal_fields(d: Column, start: str = CALENDAR_START, end: str = CALENDAR_END) -> dict[str, Column]:
    """Fiscal_Year, Fiscal_Week, Fiscal_Month, Fiscal_Quarter of a date on the
    4-5-4 calendar starting 1 February; null outside the calendar's dates.

    Weeks are 7-day blocks from 1 February, so every year ends with a one- or
    two-day week 53, which belongs to month 12."""
    fy_start = fiscal_year_start(d)
    fy = F.year(fy_start)
    week = F.floor(F.datediff(d, fy_start) / 7).cast("int") + 1
    k = F.least(week, F.lit(52)) - 1
    r = k % 13
    month = (F.floor(k / 13) * 3 + F.when(r < 4, 1).when(r < 9, 2).otherwise(3)).cast("int")
    quarter = (F.floor(k / 13) + 1).cast("int")
    inside = d.isNotNull() & (d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date"))
    return {
        "Fiscal_Year": F.when(inside, fy).cast("int"),
        "Fiscal_Week": F.when(inside, week).cast("int"),
        "Fiscal_Month": F.when(inside, month).cast("int"),
        "Fiscal_Quarter": F.when(inside, quarter).cast("int"),
    }

"""Attributes encoded in drop-zone file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.calendar import iso_year


def vendor_code(name: Column) -> Column:
    """Five upper-case letters or digits at the start, followed by a dash."""
    return F.nullif(F.regexp_extract(name, "^([A-Z0-9]{5})-", 1), F.lit(""))


def week_number(name: Column) -> Column:
    """Digits after the last ``W``/``w`` that is followed by digits."""
    return F.try_element_at(F.regexp_extract_all(name, F.lit("[Ww](\\d+)"), F.lit(1)), F.lit(-1)).try_cast("int")


def name_year(name: Column) -> Column:
    """Last ``20dd`` found scanning left to right without overlaps."""
    return F.try_element_at(F.regexp_extract_all(name, F.lit("20\\d\\d"), F.lit(0)), F.lit(-1)).try_cast("int")


def file_year(name: Column, modified: Column) -> Column:
    """Year from the name, else inferred from the modification time and week."""
    week = week_number(name)
    m = F.to_date(modified)
    month, day, yr = F.month(m), F.dayofmonth(m), F.year(m)
    inferred = (
        F.when((week >= 50) & (month == 12), yr)
        .when((week >= 50) & (month == 1) & (day <= 7), yr - 1)
        .when((week <= 2) & (month == 1), yr)
        .when((week <= 2) & (month == 12) & (day >= 25), yr + 1)
        .otherwise(iso_year(m))
    )
    return F.coalesce(name_year(name), F.when(week.isNotNull(), inferred))


def _first_date(name: Column, digits: str, form: str) -> Column:
    """First place in the name where ``digits`` match and are a date."""
    found = F.regexp_extract_all(name, F.lit(f"(?=({digits}))"), F.lit(1))
    return F.get(F.filter(F.transform(found, lambda d: F.try_to_date(d, form)), lambda d: d.isNotNull()), 0)


def file_date(name: Column) -> Column:
    """First valid ``YYYYMMDD``, else ``YYYY-MM-DD``, else ``YYYYMM`` as day one."""
    return F.coalesce(
        _first_date(name, "\\d{8}", "yyyyMMdd"), _first_date(name, "\\d{4}-\\d{2}-\\d{2}", "yyyy-MM-dd"),
        _first_date(name, "\\d{6}(?!\\d{2})", "yyyyMM"))

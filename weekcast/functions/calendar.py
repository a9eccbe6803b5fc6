"""Calendar arithmetic on date columns. All functions are independent of the time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

# Days from 1970-01-01 to 0001-01-01 and to 9999-12-31.
_UNIX_DAY_RANGE = (-719_162, 2_932_896)


def week_end(day: Column) -> Column:
    """Return the Sunday on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), "Sunday")


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of weeks between two Sundays."""
    return (F.datediff(end, start) / 7).cast("int")


def add_weeks(day: Column, weeks: Column | int) -> Column:
    """Add ``weeks`` to a date. A negative value moves the date back."""
    return F.date_add(day, weeks * 7)


def week_sequence(start: Column, end: Column) -> Column:
    """Return the array of Sundays from ``start`` to ``end`` inclusive, or null if ``end`` is before ``start``."""
    offsets = F.when(start <= end, F.sequence(F.lit(0), weeks_between(start, end)))
    return F.transform(offsets, lambda offset: add_weeks(start, offset))


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def calendar_fields(day: Column) -> dict[str, Column]:
    """Return the calendar year and month, weekday (Monday is 0), and ISO year and week, keyed by column name."""
    return {
        "cal_year": F.year(day),
        "cal_month": F.month(day),
        "weekday_no": F.weekday(day),
        "iso_year": iso_year(day),
        "iso_week": F.weekofyear(day),
    }


def legacy_week_end(day: Column) -> Column:
    """Return the week end used by legacy reports: the ISO week number counted from the calendar year's first Monday.

    The two numbering schemes differ, so the result is a week late in some years and a year off around New Year.
    """
    first_monday = F.next_day(F.date_sub(F.trunc(day, "year"), 1), "Monday")
    return F.date_add(first_monday, F.weekofyear(day) * 7 - 1)


def period_number(day: Column, grain: str) -> Column:
    """Return a day, week or month index in which consecutive periods differ by one."""
    if grain == "day":
        return F.unix_date(day)
    if grain == "week":
        return F.floor(F.unix_date(week_end(day)) / 7).cast("int")
    if grain == "month":
        return F.year(day) * 12 + F.month(day)
    raise ValueError(f"unknown grain {grain!r}; expected 'day', 'week' or 'month'")


def epoch_millis_to_day(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if outside the years 1 to 9999."""
    unix_day = F.floor(millis / MILLIS_PER_DAY)
    return F.when(
        unix_day.between(*_UNIX_DAY_RANGE),
        F.date_from_unix_date(unix_day.try_cast("int")),
    )


def cycle_positions(day: Column) -> dict[str, Column]:
    """Return the inputs for cyclical encoding: last digit of the year, ISO week number and month."""
    return {
        "year": F.year(day) % 10,
        "weekofyear": F.weekofyear(day),
        "month": F.month(day),
    }


def cyclical_encoding(position: Column, period: Column) -> tuple[Column, Column]:
    """Encode a position in a cycle as sine and cosine. Both are null if the period is 0.

    Rounding to 12 decimals makes equivalent positions compare equal, and adding 0.0 normalises negative zero.
    """
    angle = F.try_divide(position * math.tau, period)
    return F.round(F.sin(angle), 12) + 0.0, F.round(F.cos(angle), 12) + 0.0

"""Date keys, fiscal week rules and day flags. All are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    lit,
    make_date,
    to_date,
    when,
    year,
)


def date_id(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(day).cast("long") * 10000 + F.month(day) * 100 + dayofmonth(day)


def date_from_id(date_key: Column) -> Column:
    """Convert a valid yyyyMMdd integer key to a date."""
    return make_date(
        floor(date_key / 10000), floor(date_key / 100) % 100, date_key % 100
    )


def month_partition(date_key: Column) -> Column:
    """Return the yyyyMM partition value for a date key.

    Null and out-of-range keys share partition 0 to limit the number of partitions.
    """
    month = floor(date_key / 100)
    is_valid = month.between(190001, 209912) & (month % 100).between(1, 12)
    return when(is_valid, month).otherwise(0).cast("int")


def period_partition() -> Column:
    """Return the four-week period partition value (yyyyPP) for ``year`` and ``fiscal_week``."""
    return (col("year") * 100 + ceil(col("fiscal_week") / 4)).cast("int")


def fiscal_week_reset(day: Column | str, start: date) -> Column:
    """Return the Sunday-start fiscal week number, which resets to 1 on January's first Sunday.

    January days before that Sunday remain in week 52 or 53, except in the first year, where they
    belong to week 1. ``start`` is the 1 January on which the calendar begins.
    """
    week_start = date_sub(day, dayofweek(day) - 1)
    week = floor((dayofyear(week_start) - 1) / 7) + 1
    return when(week_start < lit(start), 1).otherwise(week).cast("int")


def fiscal_week_running(day: Column | str, start: date) -> Column:
    """Return the week number, counted in seven-day blocks from ``start`` and never reset."""
    return (floor(datediff(day, lit(start)) / 7) + 1).cast("int")


def holiday_flag(day: Column | str, holidays: Collection[date] | None = None) -> Column:
    """Flag days in ``holidays``, or 15 to 31 December if ``holidays`` is None."""
    if holidays is None:
        return (F.month(day) == 12) & (dayofmonth(day) >= 15)
    return to_date(day).isin(list(holidays))


def is_trading_day() -> Column:
    """Flag calendar rows that are neither a weekend day nor a bank holiday."""
    return ~col("is_weekend") & ~col("is_bank_holiday")

"""Build date dimensions and derive fiscal weeks, trading days and store grids from them.

A date dimension has one row per day regardless of sales volume, so it is the only table that is
safe to sort globally.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_format,
    explode,
    lit,
    month,
    quarter,
    row_number,
    weekday,
    weekofyear,
    year,
)

from storelens.functions.dates import (
    date_id,
    fiscal_week_reset,
    fiscal_week_running,
    holiday_flag,
    is_trading_day,
)
from storelens.operators.joins import lookup_join
from storelens.operators.sizing import repartition_by_store
from storelens.schema import WEEK

# The bank holidays of England and Wales in 2024 and 2025.
BANK_HOLIDAYS = tuple(date.fromisoformat(day) for day in """
        2024-01-01 2024-03-29 2024-04-01 2024-05-06 2024-05-27 2024-08-26 2024-12-25 2024-12-26
        2025-01-01 2025-04-18 2025-04-21 2025-05-05 2025-05-26 2025-08-25 2025-12-25 2025-12-26
    """.split())

# Minimum date range (inclusive) covered by the star and bronze calendars.
STAR_PERIOD = (date(2024, 1, 1), date(2025, 12, 31))
BRONZE_PERIOD = (date(2023, 1, 1), date(2024, 12, 30))


def star_calendar(
    spark: SparkSession,
    start: date,
    end: date,
    holidays: Collection[date] = BANK_HOLIDAYS,
) -> DataFrame:
    """Build the star schema's date dimension from ``start`` (a 1 January) through ``end``.

    Fiscal weeks reset each January.
    """
    day = col("full_date")
    return _days(spark, start, end).select(
        date_id(day).alias("date_id"),
        day,
        date_format(day, "EEEE").alias("day_of_week"),
        (weekday(day) + 1).alias("day_number"),
        weekofyear(day).alias("week_number"),
        fiscal_week_reset(day, start).alias("fiscal_week"),
        month(day).alias("month_number"),
        date_format(day, "MMMM").alias("month_name"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        (weekday(day) >= 5).alias("is_weekend"),
        holiday_flag(day, holidays).alias("is_bank_holiday"),
    )


def bronze_calendar(
    spark: SparkSession,
    start: date,
    end: date,
    holidays: Collection[date] | None = None,
) -> DataFrame:
    """Build the calendar in the source schema: running fiscal weeks, Monday as 0 and 0/1 flags."""
    day = col("full_date")
    return star_calendar(spark, start, end).select(
        col("date_id").alias("date_key"),
        day,
        "year",
        col("month_number").alias("month"),
        "month_name",
        "quarter",
        weekday(day).alias("day_of_week"),
        col("day_of_week").alias("day_name"),
        "week_number",
        fiscal_week_running(day, start).alias("fiscal_week"),
        col("year").alias("fiscal_year"),
        col("is_weekend").cast("int"),
        holiday_flag(day, holidays).cast("int").alias("is_bank_holiday"),
    )


def distinct_days(dim_date: DataFrame, *columns: str) -> DataFrame:
    """Select ``date_id`` and the given columns, deduplicated to prevent join fan-out."""
    return dim_date.select("date_id", *columns).distinct()


def day_to_week_lookup(dim_date: DataFrame) -> DataFrame:
    """Return a deduplicated lookup from ``date_id`` to year and fiscal week."""
    return distinct_days(dim_date, *WEEK)


def trading_days(dim_date: DataFrame) -> DataFrame:
    """Filter out weekends and bank holidays."""
    return dim_date.filter(is_trading_day())


def week_anchors(dim_date: DataFrame) -> DataFrame:
    """Return each fiscal week's first date key and its calendar and trading day counts."""
    return (
        distinct_days(dim_date, *WEEK, "is_weekend", "is_bank_holiday")
        .groupBy(*WEEK)
        .agg(
            F.min("date_id").alias("anchor_date_id"),
            count("*").alias("calendar_days"),
            count_if(is_trading_day()).alias("trading_days"),
        )
    )


def index_weeks(dim_date: DataFrame) -> DataFrame:
    """Assign each fiscal week a sequential ``week_index`` that continues across years."""
    weeks = dim_date.select(*WEEK).distinct()
    return weeks.withColumn("week_index", row_number().over(Window.orderBy(*WEEK)))


def store_period_grid(periods: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per store and period; ``periods`` holds days or weeks with a ``year`` column.

    Stores are repartitioned first because the output is far larger than the input. Each store is
    then exploded to one row per year and joined to the periods on ``year``.
    """
    years = periods.agg(collect_set("year")).scalar()
    store_years = repartition_by_store(stores).withColumn("year", years)
    return lookup_join(store_years.withColumn("year", explode("year")), periods, "year")


def filter_to_period(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Filter a fact table to the date range spanned by ``days``.

    Unlike a join on ``days``, this predicate is pushed down to the scan, which skips other periods.
    """
    min_date_id, max_date_id = days.agg(F.min("date_id"), F.max("date_id")).first()
    return fact.filter(col("date_id").between(min_date_id, max_date_id))


def _days(spark: SparkSession, start: date, end: date) -> DataFrame:
    day = date_add(lit(start), col("id").cast("int"))
    return spark.range((end - start).days + 1).select(day.alias("full_date"))

"""Reports for rota and floor space planning. Duplicate calendar days are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    date_sub,
    explode,
    lit,
    sequence,
    when,
)

from storelens.functions.labels import ROTA_TOLERANCE, rota_status
from storelens.functions.money import line_pence, percent, to_pounds, ratio
from storelens.operators.calendar import distinct_days, day_to_week_lookup
from storelens.operators.distinct import count_distinct_by
from storelens.operators.joins import lookup_join
from storelens.operators.quality import filter_valid_sales
from storelens.operators.ranking import rank_within
from storelens.operators.totals import join_store_attributes
from storelens.schema import STORE_WEEK, Star
from storelens.sources.scratch import checkpoint_rows

COMPARISON_WEEKS = 4


def rota_adherence(star: Star, band: tuple[float, float] = ROTA_TOLERANCE) -> DataFrame:
    """Compare worked and scheduled hours per store-week, costing the variance at base rates.

    This distinguishes planned from unplanned overspend. Bookings with null scheduled or worked
    hours are excluded.
    """
    overrun = col("hours_worked") - col("hours_scheduled")
    weeks = (
        lookup_join(
            star.fact_labour.filter(overrun.isNotNull()),
            day_to_week_lookup(star.dim_date),
            "date_id",
        )
        .groupBy(*STORE_WEEK)
        .agg(
            count("*").alias("booking_count"),
            F.sum("hours_scheduled").alias("hours_scheduled"),
            F.sum("hours_worked").alias("hours_worked"),
            F.round(F.sum(overrun * col("hourly_rate")), 2).alias("overrun_gbp"),
        )
    )
    return join_store_attributes(weeks, star.dim_store).withColumns(
        {
            "adherence_pct": F.round(percent("hours_worked", "hours_scheduled"), 1),
            "rota_status": rota_status(ratio("hours_worked", "hours_scheduled"), band),
        }
    )


def bank_holiday_effect(star: Star) -> DataFrame:
    """Compare valid sales with a same-store baseline for each region and bank holiday.

    A store's baseline is its mean sales on the same weekday over the previous four weeks,
    ignoring holidays and days with no sales. Stores missing either figure are excluded.
    """
    weeks_before = col("weeks_before")
    is_holiday = weeks_before == 0
    week_bit = call_function("shiftleft", lit(1), weeks_before)
    days = checkpoint_rows(_comparison_days(star.dim_date))
    store_sales = (
        lookup_join(filter_valid_sales(star.fact_transactions), days, "date_id")
        .groupBy("store_id", "holiday")
        .agg(
            to_pounds(F.sum(when(is_holiday, line_pence()))).alias("sales"),
            to_pounds(F.sum(when(~is_holiday, line_pence()))).alias("earlier_sales"),
            bit_count(bit_or(when(~is_holiday, week_bit))).alias("earlier_days"),
        )
        .dropna(subset=["sales", "earlier_sales"])
    )
    uplift = col("holiday_sales") - col("usual_sales")
    return (
        join_store_attributes(store_sales, star.dim_store, "region")
        .groupBy("region", "holiday")
        .agg(
            count("*").alias("comparable_stores"),
            F.sum("sales").alias("holiday_sales"),
            F.sum(F.round(ratio("earlier_sales", "earlier_days"), 2)).alias(
                "usual_sales"
            ),
        )
        .withColumn("uplift_pct", F.round(percent(uplift, "usual_sales"), 1))
    )


def sales_density(star: Star) -> DataFrame:
    """Return valid sales per selling day per 1,000 sq ft by store-year, ranked within format.

    Stores without a positive floor area have a null density and rank last.
    """
    calendar = distinct_days(star.dim_date, "year")
    lines = lookup_join(filter_valid_sales(star.fact_transactions), calendar, "date_id")
    yearly_totals = count_distinct_by(
        lines, ["store_id", "year"], "date_id", "selling_days", pence=line_pence()
    )
    area = when(col("store_size_sqft") > 0, col("store_size_sqft"))
    density = ratio(to_pounds("pence") * 1000, area * col("selling_days"))
    densities = join_store_attributes(
        yearly_totals, star.dim_store, "store_format", "store_size_sqft"
    ).select(
        "store_id",
        "year",
        "store_format",
        "selling_days",
        to_pounds("pence").alias("net_sales"),
        F.round(density, 2).alias("density_gbp"),
    )
    return rank_within(
        densities, ["store_format", "year"], "density_gbp", "format_rank"
    )


def _comparison_days(dim_date: DataFrame) -> DataFrame:
    """Map each ``holiday`` to its own date key and the non-holiday dates ``weeks_before`` it."""
    days = distinct_days(dim_date, "full_date", "is_bank_holiday")
    return (
        days.filter("is_bank_holiday")
        .select(
            col("full_date").alias("holiday"),
            explode(sequence(lit(0), lit(COMPARISON_WEEKS))).alias("weeks_before"),
        )
        .withColumn("full_date", date_sub("holiday", col("weeks_before") * 7))
        .join(days, "full_date")
        .filter("weeks_before = 0 OR NOT is_bank_holiday")
        .select("date_id", "holiday", "weeks_before")
    )

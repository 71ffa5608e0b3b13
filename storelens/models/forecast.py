"""Forecast each store's weekly sales for labour planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from storelens.functions.money import ratio
from storelens.operators.calendar import week_anchors, day_to_week_lookup
from storelens.operators.joins import lookup_join
from storelens.operators.quality import filter_valid_sales
from storelens.operators.totals import store_week_totals, join_store_attributes
from storelens.schema import STORE_WEEK, WEEK, Star
from storelens.sources.scratch import checkpoint_rows


def weekly_sales_forecast(
    star: Star, year: int, last_week: int, horizon: int = 8, baseline_weeks: int = 12
) -> DataFrame:
    """Forecast the ``horizon`` weeks of ``year`` after ``last_week``, using only earlier data.

        forecast = lines per day x seasonal uplift x days in the week x value per line

    Line counts are far less volatile than revenue, so the level is the store's lines per day over
    the last ``baseline_weeks`` weeks, while value per line is averaged over a full year. The uplift
    is the chain-wide change from the same baseline weeks in prior years, or 1 without history.

    Stores with sales in the baseline period get one row per forecast week. Each row includes that
    period's mean weekly sales as ``baseline_sales`` and, when available, ``actual_sales``, so every
    run also serves as a backtest.
    """
    week = col("fiscal_week")
    in_forecast_year = col("year") == year
    in_baseline = week.between(last_week - baseline_weeks + 1, last_week)
    in_trailing_year = col("year") == when(week <= last_week, year).otherwise(year - 1)

    week_lengths = week_anchors(star.dim_date).select(*WEEK, "calendar_days")
    totals = store_week_totals(
        day_to_week_lookup(star.dim_date.filter(col("year") <= year)),
        sales=filter_valid_sales(star.fact_transactions),
    )
    store_weeks = checkpoint_rows(
        lookup_join(join_store_attributes(totals, star.dim_store), week_lengths, WEEK)
    )

    def sum_baseline(column: str) -> Column:
        return F.sum(when(in_baseline, col(column)))

    store_baselines = (
        store_weeks.filter(in_trailing_year)
        .groupBy("store_id")
        .agg(
            (sum_baseline("line_count") / sum_baseline("calendar_days")).alias(
                "daily_lines"
            ),
            (F.sum("net_sales").cast("double") / F.sum("line_count")).alias(
                "line_value"
            ),
            ratio(sum_baseline("net_sales"), count_if(in_baseline)).alias(
                "baseline_sales"
            ),
        )
        .filter("baseline_sales IS NOT NULL")
    )
    forecast_week = explode(sequence(lit(last_week + 1), lit(last_week + horizon)))
    horizon_df = store_baselines.withColumn("year", lit(year)).withColumn(
        "fiscal_week", forecast_week
    )
    uplift = _seasonal_uplift(
        store_weeks.filter(col("year") < year), in_baseline, week > last_week
    )
    actuals = store_weeks.filter(in_forecast_year & (week > last_week)).select(
        *STORE_WEEK, "net_sales"
    )

    forecast = (
        col("daily_lines") * col("uplift") * col("calendar_days") * col("line_value")
    )
    horizon_df = lookup_join(horizon_df, week_lengths, WEEK, "left")
    return (
        lookup_join(horizon_df, checkpoint_rows(uplift), "fiscal_week", "left")
        .fillna({"uplift": 1.0, "calendar_days": 7})
        .join(actuals, list(STORE_WEEK), "left")
        .select(
            *STORE_WEEK,
            F.round(forecast, 2).alias("forecast_sales"),
            "baseline_sales",
            col("net_sales").alias("actual_sales"),
        )
    )


def _seasonal_uplift(
    history_df: DataFrame, in_baseline: Column, after_cutoff: Column
) -> DataFrame:
    """Compute the ratio of actual to expected line counts for each week after the cutoff.

    Expected counts come from the same stores' baseline weeks. Each week has weight 1 and its
    adjacent weeks have weight 0.5, which reduces noise for small chains.
    """
    store_year_window = Window.partitionBy("store_id", "year")
    baseline_lines, baseline_days = (
        F.sum(when(in_baseline, col(name))).over(store_year_window)
        for name in ("line_count", "calendar_days")
    )
    weight = 1 - F.abs("offset") / 2
    return (
        history_df.withColumn(
            "expected", baseline_lines / baseline_days * col("calendar_days")
        )
        .filter(after_cutoff & col("expected").isNotNull())
        .withColumn("offset", explode(lit([-1, 0, 1])))
        .groupBy((col("fiscal_week") + col("offset")).alias("fiscal_week"))
        .agg(
            (F.sum(weight * col("line_count")) / F.sum(weight * col("expected"))).alias(
                "uplift"
            )
        )
    )

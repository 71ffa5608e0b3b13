"""Sales and labour reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import (
    availability,
    kpi,
    performance,
    planning,
    sketches,
    trade,
)
from storelens.plans import reports
from storelens.plans.extracts import write_manager_extracts
from storelens.queries.snapshot import AS_OF_DATE, cast_decimals_to_double, bronze, star
from storelens.sources.catalog import run_sql
from storelens.sources.scratch import write_scratch_table, work_folder

# Pre-aggregate per store before joining dim_store, which grows with the chain.
DEFAULT_PROMOTION_QUERY = """
    WITH store_categories AS (
        SELECT store_id, category,
               count(*) AS line_count,
               count_if(is_promotion) AS promoted_lines,
               sum(quantity * unit_price) AS net_sales,
               sum(quantity * unit_price) FILTER (WHERE is_promotion) AS promoted_sales
        FROM fact_transactions JOIN dim_product USING (product_id)
        GROUP BY store_id, category
    )
    SELECT store_format, category,
           sum(line_count) AS line_count,
           sum(promoted_lines) AS promoted_lines,
           sum(net_sales) AS net_sales,
           sum(promoted_sales) AS promoted_sales
    FROM store_categories JOIN dim_store USING (store_id)
    GROUP BY store_format, category
"""


def labour_cost_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labour cost as a share of sales per store-week, rated against the 8% to 14% band."""
    return cast_decimals_to_double(kpi.labour_cost_pct(star(spark, data_dir)))


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly net sales by store name and region, with selling days and sales per day."""
    return cast_decimals_to_double(kpi.weekly_sales(star(spark, data_dir)))


def week_on_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's weekly sales to its previous week with sales, in pounds and percent."""
    return cast_decimals_to_double(kpi.week_on_week(star(spark, data_dir)))


def category_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales, units, transactions and basket value by region and category."""
    return cast_decimals_to_double(kpi.category_region_sales(star(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty best-selling products with their rank and share of total sales."""
    return cast_decimals_to_double(kpi.top_products(star(spark, data_dir)))


def labour_period_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare labour with sales for each store over the first eight weeks of 2024."""
    return cast_decimals_to_double(kpi.labour_period_review(star(spark, data_dir)))


def kpi_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dashboard KPI reports and return their row counts and total sales."""
    return cast_decimals_to_double(
        reports.kpi_report_run(star(spark, data_dir), work_folder(spark, "kpis"))
    )


def availability_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from sales the share of each store's product range available per week."""
    return cast_decimals_to_double(availability.availability_kpi(star(spark, data_dir)))


def store_week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every store and fiscal week, zero-filled so weeks without sales appear."""
    return cast_decimals_to_double(performance.store_week_grid(star(spark, data_dir)))


def store_week_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales, labour and shrinkage per store-week, with each store's rank in its region."""
    scorecard = performance.store_week_scorecard(star(spark, data_dir))
    return cast_decimals_to_double(write_scratch_table(scorecard, "scorecard"))


def overspend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more weeks of labour overspend, with the excess cost."""
    return cast_decimals_to_double(performance.overspend_streaks(star(spark, data_dir)))


def sales_vs_target(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compare weekly bronze sales to each store's target, with the year-to-date variance."""
    feeds = bronze(spark, data_dir)
    return cast_decimals_to_double(
        performance.sales_vs_target(
            feeds.fact_transactions, feeds.dim_store, feeds.dim_date, as_of
        )
    )


def manager_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weekly sales and labour extract per manager and return the combined rows."""
    output_dir = work_folder(spark, "managers")
    return cast_decimals_to_double(
        write_manager_extracts(star(spark, data_dir), output_dir)
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monthly sales rollup by store, region and chain, with exact distinct counts."""
    return cast_decimals_to_double(
        write_scratch_table(trade.sales_rollup(star(spark, data_dir)), "rollup")
    )


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin per category and quarter, on and off promotion."""
    return cast_decimals_to_double(trade.category_margin(star(spark, data_dir)))


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line counts, units and sales by category and price band (Low, Mid, High)."""
    return cast_decimals_to_double(trade.price_band_sales(star(spark, data_dir)))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly year-on-year growth per region, excluding store openings and closures."""
    return cast_decimals_to_double(trade.like_for_like_growth(star(spark, data_dir)))


def hourly_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's hourly sales profile for weekdays and weekends, for staff scheduling."""
    return cast_decimals_to_double(trade.hourly_trade_profile(star(spark, data_dir)))


def rota_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare worked and scheduled hours per store-week, with the cost of the variance."""
    return cast_decimals_to_double(planning.rota_adherence(star(spark, data_dir)))


def bank_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's bank holiday sales with the preceding same-weekday baseline."""
    return cast_decimals_to_double(planning.bank_holiday_effect(star(spark, data_dir)))


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per 1,000 square feet by store and year, ranked within store format."""
    return cast_decimals_to_double(planning.sales_density(star(spark, data_dir)))


def sales_by_fiscal_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly bronze sales under both fiscal week definitions."""
    return cast_decimals_to_double(
        trade.sales_by_fiscal_rule(bronze(spark, data_dir).fact_transactions)
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write id sketches per region and month, then estimate distinct counts from them alone."""
    distinct_sketches = sketches.build_distinct_sketches(star(spark, data_dir))
    return sketches.approx_distinct_rollup(
        write_scratch_table(distinct_sketches, "summaries")
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper line value quantiles by category to assess the audit threshold."""
    return cast_decimals_to_double(
        sketches.approx_line_value_quantiles(star(spark, data_dir))
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product ids, including placeholders, on at least 0.5% of a region's sales lines."""
    return sketches.approx_frequent_products(star(spark, data_dir))


def adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_PROMOTION_QUERY
) -> DataFrame:
    """Run ad hoc SQL on the six star tables. Defaults to promotions by format and category."""
    return cast_decimals_to_double(run_sql(star(spark, data_dir), query))

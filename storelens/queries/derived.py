"""Calendars, labour schedules, derived columns, exports and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from storelens.operators import calendar, derive, sampling
from storelens.queries.snapshot import cast_decimals_to_double, bronze, star
from storelens.sources.csv import write_csv
from storelens.sources.scratch import work_folder


def calendar_analytic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema calendar as CSV, extended back to the year the first store opened."""
    start, end = calendar.STAR_PERIOD
    (first_year,) = (
        star(spark, data_dir).dim_store.agg(F.min(year("open_date"))).first()
    )
    start = start.replace(year=min(start.year, first_year or start.year))
    return _export_csv(calendar.star_calendar(spark, start, end), "calendar")


def calendar_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bronze calendar as CSV, extended to the latest load date."""
    start, end = calendar.BRONZE_PERIOD
    transactions = bronze(spark, data_dir).fact_transactions
    (last_load_date,) = transactions.agg(F.max("load_timestamp").cast("date")).first()
    return _export_csv(
        calendar.bronze_calendar(spark, start, max(end, last_load_date or end)),
        "calendar",
    )


def sales_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales history as CSV in the till layout."""
    tables = star(spark, data_dir)
    sales_lines = derive.to_till_layout(tables.fact_transactions, tables.dim_date)
    return cast_decimals_to_double(_export_csv(sales_lines, "sales"))


def labour_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive planned staff hours per store-day from floor area."""
    tables = star(spark, data_dir)
    return cast_decimals_to_double(
        derive.labour_schedule(tables.dim_date, tables.dim_store)
    )


def labour_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labour record's cost (hours * rate), full shifts and variance from pay."""
    return cast_decimals_to_double(
        derive.labour_costing(star(spark, data_dir).fact_labour)
    )


def shrinkage_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units lost in each incident from its value and the product's cost."""
    tables = star(spark, data_dir)
    return cast_decimals_to_double(
        derive.shrinkage_units(tables.fact_shrinkage, tables.dim_product)
    )


def sample_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 200,000 sales lines, or all if there are fewer."""
    sales_lines = star(spark, data_dir).fact_transactions
    return cast_decimals_to_double(
        sampling.sample_cap(sales_lines, serial_id="transaction_id")
    )


def _export_csv(rows: DataFrame, export_name: str) -> DataFrame:
    """Write the DataFrame as CSV and return it, which is cheaper than reading the files back."""
    write_csv(rows, work_folder(rows.sparkSession, export_name))
    return rows

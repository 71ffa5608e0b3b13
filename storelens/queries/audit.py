"""Data quality checks, diagnostic queries and basic data profiling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import consistency, diagnostics, profile, quality
from storelens.plans import reports
from storelens.queries.snapshot import (
    STAR_END,
    AS_OF_DATE,
    cast_decimals_to_double,
    bronze,
    star,
)
from storelens.sources.scratch import work_folder


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the four columns required by the KPIs."""
    return cast_decimals_to_double(quality.dq_nulls(star(spark, data_dir)))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned fact rows with no matching store, product or date."""
    return quality.dq_orphans(star(spark, data_dir))


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows for the three keys that should be unique."""
    return quality.dq_duplicates(star(spark, data_dir))


def dq_impossible_values(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Check for invalid prices, quantities and labour costs, future sales and oversized lines."""
    return quality.dq_impossible_values(star(spark, data_dir), as_of)


def dq_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive trading days more than one day apart, including normal weekend gaps."""
    return quality.dq_date_gaps(star(spark, data_dir).dim_date)


def dq_date_gaps_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between trading days where a date is missing from the date dimension."""
    return quality.dq_date_gaps_corrected(star(spark, data_dir).dim_date)


def dq_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's days with sales to the weekdays in the date dimension."""
    return cast_decimals_to_double(quality.dq_store_coverage(star(spark, data_dir)))


def dq_store_coverage_corrected(
    spark: SparkSession, data_dir: str, period_end: date = STAR_END
) -> DataFrame:
    """Compute each store's weekday sales coverage in the loaded period, flagged below 90%."""
    return cast_decimals_to_double(
        quality.dq_store_coverage_corrected(star(spark, data_dir), period_end)
    )


def dq_labour_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days with labour outside 3% to 25% of sales, counting labour once per line."""
    return cast_decimals_to_double(quality.dq_labour_sanity(star(spark, data_dir)))


def dq_labour_sanity_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days whose actual labour cost is outside 3% to 25% of sales."""
    return cast_decimals_to_double(
        quality.dq_labour_sanity_corrected(star(spark, data_dir))
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight control totals for a load."""
    return cast_decimals_to_double(quality.dq_summary(star(spark, data_dir)))


def quality_audit_run(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Write the eight audit reports and return one pass/fail row for each."""
    return reports.quality_audit_run(
        star(spark, data_dir), work_folder(spark, "audit"), as_of
    )


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys with the affected row counts and amounts."""
    return cast_decimals_to_double(diagnostics.dq_orphan_keys(star(spark, data_dir)))


def dq_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify repeated transaction ids as duplicates or conflicts, with the overstated sales."""
    return cast_decimals_to_double(
        diagnostics.dq_duplicate_ids(star(spark, data_dir).fact_transactions)
    )


def dq_transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing transaction ids."""
    return consistency.dq_transaction_id_gaps(star(spark, data_dir).fact_transactions)


def dq_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region, category and cause labels that differ only in case or whitespace padding."""
    return consistency.dq_label_variants(star(spark, data_dir))


def dq_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices paid that are over three times or under a third of the product's median."""
    return cast_decimals_to_double(consistency.dq_price_outliers(star(spark, data_dir)))


def dq_double_booked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shrinkage incidents duplicated under a new id, with the overstated loss."""
    incidents = star(spark, data_dir).fact_shrinkage
    return cast_decimals_to_double(consistency.dq_double_booked_incidents(incidents))


def store_feed_outages(
    spark: SparkSession, data_dir: str, period_end: date = STAR_END
) -> DataFrame:
    """Classify consecutive trading days without sales as feed failures or closures by payroll."""
    return diagnostics.store_feed_outages(star(spark, data_dir), period_end)


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile KPI totals with raw sales, accounting for dropped and duplicated lines."""
    return cast_decimals_to_double(
        diagnostics.sales_reconciliation(star(spark, data_dir))
    )


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's ingestion lag and frequency of incorrect till totals."""
    return cast_decimals_to_double(
        diagnostics.bronze_load_audit(bronze(spark, data_dir).fact_transactions)
    )


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, coverage, total value and date range of the sales data."""
    return cast_decimals_to_double(
        profile.profile_overview(star(spark, data_dir).fact_transactions)
    )


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and mean of price, quantity and line value."""
    return cast_decimals_to_double(
        profile.profile_values(star(spark, data_dir).fact_transactions)
    )


def profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales in pounds and in millions, with the mean line value."""
    return cast_decimals_to_double(
        profile.profile_totals(star(spark, data_dir).fact_transactions)
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six star schema tables."""
    return profile.table_row_counts(star(spark, data_dir))

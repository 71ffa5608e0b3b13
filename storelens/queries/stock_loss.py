"""Shrinkage (stock loss) reports and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import anomalies, shrinkage
from storelens.plans import reports
from storelens.queries.snapshot import cast_decimals_to_double, star
from storelens.sources.scratch import work_folder


def weekly_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shrinkage value, units and incident count per store-week."""
    return cast_decimals_to_double(shrinkage.weekly_shrinkage(star(spark, data_dir)))


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store-week with its prior twelve-week shrinkage mean and standard deviation."""
    weekly = shrinkage.weekly_shrinkage(star(spark, data_dir))
    return cast_decimals_to_double(anomalies.rolling_baseline(weekly))


def rolling_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign alert levels to store-weeks with shrinkage far above or below the prior 12 weeks."""
    return cast_decimals_to_double(
        anomalies.rolling_zscore_alerts(star(spark, data_dir))
    )


def static_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign alert levels to store-weeks with shrinkage far above the store's all-time baseline."""
    return cast_decimals_to_double(
        anomalies.static_zscore_alerts(star(spark, data_dir))
    )


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count static z-score alerts, in total and by level."""
    return anomalies.alert_counts(anomalies.static_zscore_alerts(star(spark, data_dir)))


def alert_cause_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-shrinkage alert with its top cause and product by value, for triage."""
    return cast_decimals_to_double(
        anomalies.alert_cause_drilldown(star(spark, data_dir))
    )


def shrinkage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained high shrinkage using cumulative weekly z-scores."""
    weekly = shrinkage.weekly_shrinkage(star(spark, data_dir))
    return cast_decimals_to_double(anomalies.shrinkage_drift(weekly))


def clipped_shrinkage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's baseline weekly shrinkage, excluding critical weeks."""
    weekly = shrinkage.weekly_shrinkage(star(spark, data_dir))
    return anomalies.clipped_shrinkage_baseline(weekly)


def shrinkage_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shrinkage by region, cause and month, ranked within each region."""
    return cast_decimals_to_double(shrinkage.shrinkage_by_cause(star(spark, data_dir)))


def shrinkage_pct_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shrinkage as a percentage of sales per store-day, flagged above 1.5%."""
    return cast_decimals_to_double(
        shrinkage.shrinkage_pct_of_sales(star(spark, data_dir))
    )


def shrinkage_pct_of_sales_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shrinkage as a percentage of sales per store-week, unbiased by weekly recording."""
    return cast_decimals_to_double(
        shrinkage.shrinkage_pct_of_sales_corrected(star(spark, data_dir))
    )


def product_loss_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's shrinkage relative to its sales, ranked within its category."""
    return cast_decimals_to_double(shrinkage.product_loss_rate(star(spark, data_dir)))


def shrinkage_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert, cause and loss rate reports; return row counts and shrinkage by label."""
    output_dir = work_folder(spark, "shrinkage")
    return cast_decimals_to_double(
        reports.shrinkage_report_run(star(spark, data_dir), output_dir)
    )

"""Queries that fit models to the star schema tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storelens.models import (
    causes,
    forecast,
    labour_hours,
    outliers,
    peers,
    seasonality,
)
from storelens.operators import performance
from storelens.queries.snapshot import STAR_END, cast_decimals_to_double, star


def seasonal_factor_fit(
    spark: SparkSession, data_dir: str, period_end: date = STAR_END
) -> DataFrame:
    """Fit store, month and weekday factors to daily sales, unbiased by closures and outages."""
    return seasonality.seasonal_factor_fit(star(spark, data_dir), period_end)


def store_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four peer groups by category sales mix."""
    return peers.store_peer_groups(star(spark, data_dir))


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each store's labour and shrinkage rates against peers with a similar sales mix."""
    tables = star(spark, data_dir)
    return cast_decimals_to_double(
        performance.peer_benchmark(tables, peers.store_peer_groups(tables))
    )


def weekly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and backtest each store's sales for weeks 45 to 52 of 2024 using earlier weeks."""
    tables = star(spark, data_dir)
    return cast_decimals_to_double(
        forecast.weekly_sales_forecast(tables, year=2024, last_week=44)
    )


def labour_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model staff hours from sales, line counts and weekends for each store format."""
    return labour_hours.labour_hours_model(star(spark, data_dir))


def shrinkage_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict causes for incidents that are unlabelled or not dated before July 2024."""
    return causes.shrinkage_cause_classifier(
        star(spark, data_dir), train_before=date(2024, 7, 1)
    )


def store_week_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score per store-week from sales, labour and shrinkage."""
    return cast_decimals_to_double(
        outliers.store_week_outlier_model(star(spark, data_dir))
    )

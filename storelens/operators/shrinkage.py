"""Stock loss (shrinkage) by week, cause and product, and as a percentage of sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from storelens.functions.labels import SHRINKAGE_BENCHMARK, benchmark_status
from storelens.functions.money import (
    decimal_literal,
    money_sum,
    net_sales,
    zero_if_null,
    percent,
    ratio,
)
from storelens.operators.calendar import day_to_week_lookup
from storelens.operators.joins import lookup_join
from storelens.operators.ranking import rank_within
from storelens.operators.totals import (
    store_day_totals,
    store_week_totals,
    join_store_attributes,
)
from storelens.schema import WEEK, Star


def weekly_shrinkage(star: Star) -> DataFrame:
    """Sum value, units and incidents per store-week. A day counts once per calendar row."""
    weekly_df = store_week_totals(star.dim_date, loss=star.fact_shrinkage)
    return join_store_attributes(
        weekly_df, star.dim_store, "store_name", "region"
    ).select(
        "fiscal_week",
        "year",
        "store_id",
        "store_name",
        "region",
        "shrinkage_value",
        "shrinkage_units",
        "incident_count",
    )


def shrinkage_by_cause(star: Star) -> DataFrame:
    """Sum shrinkage by region, cause and month, ranked per region across all causes and months."""
    month_cols = ("month_number", "month_name", "year")
    incidents_df = lookup_join(
        star.fact_shrinkage, star.dim_store.select("store_id", "region"), "store_id"
    )
    incidents_df = lookup_join(
        incidents_df, star.dim_date.select("date_id", *month_cols), "date_id"
    )
    total_shrinkage = money_sum("shrinkage_value")
    causes_df = incidents_df.groupBy("region", "cause_code", *month_cols).agg(
        count("*").alias("incident_count"),
        total_shrinkage.alias("total_shrinkage_gbp"),
        F.round(ratio(total_shrinkage, count("shrinkage_value")), 2).alias(
            "avg_per_incident_gbp"
        ),
    )
    return rank_within(causes_df, ["region"], "total_shrinkage_gbp", "rank_by_region")


def shrinkage_pct_of_sales(
    star: Star, threshold: float = SHRINKAGE_BENCHMARK
) -> DataFrame:
    """Compute shrinkage as a percentage of sales for each store-day that has both.

    A store-day appears once per matching calendar row. Booking a week's shrinkage on one day
    overstates the rate about sevenfold; ``shrinkage_pct_of_sales_corrected`` avoids this.
    """
    daily_df = store_day_totals(sales=star.fact_transactions, loss=star.fact_shrinkage)
    daily_df = daily_df.filter("line_count > 0 AND incident_count > 0")
    daily_df = lookup_join(
        daily_df, star.dim_date.select("date_id", "fiscal_week"), "date_id"
    )
    return join_store_attributes(
        daily_df, star.dim_store, "store_name", "region"
    ).select(
        "store_id",
        "date_id",
        "store_name",
        "region",
        "fiscal_week",
        *_loss_rate(threshold),
    )


def shrinkage_pct_of_sales_corrected(
    star: Star, threshold: float = SHRINKAGE_BENCHMARK
) -> DataFrame:
    """Compute shrinkage as a percentage of sales for each store-week that has both, on any day."""
    weekly_df = store_week_totals(
        day_to_week_lookup(star.dim_date),
        sales=star.fact_transactions,
        loss=star.fact_shrinkage,
    ).filter("line_count > 0 AND incident_count > 0")
    return join_store_attributes(
        weekly_df, star.dim_store, "store_name", "region"
    ).select("store_id", "store_name", "region", *WEEK, *_loss_rate(threshold))


def product_loss_rate(star: Star, threshold: float = SHRINKAGE_BENCHMARK) -> DataFrame:
    """Compute the shrinkage rate of each ``dim_product`` row, ranked by value lost per category."""
    sales_df = star.fact_transactions.groupBy("product_id").agg(
        net_sales().alias("net_sales")
    )
    shrinkage_df = star.fact_shrinkage.groupBy("product_id").agg(
        money_sum("shrinkage_value").alias("shrinkage_gbp"),
        count("*").alias("incident_count"),
    )
    measures = ("net_sales", "shrinkage_gbp", "incident_count")
    shrinkage_pct = when(col("net_sales") > 0, percent("shrinkage_gbp", "net_sales"))
    products_df = (
        star.dim_product.select("product_id", "category")
        .join(sales_df, "product_id", "left")
        .join(shrinkage_df, "product_id", "left")
        .withColumns({name: zero_if_null(name) for name in measures})
        .withColumn("shrinkage_pct", shrinkage_pct)
        .withColumn(
            "above_benchmark",
            coalesce(shrinkage_pct > decimal_literal(threshold) * 100, lit(False)),
        )
    )
    return rank_within(products_df, ["category"], "shrinkage_gbp", "category_rank")


def _loss_rate(threshold: float) -> list[Column]:
    shrinkage_ratio = ratio("shrinkage_value", "net_sales")
    return [
        col("net_sales"),
        col("shrinkage_value").alias("shrinkage_gbp"),
        F.round(percent("shrinkage_value", "net_sales"), 3).alias("shrinkage_pct"),
        benchmark_status(shrinkage_ratio, threshold).alias("benchmark_status"),
    ]

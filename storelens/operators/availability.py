"""Estimate on-shelf availability from sales, since the star schema has no stock levels.

Store-level sales are too sparse to assess most products individually. Product demand is therefore
estimated chain-wide, and each store is scored on its whole product range: the demand for the
products it sold, relative to what its traffic would be expected to cover if fully stocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    exp,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    log,
    sequence,
    sort_array,
    struct,
)

from storelens.functions.money import integer_divide
from storelens.operators.calendar import index_weeks, day_to_week_lookup
from storelens.operators.joins import lookup_join
from storelens.operators.totals import join_store_attributes
from storelens.schema import STORE_WEEK, WEEK, Star
from storelens.sources.scratch import checkpoint_rows

# Demand is measured in lines per this many store-weeks so it can be stored as an integer.
DEMAND_SCALE = 10**6
# Products are grouped into log-scale demand buckets about 10% wide, a few hundred at most.
BANDS_PER_E_FOLD = 10
TRAFFIC_STEPS = 4


def availability_kpi(star: Star, window_weeks: int = 4) -> DataFrame:
    """Estimate the share of the product range available in each store-week with sales.

    The range includes every product in ``dim_product`` from its first sale in any store until it
    is marked as discontinued, so a prolonged stock-out keeps lowering the score. Products are
    weighted by demand. All metrics cover the last ``window_weeks`` weeks, including the current:

    line_count, products_sold   the store's number of sales lines and of distinct products sold
    sold_pct                    the share of the range sold at least once
    availability_pct            sold_pct over the share expected if fully stocked, capped at 100
    """
    days = day_to_week_lookup(star.dim_date).withColumn(
        "week_index", dense_rank().over(Window.orderBy(*WEEK))
    )
    active_products = star.dim_product.filter("is_active IS NOT FALSE").select(
        "product_id"
    )
    lines = lookup_join(
        star.fact_transactions.filter("quantity > 0"),
        active_products,
        "product_id",
        "left_semi",
    )
    by_week = lookup_join(lines, days, "date_id").groupBy(
        "store_id", "product_id", "week_index"
    )
    weekly_sales = checkpoint_rows(
        join_store_attributes(by_week.agg(count("*").alias("lines")), star.dim_store)
    )

    products = checkpoint_rows(_estimate_demand(weekly_sales))
    weeks = index_weeks(star.dim_date)
    rolling_sales = _recent_sales(
        lookup_join(weekly_sales, products, "product_id"), window_weeks
    )
    sold_demand = col("sold_demand")
    # Stock-outs also reduce traffic, so each iteration first adjusts the line count for lost sales.
    availability = aggregate(
        sequence(lit(1), lit(TRAFFIC_STEPS)),
        lit(1.0),
        lambda share, _: least(
            sold_demand / _expected_covered_demand(col("line_count") / share), lit(1.0)
        ),
    )
    return lookup_join(
        rolling_sales,
        checkpoint_rows(_product_range_by_week(products, weeks)),
        "week_index",
    ).select(
        *STORE_WEEK,
        "line_count",
        "products_sold",
        expr("round(100 * sold_demand / range_demand, 1)").alias("sold_pct"),
        F.round(100 * availability, 1).alias("availability_pct"),
    )


def _expected_covered_demand(line_count: Column) -> Column:
    """Return the expected total demand of products sold at least once in ``line_count`` lines."""

    def add_bucket(acc: Column, bucket: Column) -> Column:
        lines_per_product = (
            line_count * (bucket["demand"] / bucket["products"]) / col("range_demand")
        )
        return acc + bucket["demand"] * (1 - exp(-lines_per_product))

    return aggregate("bands", lit(0.0), add_bucket)


def _estimate_demand(weekly_sales: DataFrame) -> DataFrame:
    """Return each product's first sales week and chain-wide demand in scaled lines per store-week.

    Weeks after its last sale are excluded so that a long stock-out does not dilute the estimate.
    """
    exposure = (
        weekly_sales.groupBy(col("week_index").alias("last_week"))
        .agg(count_distinct("store_id").alias("stores"))
        .withColumn("store_weeks", F.sum("stores").over(Window.orderBy("last_week")))
    )
    products = weekly_sales.groupBy("product_id").agg(
        F.min("week_index").alias("first_week"),
        F.max("week_index").alias("last_week"),
        F.sum("lines").alias("lines"),
    )
    demand = integer_divide(col("lines") * DEMAND_SCALE, col("store_weeks")) + 1
    with_exposure = lookup_join(products, checkpoint_rows(exposure), "last_week")
    return with_exposure.select("product_id", "first_week", demand.alias("demand"))


def _product_range_by_week(products: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return each week's total demand and demand buckets for all products launched to date."""
    bucket = floor(log("demand") * BANDS_PER_E_FOLD).alias("band")
    weeks_from_launch = sequence("first_week", weeks.agg(F.max("week_index")).scalar())
    return (
        products.groupBy("first_week", bucket)
        .agg(F.sum("demand").alias("demand"), count("*").alias("products"))
        .withColumn("weeks", weeks_from_launch)
        .withColumn("week_index", explode("weeks"))
        .groupBy("week_index", "band")
        .agg(F.sum("demand").alias("demand"), F.sum("products").alias("products"))
        .groupBy("week_index")
        .agg(
            F.sum("demand").alias("range_demand"),
            sort_array(collect_list(struct("demand", "products"))).alias("bands"),
        )
        .join(weeks, "week_index")
    )


def _recent_sales(weekly_sales: DataFrame, window_weeks: int) -> DataFrame:
    """Compute rolling line count, distinct products and demand for each store-week with sales.

    Each sale emits a positive delta for its product, then a negative one when it leaves the
    window or the product sells again. A running sum of the deltas needs no rows for unsold products.
    """
    week = col("week_index")
    next_sale_week = lead(week).over(
        Window.partitionBy("store_id", "product_id").orderBy(week)
    )
    deltas = weekly_sales.withColumn(
        "until", least(next_sale_week, week + window_weeks)
    ).selectExpr(
        "store_id",
        "stack(2, week_index, lines, 1, demand, until, 0L, -1, -demand) "
        "AS (week_index, lines, products, demand)",
    )
    store_window = Window.partitionBy("store_id").orderBy(week)
    rolling_totals = {
        "line_count": F.sum("lines").over(
            store_window.rangeBetween(1 - window_weeks, 0)
        ),
        "products_sold": F.sum("products").over(store_window),
        "sold_demand": F.sum("demand").over(store_window),
    }
    totals = (F.sum(name).alias(name) for name in ("lines", "products", "demand"))
    return (
        deltas.groupBy("store_id", week)
        .agg(*totals)
        .withColumns(rolling_totals)
        .filter("lines > 0")
    )

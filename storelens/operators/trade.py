"""Chain sales reports by month, category, price band and hour, plus year-over-year growth.

Duplicate sales lines are counted, but duplicate calendar days are deduplicated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
    year,
)

from storelens.functions.dates import fiscal_week_reset, fiscal_week_running
from storelens.functions.labels import PRICE_BAND_THRESHOLDS, price_band
from storelens.functions.money import (
    line_pence,
    net_sales,
    zero_if_null,
    to_pence,
    percent,
    to_pounds,
)
from storelens.operators.calendar import (
    BRONZE_PERIOD,
    STAR_PERIOD,
    distinct_days,
    day_to_week_lookup,
)
from storelens.operators.distinct import bitmap_cardinality, bitmap_position
from storelens.operators.joins import lookup_join
from storelens.operators.totals import store_week_totals, join_store_attributes
from storelens.schema import WEEK, Star

_MONTH = ("year", "month_number")


def sales_rollup(star: Star) -> DataFrame:
    """Roll up monthly sales by store, region and chain, with exact distinct counts.

    A single scan aggregates each store-month into bitmaps of transaction and product IDs. Store
    counts are bitmap cardinalities; higher levels first OR matching bitmap words across stores.
    """
    word_keys = [*_MONTH, "id_word", "product_word"]
    is_store_level = grouping("store_id") == 0
    level = (
        when(is_store_level, "STORE")
        .when(grouping("region") == 0, "REGION")
        .otherwise("CHAIN")
    )

    def count_distinct(bits_col: str) -> Column:
        return when(is_store_level, bitmap_cardinality(bits_col)).otherwise(
            zero_if_null(bit_count(bit_or(bits_col)))
        )

    regions = star.dim_store.select("store_id", "region")
    return (
        lookup_join(_store_month_bitmaps(star), regions, "store_id")
        .groupingSets(
            [word_keys, [*word_keys, "region"], [*_MONTH, "region", "store_id"]],
            *word_keys,
            "region",
            "store_id",
        )
        .agg(
            level.alias("level"),
            count_distinct("id_bits").alias("transactions"),
            count_distinct("product_bits").alias("products"),
            *(F.sum(metric).alias(metric) for metric in ("lines", "pence")),
        )
        .groupBy("level", "region", "store_id", *_MONTH)
        .agg(
            F.sum("lines").alias("line_count"),
            to_pounds(F.sum("pence")).alias("net_sales"),
            *(F.sum(metric).alias(metric) for metric in ("transactions", "products")),
        )
    )


def category_margin(star: Star) -> DataFrame:
    """Compute gross margin by category, quarter and promotion status.

    Products with a null unit cost are included in sales but excluded from the margin.
    """
    priced_lines = star.fact_transactions.filter(
        "quantity IS NOT NULL AND unit_price IS NOT NULL"
    )
    is_promoted = coalesce("is_promotion", lit(False)).alias("promoted")
    costed_pence = when(col("unit_cost").isNotNull(), col("pence"))
    return (
        lookup_join(
            priced_lines, distinct_days(star.dim_date, "year", "quarter"), "date_id"
        )
        .groupBy("product_id", "year", "quarter", is_promoted)
        .agg(F.sum(line_pence()).alias("pence"), F.sum("quantity").alias("units"))
        .join(star.dim_product, "product_id")
        .groupBy("category", "year", "quarter", "promoted")
        .agg(
            to_pounds(F.sum("pence")).alias("net_sales"),
            to_pounds(zero_if_null(F.sum(costed_pence))).alias("costed_sales"),
            to_pounds(zero_if_null(F.sum(col("units") * to_pence("unit_cost")))).alias(
                "cost_of_goods"
            ),
        )
        .withColumn("gross_margin", col("costed_sales") - col("cost_of_goods"))
        .withColumn("margin_pct", percent("gross_margin", "costed_sales"))
    )


def price_band_sales(
    star: Star, thresholds: tuple[float, float] = PRICE_BAND_THRESHOLDS
) -> DataFrame:
    """Total lines, units and sales by category (null for unknown products) and price band."""
    return (
        star.fact_transactions.withColumn(
            "price_band", price_band(col("unit_price"), thresholds)
        )
        .groupBy("product_id", "price_band")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_pence()).alias("pence"),
        )
        .join(star.dim_product, "product_id", "left")
        .groupBy("category", "price_band")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units_sold"),
            to_pounds(F.sum("pence")).alias("net_sales"),
        )
    )


def like_for_like_growth(star: Star) -> DataFrame:
    """Compute year-over-year growth by region for stores with sales in that week of both years."""
    weekly_sales = store_week_totals(
        day_to_week_lookup(star.dim_date), sales=star.fact_transactions
    )
    prior_year_window = (
        Window.partitionBy("store_id", "fiscal_week")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    comparable_weeks = (
        weekly_sales.filter("net_sales > 0")
        .withColumn("prior", F.max("net_sales").over(prior_year_window))
        .filter("prior IS NOT NULL")
    )
    growth = col("net_sales") - col("prior_year_sales")
    return (
        join_store_attributes(comparable_weeks, star.dim_store, "region")
        .groupBy("region", *WEEK)
        .agg(
            count("*").alias("comparable_stores"),
            F.sum("net_sales").alias("net_sales"),
            F.sum("prior").alias("prior_year_sales"),
        )
        .withColumn("growth_pct", percent(growth, "prior_year_sales"))
    )


def hourly_trade_profile(star: Star) -> DataFrame:
    """Aggregate hourly sales per store for weekdays and weekends.

    The hour with the most lines is flagged as the peak; ties go to the earliest hour.
    """
    valid_hour_lines = star.fact_transactions.filter(
        "transaction_hour BETWEEN 0 AND 23"
    )
    hourly_sales = (
        lookup_join(
            valid_hour_lines, distinct_days(star.dim_date, "is_weekend"), "date_id"
        )
        .groupBy("store_id", "is_weekend", "transaction_hour")
        .agg(count("*").alias("line_count"), net_sales().alias("net_sales"))
    )
    day_type_window = Window.partitionBy("store_id", "is_weekend")
    peak_window = day_type_window.orderBy(desc("line_count"), "transaction_hour")
    return join_store_attributes(hourly_sales, star.dim_store).withColumns(
        {
            "line_share": col("line_count") / F.sum("line_count").over(day_type_window),
            "is_peak": row_number().over(peak_window) == 1,
        }
    )


def sales_by_fiscal_rule(
    feed: DataFrame,
    reset_start: date = STAR_PERIOD[0],
    running_start: date = BRONZE_PERIOD[0],
) -> DataFrame:
    """Total dated sales lines by week under both fiscal week rules, without a date dimension."""
    transaction_date = col("transaction_date")
    rule_structs = [
        struct(
            lit(name).alias("week_rule"),
            lit(start).alias("start"),
            week_fn(transaction_date, start).alias("fiscal_week"),
        )
        for name, week_fn, start in (
            ("RESET", fiscal_week_reset, reset_start),
            ("RUNNING", fiscal_week_running, running_start),
        )
    ]
    return (
        feed.groupBy(transaction_date)
        .agg(count("*").alias("lines"), F.sum(line_pence()).alias("pence"))
        .select("*", inline(array(*rule_structs)))
        .filter(transaction_date >= col("start"))
        .groupBy("week_rule", year(transaction_date).alias("year"), "fiscal_week")
        .agg(
            F.min(transaction_date).alias("first_date"),
            F.max(transaction_date).alias("last_date"),
            F.sum("lines").alias("line_count"),
            to_pounds(F.sum("pence")).alias("net_sales"),
        )
    )


def _store_month_bitmaps(star: Star) -> DataFrame:
    """Build transaction and product ID bitmaps per store-month, with one row per bitmap word.

    The product rows also carry the month's line counts and sales in pence.
    """
    store_month_keys = ["store_id", *_MONTH]
    lines = lookup_join(
        star.fact_transactions, distinct_days(star.dim_date, *_MONTH), "date_id"
    )
    id_word, id_bit = bitmap_position(lines, "transaction_id")
    product_word, product_bit = bitmap_position(lines, "product_id")
    is_product_row = grouping("id_word") == 1
    return (
        lines.withColumns(
            {"id_word": id_word, "product_word": product_word, "pence": line_pence()}
        )
        .groupingSets(
            [[*store_month_keys, "id_word"], [*store_month_keys, "product_word"]],
            *store_month_keys,
            "id_word",
            "product_word",
        )
        .agg(
            when(~is_product_row, bit_or(id_bit)).alias("id_bits"),
            when(is_product_row, bit_or(product_bit)).alias("product_bits"),
            when(is_product_row, count("*")).alias("lines"),
            when(is_product_row, F.sum("pence")).alias("pence"),
        )
    )

"""The core sales and labour KPIs.

These reports do not clean the star schema: duplicate rows are counted, duplicate calendar days
fan out their facts, and a fact row is dropped only if it has no match in a required dimension.
Run the audit first, or read the reports from the gold layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    col,
    desc,
    first,
    grouping,
    lag,
    lit,
    rank,
)

from storelens.functions.labels import LABOUR_TARGET, labour_status
from storelens.functions.money import line_pence, percent, to_pounds, ratio
from storelens.operators.calendar import filter_to_period
from storelens.operators.distinct import (
    build_bitmaps,
    bitmap_cardinality,
    count_distinct_by,
)
from storelens.operators.joins import lookup_join, encode_labels
from storelens.operators.totals import store_week_totals, join_store_attributes
from storelens.schema import STORE_WEEK, WEEK, Star
from storelens.sources.scratch import staged


def weekly_sales(star: Star) -> DataFrame:
    """Return weekly sales, selling days and average sales per selling day.

    Stores with the same name in the same region are aggregated together.
    """
    return _weekly_sales(_selling_days(star), star.dim_store)


def labour_cost_pct(star: Star, band: tuple[float, float] = LABOUR_TARGET) -> DataFrame:
    """Return labour cost as a percentage of sales for each store-week in both fact tables."""
    weeks = store_week_totals(
        star.dim_date, sales=star.fact_transactions, labour=star.fact_labour
    )
    staffed_weeks = weeks.filter("line_count > 0 AND booking_count > 0")
    return _labour_cost_pct(staffed_weeks, star.dim_store, band)


def labour_period_review(
    star: Star,
    year: int = 2024,
    max_week: int = 8,
    band: tuple[float, float] = LABOUR_TARGET,
) -> DataFrame:
    """Return ``labour_cost_pct`` for a year up to ``max_week``, reading only that period."""
    period = star.dim_date.filter(
        (col("year") == year) & (col("fiscal_week") <= max_week)
    )
    filtered_star = star.with_tables(
        dim_date=period,
        fact_transactions=filter_to_period(star.fact_transactions, period),
        fact_labour=filter_to_period(star.fact_labour, period),
    )
    return labour_cost_pct(filtered_star, band).select(
        "store_id",
        "fiscal_week",
        "store_name",
        "region",
        col("net_sales").alias("net_sales_gbp"),
        col("labour_cost").alias("labour_cost_gbp"),
        col("labour_cost_pct").alias("labour_pct"),
        col("labour_status").alias("status"),
    )


def week_on_week(star: Star) -> DataFrame:
    """Compare each store's weekly sales with its previous selling week, across year boundaries."""
    weeks = store_week_totals(star.dim_date, sales=star.fact_transactions)
    return _week_on_week(weeks, star.dim_store)


@contextmanager
def weekly_reports(star: Star) -> Iterator[dict[str, DataFrame]]:
    """Yield the three weekly reports by name, sharing one sales scan while the context is open."""
    with staged(_selling_days(star)) as selling_days:
        sales = selling_days.groupBy(*STORE_WEEK).agg(
            to_pounds(F.sum("pence")).alias("net_sales")
        )
        labour = store_week_totals(star.dim_date, labour=star.fact_labour)
        staffed_weeks = sales.join(labour, list(STORE_WEEK))
        yield {
            "weekly_sales": _weekly_sales(selling_days, star.dim_store),
            "labour_cost_pct": _labour_cost_pct(
                staffed_weeks, star.dim_store, LABOUR_TARGET
            ),
            "week_on_week": _week_on_week(sales, star.dim_store),
        }


def category_region_sales(star: Star) -> DataFrame:
    """Return monthly sales, units, distinct transactions and basket value by region and category."""
    month_cols = ("month_number", "month_name", "year")
    dimensions = {
        "region_code": (star.dim_store, "store_id", ["region"]),
        "category_code": (star.dim_product, "product_id", ["category"]),
        "month_code": (star.dim_date, "date_id", month_cols),
    }
    lines, label_lookups = star.fact_transactions, {}
    for code, (dimension, key, labels) in dimensions.items():
        encoded_dim = encode_labels(dimension, key, labels, code)
        lines = lookup_join(lines, encoded_dim.select(key, code), key)
        label_lookups[code] = encoded_dim.drop(key).distinct()

    sums = {"pence": line_pence(), "units_sold": col("quantity")}
    totals = count_distinct_by(
        lines, list(dimensions), "transaction_id", "transactions", **sums
    )
    for code, lookup in label_lookups.items():
        totals = totals.join(lookup, code)
    return totals.select(
        "region",
        "category",
        *month_cols,
        to_pounds("pence").alias("net_sales"),
        "units_sold",
        "transactions",
        F.round(ratio(to_pounds("pence"), "transactions"), 2).alias("avg_basket_value"),
    )


def top_products(star: Star, n: int = 20) -> DataFrame:
    """Return the top ``n`` products by sales, grouped by name, with their share of total sales.

    The grand total includes unknown products. It is sorted first as an extra row in the top-n,
    so sales are scanned once and only ``n + 1`` rows are ranked.
    """
    product_cols = ("product_name", "category", "subcategory")
    products = star.dim_product.select(
        "product_id", *product_cols, lit(True).alias("listed")
    )
    sort_order = [desc("total_sales"), *map(asc_nulls_last, product_cols)]
    top_n_with_total = (
        star.fact_transactions.groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_pence()).alias("pence"))
        .join(products, "product_id", "left")
        .groupingSets([["listed", *product_cols], []], "listed", *product_cols)
        .agg(
            F.sum("units").alias("total_units"),
            to_pounds(F.sum("pence")).alias("total_sales"),
            (grouping("listed") == 1).alias("is_total"),
        )
        .filter(col("is_total") | col("listed"))
        .orderBy(desc("is_total"), *sort_order)
        .limit(n + 1)
    )
    rank_window = Window.orderBy(desc("is_total"), desc("total_sales"))
    share = percent("total_sales", first("total_sales").over(rank_window))
    return (
        top_n_with_total.withColumns(
            {
                "sales_rank": rank().over(rank_window) - 1,
                "pct_of_total_sales": F.round(share, 2),
            }
        )
        .filter("NOT is_total")
        .drop("listed", "is_total")
    )


def _selling_days(star: Star) -> DataFrame:
    """Build a bitmap of selling days per store-week, with sales in pence."""
    lines = lookup_join(
        star.fact_transactions, star.dim_date.select("date_id", *WEEK), "date_id"
    )
    return build_bitmaps(lines, STORE_WEEK, "date_id", pence=line_pence())


def _weekly_sales(selling_days: DataFrame, dim_store: DataFrame) -> DataFrame:
    group_cols = ("fiscal_week", "year", "store_name", "region")
    return (
        join_store_attributes(selling_days, dim_store, "store_name", "region")
        .groupBy(*group_cols, "word")
        .agg(bit_or("bits").alias("bits"), F.sum("pence").alias("pence"))
        .groupBy(*group_cols)
        .agg(
            to_pounds(F.sum("pence")).alias("net_sales"),
            bitmap_cardinality("bits").alias("trading_days"),
        )
        .withColumn("avg_daily_sales", F.round(ratio("net_sales", "trading_days"), 2))
    )


def _labour_cost_pct(
    staffed_weeks: DataFrame, dim_store: DataFrame, band: tuple[float, float]
) -> DataFrame:
    return join_store_attributes(
        staffed_weeks, dim_store, "store_name", "region"
    ).select(
        "store_id",
        "fiscal_week",
        "year",
        "store_name",
        "region",
        "net_sales",
        "labour_cost",
        F.round(percent("labour_cost", "net_sales"), 2).alias("labour_cost_pct"),
        "hours_worked",
        F.round(ratio("net_sales", "hours_worked"), 2).alias("sales_per_hour"),
        labour_status(ratio("labour_cost", "net_sales"), band).alias("labour_status"),
    )


def _week_on_week(weeks: DataFrame, dim_store: DataFrame) -> DataFrame:
    store_window = Window.partitionBy("store_id").orderBy(*WEEK)
    return (
        join_store_attributes(weeks, dim_store, "store_name")
        .select("store_id", "fiscal_week", "year", "store_name", "net_sales")
        .withColumn("prior_week_sales", lag("net_sales").over(store_window))
        .withColumn("variance_gbp", col("net_sales") - col("prior_week_sales"))
        .withColumn(
            "variance_pct", F.round(percent("variance_gbp", "prior_week_sales"), 1)
        )
    )

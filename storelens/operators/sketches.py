"""Approximate aggregations using mergeable, bounded-size sketches built before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from storelens.functions.money import line_pence, to_pounds
from storelens.operators.calendar import distinct_days
from storelens.operators.joins import lookup_join
from storelens.operators.quality import MAX_LINE_VALUE
from storelens.schema import Star

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def build_distinct_sketches(star: Star, lg_config_k: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of transaction and product ids per region and month.

    With the default size a sketch takes about 8 KB and has a standard error below 1%.
    """
    sales_df = lookup_join(
        star.fact_transactions, star.dim_store.select("store_id", "region"), "store_id"
    )
    return (
        lookup_join(
            sales_df, distinct_days(star.dim_date, "year", "month_number"), "date_id"
        )
        .groupBy("region", "year", "month_number")
        .agg(
            hll_sketch_agg("transaction_id", lg_config_k).alias("transactions"),
            hll_sketch_agg("product_id", lg_config_k).alias("products"),
        )
    )


def approx_distinct_rollup(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per region-month, region-year and year.

    Only the output of ``build_distinct_sketches`` is needed.
    """
    group_cols = ["region", "year", "month_number"]
    level = (
        when(grouping("region") == 1, "CHAIN_YEAR")
        .when(grouping("month_number") == 1, "REGION_YEAR")
        .otherwise("REGION_MONTH")
    )
    estimates = {
        f"approx_{name}": hll_sketch_estimate(hll_union_agg(name))
        for name in ("transactions", "products")
    }
    return (
        sketches_df.groupingSets(
            [group_cols, ["region", "year"], ["year"]], *group_cols
        )
        .agg(
            level.alias("level"),
            *(value.alias(name) for name, value in estimates.items()),
        )
        .select("level", *group_cols, *estimates)
    )


def approx_line_value_quantiles(
    star: Star, max_line_value: float = MAX_LINE_VALUE, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate line value quantiles per category and count the lines over the limit."""
    sales_df = star.fact_transactions.select("product_id", line_pence().alias("pence"))
    categories_df = star.dim_product.select("product_id", "category")
    quantiles = percentile_approx(
        "pence", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        lookup_join(
            sales_df.filter("pence IS NOT NULL"), categories_df, "product_id", "left"
        )
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            count_if(col("pence") > round(max_line_value * 100)).alias(
                "over_limit_lines"
            ),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {name: to_pounds(col("quantiles")[i]) for i, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_frequent_products(
    star: Star, min_support: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_support`` of a region's sales lines.

    Products missing from ``dim_product`` are included. There are no false negatives, and false
    positives are within ``max_error`` of ``min_support``. A frequent-items sketch of k counters is
    off by at most 3.5 / k of the lines, so it is sized for half of ``max_error`` and the cutoff is
    lowered by the other half.
    """
    top_k = lit(math.ceil(1 / (min_support - max_error)))
    num_counters = lit(math.ceil(7 / max_error))
    frequent_items = call_function(
        "approx_top_k", col("product_id"), top_k, num_counters
    )
    sales_df = star.fact_transactions.filter("product_id IS NOT NULL")
    return (
        lookup_join(sales_df, star.dim_store.select("store_id", "region"), "store_id")
        .groupBy("region")
        .agg(frequent_items.alias("frequent"), count("*").alias("region_lines"))
        .select(
            "region",
            inline("frequent").alias("product_id", "approx_lines"),
            "region_lines",
        )
        .filter(
            col("approx_lines") >= col("region_lines") * (min_support - max_error / 2)
        )
    )

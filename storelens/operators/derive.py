"""Derive product ids, till-format sales, labour schedules, labour costs and shrinkage units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    greatest,
    lit,
    posexplode,
    when,
)

from storelens.functions.money import (
    decimal_literal,
    line_pence,
    to_pence,
    to_pounds,
    integer_divide,
)
from storelens.functions.text import format_till_id
from storelens.operators.calendar import distinct_days, store_period_grid
from storelens.operators.joins import lookup_join
from storelens.operators.running import with_range_partition_id, with_preceding_sum
from storelens.sources.scratch import checkpoint_rows

SUBCATEGORIES = 3


def flatten_catalogue(catalogue: DataFrame, order_by: str = "category") -> DataFrame:
    """Explode each category's ``items`` array into products with consecutive ids starting at 1.

    Categories are sorted by ``order_by`` and subcategories are assigned round-robin within each.
    An array too large for one row may be split across rows ordered by a ``page`` column. Window
    functions only process the array sizes, never the items.
    """
    if "page" not in catalogue.columns:
        catalogue = catalogue.withColumn("page", lit(0))
    pages = catalogue.select("category", "page", array_size("items").alias("size"))
    categories = catalogue.groupBy("category").agg(
        F.sum(array_size("items")).alias("size"), F.min(order_by).alias("place")
    )
    size = col("size")
    page_offset = (
        F.sum(size).over(Window.partitionBy("category").orderBy("page")) - size
    )
    order = ["place", "category"]
    partitioned = checkpoint_rows(with_range_partition_id(categories, order))
    category_offsets = with_preceding_sum(
        partitioned, [], order, size, "category_start"
    )

    position = col("page_start") + col("pos")
    return (
        catalogue.select("category", "page", "items")
        .join(pages.withColumn("page_start", page_offset), ["category", "page"])
        .join(category_offsets.select("category", "category_start"), "category")
        .select("category", "category_start", "page_start", posexplode("items"))
        .select(
            (col("category_start") + position + 1).alias("product_id"),
            col("col").alias("product_name"),
            "category",
            concat("category", lit("_sub"), position % SUBCATEGORIES + 1).alias(
                "subcategory"
            ),
        )
    )


def to_till_layout(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Convert star schema sales to the till schema: ids like T00000042, date, line value, type."""
    return lookup_join(
        lines, distinct_days(dim_date, "full_date"), "date_id", "left"
    ).select(
        format_till_id(col("transaction_id")).alias("transaction_id"),
        "store_id",
        "product_id",
        col("full_date").alias("transaction_date"),
        "transaction_hour",
        "quantity",
        "unit_price",
        to_pounds(line_pence()).alias("net_sales_value"),
        lit("SALE").alias("transaction_type"),
    )


def labour_schedule(
    dim_date: DataFrame,
    dim_store: DataFrame,
    sqft_per_hour: float = 500,
    weekend_factor: float = 1.3,
) -> DataFrame:
    """Compute scheduled hours per store-day from floor area, with a weekend uplift."""
    area = col("store_size_sqft")
    store_hours = dim_store.select(
        "store_id",
        F.round(area / decimal_literal(sqft_per_hour), 1).alias("weekday"),
        F.round(
            area * decimal_literal(weekend_factor) / decimal_literal(sqft_per_hour), 1
        ).alias("weekend"),
    )
    hours = when(col("is_weekend"), col("weekend")).otherwise(col("weekday"))
    grid = store_period_grid(distinct_days(dim_date, "year", "is_weekend"), store_hours)
    return grid.select("store_id", "date_id", hours.alias("hours_scheduled"))


def labour_costing(labour: DataFrame, shift_hours: float = 8) -> DataFrame:
    """Compute each record's cost (hours x rate), whole shifts and difference from the paid cost."""
    hours = col("hours_worked")
    cost = F.round(hours * col("hourly_rate"), 2)
    shifts = greatest(integer_divide(to_pence(hours), round(shift_hours * 100)), lit(1))
    return labour.select(
        "labour_id",
        "store_id",
        "date_id",
        cost.alias("computed_cost"),
        when(hours.isNotNull(), shifts).cast("int").alias("computed_headcount"),
        (col("total_labour_cost") - cost).alias("cost_difference"),
    )


def shrinkage_units(
    incidents: DataFrame, dim_product: DataFrame, min_cost: float = 0.10
) -> DataFrame:
    """Estimate whole units lost per incident (at least 1); null if the value or cost is null."""
    cost = greatest(to_pence("unit_cost"), to_pence(decimal_literal(min_cost)))
    units = greatest(integer_divide(to_pence("shrinkage_value"), cost), lit(1))
    has_value_and_cost = (
        col("shrinkage_value").isNotNull() & col("unit_cost").isNotNull()
    )
    product_costs = dim_product.select("product_id", "unit_cost")
    return lookup_join(incidents, product_costs, "product_id", "left").select(
        "shrinkage_id",
        "product_id",
        "shrinkage_value",
        "unit_cost",
        when(has_value_and_cost, units).alias("estimated_units"),
    )

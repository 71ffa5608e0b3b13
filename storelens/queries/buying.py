"""Reports for buyers on the product range, promotions and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import merchandising
from storelens.queries.snapshot import cast_decimals_to_double, bronze, star


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on cumulative sales within its category."""
    return cast_decimals_to_double(
        merchandising.product_abc_classes(star(spark, data_dir))
    )


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price and units per line on and off promotion, with the discount."""
    return cast_decimals_to_double(
        merchandising.promotion_effect(star(spark, data_dir))
    )


def supplier_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze sales per supplier with list prices and costs."""
    feeds = bronze(spark, data_dir)
    return cast_decimals_to_double(
        merchandising.supplier_margin(feeds.fact_transactions, feeds.dim_product)
    )

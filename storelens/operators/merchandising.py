"""Merchandising reports: ABC classification, promotion effectiveness and supplier margin.

Only valid sales lines are included. They are aggregated by product before joining the product
table, so neither skewed product keys nor a large product table is a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from storelens.functions.money import (
    WIDE_MONEY,
    decimal_literal,
    line_pence,
    net_sales,
    zero_if_null,
    to_pence,
    percent,
    to_pounds,
    ratio,
)
from storelens.operators.quality import filter_valid_sales
from storelens.operators.ranking import with_cumulative_weight
from storelens.schema import Star

ABC_CUTS = (
    0.8,
    0.95,
)  # Cumulative share of category sales covered by class A, and by A plus B


def product_abc_classes(
    star: Star, thresholds: tuple[float, float] = ABC_CUTS
) -> DataFrame:
    """Classify each known product as A, B or C by cumulative share of its category's sales.

    ``ahead_pct`` is the share of products with higher sales, so ties get the same class and a
    product that crosses a threshold stays in the higher class. Products with no sales are C.
    """
    sales = filter_valid_sales(star.fact_transactions).groupBy("product_id")
    products = (
        star.dim_product.select("product_id", "category")
        .join(sales.agg(net_sales().alias("net_sales")), "product_id", "left")
        .withColumn("net_sales", zero_if_null("net_sales"))
    )
    preceding_share = when(col("net_sales") > 0, ratio("ahead", "group_total"))
    abc_class = (
        when(preceding_share < decimal_literal(thresholds[0]), "A")
        .when(preceding_share < decimal_literal(thresholds[1]), "B")
        .otherwise("C")
    )
    return with_cumulative_weight(
        products, ["category"], "net_sales", col("net_sales")
    ).select(
        *products.columns,
        F.round(percent("ahead", "group_total"), 2).alias("ahead_pct"),
        abc_class.alias("abc_class"),
    )


def promotion_effect(star: Star) -> DataFrame:
    """Compare promoted and regular sales for each known product that has both.

    ``discount_gbp`` is the promoted units' value at the mean regular price minus their sales.
    """

    def build_measures(prefix: str, condition: Column) -> list[Column]:
        line_count = count_if(condition)
        units = F.sum(when(condition, col("quantity")))
        sales = to_pounds(F.sum(when(condition, line_pence())))
        measures = {
            "units": units,
            "sales": sales,
            "price": F.round(ratio(sales, units), 2),
            "units_per_line": F.round(ratio(units, line_count), 2),
        }
        return [expr.alias(f"{prefix}_{name}") for name, expr in measures.items()]

    is_promoted = col("is_promotion").eqNullSafe(True)
    # Both values are scaled by regular units, so each measure is divided and rounded only once.
    regular_value = _multiply_as_money("regular_sales", "promoted_units")
    discount = regular_value - _multiply_as_money("promoted_sales", "regular_units")
    return (
        filter_valid_sales(star.fact_transactions)
        .groupBy("product_id")
        .agg(
            *build_measures("regular", ~is_promoted),
            *build_measures("promoted", is_promoted),
        )
        .dropna(subset=["regular_units", "promoted_units"])
        .join(star.dim_product.select("product_id", "category"), "product_id")
        .withColumn(
            "discount_gbp", F.round(ratio(discount, "regular_units", WIDE_MONEY), 2)
        )
        .withColumn(
            "discount_pct", F.round(ratio(discount, regular_value, WIDE_MONEY), 3) * 100
        )
    )


def supplier_margin(bronze_sales: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Return price realisation and margin per supplier, split by branded and own label.

    Takes the bronze sales and product tables. Products with no list price or cost are excluded.
    """
    priced_products = bronze_products.dropna(
        subset=["unit_price", "cost_price"]
    ).select("product_id", "supplier_id", "is_own_label", "unit_price", "cost_price")

    def sum_value_at(price_col: str) -> Column:
        return to_pounds(F.sum(col("units") * to_pence(price_col)))

    margin = col("net_sales") - col("cost_of_goods")
    return (
        filter_valid_sales(bronze_sales)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_pence()).alias("pence"))
        .join(priced_products.distinct(), "product_id")
        .groupBy("supplier_id", "is_own_label")
        .agg(
            count("*").alias("products_sold"),
            sum_value_at("unit_price").alias("list_value"),
            to_pounds(F.sum("pence")).alias("net_sales"),
            sum_value_at("cost_price").alias("cost_of_goods"),
        )
        .withColumn("realised_pct", F.round(percent("net_sales", "list_value"), 1))
        .withColumn("margin_pct", F.round(percent(margin, "net_sales"), 1))
    )


def _multiply_as_money(sales_col: str, units_col: str) -> Column:
    return (col(sales_col) * col(units_col)).cast(WIDE_MONEY)

"""Track stores as a type 2 slowly changing dimension (SCD) so that history is not restated.

``valid_from`` is inclusive and ``valid_to`` is exclusive; a null bound is open-ended.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lag, lead, lit, struct, when

from storelens.functions.money import line_pence, zero_if_null, to_pounds
from storelens.operators.calendar import distinct_days
from storelens.operators.conform import DIMENSION_ATTRIBUTES
from storelens.operators.joins import lookup_join, union_all

_ATTRIBUTES = DIMENSION_ATTRIBUTES["dim_store"]


def update_store_versions(
    existing_versions: DataFrame, snapshot: DataFrame, effective_date: date
) -> DataFrame:
    """Merge a store snapshot, conformed to the star schema, that is valid from ``effective_date``.

    ``existing_versions`` is a previous result or the unversioned dimension, which is treated as
    valid from the start. A store gets a new version only if an attribute changes; stores missing
    from the snapshot keep their latest version. Snapshots must be applied in date order, and a
    second snapshot for the same date corrects the first.
    """
    distinct_stores = snapshot.select("store_id", *_ATTRIBUTES).distinct()
    new_versions = distinct_stores.withColumns(
        {"valid_from": lit(effective_date), "is_new": lit(True)}
    )
    version_window = Window.partitionBy("store_id").orderBy("valid_from", "is_new")
    attributes = struct(*_ATTRIBUTES)
    next_valid_from = lead("valid_from").over(version_window)
    return (
        union_all([existing_versions, new_versions])
        .withColumn("corrected", next_valid_from == col("valid_from"))
        .filter("corrected IS NOT TRUE")
        .withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(version_window))
        )
        .filter("changed")
        .select(
            "store_id", *_ATTRIBUTES, "valid_from", next_valid_from.alias("valid_to")
        )
    )


def region_restatement(
    lines: DataFrame, versions: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Compare monthly regional sales under historical and current store-to-region assignments.

    The difference is the restatement caused by overwriting the store dimension. Sales are
    aggregated by store-day before joining to the versions; days with no valid version are dropped.
    """
    calendar = distinct_days(dim_date, "full_date", "year", "month_number")
    daily_sales = lines.groupBy("store_id", "date_id").agg(
        F.sum(line_pence()).alias("pence")
    )
    latest_version_window = Window.partitionBy("store_id").orderBy(desc("valid_from"))
    regions = versions.select(
        "store_id",
        "valid_from",
        "valid_to",
        col("region").alias("then"),
        first("region").over(latest_version_window).alias("now"),
    )
    totals = (
        to_pounds(zero_if_null(F.sum(when(col("view") == view, col("pence"))))).alias(
            f"sales_{view}"
        )
        for view in ("then", "now")
    )
    return (
        lookup_join(daily_sales, calendar, "date_id")
        .join(regions, "store_id")
        .filter("(full_date < valid_from OR full_date >= valid_to) IS NOT TRUE")
        .unpivot(["year", "month_number", "pence"], ["then", "now"], "view", "region")
        .groupBy("region", "year", "month_number")
        .agg(*totals)
        .withColumn("restated_gbp", col("sales_now") - col("sales_then"))
    )

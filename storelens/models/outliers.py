"""Detect store-weeks that are multivariate outliers in sales, labour and shrinkage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    median,
    nvl2,
    percentile,
    signum,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from storelens.functions.money import zero_if_null
from storelens.operators.calendar import week_anchors
from storelens.operators.joins import lookup_join, union_all
from storelens.operators.performance import all_weekly_totals
from storelens.operators.totals import join_store_attributes
from storelens.schema import STORE_WEEK, WEEK, Star
from storelens.sources.scratch import checkpoint_rows

MEASURES = {"sales": "net_sales", "labour": "labour_cost", "shrinkage": "shrinkage_gbp"}

# Squared distance exceeded by under 0.5% of ordinary weeks. A Gaussian model predicts far fewer,
# but shrinkage is bursty and each store's scale is only an estimate.
OUTLIER_THRESHOLD = 25.0
# Weeks below this fraction of the chain's typical daily row count are treated as partially loaded.
MIN_LOADED_SHARE = 0.25
# Lower bound on each store's scale, so a tiny change to a constant write-off is not flagged.
MIN_SPREAD = 0.02
MAD_TO_STDDEV = 1.4826
RIDGE = 0.01


def store_week_outlier_model(
    star: Star, min_weeks: int = 8, outlier_threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score every store-week by its Mahalanobis distance from that store's baseline.

    Each measure is converted to a robust z-score after adjusting for week length, store size and
    chain-wide seasonality. The covariance of those scores is fitted, then refitted without the
    detected outliers. This also flags weeks that univariate thresholds would miss, such as labour
    rising while sales fall. ``main_measure`` is the measure with the largest absolute z-score.

    Missing sales or labour counts as zero, but shrinkage is unknown if no incident was recorded.
    Every week is returned, with null scores and outlier flag unless ``status`` is SCORED.
    INCOMPLETE marks a week with very few rows across the chain, such as one with only misdated
    records. SHORT_HISTORY marks a store with fewer than ``min_weeks`` fully loaded weeks.
    """
    totals = join_store_attributes(all_weekly_totals(star), star.dim_store)
    store_weeks = lookup_join(
        totals, week_anchors(star.dim_date), WEEK
    ).withColumnRenamed("shrinkage_value", "shrinkage_gbp")
    store_weeks = _with_loaded_flag(checkpoint_rows(store_weeks))
    levels = checkpoint_rows(_relative_levels(store_weeks.filter("is_loaded")))
    scores_df = checkpoint_rows(_robust_zscores(_deseasonalise(levels), min_weeks))

    z_scores = [col(f"{name}_z") for name in MEASURES]
    squared_distance = _squared_distance(z_scores, np.eye(len(z_scores)))
    for _ in range(2):
        inliers = scores_df.filter(squared_distance < outlier_threshold)
        squared_distance = _squared_distance(z_scores, _covariance(inliers, z_scores))

    largest_deviation = greatest(
        *(
            struct(F.abs(z).alias("size"), lit(name.upper()).alias("name"))
            for name, z in zip(MEASURES, z_scores, strict=True)
        )
    )
    scored_weeks = scores_df.withColumn("distance", squared_distance).select(
        *STORE_WEEK,
        *MEASURES.values(),
        *(F.round(f"{name}_z", 2).alias(f"{name}_z") for name in MEASURES),
        F.round(sqrt("distance"), 2).alias("outlier_score"),
        (col("distance") >= outlier_threshold).alias("is_outlier"),
        when(col("distance") >= outlier_threshold, largest_deviation["name"]).alias(
            "main_measure"
        ),
        nvl2("distance", lit("SCORED"), lit("SHORT_HISTORY")).alias("status"),
    )
    incomplete_weeks = store_weeks.filter("NOT is_loaded").select(
        *STORE_WEEK, *MEASURES.values()
    )
    return union_all(
        [scored_weeks, incomplete_weeks.withColumn("status", lit("INCOMPLETE"))]
    )


def _with_loaded_flag(store_weeks: DataFrame) -> DataFrame:
    """Add ``is_loaded``. Typical volume is row-weighted so that sparse weeks do not lower it."""
    row_count = F.sum(expr("line_count + booking_count + incident_count"))
    chain_volumes = store_weeks.groupBy(*WEEK).agg(
        (row_count / F.max("calendar_days")).alias("daily")
    )
    daily_rows = col("daily")
    global_window = Window.partitionBy()
    typical_rows = F.sum(daily_rows * daily_rows).over(global_window) / F.sum(
        daily_rows
    ).over(global_window)
    load_status = chain_volumes.select(
        *WEEK, (daily_rows >= MIN_LOADED_SHARE * typical_rows).alias("is_loaded")
    )
    return lookup_join(store_weeks, checkpoint_rows(load_status), WEEK)


def _relative_levels(store_weeks: DataFrame) -> DataFrame:
    """Square-root each daily rate to reduce skewness, then divide by the store's mean magnitude."""
    store_window = Window.partitionBy("store_id")
    levels = []
    for name, column in MEASURES.items():
        amount = col(column) if name == "shrinkage" else zero_if_null(column)
        daily_amount = amount.cast("double") / col("calendar_days")
        signed_sqrt = signum(daily_amount) * sqrt(F.abs(daily_amount))
        levels.append(
            try_divide(signed_sqrt, avg(F.abs(signed_sqrt)).over(store_window)).alias(
                name
            )
        )
    return store_weeks.select(*STORE_WEEK, *MEASURES.values(), "calendar_days", *levels)


def _deseasonalise(levels: DataFrame) -> DataFrame:
    """Compute residuals relative to the chain's weekly mean, down-weighting noisier short weeks.

    Measures that are constant for a store, such as a flat weekly write-off, are not seasonally
    adjusted.
    """

    def compute_residual(name: str) -> Column:
        quartiles = percentile(name, [0.25, 0.75]).over(Window.partitionBy("store_id"))
        is_constant = size(array_distinct(quartiles)) == 1
        expected = when(is_constant, 1).otherwise(col(f"chain_{name}"))
        relative_deviation = try_divide(col(name) - expected, F.abs(expected))
        return relative_deviation * sqrt(col("calendar_days") / 7)

    seasonal_means = levels.groupBy(*WEEK).agg(
        *(avg(name).alias(f"chain_{name}") for name in MEASURES)
    )
    joined_df = lookup_join(levels, checkpoint_rows(seasonal_means), WEEK)
    return joined_df.withColumns({name: compute_residual(name) for name in MEASURES})


def _robust_zscores(residuals: DataFrame, min_weeks: int) -> DataFrame:
    """Standardise residuals using each store's median and median absolute deviation (MAD)."""
    store_window = Window.partitionBy("store_id")

    def compute_zscore(name: str) -> Column:
        scale = greatest(
            median(F.abs(name)).over(store_window) * MAD_TO_STDDEV, lit(MIN_SPREAD)
        )
        return when(
            count("*").over(store_window) >= min_weeks, zero_if_null(name) / scale
        )

    centred = {name: col(name) - median(name).over(store_window) for name in MEASURES}
    return residuals.withColumns(centred).select(
        *STORE_WEEK,
        *MEASURES.values(),
        *(compute_zscore(name).alias(f"{name}_z") for name in MEASURES),
    )


def _covariance(scores_df: DataFrame, z_scores: list[Column]) -> np.ndarray:
    """Estimate the covariance matrix of centred scores, with a ridge term to keep it invertible."""
    num_measures = len(z_scores)
    mean_products = scores_df.agg(
        *(zero_if_null(avg(a * b)) for a in z_scores for b in z_scores)
    ).first()
    return np.reshape(mean_products, (num_measures, num_measures)).round(
        9
    ) + RIDGE * np.eye(num_measures)


def _squared_distance(z_scores: list[Column], covariance: np.ndarray) -> Column:
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    components = (
        sum(z * weight for z, weight in zip(z_scores, row, strict=True))
        for row in whitening_matrix
    )
    return sum(component * component for component in components)

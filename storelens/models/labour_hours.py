"""Model daily labour hours from trading activity for each store format."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, try_divide, when

from storelens.operators.calendar import distinct_days
from storelens.operators.joins import lookup_join
from storelens.operators.quality import filter_valid_sales
from storelens.operators.totals import store_day_totals, join_store_attributes
from storelens.schema import Star

# Predictors are treated as collinear unless their correlation matrix's determinant exceeds this.
SINGULARITY_THRESHOLD = 1e-12

_COEFFICIENT_COLUMNS = {
    "thousands": "hours_per_1000_gbp",
    "lines": "hours_per_line",
    "weekend": "weekend_hours",
}
_PREDICTORS = tuple(_COEFFICIENT_COLUMNS)
_VARIABLES = (*_PREDICTORS, "hours")


def labour_hours_model(star: Star) -> DataFrame:
    """Fit an OLS regression of hours worked on sales, line count and a weekend flag, per format.

    A single aggregation computes each format's means and covariances, then Cramer's rule solves
    the normal equations within each row. Formats without a unique solution get nulls.
    """
    pairs = combinations_with_replacement(_VARIABLES, 2)
    moments = (
        _build_observations(star)
        .groupBy("store_format")
        .agg(
            count("*").alias("observations"),
            *(avg(name).alias(f"mean_{name}") for name in _VARIABLES),
            *(
                (F.min(name) < F.max(name)).alias(f"{name}_varies")
                for name in _VARIABLES
            ),
            *(covar_pop(a, b).alias(_covariance_name(a, b)) for a, b in pairs),
        )
    )

    determinant = _determinant(_PREDICTORS)
    is_solvable = lit(True)
    correlation_det = determinant
    for name in _PREDICTORS:
        is_solvable &= col(f"{name}_varies")
        correlation_det = try_divide(correlation_det, _covariance(name, name))
    is_solvable &= correlation_det > SINGULARITY_THRESHOLD

    slopes = {}
    intercept = col("mean_hours")
    explained_variance = lit(0.0)
    for name, coefficient in _COEFFICIENT_COLUMNS.items():
        numerator_cols = [
            "hours" if predictor == name else predictor for predictor in _PREDICTORS
        ]
        slopes[coefficient] = when(
            is_solvable, try_divide(_determinant(numerator_cols), determinant)
        )
        intercept -= col(coefficient) * col(f"mean_{name}")
        explained_variance += col(coefficient) * _covariance(name, "hours")
    r_squared = try_divide(explained_variance, _covariance("hours", "hours"))
    return moments.withColumns(slopes).select(
        "store_format",
        "observations",
        intercept.alias("intercept"),
        *slopes,
        when(col("hours_varies"), r_squared).alias("r_squared"),
    )


def _build_observations(star: Star) -> DataFrame:
    """Return store-days with valid sales, exactly one labour booking and positive hours worked."""
    store_days = store_day_totals(
        sales=filter_valid_sales(star.fact_transactions), labour=star.fact_labour
    )
    store_days = store_days.filter(
        "line_count > 0 AND booking_count = 1 AND hours_worked > 0"
    )
    store_days = lookup_join(
        store_days, distinct_days(star.dim_date, "is_weekend"), "date_id"
    )
    return join_store_attributes(store_days, star.dim_store, "store_format").select(
        "store_format",
        (col("net_sales").cast("double") / 1000).alias("thousands"),
        col("line_count").alias("lines"),
        col("is_weekend").cast("int").alias("weekend"),
        col("hours_worked").cast("double").alias("hours"),
    )


def _covariance_name(a: str, b: str) -> str:
    return "_by_".join(sorted((a, b)))


def _covariance(a: str, b: str) -> Column:
    return col(_covariance_name(a, b))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 cross-covariance matrix of predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, column) for column in columns] for row in _PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

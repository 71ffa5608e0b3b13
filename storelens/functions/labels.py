"""Business thresholds and status labels. Range checks use strict inequalities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from storelens.functions.money import decimal_literal

LABOUR_TARGET = (0.08, 0.14)  # target labour cost, as a share of sales
LABOUR_PLAUSIBLE_RANGE = (
    0.03,
    0.25,
)  # a share outside this range suggests a data-quality issue
ROTA_TOLERANCE = (0.95, 1.05)  # acceptable ratio of worked to scheduled hours
SHRINKAGE_BENCHMARK = 0.015  # acceptable shrinkage, as a share of sales
ALERT_LEVELS = (
    2.0,
    2.5,
    3.0,
)  # minimum weekly z-scores for elevated, high and critical alerts
PRICE_BAND_THRESHOLDS = (2, 5)  # minimum prices in pounds for the Mid and High bands


def _classify_by_range(
    share: Column, bounds: tuple[float, float], below: str, within: str, above: str
) -> Column:
    low, high = bounds
    return (
        when(share > decimal_literal(high), above)
        .when(share < decimal_literal(low), below)
        .otherwise(within)
    )


def labour_status(share: Column, bounds: tuple[float, float] = LABOUR_TARGET) -> Column:
    """Classify the unrounded labour-to-sales ratio; null maps to ON_TARGET."""
    return _classify_by_range(share, bounds, "UNDERSTAFFED", "ON_TARGET", "OVERSPEND")


def labour_plausibility(
    share: Column, bounds: tuple[float, float] = LABOUR_PLAUSIBLE_RANGE
) -> Column:
    """Flag an implausible labour-to-sales ratio; null maps to OK."""
    return _classify_by_range(share, bounds, "LABOUR_LOW", "OK", "LABOUR_HIGH")


def rota_status(share: Column, bounds: tuple[float, float] = ROTA_TOLERANCE) -> Column:
    """Classify the ratio of worked to scheduled hours; null maps to ON_ROTA."""
    return _classify_by_range(share, bounds, "UNDER_ROTA", "ON_ROTA", "OVER_ROTA")


def benchmark_status(share: Column, threshold: float = SHRINKAGE_BENCHMARK) -> Column:
    """Compare the unrounded shrinkage-to-sales ratio with the benchmark."""
    return when(share > decimal_literal(threshold), "ABOVE_THRESHOLD").otherwise(
        "WITHIN_BENCHMARK"
    )


def alert_level(
    z_score: Column, thresholds: tuple[float, float, float] = ALERT_LEVELS
) -> Column:
    """Map a z-score to an alert level; return null if it is in the normal range."""
    elevated, high, critical = (decimal_literal(threshold) for threshold in thresholds)
    return (
        when(z_score >= critical, "CRITICAL")
        .when(z_score >= high, "HIGH")
        .when(z_score >= elevated, "ELEVATED")
        .when(z_score <= -elevated, "UNUSUALLY_LOW")
    )


def price_band(
    price: Column, thresholds: tuple[float, float] = PRICE_BAND_THRESHOLDS
) -> Column:
    """Classify a price as Low, Mid or High; return null for a null price."""
    mid, high = (decimal_literal(threshold) for threshold in thresholds)
    return (
        when(price >= high, "High").when(price >= mid, "Mid").when(price < mid, "Low")
    )

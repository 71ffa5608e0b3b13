"""Decompose daily sales line counts into store, month and weekday factors."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    log,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from storelens.functions.money import zero_if_null
from storelens.operators.calendar import distinct_days
from storelens.operators.distinct import count_distinct_by
from storelens.operators.joins import lookup_join
from storelens.operators.totals import join_store_attributes
from storelens.schema import Star
from storelens.sources.scratch import checkpoint_rows
from storelens.sources.tables import create_small_df

MONTHS, WEEKDAYS = 12, 7
NUM_CELLS = MONTHS * WEEKDAYS
MAX_LOG_STEP = 4.0

# One-hot encoding of the month and weekday factors for each (month, weekday) cell.
_DESIGN_MATRIX = np.hstack(
    [
        np.repeat(np.eye(MONTHS), WEEKDAYS, axis=0),
        np.tile(np.eye(WEEKDAYS), (MONTHS, 1)),
    ]
)

_FACTOR_SCHEMA = (
    "factor_type string, factor_key bigint, observed_days bigint, observed_lines bigint, "
    "factor double"
)


def seasonal_factor_fit(
    star: Star, period_end: date, tolerance: float = 1e-9
) -> DataFrame:
    """Fit daily line counts as store factor x month factor x weekday factor.

    Only store-days with sales are used, so openings, closures and outages do not bias the
    seasonal factors. The fit iterates until fitted and observed totals match for every store,
    month and weekday. Month and weekday factors are each normalised to a mean of 1.

    Given the seasonal factors, each store factor is a closed-form ratio. That leaves a convex
    loss in the 19 seasonal factors, on which Newton's method converges quickly even if stores
    barely overlap in time. The fact table is scanned once. Each iteration then reads one row
    per store and collects 446 sums.
    """
    stores = checkpoint_rows(_cells_by_store(star, period_end))
    days, lines = (
        _sum_elementwise(stores, col(name), NUM_CELLS) for name in ("days", "lines")
    )
    observed = lines @ _DESIGN_MATRIX
    log_factors, step, best_loss = (
        np.zeros(len(observed)),
        np.zeros(len(observed)),
        np.inf,
    )
    while True:
        expected, hessian, loss = _fitted_totals(
            stores, np.exp(_DESIGN_MATRIX @ (log_factors + step))
        )
        loss -= observed @ (log_factors + step)
        if (
            loss > best_loss + tolerance * lines.sum()
        ):  # Backtrack if the loss increased
            step /= 2
            continue
        log_factors, best_loss = log_factors + step, loss
        if np.allclose(expected, observed, rtol=tolerance, atol=0):
            break
        # A small ridge term regularises the directions that the data does not constrain.
        step = np.linalg.solve(
            hessian + np.diag(1e-12 * (expected + 1)), observed - expected
        )
        step /= max(np.abs(step).max() / MAX_LOG_STEP, 1)

    month_factors, weekday_factors = (
        factors * np.count_nonzero(factors) / (factors.sum() or 1)
        for factors in np.split(np.exp(log_factors) * (observed > 0), [MONTHS])
    )
    days, lines = days.reshape(MONTHS, WEEKDAYS), lines.reshape(MONTHS, WEEKDAYS)
    exposure = _array_sum(
        _weighted_days(np.outer(month_factors, weekday_factors).ravel())
    )
    fitted = stores.withColumn("factor", col("observed_lines") / exposure)
    seasonal_rows = [
        (
            factor_type,
            int(i) + 1,
            int(days.sum(axis)[i]),
            int(lines.sum(axis)[i]),
            float(factors[i]),
        )
        for factor_type, axis, factors in (
            ("MONTH", 1, month_factors),
            ("WEEKDAY", 0, weekday_factors),
        )
        for i in np.flatnonzero(factors)
    ]
    store_factors = fitted.select(
        lit("STORE"), "store_id", "observed_days", "observed_lines", "factor"
    )
    return create_small_df(stores.sparkSession, seasonal_rows, _FACTOR_SCHEMA).union(
        store_factors
    )


def _cells_by_store(star: Star, period_end: date) -> DataFrame:
    """Return one row per store with its sales day and line counts per (month, weekday) cell."""
    cell = (col("month_number") - 1) * WEEKDAYS + col("day_number") - 1
    calendar = star.dim_date.filter(col("full_date") <= lit(period_end)).withColumn(
        "cell", cell
    )
    lines = lookup_join(
        star.fact_transactions, distinct_days(calendar, "cell"), "date_id"
    )
    cell_counts = count_distinct_by(
        lines, ["store_id", "cell"], "date_id", "days", lines=lit(1)
    )

    def collect_dense_array(name: str) -> Column:
        by_cell = map_from_entries(collect_list(struct("cell", name)))
        get_count = lambda i: zero_if_null(try_element_at(by_cell, i))
        return transform(sequence(lit(0), lit(NUM_CELLS - 1)), get_count).alias(name)

    stores = cell_counts.groupBy("store_id").agg(
        collect_dense_array("days"),
        collect_dense_array("lines"),
        F.sum("days").alias("observed_days"),
        F.sum("lines").alias("observed_lines"),
    )
    return join_store_attributes(stores, star.dim_store)


def _fitted_totals(
    stores: DataFrame, season: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return fitted line counts per seasonal factor, the Hessian and the store term of the loss."""
    lines = col("observed_lines")
    size = _DESIGN_MATRIX.shape[1]
    cells_by_factor = lit(
        [np.flatnonzero(column).tolist() for column in _DESIGN_MATRIX.T]
    )
    sum_cells = lambda indices: _array_sum(
        transform(indices, lambda i: col("cells")[i])
    )
    shares = (
        stores.withColumn("weights", _weighted_days(season))
        .withColumn("exposure", _array_sum(col("weights")))
        .withColumn(
            "cells", transform("weights", lambda weight: weight / col("exposure"))
        )
        .withColumn("seasons", transform(cells_by_factor, sum_cells))
    )
    outer_product = flatten(
        transform("seasons", lambda a: transform("seasons", lambda b: a * b))
    )
    terms = transform(
        concat("cells", outer_product, array(log("exposure"))), lambda x: x * lines
    )
    cell_totals, outer_sum, loss = np.split(
        _sum_elementwise(shares, terms, NUM_CELLS + size**2 + 1), [NUM_CELLS, -1]
    )
    hessian = _DESIGN_MATRIX.T @ (
        cell_totals[:, None] * _DESIGN_MATRIX
    ) - outer_sum.reshape(size, size)
    return cell_totals @ _DESIGN_MATRIX, hessian, loss[0]


def _weighted_days(season: np.ndarray) -> Column:
    return zip_with("days", lit(season), lambda days, weight: days * weight)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _sum_elementwise(stores: DataFrame, values: Column, size: int) -> np.ndarray:
    """Sum a fixed-size array column element-wise across all stores."""
    sums = np.zeros(size)
    for pos, total in (
        stores.select(posexplode(values)).groupBy("pos").sum("col").collect()
    ):
        sums[pos] = total
    return sums

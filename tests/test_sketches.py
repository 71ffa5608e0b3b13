"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from storelens.operators.sketches import QUANTILES
from storelens.queries import sales
from tests.support import connect_duckdb


@pytest.fixture(params=["chain", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_error_bounds(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT CASE grouping(region, month_number)
                   WHEN 0 THEN 'REGION_MONTH' WHEN 1 THEN 'REGION_YEAR' ELSE 'CHAIN_YEAR' END,
               region, year, month_number,
               count(DISTINCT transaction_id), count(DISTINCT product_id)
        FROM fact_transactions JOIN dim_date USING (date_id) JOIN dim_store USING (store_id)
        GROUP BY year, ROLLUP (region, month_number)
    """)
    exact_counts = {row[:4]: row[4:] for row in exact.fetchall()}
    estimates = sales.approx_distinct_rollup(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[4:] == pytest.approx(exact_counts[row[:4]], rel=0.05, abs=2)


def test_approx_quantiles_are_within_error_bounds(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT category, list_sort(list((quantity * unit_price)::DOUBLE))
        FROM fact_transactions LEFT JOIN dim_product USING (product_id)
        WHERE quantity * unit_price IS NOT NULL GROUP BY ALL
    """)
    values_by_category = dict(exact.fetchall())
    estimates = sales.approx_line_value_quantiles(spark, folder).collect()
    assert len(estimates) == len(values_by_category)
    for row in estimates:
        values = values_by_category[row.category]
        assert row.line_count == len(values)
        assert row.over_limit_lines == sum(value > 10_000 for value in values)
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.0005) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.0005) * len(values) - 1
            )


def test_approx_frequent_products_are_within_error_bounds(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT region, product_id, count(*), sum(count(*)) OVER (PARTITION BY region)
        FROM fact_transactions JOIN dim_store USING (store_id)
        WHERE product_id IS NOT NULL GROUP BY region, product_id
    """)
    estimates = {
        row[:2]: row for row in sales.approx_frequent_products(spark, folder).collect()
    }
    for region, product_id, line_count, region_total in exact.fetchall():
        if row := estimates.pop((region, product_id), None):
            assert (
                line_count >= 0.004 * region_total and row.region_lines == region_total
            )
            assert abs(row.approx_lines - line_count) <= 0.001 * region_total
        else:
            assert line_count < 0.005 * region_total
    assert not estimates

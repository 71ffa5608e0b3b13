"""Tests for calendars, derived columns and sampling."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from storelens.operators import calendar, derive, quality
from storelens.operators.conform import conform
from storelens.operators.sampling import sample_cap
from storelens.queries import snapshot
from tests.support import assert_rows, collect_multiset, make_star, table


def test_week_anchors_have_irregular_lengths_at_year_boundaries():
    weeks = calendar.week_anchors(make_star().dim_date)
    assert weeks.count() == 104
    assert_rows(
        weeks.filter("calendar_days <> 7"),
        "year fiscal_week anchor_date_id calendar_days trading_days",
        [
            (2024, 1, 20240101, 13, 9),
            (2024, 52, 20241229, 3, 2),
            (2025, 52, 20250101, 8, 5),
        ],
    )


def test_bronze_calendar_conforms_to_star_schema(spark):
    conformed = conform(
        calendar.bronze_calendar(spark, *calendar.STAR_PERIOD), "dim_date"
    )
    excluded_columns = ("fiscal_week", "is_bank_holiday", "fiscal_year")
    assert conformed.drop("fiscal_year").dtypes == make_star().dim_date.dtypes
    assert collect_multiset(conformed.drop(*excluded_columns)) == collect_multiset(
        make_star().dim_date.drop(*excluded_columns)
    )
    totals = conformed.selectExpr("max(fiscal_week)", "count_if(is_bank_holiday)")
    assert_rows(totals, "", [(105, 34)])


def test_star_calendar_accepts_custom_holidays(spark):
    week = (date(2030, 1, 1), date(2030, 1, 7))
    assert (
        calendar.trading_days(calendar.star_calendar(spark, *week, holidays=[])).count()
        == 5
    )
    assert (
        calendar.trading_days(calendar.star_calendar(spark, *week, week)).count() == 3
    )


def test_complete_calendar_passes_only_corrected_gap_check():
    dim_date = make_star().dim_date
    weekend_gap = ("2024-01-08", "2024-01-05", 3)
    easter_gap = ("2024-04-02", "2024-03-28", 5)
    assert {weekend_gap, easter_gap} <= set(
        collect_multiset(quality.dq_date_gaps(dim_date))
    )
    assert quality.dq_date_gaps_corrected(dim_date).isEmpty()
    gaps = quality.dq_date_gaps_corrected(dim_date.filter("date_id <> 20240110"))
    assert_rows(gaps, "", [("2024-01-11", "2024-01-09", 2)])


def test_flatten_catalogue_preserves_order():
    entries = [
        ("Tools", 1, ["Saw", None, "Saw", "Awl"]),
        ("Empty", 2, []),
        ("Paint", 3, ["Red"]),
    ]
    catalogue = table("category string, aisle int, items array<string>", rows=entries)
    assert_rows(
        derive.flatten_catalogue(catalogue, order_by="aisle"),
        "product_id product_name subcategory",
        [
            (1, "Saw", "Tools_sub1"),
            (2, None, "Tools_sub2"),
            (3, "Saw", "Tools_sub3"),
            (4, "Awl", "Tools_sub1"),
            (5, "Red", "Paint_sub1"),
        ],
    )


def test_flatten_catalogue_is_independent_of_pagination():
    unpaged_df = table(
        "category string, items array<string>",
        rows=[("b", [*"xyz"]), ("a", [*"pqrst"])],
    )
    pages = [("a", 9, [*"rst"]), ("b", 0, [*"xyz"]), ("a", -4, [*"pq"])]
    paged_df = table("category string, page int, items array<string>", rows=pages)
    assert collect_multiset(derive.flatten_catalogue(paged_df)) == collect_multiset(
        derive.flatten_catalogue(unpaged_df)
    )


def test_till_ids_are_zero_padded_without_truncation():
    expected_ids = {
        42: "T00000042",
        -42: "T-0000042",
        123456789012: "T123456789012",
        None: None,
    }
    star = make_star(fact_transactions=("transaction_id", list(zip(expected_ids))))
    lines = derive.to_till_layout(star.fact_transactions, star.dim_date)
    assert_rows(lines, "transaction_id", zip(expected_ids.values()))


def test_weekend_hours_are_rounded_once():
    star = make_star(dim_store=("store_id store_size_sqft", [(1, 2525), (2, None)]))
    friday_and_saturday = star.dim_date.filter("date_id IN (20240105, 20240106)")
    assert_rows(
        derive.labour_schedule(friday_and_saturday, star.dim_store),
        "",
        [
            (1, 20240105, 5.1),
            (1, 20240106, 6.6),
            (2, 20240105, None),
            (2, 20240106, None),
        ],
    )


def test_headcount_and_units_are_positive_integers():
    star = make_star(
        fact_labour=(
            "hours_worked hourly_rate",
            [(0.5, 11.45), (23.9, 10), (-9, 1), (None, 1)],
        ),
        dim_product=("product_id unit_cost", [(1, 0.1), (2, 0), (3, None)]),
        fact_shrinkage=(
            "product_id shrinkage_value",
            [(1, 0.3), (2, 0.79), (1, -5), (3, 1)],
        ),
    )
    assert_rows(
        derive.labour_costing(star.fact_labour),
        "computed_cost computed_headcount",
        [(5.73, 1), (239, 2), (-9, 1), (None, None)],
    )
    units = derive.shrinkage_units(star.fact_shrinkage, star.dim_product)
    assert_rows(units, "estimated_units", [(3,), (7,), (1,), (None,)])


@pytest.mark.parametrize("n", [0, 1, 59, 60, 61])
def test_sample_cap_returns_exact_row_count(n):
    df = table("a int, b int", rows=[(None, 1), (1, None), (2, 2)] * 20)
    sample = collect_multiset(sample_cap(df, n))
    assert sample.total() == min(n, 60) and sample <= collect_multiset(df)


def test_sample_cap_is_uniform_and_deterministic_with_skewed_duplicates(spark, chain):
    lines = snapshot.star(spark, chain).fact_transactions
    duplicates = make_star(
        fact_transactions=("store_id date_id", [(77, 20240102)] * 45_000)
    )
    lines = lines.union(duplicates.fact_transactions.coalesce(2))
    population = collect_multiset(lines)
    sample = collect_multiset(sample_cap(lines, 40_000))
    assert sample.total() == 40_000 and sample <= population
    assert sample == collect_multiset(sample_cap(lines.repartition(7), 40_000))
    assert sample != collect_multiset(sample_cap(lines, 40_000, seed=1))
    for column_index in map(lines.columns.index, ("date_id", "store_id", "product_id")):
        sample_counts = Counter(row[column_index] for row in sample.elements())
        for value, count in Counter(
            row[column_index] for row in population.elements()
        ).items():
            assert sample_counts[value] / 40_000 == pytest.approx(
                count / population.total(), abs=0.01
            )


def test_serial_id_option_does_not_change_sample():
    row_counts = {
        (i, 0): 1 + (i % 97 == 0) + 30 * (i % 999 == 0) for i in range(40_000)
    }
    row_counts |= {(None, 1): 500, (None, 2): 1, (5, 3): 9000}
    df = table("id long, value int", rows=Counter(row_counts).elements())
    assert collect_multiset(sample_cap(df, 2000, serial_id="id")) == collect_multiset(
        sample_cap(df, 2000)
    )

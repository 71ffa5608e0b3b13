"""Tests for the KPI, data quality and shrinkage reports against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from storelens.operators import availability, kpi, quality, shrinkage
from storelens.plans import reports
from storelens.plans.extracts import manager_extract_path, write_manager_extracts
from storelens.queries import snapshot
from storelens.sources.csv import export_tables
from tests.support import (
    assert_rows,
    collect_multiset,
    counting_rows,
    make_mini_star,
    make_star,
)


@pytest.fixture(scope="module")
def star():
    return make_mini_star()


def test_weekly_sales_includes_unknown_products(star):
    assert_rows(
        kpi.weekly_sales(star),
        "store_name fiscal_week net_sales trading_days avg_daily_sales",
        [
            ("Alpha", 1, 200, 2, 100),
            ("Alpha", 3, 300, 1, 300),
            ("Beta", 1, 500, 1, 500),
            ("Beta", 2, 0, 1, 0),
        ],
    )


def test_labour_cost_is_on_target_at_exactly_14_pct_or_zero_sales(star):
    assert_rows(
        kpi.labour_cost_pct(star),
        "store_name fiscal_week labour_cost_pct labour_status",
        [
            ("Alpha", 1, 14, "ON_TARGET"),
            ("Alpha", 3, 16, "OVERSPEND"),
            ("Beta", 1, 2.4, "UNDERSTAFFED"),
            ("Beta", 2, None, "ON_TARGET"),
        ],
    )


def test_labour_review_accepts_custom_period_and_band(star):
    review_df = kpi.labour_period_review(star, year=2024, max_week=1, band=(0.02, 0.1))
    assert_rows(
        review_df, "store_name status", [("Alpha", "OVERSPEND"), ("Beta", "ON_TARGET")]
    )


def test_week_on_week_skips_weeks_without_sales(star):
    assert_rows(
        kpi.week_on_week(star),
        "store_id fiscal_week variance_gbp variance_pct",
        [(1, 1, None, None), (1, 3, 100, 50), (2, 1, None, None), (2, 2, -500, -100)],
    )


def test_category_sales_excludes_unknown_products(star):
    assert_rows(
        kpi.category_region_sales(star).filter("region = 'South'"),
        "category net_sales transactions",
        [("Ambient", 400, 1), ("Fresh", 0, 1)],
    )


def test_top_product_shares_are_relative_to_total_sales(star):
    columns = "product_name total_units total_sales sales_rank pct_of_total_sales"
    tea = ("Tea", 110, 550, 1, 55)
    milk = ("Milk", 176, 350, 2, 35)
    assert_rows(kpi.top_products(star), columns, [tea, milk])
    assert_rows(kpi.top_products(star, n=1), columns, [tea])


def test_blocking_rules_detect_seeded_violations(star):
    results_df = quality.blocking_rules(star, as_of=date(2024, 1, 21))
    assert results_df.count() == 16
    failed_rules = (
        "transaction_product",
        "transaction_id",
        "non_positive_price",
        "future_dated",
    )
    assert_rows(
        results_df.filter("NOT passed"),
        "rule_name violations",
        [(rule, 1) for rule in failed_rules],
    )


def test_dq_checks_accept_custom_rules(star):
    nulls_df = quality.dq_nulls(star, {"dim_store": ["open_date", "region"]})
    assert_rows(nulls_df, "column_name null_pct", [("open_date", 100), ("region", 0)])
    duplicates_df = quality.dq_duplicates(star, {"region": ("dim_store", ["region"])})
    assert_rows(duplicates_df, "", [("region", 1)])


def test_coverage_includes_stores_without_sales(star):
    expected = [("Alpha", 0.6), ("Beta", 0.4), ("Gamma", 0)]
    assert_rows(quality.dq_store_coverage(star), "store_name coverage_pct", expected)


def test_only_corrected_labour_check_avoids_double_counting(star):
    columns = "store_id date_id labour_pct dq_flag"
    assert_rows(
        quality.dq_labour_sanity(star), columns, [(1, 20240102, 28, "LABOUR_HIGH")]
    )
    corrected_df = quality.dq_labour_sanity_corrected(star)
    assert_rows(corrected_df, columns, [(2, 20240102, 2.4, "LABOUR_LOW")])


def test_control_totals(star):
    assert dict(collect_multiset(quality.dq_summary(star)).keys()) == {
        "transactions": 7,
        "stores": 2,
        "products": 3,
        "days": 4,
        "net_sales_gbp": 1000,
        "avg_daily_sales_gbp": 250,
        "shrinkage_gbp": 22.5,
        "labour_cost_gbp": 100,
    }


def test_tied_shrinkage_causes_share_rank(star):
    assert_rows(
        shrinkage.shrinkage_by_cause(star),
        "region cause_code rank_by_region",
        [
            ("North", "WASTE", 1),
            ("North", "THEFT", 2),
            ("South", "THEFT", 1),
            ("South", "WASTE", 1),
        ],
    )


def test_weekly_shrinkage_rate_includes_days_without_sales(star):
    columns = "store_name shrinkage_pct benchmark_status"
    beta = ("Beta", 2.4, "ABOVE_THRESHOLD")
    daily_df = shrinkage.shrinkage_pct_of_sales(star)
    assert_rows(daily_df, columns, [("Alpha", 1.5, "WITHIN_BENCHMARK"), beta])
    weekly_df = shrinkage.shrinkage_pct_of_sales_corrected(star)
    assert_rows(weekly_df, columns, [("Alpha", 5.25, "ABOVE_THRESHOLD"), beta])


def test_availability_stays_low_after_product_range_is_halved(spark, chain):
    def get_scores_by_period(tables):
        weekly_df = availability.availability_kpi(tables).filter(
            "year = 2024 AND fiscal_week >= 27"
        )
        grouped = weekly_df.groupBy(
            expr("store_id % 3 = 0"), expr("(fiscal_week - 27) div 7")
        )
        return {row[:2]: row[2] for row in grouped.avg("availability_pct").collect()}

    baseline = snapshot.star(spark, chain)
    drop_condition = "store_id % 3 = 0 AND product_id % 2 = 0 AND date_id >= 20240601"
    reduced_df = baseline.fact_transactions.filter(f"({drop_condition}) IS NOT TRUE")
    before = get_scores_by_period(baseline)
    after = get_scores_by_period(baseline.with_tables(fact_transactions=reduced_df))
    assert len(before) == 8
    for (affected, period), score in after.items():
        score_drop = before[affected, period] - score
        assert score_drop > 15 if affected else abs(score_drop) < 2


def test_kpi_report_run_is_idempotent(spark, star, tmp_path):
    first_run = collect_multiset(reports.kpi_report_run(star, str(tmp_path)))
    assert ("weekly_sales", 4, 1000) in first_run and (
        "category_region_sales",
        4,
        900,
    ) in first_run
    assert collect_multiset(reports.kpi_report_run(star, str(tmp_path))) == first_run
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/week_on_week")
    ) == collect_multiset(kpi.week_on_week(star))


def test_sort_for_display_orders_weekly_sales(star):
    sorted_df = reports.sort_for_display("weekly_sales", kpi.weekly_sales(star))
    assert [row.net_sales for row in sorted_df.collect()] == [500, 200, 0, 300]


def test_store_review_profiles_values_and_totals_in_one_scan(spark, star, tmp_path):
    lines = ("date_id store_id quantity unit_price", [(20240102, 1, 2, 1.5)] * 20_000)
    export_tables(
        make_star(fact_transactions=lines, dim_store=star.dim_store), f"{tmp_path}/csv"
    )
    with counting_rows(spark, tmp_path) as counts:
        reports.store_review_run(spark, f"{tmp_path}/csv", str(tmp_path))
    # The other three scans are for the load, the overview and the labour review.
    assert counts["read"] // 20_000 == 4


@pytest.mark.parametrize(
    ("lines", "values", "totals"),
    [
        ([], (None,) * 6, (0, None, None, None)),
        (
            [(300, 2.5), (300, 2.5), (-1, 1), (None, 10), (900, None), (None, None)],
            (1, 10, 4, -1, 900, 499.67),
            (6, 1499, 499.67, 0.001),
        ),
    ],
)
def test_store_review_profiles_nulls_duplicates_and_empty_input(
    spark, tmp_path, lines, values, totals
):
    export_tables(
        make_star(fact_transactions=("quantity unit_price", lines)), f"{tmp_path}/csv"
    )
    reports.store_review_run(spark, f"{tmp_path}/csv", str(tmp_path))
    assert_rows(spark.read.parquet(f"{tmp_path}/reports/profile_values"), "", [values])
    assert_rows(spark.read.parquet(f"{tmp_path}/reports/profile_totals"), "", [totals])


def test_manager_extract_contains_only_currently_assigned_stores(spark, tmp_path):
    def write_extracts(*emails):
        star = make_star(
            dim_store=("store_id manager_email", list(enumerate(emails))),
            fact_labour=(
                "store_id date_id",
                [(store, 20240102) for store in range(len(emails))],
            ),
        )
        write_manager_extracts(star, str(tmp_path))

    def read_store_ids(email):
        extract_df = spark.read.parquet(
            manager_extract_path(spark, str(tmp_path), email)
        )
        return collect_multiset(extract_df, "store_id")

    # These email addresses are synthetic test data.
    write_extracts("kim@shop.example", " KIM@shop.example", "ola@shop.example", None)
    assert set(read_store_ids("Kim@Shop.Example")) == {(0,), (1,)}
    write_extracts("ola@shop.example")
    assert set(read_store_ids("ola@shop.example")) == {(0,)}
    assert len(list(tmp_path.glob("extract=*"))) == 1

"""Tests for the planning and merchandising reports against hand-calculated results."""

from __future__ import annotations

from storelens.operators import merchandising, performance, planning
from storelens.schema import BRONZE_SCHEMAS
from tests.support import assert_rows, make_mini_star, make_star, table


def test_rota_adherence_ignores_shifts_with_null_hours():
    shifts = [
        (1, 10, 10.5, 12),
        (1, None, 99, 12),
        (2, 10, 12, 11.45),
        (3, 10, 9, None),
    ]
    columns = "store_id hours_scheduled hours_worked hourly_rate date_id"
    star = make_star(
        dim_store=make_mini_star().dim_store,
        fact_labour=(columns, [(*shift, 20240102) for shift in shifts]),
    )
    assert_rows(
        planning.rota_adherence(star),
        "store_id overrun_gbp adherence_pct rota_status",
        [
            (1, 6, 105, "ON_ROTA"),
            (2, 22.9, 120, "OVER_ROTA"),
            (3, None, 90, "UNDER_ROTA"),
        ],
    )


def test_bank_holiday_effect_uses_same_store_non_holiday_baseline():
    # 6 and 27 May 2024 are holiday Mondays; 21 May is a Tuesday, and 22 April is outside the
    # lookback window for 27 May.
    sales = {
        20240527: 150,
        20240521: 999,
        20240520: 90,
        20240506: 330,
        20240429: 110,
        20240422: 10,
    }
    lines = [(1, *day, 1) for day in sales.items()] + [(2, 20240527, 500, 1)]
    star = make_star(
        dim_store=("store_id region", [(1, "North"), (2, "North")]),
        fact_transactions=("store_id date_id unit_price quantity", lines),
    )
    assert_rows(
        planning.bank_holiday_effect(star),
        "holiday comparable_stores holiday_sales usual_sales uplift_pct",
        [("2024-05-27", 1, 150, 100, 50), ("2024-05-06", 1, 330, 60, 450)],
    )


def test_sales_density_ranks_store_with_zero_floor_area_last():
    stores_df = make_star(
        dim_store=("store_id store_size_sqft", [(1, 2000), (2, 0)])
    ).dim_store
    assert_rows(
        planning.sales_density(make_mini_star().with_tables(dim_store=stores_df)),
        "store_id selling_days net_sales density_gbp format_rank",
        [(1, 3, 500, 83.33, 1), (2, 1, 500, None, 2)],
    )


def test_products_with_tied_sales_share_abc_class():
    sales = {1: 70, 2: 10, 3: 10, 4: 6, 5: 4}
    star = make_star(
        dim_product=("product_id", list(zip(range(1, 7)))),
        fact_transactions=(
            "product_id quantity unit_price",
            [(*s, 1) for s in sales.items()],
        ),
    )
    assert_rows(
        merchandising.product_abc_classes(star),
        "product_id ahead_pct abc_class",
        [
            (1, 0, "A"),
            (2, 70, "A"),
            (3, 70, "A"),
            (4, 90, "B"),
            (5, 96, "C"),
            (6, 100, "C"),
        ],
    )


def test_promotion_discount_is_relative_to_regular_price_paid():
    lines = [(1, 1, 10, False), (1, 3, 10, None), (1, 5, 8, True)]
    lines += [
        (1, -1, 8, True),
        (2, 1, 5, True),
    ]  # Invalid quantity; product with no regular sales
    star = make_star(
        dim_product=make_mini_star().dim_product,
        fact_transactions=("product_id quantity unit_price is_promotion", lines),
    )
    assert_rows(
        merchandising.promotion_effect(star),
        "regular_units_per_line promoted_units_per_line discount_gbp discount_pct",
        [(2, 5, 10, 20)],
    )


def test_duplicate_product_row_does_not_double_count_supplier_sales():
    products = [(1, 7, 10, 4), (1, 7, 10, 4), (2, 7, None, 4)]
    bronze = make_star(
        BRONZE_SCHEMAS,
        dim_product=("product_id supplier_id unit_price cost_price", products),
        fact_transactions=("product_id quantity unit_price", [(1, 2, 8), (2, 1, 50)]),
    )
    assert_rows(
        merchandising.supplier_margin(bronze.fact_transactions, bronze.dim_product),
        "supplier_id products_sold list_value net_sales realised_pct margin_pct",
        [(7, 1, 20, 16, 80, 50)],
    )


def test_peer_benchmark_excludes_store_from_its_own_peers():
    def run_benchmark(*groups):
        peers_df = table("store_id long, peer_group int", rows=groups)
        return performance.peer_benchmark(make_mini_star(), peers_df)

    columns = "store_id labour_pct peer_labour_pct shrinkage_pct peer_shrinkage_pct excess_gbp"
    expected = [(1, 15.2, 4.8, 2.1, 2.4, 50.5), (2, 4.8, 15.2, 2.4, 2.1, -50.5)]
    assert_rows(run_benchmark((1, 1), (2, 1)), columns, expected)
    assert_rows(
        run_benchmark((1, 1), (2, 2)), "peer_labour_pct excess_gbp", [(None, None)] * 2
    )


def test_monetary_values_are_rounded_only_in_final_step():
    lines = [(1, 1, 1, 1, False), (1, 1, 2, 0.5, False), (2, 1, 3000, 0.5, True)]
    lines += [(1, 2, 1, 1, False)]
    star = make_star(
        dim_product=make_mini_star().dim_product,
        fact_transactions=(
            "store_id product_id quantity unit_price is_promotion",
            lines,
        ),
        fact_labour=("store_id total_labour_cost", [(1, 1), (2, 600)]),
    )
    columns = "regular_price discount_gbp discount_pct"
    assert_rows(merchandising.promotion_effect(star), columns, [(0.67, 500, 25)])
    peers_df = table("store_id long, peer_group int", rows=[(1, 1), (2, 1)])
    benchmark_df = performance.peer_benchmark(star, peers_df)
    assert_rows(benchmark_df, "peer_labour_pct excess_gbp", [(40, -0.2), (33.33, 100)])

"""Tests for custom data quality rules and the checks that supplement the blocking rules."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from storelens.operators import consistency, quality, sizing
from storelens.operators.rules import (
    ForbiddenKeyRule,
    ForeignKeyRule,
    ForbiddenConditionRule,
    UniqueKeyRule,
    count_violations,
)
from tests.support import assert_rows, make_star, table


@pytest.mark.parametrize("broadcast_limit", [2**20, -1])
def test_counts_violations_for_each_rule_type(monkeypatch, broadcast_limit):
    monkeypatch.setattr(sizing, "DEFAULT_BROADCAST_LIMIT", broadcast_limit)
    rows = [("a", 1), ("a", 1), ("b", -1), ("c", None), (None, 2)]
    tables = {
        "full": table("code string, amount int", rows=rows),
        "empty": table("amount int"),
    }
    codes_df = table("code string", rows=[("a",), ("a",), ("c",), (None,)])
    rules = [
        ForbiddenConditionRule("own", "negative", "full", col("amount") < 0),
        ForeignKeyRule("own", "unlisted", "full", codes_df),
        ForbiddenKeyRule("own", "barred", "full", codes_df),
        UniqueKeyRule("own", "surplus", "full", ["code", "amount"]),
        ForbiddenConditionRule("own", "nothing", "empty", col("amount").isNull()),
    ]
    assert_rows(
        count_violations(tables, rules),
        "rule_name violations table_rows",
        [
            ("negative", 1, 5),
            ("unlisted", 2, 5),
            ("barred", 5, 5),
            ("surplus", 3, 5),
            ("nothing", 0, 0),
        ],
    )


def test_labour_sanity_does_not_overflow_on_high_volume_day(spark):
    def make_fact_df(row_count, *measures):
        return spark.range(row_count).selectExpr(
            "1L AS store_id", "20240102L AS date_id", *measures
        )

    star = make_star(
        fact_transactions=make_fact_df(10**6, "1 AS quantity", "1.00 AS unit_price"),
        fact_labour=make_fact_df(
            10**5, "1.0 AS hours_worked", "90000000.00 AS total_labour_cost"
        ),
    )
    assert_rows(quality.dq_labour_sanity(star), "labour_cost labour_pct", [(9e18, 9e9)])


def test_label_variants_map_to_most_frequent_spelling():
    regions = ["North", "North", "NORTH", " north", "Éire", "éire", None]
    star = make_star(dim_store=("region", list(zip(regions))))
    assert_rows(
        consistency.dq_label_variants(star),
        "spelling usual_spelling",
        [("NORTH", "North"), (" north", "North")],
    )


def test_price_outliers_are_detected_per_product():
    prices = [(1, 3)] * 5 + [
        (1, 9),
        (1, 9.01),
        (1, 1),
        (1, 0.3),
        (1, 0),
        (2, 300),
        (7, 1),
        (7, 99),
    ]
    star = make_star(
        dim_product=("product_id", [(1,), (2,)]),
        fact_transactions=("product_id unit_price", prices),
    )
    assert_rows(
        consistency.dq_price_outliers(star),
        "product_id unit_price usual_price dq_flag",
        [(1, 9.01, 3, "PRICE_HIGH"), (1, 0.3, 3, "PRICE_LOW")],
    )


def test_incidents_are_duplicates_only_if_all_details_match():
    incidents = [(1, 1, 5, None), (4, 1, 5, None), (9, 1, 5, None), (2, 1, 5, "STOLEN")]
    incidents += [(5, None, 5, None), (6, None, 5, None)]
    columns = "shrinkage_id store_id shrinkage_value cause_code date_id"
    star = make_star(
        fact_shrinkage=(columns, [(*incident, 20240102) for incident in incidents])
    )
    duplicates_df = consistency.dq_double_booked_incidents(star.fact_shrinkage)
    assert_rows(
        duplicates_df, "first_id last_id bookings overstated_gbp", [(1, 9, 3, 10)]
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_detects_id_gaps_across_bitmap_word_and_block_boundaries(kind):
    ids = [
        0,
        2,
        2,
        62,
        63,
        64,
        66,
        2**22 - 1,
        2**22,
        2**23,
        2**42 - 1,
        2**42 + 1,
        10**18 - 1,
    ]
    raw_ids = (
        [*ids, -5]
        if kind == "long"
        else [*(f"T{id_:08d}" for id_ in ids), "T-0000005", "1"]
    )
    lines_df = table(f"transaction_id {kind}", rows=zip([*raw_ids, None]))
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(ids)
        if high - low > 1
    ]
    gaps_df = consistency.dq_transaction_id_gaps(lines_df)
    assert_rows(gaps_df, "first_missing_id last_missing_id missing_ids", expected)


def test_id_gaps_distinguish_reused_and_null_ids_from_missing_rows():
    ids = [1, 2, 1, 4, None, 6, 10, 11, 11, 13, 2**30, 2**30, 2**30 + 2]
    lines = [
        *((id_, i) for i, id_ in enumerate(ids)),
        (6, 5),
    ]  # The last row is an exact duplicate
    assert_rows(
        consistency.dq_transaction_id_gaps(
            table("transaction_id long, quantity int", rows=lines)
        ),
        "first_missing_id reused_ids blank_ids unexplained_ids",
        [
            (3, 1, 0, 0),
            (5, 0, 1, 0),
            (7, 0, 0, 3),
            (12, 1, 0, 0),
            (14, 0, 0, 2**30 - 14),
            (2**30 + 1, 1, 0, 0),
        ],
    )

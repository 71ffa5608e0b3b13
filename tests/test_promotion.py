"""Tests for bronze-to-silver cleaning and the quality gate for publishing to gold."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from storelens.operators import kpi, trade
from storelens.operators.calendar import bronze_calendar
from storelens.plans import promotion
from storelens.schema import BRONZE_SCHEMAS, STAR_SCHEMAS
from storelens.sources import tables
from storelens.sources.catalog import Warehouse
from storelens.sources.files import SharedPath
from tests.support import (
    assert_rows,
    collect_multiset,
    list_parquet_files,
    make_mini_star,
    make_star,
    stopped_at,
)

TODAY = date(2025, 1, 10)
SILVER_MOVE_COUNT = 9  # Six silver tables and three quarantine tables


@pytest.fixture(scope="module")
def bronze(spark):
    return make_star(
        BRONZE_SCHEMAS,
        dim_date=bronze_calendar(spark, date(2025, 1, 1), date(2025, 1, 31)),
        dim_store=("store_id store_name", [(1, "Alpha")] * 2),
        dim_product=("product_id", [(1,)]),
        fact_transactions=(
            "transaction_id transaction_date store_id product_id quantity unit_price",
            [
                ("T1", "2025-01-02", 1, 1, 1, 100),
                ("T1", "2025-01-02", 1, 1, 1, 100),
                ("T2", "2025-01-01", 1, 1, 0, 100),
                ("T2", "2025-01-03", 1, 1, 1, 100),
                ("T3", "2025-01-11", 1, 1, 1, 100),
                ("T4", "2025-01-02", 1, None, 1, -1),
                ("T5", "2025-01-02", 9, 1, 1, None),
                (None, "2025-01-02", 1, 1, 1, 100),
            ],
        ),
        fact_labour=(
            "store_id shift_date total_labour_cost",
            [(1, "2025-01-02", 20), (1, "2025-01-02", 30), (1, "2025-01-03", 0)],
        ),
        fact_shrinkage=("store_id shrinkage_value", [(1, 2), (1, 2), (None, 2)]),
    )


@pytest.fixture(scope="module")
def root(bronze, tmp_path_factory):
    """Return the root of a warehouse whose first publish was interrupted and then retried."""
    root = tmp_path_factory.mktemp("warehouse")
    with stopped_at(tables, "move_in", call=SILVER_MOVE_COUNT + 4):
        promotion.bronze_to_gold(bronze, Warehouse(str(root)), TODAY)
    assert len(list(root.glob("gold/[!_]*"))) == 5
    promotion.bronze_to_gold(bronze, Warehouse(str(root)), TODAY)
    return root


def test_rejected_rows_are_quarantined_with_first_failed_check(spark, root):
    assert_rows(
        spark.read.parquet(f"{root}/quarantine/fact_transactions"),
        "transaction_id data_quality_flag",
        [
            ("T1", "DUPLICATE"),
            ("T2", "INVALID"),
            ("T3", "INVALID"),
            ("T4", "ORPHAN"),
            ("T5", "NULL_VALUE"),
            (None, "DUPLICATE"),
        ],
    )


@pytest.mark.parametrize("fact", ["fact_transactions", "fact_labour", "fact_shrinkage"])
def test_silver_and_quarantine_row_counts_sum_to_bronze(spark, bronze, root, fact):
    dfs = (
        spark.read.parquet(f"{root}/{layer}/{fact}")
        for layer in ("silver", "quarantine")
    )
    assert sum(df.count() for df in dfs) == bronze[fact].count()


def test_gold_matches_silver_and_supports_reports(spark, root):
    silver, gold = (
        tables.read_star(spark, f"{root}/{layer}") for layer in ("silver", "gold")
    )
    assert all(
        collect_multiset(gold[name]) == collect_multiset(silver[name])
        for name in STAR_SCHEMAS
    )
    assert dict(gold.fact_transactions.dtypes)["unit_price"] == "decimal(8,2)"
    assert_rows(kpi.labour_cost_pct(gold), "net_sales labour_cost_pct", [(200, 15)])
    assert_rows(trade.sales_rollup(gold), "transactions products", [(2, 1)] * 3)


def test_failed_quality_gate_leaves_gold_unchanged(root):
    before = list_parquet_files(root / "gold")
    result_df = promotion.gold_publish(make_mini_star(), Warehouse(str(root)), TODAY)
    assert_rows(result_df, "published", [(False,)] * 16)
    assert list_parquet_files(root / "gold") == before


@pytest.fixture
def published(spark, root, tmp_path):
    """Copy gold to an isolated warehouse and return the warehouse and each table's rows."""
    gold = tables.read_star(spark, f"{root}/gold")
    warehouse = Warehouse(str(tmp_path))
    tables.replace_tables(gold, warehouse.gold)
    return warehouse, {name: collect_multiset(df) for name, df in gold.items()}


def test_star_derived_from_gold_is_fully_published_after_interruption(spark, published):
    warehouse, before = published

    def build_updated_star():
        gold = tables.read_star(spark, warehouse.gold)
        return gold.with_tables(
            dim_store=make_star(dim_store=("store_id", [(1,), (2,)])).dim_store
        )

    with stopped_at(SharedPath, "move_to", call=3):
        promotion.gold_publish(build_updated_star(), warehouse, TODAY)
    assert_rows(
        promotion.gold_publish(build_updated_star(), warehouse, TODAY),
        "published",
        [(True,)] * 16,
    )
    gold = tables.read_star(spark, warehouse.gold)
    assert_rows(gold.dim_store, "store_id", [(1,), (2,)])
    assert all(
        collect_multiset(gold[name]) == before[name]
        for name in before
        if name != "dim_store"
    )


def test_failed_table_write_leaves_all_gold_tables_unchanged(spark, published):
    warehouse, _ = published
    gold = tables.read_star(spark, warehouse.gold)
    files = list_parquet_files(Path(warehouse.gold))
    failing_df = gold.dim_store.withColumn(
        "region", raise_error("on purpose").cast("string")
    )
    with pytest.raises(Exception, match="on purpose"):
        promotion.gold_publish(gold.with_tables(dim_store=failing_df), warehouse, TODAY)
    assert list_parquet_files(Path(warehouse.gold)) == files


def test_replace_table_tolerates_concurrent_commit_of_another_table(
    spark, tmp_path, monkeypatch
):
    with stopped_at(SharedPath, "move_to"):
        tables.replace_table(spark.range(1), f"{tmp_path}/stores")
    (ready_marker,), read_text = (
        tmp_path.glob("_draft*/_ready.json"),
        SharedPath.read_text,
    )

    def delete_marker_then_read(path):
        ready_marker.unlink()
        return read_text(path)

    monkeypatch.setattr(SharedPath, "read_text", delete_marker_then_read)
    assert_rows(
        tables.replace_table(spark.range(2), f"{tmp_path}/days"), "id", [(0,), (1,)]
    )

"""Tests for incremental updates: each change is applied exactly once, even after a job failure."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storelens.operators.versions import region_restatement, update_store_versions
from storelens.plans.quarantine import SalesQuarantine
from storelens.plans.refresh import WeeklySalesTable
from storelens.plans.upserts import History
from storelens.schema import BRONZE_SCHEMAS
from storelens.sources import scratch
from storelens.sources.files import ScratchFolder, SharedPath
from storelens.sources.revisable import JournaledTable
from tests.support import (
    assert_rows,
    collect_multiset,
    list_parquet_files,
    make_mini_star,
    make_star,
    stopped_at,
    table,
)

TOTALS_SCHEMA = "total long, month int"


def make_bronze_feed(columns, *rows, name="fact_transactions"):
    return table(BRONZE_SCHEMAS[name], columns, rows)


def add_up(parts):
    return parts.groupBy("month").agg(F.sum("total").alias("total"))


@pytest.fixture
def totals(spark, tmp_path):
    totals = JournaledTable(spark, f"{tmp_path}/totals", TOTALS_SCHEMA, "month")
    totals.seed(table(TOTALS_SCHEMA, rows=[(10, 1), (20, 2)]))
    return totals


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (SharedPath, "write_text"),
        (JournaledTable, "_install"),
        (SharedPath, "move_to"),
        (JournaledTable, "record"),
        (ScratchFolder, "remove"),
    ],
)
def test_retry_after_failure_at_any_step_applies_change_once(
    totals, tmp_path, owner, step
):
    files_before = list_parquet_files(tmp_path / "totals/month=1")
    with stopped_at(owner, step):
        totals.fold("first", table(TOTALS_SCHEMA, rows=[(1, 2), (3, 3)]), add_up)
    totals.fold("first", table(TOTALS_SCHEMA, rows=[(1, 2), (3, 3)]), add_up)
    assert_rows(totals.read(), "", [(10, 1), (21, 2), (3, 3)])
    assert list_parquet_files(tmp_path / "totals/month=1") == files_before


def test_next_write_recovers_partition_after_interrupted_overwrite(totals):
    with stopped_at(SharedPath, "move_to"):
        totals.fold("first", table(TOTALS_SCHEMA, rows=[(1, 2)]), add_up)
    assert totals.read([2]).isEmpty()
    totals.fold("second", table(TOTALS_SCHEMA, rows=[(100, 2)]), add_up)
    assert_rows(totals.read(), "", [(10, 1), (121, 2)])
    assert totals.applied() == ["first", "second", "seed"]


def test_rejects_path_traversal_in_change_name(totals):
    with pytest.raises(ValueError, match="letters, digits"):
        totals.begin("../elsewhere")


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.work_folder(spark, "anything")


def test_merge_moves_corrected_transaction_to_new_month_partition(spark, tmp_path):
    history = History(spark, str(tmp_path))
    seed_rows = [
        (1, 20240105, 1),
        (1, 20240106, 1),
        (2, 20240205, 1),
        (None, 20240205, 1),
    ]
    seed_df = make_star(
        fact_transactions=("transaction_id date_id quantity", seed_rows)
    ).fact_transactions
    history.seed("fact_transactions", seed_df)
    february_files = list_parquet_files(tmp_path / "fact_transactions/month=202402")
    updates_df = make_bronze_feed(
        "transaction_id transaction_date quantity load_timestamp",
        ("T00000001", "2024-03-09", 5, "2025-01-01"),
        ("T1", "2024-03-01", 7, "2025-01-02"),
        ("T3", None, 9, "2025-01-01"),
        ("3", None, 9, "2025-01-01"),
    )
    with stopped_at(SharedPath, "move_to"):
        history.merge_transactions(updates_df, "monday")
    for batch in ("monday", "tuesday"):
        history.seed("fact_transactions", seed_df)
        history.merge_transactions(updates_df, batch)
        assert_rows(
            spark.read.parquet(f"{tmp_path}/fact_transactions"),
            "transaction_id date_id quantity",
            [(1, 20240301, 7), (3, None, 9), *seed_rows[2:]],
        )
    assert (
        list_parquet_files(tmp_path / "fact_transactions/month=202402")
        == february_files
    )
    quarantined_df = spark.read.parquet(
        history.quarantine_path("fact_transactions", "monday")
    )
    assert_rows(quarantined_df, "transaction_id", [("3",)])


def test_labour_and_store_upserts_are_idempotent(spark, tmp_path):
    history = History(spark, str(tmp_path))
    star = make_mini_star()
    history.seed("fact_labour", star.fact_labour.filter("store_id = 2"))
    history.seed("dim_store", star.dim_store)
    payroll = [(2, "2024-01-02", None), (2, "2024-01-02", 5), (2, None, 6)]
    payroll = make_bronze_feed(
        "store_id shift_date total_labour_cost", *payroll, name="fact_labour"
    )
    stores_df = make_bronze_feed(
        "store_id store_name", (1, "Aleph"), (4, None), (4, None), name="dim_store"
    )
    for batch in ("monday", "tuesday"):
        history.upsert_labour(payroll, batch)
        history.upsert_stores(stores_df, batch)
        assert_rows(
            history.table("fact_labour").read(), "total_labour_cost", [(5,), (12,)]
        )
        assert_rows(
            history.table("dim_store").read(),
            "store_name region",
            [("Aleph", None), ("Beta", "South"), ("Gamma", "South"), (None, None)],
        )


def test_refresh_of_all_tables_can_be_retried_after_failure(spark, tmp_path):
    history = History(spark, str(tmp_path))
    initial = make_mini_star()
    feeds = make_star(
        BRONZE_SCHEMAS,
        dim_product=(
            "product_id product_name cost_price",
            [(1, "Chai", 2), (3, "Jam", 1)] * 2,
        ),
        fact_shrinkage=(
            "store_id shrinkage_date shrinkage_value",
            [(3, "2024-01-09", 4)] * 2,
        ),
    )
    with stopped_at(History, "upsert_products"):
        history.refresh(initial, feeds, "monday")
    history.refresh(initial, feeds, "monday")
    current = history.star(initial.dim_date)
    assert collect_multiset(current.fact_transactions) == collect_multiset(
        initial.fact_transactions
    )
    assert_rows(current.fact_shrinkage, "shrinkage_value", zip([1.5, 9, 6, 6, 4, 4]))
    assert_rows(
        history.table("dim_product").read(),
        "product_name unit_cost action",
        [("Chai", 2, "UPDATED"), ("Milk", None, "RETAINED"), ("Jam", 1, "INSERTED")],
    )


@pytest.mark.parametrize("step", ["revise", "record"])
def test_replay_releases_quarantined_rows_once_and_retains_known_ids(
    spark, tmp_path, step
):
    def make_dimensions(store_id, product_id):
        return table("store_id long", rows=[(store_id,)]), table(
            "product_id long", rows=[(product_id,)]
        )

    quarantine = SalesQuarantine(spark, str(tmp_path))
    sales_df = make_bronze_feed("store_id product_id", (1, 1), (2, 1), (2, 1), (2, 2))
    quarantine.admit(sales_df, *make_dimensions(1, 1), "monday")
    with stopped_at(JournaledTable, step):
        quarantine.replay(*make_dimensions(2, 1))
    quarantine.replay(*make_dimensions(2, 1))
    assert_rows(
        quarantine.held.read(), "store_id product_id held_for", [(2, 2, "BOTH")]
    )
    quarantine.admit(sales_df, *make_dimensions(1, 1), "monday")
    quarantine.replay(*make_dimensions(1, 2))
    assert quarantine.held.read().isEmpty()
    assert collect_multiset(
        quarantine.accepted.read().select(sales_df.columns)
    ) == collect_multiset(sales_df)


def test_late_arriving_sales_increment_trading_days_only_for_new_dates(tmp_path):
    star = make_mini_star()
    weekly = WeeklySalesTable(f"{tmp_path}/weeks", star.dim_date)
    weekly.seed(star.fact_transactions.filter("store_id = 1"))
    late_sales_df = make_bronze_feed(
        "store_id transaction_date quantity unit_price",
        (1, "2024-01-02", 1, 1),
        (1, "2024-01-03", 1, 1),
    )
    weekly.add(late_sales_df, "monday")
    weekly.add(late_sales_df, "monday")
    assert_rows(
        weekly.read(),
        "fiscal_week line_count net_sales trading_days refreshed",
        [(1, 5, 202, 3, True), (3, 1, 300, 1, False)],
    )


def test_store_scd2_versions_changes_and_preserves_historical_sales():
    def make_dim_store(*rows):
        return make_star(dim_store=("store_id region", rows)).dim_store

    history_df = make_dim_store((1, "North"), (2, None))
    for day, snapshot_df in (
        (8, make_dim_store((1, "Typo"), (2, None))),
        (8, make_dim_store((1, "West"), (1, "West"))),
        (22, make_dim_store((1, "East"), (3, "East"))),
        (23, make_dim_store((1, "East"))),
    ):
        history_df = update_store_versions(history_df, snapshot_df, date(2024, 1, day))
    assert_rows(
        history_df,
        "store_id region valid_from valid_to",
        [
            (1, "North", None, "2024-01-08"),
            (1, "West", "2024-01-08", "2024-01-22"),
            (1, "East", "2024-01-22", None),
            (2, None, None, None),
            (3, "East", "2024-01-22", None),
        ],
    )
    star = make_mini_star()
    assert_rows(
        region_restatement(star.fact_transactions, history_df, star.dim_date),
        "region sales_then sales_now",
        [("North", 100, 0), ("West", 100, 0), ("East", 300, 500), (None, 500, 500)],
    )


def test_iteration_keeps_only_latest_checkpoint_and_cleans_up_on_exit(spark):
    def list_staged_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("staged-*"))

    staged_before = list_staged_tables()
    df = spark.range(2)
    with scratch.iteration() as checkpoint:
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
            assert len(list_staged_tables() - staged_before) == 1
        assert_rows(df, "id", [(3,), (4,)])
    assert list_staged_tables() == staged_before

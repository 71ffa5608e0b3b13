"""Incremental updates to the star schema history from the bronze feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import versions
from storelens.operators.conform import conform
from storelens.operators.performance import weekly_costs
from storelens.plans.quarantine import SalesQuarantine
from storelens.plans.refresh import WeeklySalesTable
from storelens.plans.upserts import History, merge_summary
from storelens.queries.snapshot import (
    FEED_START,
    AS_OF_DATE,
    cast_decimals_to_double,
    bronze,
    star,
)
from storelens.sources.scratch import write_scratch_table, work_folder

_BATCH_ID = AS_OF_DATE.isoformat()


def transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sales feed into the history by id and count lines by source per store-day."""
    history = _stored_history(spark, data_dir, "fact_transactions")
    history.merge_transactions(bronze(spark, data_dir).fact_transactions, _BATCH_ID)
    return cast_decimals_to_double(
        merge_summary(history.table("fact_transactions").read())
    )


def labour_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated payroll rows into the history and return the labour records."""
    history = _stored_history(spark, data_dir, "fact_labour")
    history.upsert_labour(bronze(spark, data_dir).fact_labour, _BATCH_ID)
    measure_cols = (
        "hours_scheduled",
        "hours_worked",
        "hourly_rate",
        "total_labour_cost",
    )
    labour = history.table("fact_labour").read()
    return cast_decimals_to_double(
        labour.select("labour_id", "store_id", "date_id", *measure_cols, "action")
    )


def store_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stores from bronze, retaining closed ones; return each with its change type."""
    history = _stored_history(spark, data_dir, "dim_store")
    history.upsert_stores(bronze(spark, data_dir).dim_store, _BATCH_ID)
    return history.table("dim_store").read()


def store_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 store history, with bronze updates effective from 2025-01-01."""
    store_updates = conform(bronze(spark, data_dir).dim_store, "dim_store")
    history = versions.update_store_versions(
        star(spark, data_dir).dim_store, store_updates, FEED_START
    )
    return write_scratch_table(history, "versions")


def region_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each region's historical monthly sales due to store reassignments."""
    tables = star(spark, data_dir)
    history = store_dimension_history(spark, data_dir)
    restated_sales = versions.region_restatement(
        tables.fact_transactions, history, tables.dim_date
    )
    return cast_decimals_to_double(restated_sales)


def history_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all five feeds to the persisted star tables; return the full-history labour KPI."""
    history = History(spark, work_folder(spark, "history"))
    initial_tables = star(spark, data_dir)
    history.refresh(initial_tables, bronze(spark, data_dir), _BATCH_ID)
    return cast_decimals_to_double(weekly_costs(history.star(initial_tables.dim_date)))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sales lines with unknown dimension keys, then replay with updated dimensions."""
    tables = star(spark, data_dir)
    feeds = bronze(spark, data_dir)
    quarantine = SalesQuarantine(spark, work_folder(spark, "held"))
    quarantine.admit(
        feeds.fact_transactions, tables.dim_store, tables.dim_product, _BATCH_ID
    )
    quarantine.replay(feeds.dim_store, feeds.dim_product)
    id_cols = ("transaction_id", "store_id", "product_id")
    sale_cols = ("transaction_date", "quantity", "unit_price")
    return cast_decimals_to_double(
        quarantine.ever_held().select(*id_cols, *sale_cols, "held_for", "status")
    )


def weekly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed weekly sales from the star tables, then add the feed incrementally by load month."""
    tables = star(spark, data_dir)
    weekly_table = WeeklySalesTable(
        f"{work_folder(spark, 'refresh')}/weekly_sales", tables.dim_date
    )
    weekly_table.seed(tables.fact_transactions)
    weekly_table.add_by_load_month(bronze(spark, data_dir).fact_transactions)
    return cast_decimals_to_double(weekly_table.read())


def _stored_history(spark: SparkSession, data_dir: str, table: str) -> History:
    history = History(spark, work_folder(spark, "history"))
    history.seed(table, star(spark, data_dir)[table])
    return history

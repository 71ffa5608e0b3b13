"""Test that incremental I/O depends on batch size and stays roughly flat with 10x the history."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, date_sub, expr, format_string, greatest, lit

from storelens.functions.dates import date_id
from storelens.operators.calendar import star_calendar
from storelens.operators.joins import union_all
from storelens.plans.refresh import WeeklySalesTable
from storelens.plans.upserts import History
from storelens.schema import BRONZE_SCHEMAS, STAR_SCHEMAS
from storelens.streaming.sales import SalesLineDeduplicator
from storelens.streaming.shrinkage import ShrinkageAlerts
from tests.support import counting_rows, make_star, table

STORES, LAST_ID = 50, 10**6


def make_weekly_rows(spark, start_offset, end_offset):
    """Build one row per store per week with all transaction and shrinkage columns.

    Offsets are in weeks before 2024-03-20; ``end_offset`` is exclusive.
    """
    event_date = date_sub(lit(date(2024, 3, 20)), expr(f"int(id div {STORES} * 7)"))
    df = spark.range(start_offset * STORES, end_offset * STORES, 1, 1).select(
        (LAST_ID - col("id")).alias("transaction_id"),
        (col("id") % STORES).alias("store_id"),
        date_id(event_date).alias("date_id"),
        event_date.alias("transaction_date"),
        event_date.alias("shrinkage_date"),
        event_date.cast("timestamp_ntz").alias("load_timestamp"),
        expr("CAST(id % 7 AS decimal(10,2))").alias("shrinkage_value"),
    )
    empty_dfs = (
        table(schemas[name]).drop("transaction_id")
        for schemas in (STAR_SCHEMAS, BRONZE_SCHEMAS)
        for name in ("fact_transactions", "fact_shrinkage")
    )
    return union_all([df, *empty_dfs])


def to_bronze_feed(df, table_name="fact_transactions"):
    formatted_df = df.withColumn(
        "transaction_id", format_string("T%08d", "transaction_id")
    )
    return formatted_df.select(table(BRONZE_SCHEMAS[table_name]).columns)


def make_calendar(spark):
    return star_calendar(spark, date(2020, 1, 1), date(2024, 12, 31))


def merge_sales(spark, folder, past):
    history = History(spark, folder)
    history.seed("fact_transactions", past)
    return lambda batch: history.merge_transactions(to_bronze_feed(batch), "new")


def append_incidents(spark, folder, past):
    history = History(spark, folder)
    history.seed("fact_shrinkage", past.withColumn("date_id", lit(20240320)))
    return lambda batch: history.append_shrinkage(
        to_bronze_feed(batch, "fact_shrinkage"), "new"
    )


def drop_redeliveries(spark, folder, past):
    job = SalesLineDeduplicator(spark, folder)
    clamped_date = greatest("transaction_date", lit(date(2024, 3, 1)))
    job.apply(to_bronze_feed(past.withColumn("transaction_date", clamped_date)), "past")
    return lambda batch: job.apply(to_bronze_feed(batch), "new")


def raise_alerts(spark, folder, past):
    dimensions = make_star(
        dim_date=make_calendar(spark), dim_store=("store_id", zip(range(STORES)))
    )
    job = ShrinkageAlerts(spark, folder, dimensions)
    job.apply(past, "past")
    return lambda batch: job.apply(batch, "new")


@pytest.mark.parametrize(
    "job", [merge_sales, append_incidents, drop_redeliveries, raise_alerts]
)
def test_batch_io_is_independent_of_history_size(spark, tmp_path, job):
    io_counts = []
    for weeks in (20, 200):
        apply_batch = job(
            spark, f"{tmp_path}/{weeks}", make_weekly_rows(spark, 0, weeks)
        )
        with counting_rows(spark, tmp_path) as counts:
            apply_batch(make_weekly_rows(spark, -1, 1))
        io_counts.append(counts)
    assert io_counts[0]["written"] > 0
    assert io_counts[1] == pytest.approx(io_counts[0], rel=0.05)


def test_multi_month_backlog_is_scanned_once(spark, tmp_path):
    feed = to_bronze_feed(make_weekly_rows(spark, 0, 20)).withColumn("store_id", lit(1))
    feed.write.parquet(f"{tmp_path}/in")
    dim_date = spark.createDataFrame(make_calendar(spark).toArrow())
    weekly_sales = WeeklySalesTable(f"{tmp_path}/weeks", dim_date)
    with counting_rows(spark, tmp_path) as counts:
        weekly_sales.add_by_load_month(spark.read.parquet(f"{tmp_path}/in"))
    assert len(weekly_sales.table.applied()) == 5 and counts["read"] < 1.5 * 20 * STORES

"""Streaming jobs, backfilled from the snapshot in three batches with a restart before each."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from storelens.plans.till_ingest import TillIngest
from storelens.queries.snapshot import (
    LOAD_TIME,
    AS_OF_DATE,
    cast_decimals_to_double,
    bronze,
    star,
    read_till_lines,
)
from storelens.sources.catalog import Warehouse
from storelens.sources.scratch import work_folder
from storelens.streaming.backfill import BackfillSource, backfill
from storelens.streaming.labour import LabourRatioCheck
from storelens.streaming.sales import DailySales, SalesLineDeduplicator, QualityCounters
from storelens.streaming.shrinkage import ShrinkageAlerts
from storelens.streaming.silences import FeedGapMonitor
from storelens.streaming.tills import start_till_lines_stream


def stream_till_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each till file once on arrival; return accepted and rejected line counts per file."""
    folder = work_folder(spark, "stream")
    ingest = TillIngest(spark, Warehouse(folder))
    till_source = BackfillSource(
        read_till_lines(spark, data_dir), F.hash("file_name"), f"{folder}/landing"
    )
    backfill(
        lambda lines: start_till_lines_stream(lines, ingest, LOAD_TIME), till_source
    )
    return cast_decimals_to_double(ingest.file_report())


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream, regardless of how late duplicates arrive."""
    folder = work_folder(spark, "stream")
    job = SalesLineDeduplicator(spark, f"{folder}/lines")
    backfill(job.start, _sales_backlog(spark, data_dir, folder))
    return cast_decimals_to_double(job.read())


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sales totals per store-day, updating past days with late-arriving data."""
    folder = work_folder(spark, "stream")
    job = DailySales(spark, f"{folder}/daily_sales")
    backfill(job.start, _sales_backlog(spark, data_dir, folder))
    return cast_decimals_to_double(job.read())


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed sales lines with nulls, orphaned keys or invalid values per hour."""
    folder = work_folder(spark, "stream")
    job = QualityCounters(spark, f"{folder}/counters", bronze(spark, data_dir))
    backfill(job.start, _sales_backlog(spark, data_dir, folder))
    return job.read()


def stream_feed_silences(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Find gaps where a store's feed sent no data for two days, up to the end of ``as_of``."""
    folder = work_folder(spark, "stream")
    job = FeedGapMonitor(spark, f"{folder}/silences")
    backfill(job.start, _sales_backlog(spark, data_dir, folder))
    return job.silences(datetime.combine(as_of, time(23, 59, 59)))


def stream_labour_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously check each store-day's labour ratio using the sales and payroll streams."""
    folder = work_folder(spark, "stream")
    job = LabourRatioCheck(spark, f"{folder}/verdicts")
    payroll_source = BackfillSource(
        bronze(spark, data_dir).fact_labour, col("shift_date"), f"{folder}/payroll"
    )
    backfill(job.start, _sales_backlog(spark, data_dir, folder), payroll_source)
    return cast_decimals_to_double(job.read())


def stream_shrinkage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise, reclassify and retract rolling alerts as incidents arrive in id order."""
    tables = star(spark, data_dir)
    folder = work_folder(spark, "stream")
    job = ShrinkageAlerts(spark, folder, tables)
    backfill(
        job.start,
        BackfillSource(tables.fact_shrinkage, col("shrinkage_id"), f"{folder}/landing"),
    )
    return cast_decimals_to_double(job.read())


def _sales_backlog(spark: SparkSession, data_dir: str, folder: str) -> BackfillSource:
    transactions = bronze(spark, data_dir).fact_transactions
    return BackfillSource(transactions, col("load_timestamp"), f"{folder}/sales")

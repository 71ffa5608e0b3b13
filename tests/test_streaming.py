"""Tests for how streaming jobs handle mid-batch failures and late-arriving data."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from storelens.plans.till_ingest import TillIngest
from storelens.schema import BRONZE_SCHEMAS, STAR_SCHEMAS
from storelens.sources.catalog import Warehouse
from storelens.sources.revisable import JournaledTable
from storelens.streaming.backfill import BackfillSource
from storelens.streaming.feeds import read_file_stream
from storelens.streaming.labour import LabourRatioCheck
from storelens.streaming.sales import DailySales, SalesLineDeduplicator
from storelens.streaming.shrinkage import ShrinkageAlerts
from storelens.streaming.silences import FeedGapMonitor
from storelens.streaming.tills import start_till_folder_stream
from tests.support import TILL_HEADER, assert_rows, make_mini_star, stopped_at, table


class LandingZone:
    """A landing directory for test rows and the file stream that reads it."""

    def __init__(self, spark, folder, schema, columns):
        self.folder = str(folder)
        self.schema = schema
        self.columns = columns
        self.stream = read_file_stream(spark, self.folder, schema)

    def land(self, *rows):
        table(self.schema, self.columns, rows).write.parquet(self.folder, mode="append")


@pytest.fixture
def sales(spark, tmp_path):
    columns = "store_id transaction_date quantity unit_price load_timestamp"
    return LandingZone(
        spark, tmp_path / "sales", BRONZE_SCHEMAS["fact_transactions"], columns
    )


def test_batch_interrupted_after_write_is_not_double_counted(spark, tmp_path, sales):
    job = DailySales(spark, f"{tmp_path}/daily")
    sales.land((1, "2025-01-02", 2, 5, "2025-01-02T10:00"))
    job.start(sales.stream).awaitTermination()
    sales.land((1, "2025-01-02", 1, 1, "2025-03-09T23:59"))
    with stopped_at(JournaledTable, "record"):
        job.start(sales.stream).awaitTermination()
    job.start(sales.stream).awaitTermination()
    assert_rows(job.read(), "", [(1, "2025-01-02", 2, 3, 11, "2025-03-09")])


def test_replayed_batch_is_not_deduplicated_against_its_own_output(
    spark, tmp_path, sales
):
    job = SalesLineDeduplicator(spark, f"{tmp_path}/lines")
    sales.land((1, None, 1, 5, "2025-01-02"), (1, None, 1, 5, "2025-01-02"))
    job.start(sales.stream).awaitTermination()
    sales.land((1, None, 1, 5, "2025-04-30"), (1, "2025-01-02", 2, 5, "2025-04-30"))
    with stopped_at(JournaledTable, "record"):
        job.start(sales.stream).awaitTermination()
    job.start(sales.stream).awaitTermination()
    assert_rows(job.read(), "transaction_date quantity", [(None, 1), ("2025-01-02", 2)])


def test_labour_check_waits_for_both_feeds_and_updates_on_late_data(
    spark, tmp_path, sales
):
    columns = "store_id shift_date total_labour_cost"
    payroll = LandingZone(
        spark, tmp_path / "payroll", BRONZE_SCHEMAS["fact_labour"], columns
    )
    job = LabourRatioCheck(spark, f"{tmp_path}/verdicts")
    for landing_zone, row, expected in (
        (payroll, (1, "2025-01-02", 25), []),
        (sales, (1, "2025-01-02", 1, 50, "2025-01-02"), [(50, "LABOUR_HIGH")]),
        (sales, (1, "2025-01-02", 1, 50, "2025-03-02"), [(25, "OK")]),
    ):
        landing_zone.land(row)
        job.start(sales.stream, payroll.stream).awaitTermination()
        assert_rows(job.read(), "labour_pct dq_flag", expected)


def test_late_incidents_downgrade_and_retract_alerts(spark, tmp_path):
    columns = "store_id date_id shrinkage_value"
    incidents = LandingZone(
        spark, tmp_path / "incidents", STAR_SCHEMAS["fact_shrinkage"], columns
    )
    job = ShrinkageAlerts(spark, str(tmp_path), make_mini_star())
    losses = {20240115: 10, 20240122: 12, 20240129: 14, 20240205: 16, 20240513: 21}
    incidents.land(*((store, *loss) for store in (1, 2) for loss in losses.items()))
    job.start(incidents.stream).awaitTermination()
    assert_rows(job.read(), "store_id alert_level", [(1, "CRITICAL"), (2, "CRITICAL")])

    incidents.land((1, 20240205, 2))
    with stopped_at(
        JournaledTable, "revise", call=3
    ):  # Fail after writing totals, before alerts
        job.start(incidents.stream).awaitTermination()
    job.start(incidents.stream).awaitTermination()
    assert_rows(job.read(), "store_id alert_level", [(1, "ELEVATED"), (2, "CRITICAL")])

    incidents.land((1, 20240115, 30), (2, 20240115, 30))
    job.start(incidents.stream).awaitTermination()
    assert job.read().isEmpty()


def test_raw_till_files_are_ingested_exactly_once(spark, tmp_path):
    ingest = TillIngest(spark, Warehouse(str(tmp_path)))
    folder = tmp_path / "tills"
    folder.mkdir()
    # The second line is deliberately malformed test data.
    text = f"{TILL_HEADER}\nx\nT1,1,2,2025-05-01,9,3,1.5,4.5,SALE\n"
    (folder / "monday.csv").write_text(text)
    with stopped_at(JournaledTable, "record"):
        start_till_folder_stream(spark, str(folder), ingest).awaitTermination()
    (folder / "tuesday.csv").write_text(text)
    start_till_folder_stream(spark, str(folder), ingest).awaitTermination()
    assert_rows(
        ingest.lines(), "file_name line_no", [("monday.csv", 3), ("tuesday.csv", 3)]
    )
    assert_rows(ingest.rejects(), "line_no reason", [(2, "BAD_SHAPE")] * 2)


def test_gap_monitor_handles_future_timestamps_late_data_and_stalled_feed(
    spark, tmp_path, sales
):
    job = FeedGapMonitor(spark, f"{tmp_path}/silences")

    def ingest_loads(*loads):
        sales.land(*((store, None, 1, 1, timestamp) for store, timestamp in loads))
        job.start(sales.stream).awaitTermination()

    def get_gaps_as_of(day):
        return job.silences(datetime(2025, 1, day))

    ingest_loads((1, "2025-01-01"), (2, "2025-01-01"), (2, "2026-01-01"))
    assert get_gaps_as_of(2).isEmpty()
    ingest_loads((1, "2025-01-02"), (1, "2025-01-05"))
    gap = (1, "2025-01-02 00:00:00", "2025-01-05 00:00:00", 72)
    assert_rows(get_gaps_as_of(6), "", [gap, (2, "2025-01-01 00:00:00", None, 120)])
    ingest_loads((1, "2025-01-03T12:00"))
    assert_rows(get_gaps_as_of(6), "store_id", [(2,)])
    assert_rows(
        get_gaps_as_of(18),
        "store_id resumed_at silent_hours",
        [(1, None, 312), (2, None, 408)],
    )


def test_start_raises_if_existing_table_has_no_checkpoint(spark, tmp_path, sales):
    job = DailySales(spark, f"{tmp_path}/daily")
    job.table.record("batch-0")
    with pytest.raises(FileNotFoundError, match="daily.checkpoint"):
        job.start(sales.stream)


def test_backfill_raises_if_landing_directory_already_has_data(sales):
    sales.land((1, None, 1, 1, "2025-01-02"))
    with pytest.raises(FileExistsError):
        BackfillSource(
            table(sales.schema), col("load_timestamp"), sales.folder
        ).stream()

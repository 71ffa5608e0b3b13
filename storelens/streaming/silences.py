"""Detect gaps in each store's sales feed, including ongoing outages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, timestamp_diff
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.dates import date_id, month_partition
from storelens.sources.revisable import JournaledTable
from storelens.streaming.feeds import start_foreach_batch

_SCHEMA = "store_id bigint, load_date date, first_load timestamp_ntz, last_load timestamp_ntz, month int"


class FeedGapMonitor:
    """Track the first and last load time per store and day, and report gaps between loads.

    The streaming query only maintains the load times. It has no watermark, so loads are never
    dropped for late arrival or anomalous timestamps. Ongoing gaps are measured against wall-clock
    time rather than other loads, so an outage of the entire feed is also detected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = JournaledTable(spark, path, _SCHEMA, "month")

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over bronze sales lines."""
        return start_foreach_batch(sales, self.table, self.apply, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Record a micro-batch's load times, skipping lines with a null store or load time."""
        load_timestamp = col("load_timestamp")
        loads = batch_df.dropna(subset=["store_id", "load_timestamp"]).withColumns(
            {
                "load_date": load_timestamp.cast("date"),
                "month": month_partition(date_id(load_timestamp)),
                "first_load": load_timestamp,
                "last_load": load_timestamp,
            }
        )
        self.table.fold(batch_id, _aggregate_daily_loads(loads), _aggregate_daily_loads)

    def silences(
        self, now: datetime | None = None, min_gap_hours: int = 48
    ) -> DataFrame:
        """Return each store's feed gaps of at least ``min_gap_hours``, as of ``now`` (UTC).

        ``resumed_at`` is null for ongoing gaps. Loads timestamped after ``now`` are ignored.
        """
        if min_gap_hours < 24:
            raise ValueError(
                "loads are kept by day, so a silence must last at least 24 hours"
            )
        now = now or datetime.now(UTC)
        now_utc = now.astimezone(UTC).replace(tzinfo=None) if now.tzinfo else now
        as_of = lit(now_utc.isoformat()).cast("timestamp_ntz")
        next_load = lead("first_load").over(
            Window.partitionBy("store_id").orderBy("load_date")
        )
        gap_hours = timestamp_diff(
            "hour", col("silent_since"), coalesce("resumed_at", as_of)
        )
        return (
            self.table.read()
            .filter(col("first_load") <= as_of)
            .withColumn("resumed_at", next_load)
            .select("store_id", col("last_load").alias("silent_since"), "resumed_at")
            .withColumn("silent_hours", gap_hours)
            .filter(col("silent_hours") >= min_gap_hours)
        )


def _aggregate_daily_loads(loads: DataFrame) -> DataFrame:
    return loads.groupBy("store_id", "load_date", "month").agg(
        F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load")
    )

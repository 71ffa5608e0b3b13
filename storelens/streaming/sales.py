"""Streaming jobs for the sales feed: deduplication, daily totals and data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.dates import date_id, month_partition
from storelens.functions.money import MONEY, net_sales
from storelens.operators.cleaning import check_sales_lines
from storelens.schema import EXTRACT_SCHEMAS, Star
from storelens.sources.revisable import JournaledTable
from storelens.sources.tables import cast_to_schema
from storelens.streaming.feeds import start_foreach_batch

_LINE_SCHEMA = EXTRACT_SCHEMAS["fact_transactions"]
_COUNTERS = {
    "null_lines": "NULL_VALUE",
    "orphan_lines": "ORPHAN",
    "invalid_lines": "INVALID",
}


class SalesLineDeduplicator:
    """Deduplicate sales lines, regardless of how late the duplicates arrive.

    The table is append-only, partitioned by day, and stores a 128-bit digest of each line.
    Duplicates share a transaction date, so each micro-batch reads digests only from the
    partitions for its own dates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = JournaledTable(
            spark, path, f"{_LINE_SCHEMA}, digest binary, day int", "day"
        )

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over bronze sales lines."""
        return start_foreach_batch(sales, self.table, self.apply, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Append the distinct lines that are not already stored, treating nulls as equal."""
        if not self.table.begin(batch_id):
            return
        lines = cast_to_schema(batch_df, _LINE_SCHEMA)
        day = date_id("transaction_date")
        digest = unhex(substring(sha2(to_json(struct("*")), 256), 1, 32))
        # Null and out-of-range dates share one partition to limit the partition count.
        partition_key = when(month_partition(day) > 0, day).otherwise(0)
        incoming = lines.distinct().select(
            "*", digest.alias("digest"), partition_key.alias("day")
        )
        partitions = self.table.partitions_of(lines.select(partition_key.alias("day")))
        existing_digests = self.table.read(partitions).select("digest")
        self.table.append(
            batch_id, incoming.join(existing_digests, "digest", "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the deduplicated lines written so far."""
        return self.table.read().drop("digest", "day")


class DailySales:
    """Maintain line, unit and net sales totals per store and day.

    Late-arriving lines update the totals for their transaction date.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "store_id bigint, transaction_date date, line_count bigint, units_sold bigint, "
            f"net_sales {MONEY}, last_load_date date, month int"
        )
        self.table = JournaledTable(spark, path, schema, "month")

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over bronze sales lines."""
        return start_foreach_batch(sales, self.table, self.apply, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge a micro-batch into the totals, skipping lines with a null store or date."""
        group_keys = ["store_id", "transaction_date"]
        batch_totals = (
            batch_df.dropna(subset=group_keys)
            .groupBy(*group_keys)
            .agg(
                count("*").alias("line_count"),
                F.sum("quantity").alias("units_sold"),
                net_sales().alias("net_sales"),
                F.max("load_timestamp").cast("date").alias("last_load_date"),
            )
            .withColumn("month", month_partition(date_id("transaction_date")))
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("line_count", "units_sold", "net_sales")
        ]
        last_load_date = F.max("last_load_date").alias("last_load_date")
        self.table.fold(
            batch_id,
            batch_totals,
            lambda df: df.groupBy(*group_keys, "month").agg(*sum_exprs, last_load_date),
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read().drop("month")


class QualityCounters:
    """Count sales lines with null values, orphaned keys and invalid values per load hour.

    ``reference_tables`` holds the bronze store, product and calendar tables.
    """

    def __init__(self, spark: SparkSession, path: str, reference_tables: Star):
        counter_fields = ", ".join(
            f"{name} bigint" for name in ("line_count", *_COUNTERS)
        )
        schema = f"load_date date, load_hour int, {counter_fields}, month int"
        self.table = JournaledTable(spark, path, schema, "month")
        self._lists = reference_tables

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over bronze sales lines."""
        return start_foreach_batch(sales, self.table, self.apply, trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Add a micro-batch to the counters. Lines dated after their load date are invalid."""
        hour_columns = {
            "load_date": col("load_timestamp").cast("date"),
            "load_hour": hour("load_timestamp"),
        }
        lines, failures = check_sales_lines(
            batch_df.withColumns(hour_columns), self._lists, col("load_date")
        )
        failure_counts = (
            count_if(failures[flag]).alias(name) for name, flag in _COUNTERS.items()
        )
        batch_counts = (
            lines.groupBy(*hour_columns)
            .agg(count("*").alias("line_count"), *failure_counts)
            .withColumn("month", month_partition(date_id("load_date")))
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("line_count", *_COUNTERS)]
        self.table.fold(
            batch_id,
            batch_counts,
            lambda df: df.groupBy(*hour_columns, "month").agg(*sum_exprs),
        )

    def read(self) -> DataFrame:
        """Return the current counters, including the hour still in progress."""
        return self.table.read().drop("month")

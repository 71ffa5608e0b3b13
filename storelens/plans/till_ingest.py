"""Load raw till files into bronze, each file exactly once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from storelens.concurrency import run_concurrently
from storelens.functions.money import money_sum, zero_if_null
from storelens.operators.conform import add_load_metadata
from storelens.operators.joins import lookup_join, union_all
from storelens.operators.till import validate_till_lines
from storelens.schema import BRONZE_SCHEMAS
from storelens.sources.catalog import Warehouse
from storelens.sources.revisable import JournaledTable
from storelens.sources.scratch import cached

_LINEAGE_SCHEMA = "file_name string, line_no bigint"


class TillIngest:
    """Manage a warehouse's accepted till lines, rejected lines and registry of ingested files.

    Each load writes one new partition to all three tables and then commits. An interrupted load
    is never committed, so readers ignore its partial output and the next load overwrites it.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        def make_table(path: str, columns_ddl: str) -> JournaledTable:
            return JournaledTable(spark, path, f"{columns_ddl}, load int", "load")

        self.accepted = make_table(
            f"{warehouse.bronze}/till_transactions",
            f"{BRONZE_SCHEMAS['fact_transactions']}, {_LINEAGE_SCHEMA}",
        )
        self.rejected = make_table(
            f"{warehouse.quarantine}/till_lines",
            f"{_LINEAGE_SCHEMA}, reason string, bad_column string, line_text string",
        )
        self.files = make_table(f"{warehouse.bronze}/till_files", "file_name string")

    def load(self, lines: DataFrame, loaded_at: datetime | None = None) -> None:
        """Ingest the lines of complete files, skipping file names that are already registered."""
        self.files.recover()
        load_id = self.finished_loads() + 1
        new_lines = lookup_join(
            lines, self._finished(self.files), "file_name", "left_anti"
        )

        rejected_text = when(col("reason").isNotNull(), col("line_text"))
        with cached(
            validate_till_lines(new_lines).withColumn("line_text", rejected_text)
        ) as records:
            rows_by_table = {
                self.accepted: add_load_metadata(
                    records.filter("reason IS NULL"), loaded_at
                ),
                self.rejected: records.filter("reason IS NOT NULL"),
            }
            run_concurrently(
                lambda table: table.write_partition(load_id, rows_by_table[table]),
                rows_by_table,
            )
        self.files.write_partition(load_id, new_lines.select("file_name").distinct())
        self.files.record(f"load-{load_id}")

    def finished_loads(self) -> int:
        """Return the number of committed loads."""
        return len(self.files.applied())

    def lines(self) -> DataFrame:
        """Return accepted lines in the bronze schema, with their source file and line number."""
        return self._finished(self.accepted)

    def rejects(self) -> DataFrame:
        """Return rejected lines with their rejection reason and original text."""
        return self._finished(self.rejected)

    def file_report(self) -> DataFrame:
        """Return accepted and rejected line counts and till-reported sales per registered file."""
        report_inputs = [
            self._finished(self.files),
            self.lines().select(
                "file_name", "net_sales_value", lit(1).alias("accepted")
            ),
            self.rejects().select("file_name", lit(1).alias("rejected")),
        ]
        return (
            union_all(report_inputs)
            .groupBy("file_name")
            .agg(
                count("accepted").alias("accepted_lines"),
                count("rejected").alias("rejected_lines"),
                zero_if_null(money_sum("net_sales_value")).alias("till_total_gbp"),
            )
        )

    def _finished(self, table: JournaledTable) -> DataFrame:
        return table.read().filter(col("load") <= self.finished_loads()).drop("load")

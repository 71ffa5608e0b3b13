"""Quarantine sales lines with late-arriving store or product dimensions and release them later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from storelens.concurrency import run_concurrently
from storelens.operators.joins import flag_known_keys, union_all
from storelens.schema import BRONZE_SCHEMAS
from storelens.sources.revisable import JournaledTable

_QUARANTINE_LINE_SCHEMA = f"{BRONZE_SCHEMAS['fact_transactions']}, held_for string"
_BOTH_KEYS_KNOWN = "store_known AND product_known"


class SalesQuarantine:
    """Manage accepted sales lines and those quarantined for unmatched dimension keys.

    Each quarantined line records which of its two keys have matched so far, so a match is
    preserved even if a later dimension snapshot drops that key.
    """

    def __init__(self, spark: SparkSession, folder: str):
        quarantine_schema = f"{_QUARANTINE_LINE_SCHEMA}, store_known boolean, product_known boolean, batch string"
        self.held = JournaledTable(
            spark, f"{folder}/quarantine", quarantine_schema, "batch"
        )
        self.accepted = JournaledTable(
            spark,
            f"{folder}/accepted",
            f"{_QUARANTINE_LINE_SCHEMA}, batch string",
            "batch",
        )

    def admit(
        self, lines: DataFrame, stores: DataFrame, products: DataFrame, batch_id: str
    ) -> None:
        """Accept lines whose keys both match and quarantine the rest. Idempotent per batch ID."""
        change_id = f"feed-{batch_id}"
        if not self.held.begin(change_id):
            return
        quarantine_reason = (
            when(expr("NOT store_known AND NOT product_known"), "BOTH")
            .when(~col("store_known"), "STORE")
            .when(~col("product_known"), "PRODUCT")
        )
        lines = flag_known_keys(lines, stores, "store_id", "store_known")
        lines = flag_known_keys(lines, products, "product_id", "product_known")
        lines = lines.withColumn("held_for", quarantine_reason)
        rows_by_table = {
            self.accepted: lines.filter(_BOTH_KEYS_KNOWN),
            self.held: lines.filter(f"NOT ({_BOTH_KEYS_KNOWN})"),
        }
        run_concurrently(
            lambda table: table.write_partition(change_id, rows_by_table[table]),
            rows_by_table,
        )
        self.held.record(change_id)

    def replay(self, stores: DataFrame, products: DataFrame) -> None:
        """Move quarantined lines whose keys have now both matched to the accepted table.

        Before leaving quarantine, lines are written to a partition named from the count of
        completed replays. Retrying an interrupted replay overwrites it, avoiding duplicates.
        """
        self.held.recover()
        completed_replays = sum(
            change_id.startswith("replay-") for change_id in self.held.applied()
        )
        change_id = f"replay-{completed_replays + 1}"
        quarantined_lines = self.held.read()
        lines = flag_known_keys(quarantined_lines, stores, "store_id", "store_listed")
        lines = flag_known_keys(
            lines, products, "product_id", "product_listed"
        ).withColumns(
            {
                "store_known": expr("store_known OR store_listed"),
                "product_known": expr("product_known OR product_listed"),
            }
        )
        self.accepted.write_partition(change_id, lines.filter(_BOTH_KEYS_KNOWN))
        unmatched_lines = lines.filter(f"NOT ({_BOTH_KEYS_KNOWN})")
        self.held.revise(
            change_id, unmatched_lines, clear=self.held.partitions_of(quarantined_lines)
        )

    def ever_held(self) -> DataFrame:
        """Return every line ever quarantined, with its original reason and current status."""
        released_lines = self.accepted.read().filter("batch LIKE 'replay-%'")
        return union_all(
            df.withColumn("status", lit(status))
            for status, df in (
                ("RELEASED", released_lines),
                ("STILL_HELD", self.held.read()),
            )
        ).drop("store_known", "product_known", "batch")

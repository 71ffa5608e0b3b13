"""Upsert the bronze feeds into the history tables.

Fact tables are partitioned by month, and a batch rewrites only the partitions in which it inserts
or replaces rows. ``action`` records the last operation on each row. Each batch ID is applied once;
for keyed tables, reapplying the same rows under another ID leaves the data unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    shiftright,
    struct,
    when,
)

from storelens.concurrency import run_concurrently
from storelens.functions.dates import month_partition
from storelens.functions.money import net_sales
from storelens.functions.text import parse_till_id
from storelens.operators.cleaning import PAYROLL_PRECEDENCE
from storelens.operators.conform import DIMENSION_ATTRIBUTES, conform
from storelens.operators.joins import lookup_join
from storelens.operators.ranking import first_per_key
from storelens.schema import STAR_SCHEMAS, STORE_DAY, Star
from storelens.sources.revisable import JournaledTable
from storelens.sources.scratch import staged
from storelens.sources.tables import cast_to_schema, replace_table

ID_BLOCKS, ID_RANGES = 4096, 32

# Duplicate sales lines are sorted by these columns, descending, and the first is kept.
_DEDUP_ORDER_COLUMNS = (
    "load_timestamp",
    "transaction_date",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "transaction_hour",
)


class History:
    """Maintain the three fact tables and the store and product dimensions from bronze feeds."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> JournaledTable:
        """Return the named table: its star-schema columns, ``action`` and, for facts, ``month``."""
        path = f"{self._folder}/{name}"
        schema = f"{STAR_SCHEMAS[name]}, action string"
        if name in DIMENSION_ATTRIBUTES:
            return JournaledTable(self._spark, path, schema)
        return JournaledTable(self._spark, path, f"{schema}, month int", "month")

    def star(self, dim_date: DataFrame) -> Star:
        """Return the history tables and the given date dimension as a ``Star`` for reporting."""
        tables = Star(lambda name: self.table(name).read().drop("action", "month"))
        return tables.with_tables(dim_date=dim_date)

    def seed(self, name: str, df: DataFrame) -> None:
        """Write a table's initial rows, unless it is already seeded."""
        df = df.withColumn("action", lit("KEPT"))
        if name not in DIMENSION_ATTRIBUTES:
            df = _with_month(df)
        self.table(name).seed(df, in_order=True)  # Facts are already in arrival order

    def refresh(self, initial: Star, feeds: Star, batch_id: str) -> None:
        """Apply a batch of all five feeds, first seeding any missing table from ``initial``."""
        handlers = {
            "fact_transactions": self.merge_transactions,
            "fact_labour": self.upsert_labour,
            "fact_shrinkage": self.append_shrinkage,
            "dim_store": self.upsert_stores,
            "dim_product": self.upsert_products,
        }

        def refresh_table(name: str) -> None:
            self.seed(name, initial[name])
            handlers[name](feeds[name], batch_id)

        run_concurrently(refresh_table, handlers)

    def quarantine_path(self, name: str, batch_id: str) -> str:
        """Return the quarantine path for a batch's rows with missing or invalid keys."""
        return f"{self._folder}/quarantine/{name}/batch={batch_id}"

    def merge_transactions(self, feed: DataFrame, batch_id: str) -> None:
        """Upsert the latest record per till ID (e.g. T00000042), replacing all lines for that ID."""
        table = self.table("fact_transactions")
        if not table.begin(batch_id):
            return
        parsed_id = parse_till_id(col("transaction_id"))
        has_valid_key = parsed_id.isNotNull()
        replace_table(
            feed.filter(~has_valid_key),
            self.quarantine_path("fact_transactions", batch_id),
        )
        deduplicated = first_per_key(
            feed.filter(has_valid_key).withColumn("transaction_id", parsed_id),
            ["transaction_id"],
            [desc(name) for name in _DEDUP_ORDER_COLUMNS],
        )
        _upsert(
            table,
            batch_id,
            conform(deduplicated, "fact_transactions"),
            ["transaction_id"],
        )

    def upsert_labour(self, feed: DataFrame, batch_id: str) -> None:
        """Upsert one payroll row per store-day, replacing all existing rows for that store-day."""
        table = self.table("fact_labour")
        if not table.begin(batch_id):
            return
        has_valid_key = col("store_id").isNotNull() & col("shift_date").isNotNull()
        replace_table(
            feed.filter(~has_valid_key), self.quarantine_path("fact_labour", batch_id)
        )
        deduplicated = first_per_key(
            feed.filter(has_valid_key),
            ["store_id", "shift_date"],
            [desc(name) for name in PAYROLL_PRECEDENCE],
        )
        _upsert(table, batch_id, conform(deduplicated, "fact_labour"), STORE_DAY)

    def append_shrinkage(self, feed: DataFrame, batch_id: str) -> None:
        """Append shrinkage incidents. They have no key, so only the batch ID prevents a reload."""
        incidents = cast_to_schema(
            conform(feed, "fact_shrinkage"), STAR_SCHEMAS["fact_shrinkage"]
        )
        inserts = _with_month(incidents).withColumn("action", lit("INSERTED"))
        table = self.table("fact_shrinkage")
        if table.begin(batch_id):
            table.append(batch_id, inserts)

    def upsert_stores(self, snapshot: DataFrame, batch_id: str) -> None:
        """Upsert store attributes. Stores not in the snapshot are kept so their facts still join."""
        self._upsert_list("dim_store", "store_id", snapshot, batch_id)

    def upsert_products(self, snapshot: DataFrame, batch_id: str) -> None:
        """Upsert product names and costs. Products not in the snapshot are kept unchanged."""
        self._upsert_list("dim_product", "product_id", snapshot, batch_id)

    def _upsert_list(
        self, name: str, key: str, snapshot: DataFrame, batch_id: str
    ) -> None:
        table = self.table(name)
        if not table.begin(batch_id):
            return
        attributes = DIMENSION_ATTRIBUTES[name]
        existing = table.read().withColumn("old", struct(*attributes)).drop(*attributes)
        incoming = conform(snapshot, name).select(key, struct(*attributes).alias("new"))
        old, new = col("old"), col("new")
        action = (
            when(old.isNull(), "INSERTED")
            .when(new.isNull(), "RETAINED")
            .when(old == new, "UNCHANGED")
            .otherwise("UPDATED")
        )
        merged = existing.join(incoming.distinct(), key, "full").withColumns(
            {"current": coalesce(new, old), "action": action}
        )
        table.revise(batch_id, merged.select("*", "current.*"))


def merge_summary(merged: DataFrame) -> DataFrame:
    """Return line counts by merge action and total net sales for each date and store."""
    return merged.groupBy("date_id", "store_id").agg(
        *(
            count_if(col("action") == action).alias(f"{action.lower()}_lines")
            for action in ("KEPT", "UPDATED", "INSERTED")
        ),
        net_sales().alias("net_sales"),
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_partition(col("date_id")))


def _upsert(
    table: JournaledTable, batch_id: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``df``, which must have one row per key, replacing all existing rows for each key."""
    columns = [name for name in table.schema.names if name != "action"]
    with staged(_with_month(df).select(*columns)) as incoming:
        incoming_months = table.partitions_of(incoming)
        if "date_id" in keys:
            existing = table.read(incoming_months)
        else:  # A correction can move a row from any other month partition
            existing = table.read().filter(_id_range_predicate(incoming, *keys))
        matches = lookup_join(
            existing.select(*keys, "month"), incoming.select(*keys), keys, "left_semi"
        )
        with staged(matches.distinct()) as matched_keys:
            moved_from_months = sorted(
                set(table.partitions_of(matched_keys)).difference(incoming_months)
            )
            updated_keys = (
                matched_keys.select(*keys)
                .distinct()
                .withColumn("action", lit("UPDATED"))
            )
            unchanged = lookup_join(
                table.read(incoming_months + moved_from_months),
                updated_keys,
                keys,
                "left_anti",
            )
            upserts = incoming.join(updated_keys, list(keys), "left").fillna(
                {"action": "INSERTED"}
            )
            table.revise(
                batch_id,
                unchanged.unionByName(upserts),
                clear=moved_from_months,
                in_order=True,
            )


def _id_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate covering the IDs in ``df`` with a few ranges, excluding the widest gaps.

    Unlike a join, the predicate is pushed down to the scan. Till IDs are sequential, so it skips
    nearly all row groups.
    """
    ids = df.select(col(key).alias("id"))
    id_span = ids.agg(F.max("id") - F.min("id")).first()[0] or 0
    block_id = shiftright("id", (id_span // ID_BLOCKS).bit_length())
    bounds = sorted(
        row[1:] for row in ids.groupBy(block_id).agg(F.min("id"), F.max("id")).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: ID_RANGES - 1], len(bounds)})
    ranges = (
        col(key).between(bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(split_points)
    )
    return reduce(or_, ranges, lit(False))

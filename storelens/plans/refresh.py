"""Incrementally refresh a store-week sales table without rescanning historical sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    flatten,
    lit,
    size,
    sort_array,
    year,
)

from storelens.functions.dates import date_id, period_partition
from storelens.functions.money import MONEY, line_pence, to_pounds
from storelens.operators.calendar import day_to_week_lookup
from storelens.operators.distinct import bitmap_values, build_bitmaps
from storelens.operators.joins import lookup_join
from storelens.schema import STORE_WEEK
from storelens.sources.revisable import JournaledTable
from storelens.sources.scratch import staged

_SCHEMA = (
    f"store_id bigint, year int, fiscal_week int, line_count bigint, net_sales {MONEY}, "
    "trading_days bigint, refreshed boolean, selling_days array<bigint>, period int"
)


class WeeklySalesTable:
    """Line counts, sales and distinct selling days per store-week, in four-week partitions.

    Each row stores its selling days so that late-arriving lines do not double-count a day.
    """

    def __init__(self, path: str, dim_date: DataFrame):
        self.table = JournaledTable(dim_date.sparkSession, path, _SCHEMA, "period")
        self._calendar = day_to_week_lookup(dim_date)

    def seed(self, lines: DataFrame) -> None:
        """Write the initial weekly aggregates of star-schema sales lines, unless already seeded."""
        self.table.seed(_merge_partial_aggregates(self._days(lines, refreshed=False)))

    def add(self, feed: DataFrame, batch_id: str) -> None:
        """Merge bronze sales lines into the weekly aggregates. Idempotent per batch ID."""
        lines = feed.withColumn("date_id", date_id("transaction_date"))
        self.table.fold(
            batch_id, self._days(lines, refreshed=True), _merge_partial_aggregates
        )

    def add_by_load_month(self, feed: DataFrame) -> None:
        """Backfill complete load months, oldest first, as one batch per month.

        The feed is scanned once and aggregated by store-week, however many months it spans.
        """
        load_month = year("load_timestamp") * 100 + F.month("load_timestamp")
        lines = feed.withColumns(
            {"date_id": date_id("transaction_date"), "loaded": load_month}
        )
        with staged(self._days(lines, True, "loaded")) as partials:
            for (month,) in sorted(partials.select("loaded").distinct().collect()):
                self.table.fold(
                    f"loads-{month}",
                    partials.filter(col("loaded") == month),
                    _merge_partial_aggregates,
                )

    def read(self) -> DataFrame:
        """Return the current weekly aggregates; ``refreshed`` marks rows affected by a batch."""
        return self.table.read().drop("selling_days", "period")

    def _days(self, lines: DataFrame, refreshed: bool, *extra_keys: str) -> DataFrame:
        lines_with_week = lookup_join(
            lines.filter("store_id IS NOT NULL"), self._calendar, "date_id"
        )
        group_keys = [*extra_keys, *STORE_WEEK]
        day_bitmaps = build_bitmaps(
            lines_with_week,
            group_keys,
            "date_id",
            line_count=lit(1),
            pence=line_pence(),
        )
        return day_bitmaps.select(
            *group_keys,
            "line_count",
            to_pounds("pence").alias("net_sales"),
            lit(refreshed).alias("refreshed"),
            bitmap_values(col("word"), col("bits")).alias("selling_days"),
            period_partition().alias("period"),
        )


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    selling_days = sort_array(array_distinct(flatten(collect_list("selling_days"))))
    return (
        parts.groupBy(*STORE_WEEK, "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("net_sales").alias("net_sales"),
            bool_or("refreshed").alias("refreshed"),
            selling_days.alias("selling_days"),
        )
        .withColumn("trading_days", size("selling_days"))
    )

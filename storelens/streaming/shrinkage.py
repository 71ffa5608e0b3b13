"""Create, update and retract rolling shrinkage alerts as incidents arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.dates import period_partition
from storelens.functions.money import MONEY
from storelens.operators.anomalies import LOOKBACK_WEEKS, rolling_zscores
from storelens.operators.totals import store_week_totals, join_store_attributes
from storelens.schema import STORE_WEEK, Star
from storelens.sources.revisable import JournaledTable
from storelens.sources.scratch import cached, staged
from storelens.streaming.feeds import start_foreach_batch

_KEY_SCHEMA = "store_id bigint, year int, fiscal_week int"
_WEEKS_SCHEMA = f"{_KEY_SCHEMA}, shrinkage_value {MONEY}, period int"
_ALERTS_SCHEMA = (
    f"{_KEY_SCHEMA}, this_week_gbp {MONEY}, normal_gbp {MONEY}, z_score {MONEY}, baseline_weeks bigint, "
    "alert_level string, period int"
)


class ShrinkageAlerts:
    """Incrementally maintain alerts that match the batch report over all incidents so far.

    ``base_path/weeks`` holds the weekly totals and ``base_path/alerts`` holds the alerts.
    ``base_path/index`` lists each store's weeks in one row, so a micro-batch can find the weeks it
    needs without a full scan. ``dimensions`` holds the date and store dimension tables.
    """

    def __init__(self, spark: SparkSession, base_path: str, dimensions: Star):
        self.weeks = JournaledTable(
            spark, f"{base_path}/weeks", _WEEKS_SCHEMA, "period"
        )
        self.alerts = JournaledTable(
            spark, f"{base_path}/alerts", _ALERTS_SCHEMA, "period"
        )
        self.index = JournaledTable(
            spark, f"{base_path}/index", "store_id bigint, weeks array<int>"
        )
        self._dimensions = dimensions

    def start(
        self, incidents: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over incidents that conform to the star schema."""
        return start_foreach_batch(incidents, self.alerts, self.apply, trigger_interval)

    def apply(self, incidents: DataFrame, batch_id: str) -> None:
        """Merge a micro-batch into the weekly totals, then rescore the affected weeks."""
        totals = store_week_totals(self._dimensions.dim_date, loss=incidents)
        batch_totals = join_store_attributes(totals, self._dimensions.dim_store).select(
            *STORE_WEEK, "shrinkage_value", period_partition().alias("period")
        )
        with cached(batch_totals):
            self.weeks.fold(batch_id, batch_totals, _aggregate_weekly_shrinkage)
            if self.index.begin(batch_id):
                self.index.revise(
                    batch_id, _merge_week_index(self.index.read(), batch_totals)
                )
            if self.alerts.begin(batch_id):
                self._rescore(batch_totals, batch_id)

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self.alerts.read().drop("period")

    def _rescore(self, batch_totals: DataFrame, batch_id: str) -> None:
        """Rescore each store from its earliest changed week onward.

        Up to ``LOOKBACK_WEEKS`` earlier weeks are also read to compute the baseline.
        """
        first_changed = batch_totals.groupBy("store_id").agg(
            F.min(_week_key()).alias("changed")
        )
        start = greatest(
            array_position("weeks", col("changed")) - LOOKBACK_WEEKS, lit(1)
        )
        week = explode(F.slice("weeks", start.cast("int"), size("weeks")))
        indexed_weeks = (
            self.index.read().join(first_changed, "store_id").withColumn("week", week)
        )
        required_weeks = indexed_weeks.selectExpr(
            "store_id",
            "int(week div 1000) AS year",
            "week % 1000 AS fiscal_week",
            "week >= changed AS affected",
        )
        with staged(
            required_weeks.withColumn("period", period_partition())
        ) as required_weeks:
            weekly_totals = self.weeks.read(self.weeks.partitions_of(required_weeks))
            scored = rolling_zscores(
                weekly_totals.join(required_weeks, [*STORE_WEEK, "period"])
            )
            affected_weeks = required_weeks.filter("affected")
            existing_alerts = self.alerts.read(
                self.alerts.partitions_of(affected_weeks)
            )
            unchanged = existing_alerts.join(
                affected_weeks, list(STORE_WEEK), "left_anti"
            )
            rescored = scored.filter("affected AND alert_level IS NOT NULL").select(
                unchanged.columns
            )
            self.alerts.revise(
                batch_id,
                unchanged.union(rescored),
                self.alerts.partitions_of(existing_alerts),
            )


def _week_key() -> Column:
    return col("year") * 1000 + col("fiscal_week")


def _merge_week_index(index: DataFrame, batch_totals: DataFrame) -> DataFrame:
    entries = index.union(batch_totals.select("store_id", array(_week_key())))
    weeks = sort_array(array_distinct(flatten(collect_list("weeks"))))
    return entries.groupBy("store_id").agg(weeks.alias("weeks"))


def _aggregate_weekly_shrinkage(parts: DataFrame) -> DataFrame:
    total_shrinkage = F.sum("shrinkage_value").alias("shrinkage_value")
    return parts.groupBy(*STORE_WEEK, "period").agg(total_shrinkage)

"""Reconcile the sales and payroll streams per store and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, when
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.dates import date_id, month_partition
from storelens.functions.labels import labour_plausibility
from storelens.functions.money import MONEY, money_sum, net_sales, percent, ratio
from storelens.operators.joins import union_all
from storelens.sources.revisable import JournaledTable
from storelens.streaming.feeds import start_foreach_batch

_STORE_DAY_KEYS = ("store_id", "business_date")
_SUM_COLUMNS = ("net_sales", "labour_cost", "line_count", "booking_count")
_SCHEMA = (
    f"store_id bigint, business_date date, net_sales {MONEY}, labour_cost {MONEY}, "
    f"labour_pct {MONEY}, dq_flag string, line_count bigint, booking_count bigint, month int"
)


class LabourRatioCheck:
    """Maintain a plausibility flag for the labour-to-sales ratio of each store-day.

    The two streams are unioned and aggregated rather than joined, so either can lag the other by
    any amount. A store-day with data from only one stream is stored with a null ``dq_flag``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = JournaledTable(spark, path, _SCHEMA, "month")

    def start(
        self, sales: DataFrame, payroll: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over bronze sales lines and bronze payroll rows."""
        return start_foreach_batch(
            union_all([sales, payroll]), self.table, self.apply, trigger_interval
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge a micro-batch of the unioned streams into the totals and recompute the flags."""
        batch_totals = (
            batch_df.withColumn(
                "business_date", coalesce("transaction_date", "shift_date")
            )
            .dropna(subset=_STORE_DAY_KEYS)
            .groupBy(*_STORE_DAY_KEYS)
            .agg(
                net_sales().alias("net_sales"),
                money_sum("total_labour_cost").alias("labour_cost"),
                count("transaction_date").alias("line_count"),
                count("shift_date").alias("booking_count"),
            )
            .withColumn("month", month_partition(date_id("business_date")))
        )
        self.table.fold(batch_id, batch_totals, _compute_labour_flags)

    def read(self) -> DataFrame:
        """Return the store-days that have data from both streams."""
        evaluated = self.table.read().filter("dq_flag IS NOT NULL")
        return evaluated.drop("line_count", "booking_count", "month")


def _compute_labour_flags(parts: DataFrame) -> DataFrame:
    daily_totals = parts.groupBy(*_STORE_DAY_KEYS, "month").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    dq_flag = labour_plausibility(ratio("labour_cost", "net_sales"))
    return daily_totals.withColumns(
        {
            "labour_pct": F.round(percent("labour_cost", "net_sales"), 2),
            "dq_flag": when(expr("line_count > 0 AND booking_count > 0"), dq_flag),
        }
    )

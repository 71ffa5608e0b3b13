"""Sales, labour and shrinkage totals per store and day or week.

The fact tables are unioned and summed in one aggregation. This takes one shuffle of partial sums
regardless of the number of facts, and avoids fact-to-fact joins. Column pruning skips the
measures that a report does not select.

    sales   line_count, net_sales
    labour  booking_count, labour_cost, hours_worked
    loss    incident_count, shrinkage_value, shrinkage_units

A count is 0 where its fact has no rows, and a sum is null where it has no non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storelens.functions.money import line_pence, zero_if_null, to_pence, to_pounds
from storelens.operators.joins import lookup_join, union_all
from storelens.operators.sizing import fits_broadcast, disable_broadcast
from storelens.schema import STORE_DAY, STORE_WEEK, WEEK

_COUNT_COLUMNS = ("line_count", "booking_count", "incident_count")
_MONEY_COLUMNS = ("net_sales", "labour_cost", "shrinkage_value")


def store_totals(**facts: DataFrame) -> DataFrame:
    """Sum ``sales``, ``labour`` or ``loss`` per store across all dates."""
    return _sum_measures(_union_fact_measures(**facts), ["store_id"])


def store_day_totals(**facts: DataFrame) -> DataFrame:
    """Sum ``sales``, ``labour`` or ``loss`` per non-null store and date, including orphan keys."""
    return _sum_measures(
        _union_fact_measures(**facts).dropna(subset=STORE_DAY), STORE_DAY
    )


def store_week_totals(calendar_df: DataFrame, **facts: DataFrame) -> DataFrame:
    """Sum ``sales``, ``labour`` or ``loss`` per store and week of the calendar.

    A duplicated day counts once per calendar row; use ``day_to_week_lookup`` to deduplicate it.
    """
    measures_df = lookup_join(
        _union_fact_measures(**facts), calendar_df.select("date_id", *WEEK), "date_id"
    )
    return _sum_measures(measures_df, STORE_WEEK)


def join_store_attributes(
    totals_df: DataFrame, dim_store: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join the given ``dim_store`` attributes to the totals, dropping unknown stores."""
    stores_df = dim_store.select("store_id", *attributes)
    return totals_df.join(
        stores_df if fits_broadcast(stores_df) else disable_broadcast(stores_df),
        "store_id",
    )


def _union_fact_measures(
    sales: DataFrame | None = None,
    labour: DataFrame | None = None,
    loss: DataFrame | None = None,
) -> DataFrame:
    one = lit(1)
    measure_dfs = []
    if sales is not None:
        measure_dfs.append(
            _select_measures(sales, line_count=one, net_sales=line_pence())
        )
    if labour is not None:
        cost = to_pence("total_labour_cost")
        hours = col("hours_worked")
        measure_dfs.append(
            _select_measures(
                labour, booking_count=one, labour_cost=cost, hours_worked=hours
            )
        )
    if loss is not None:
        value = to_pence("shrinkage_value")
        units = col("shrinkage_units")
        measure_dfs.append(
            _select_measures(
                loss, incident_count=one, shrinkage_value=value, shrinkage_units=units
            )
        )
    return union_all(measure_dfs)


def _select_measures(fact_df: DataFrame, **measures: Column) -> DataFrame:
    return fact_df.select(
        *STORE_DAY, *(value.alias(name) for name, value in measures.items())
    )


def _sum_measures(measures_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def sum_measure(name: str) -> Column:
        if name in _MONEY_COLUMNS:
            return to_pounds(F.sum(name))
        return zero_if_null(F.sum(name)) if name in _COUNT_COLUMNS else F.sum(name)

    measures = [name for name in measures_df.columns if name not in (*STORE_DAY, *WEEK)]
    return measures_df.groupBy(*keys).agg(
        *(sum_measure(name).alias(name) for name in measures)
    )

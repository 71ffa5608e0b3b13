"""Running aggregates over groups that are too large to sort in one task.

The input needs a ``range`` column that partitions the sort order into ascending ranges. Each range
is sorted independently and offset by the aggregate of the preceding ranges, so only one value per
range is shuffled to a group's single task. Keys must not be null.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from storelens.functions.money import zero_if_null

SortOrder = Sequence[Column | str]


def with_range_partition_id(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a ``range`` partition id. Boundaries are sampled, so checkpoint the result before use."""
    return df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    return _with_running_aggregate(
        df, keys, order_by, value, output_col, F.sum, operator.add
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value`` over the group's preceding rows, with a lower bound of 0."""
    return _with_running_aggregate(
        df, keys, order_by, greatest(value, lit(0)), output_col, F.max, greatest
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    def aggregate_preceding(
        column: Column | str, group_cols: Sequence[str], order_by: SortOrder
    ) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return zero_if_null(
            agg_fn(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    range_keys = [*keys, "range"]
    range_totals_df = df.groupBy(*range_keys).agg(agg_fn(value).alias("total"))
    offsets_df = range_totals_df.select(
        *range_keys, aggregate_preceding("total", keys, ["range"]).alias(output_col)
    )
    running_value = combine_fn(
        col(output_col), aggregate_preceding(value, range_keys, order_by)
    )
    return df.join(offsets_df, range_keys).withColumn(output_col, running_value)

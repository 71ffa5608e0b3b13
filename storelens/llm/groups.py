"""Aggregates and row indexes for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from storelens.operators.running import with_range_partition_id, with_preceding_sum
from storelens.operators.sizing import get_shuffle_partitions
from storelens.sources.scratch import write_scratch_table

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, like a window but salted so no task holds a whole group.

    Each aggregate is (function, column), where the function can merge its own partial results,
    such as ``sum`` or ``min``. The salt is a hash of the ``salt_by`` column. Keys must not be null.
    """
    salted_df = rows.withColumn(
        "lane", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows)))
    )
    partial_aggs_df = salted_df.groupBy(*keys, "lane").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return salted_df.join(
        partial_aggs_df.withColumns(final_aggs), [*keys, "lane"]
    ).drop("lane")


def with_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, using a distributed sort."""
    partitioned_df = write_scratch_table(
        with_range_partition_id(rows, order_by), "ranges"
    )
    return with_preceding_sum(partitioned_df, [], order_by, lit(1), output_col).drop(
        "range"
    )

"""Skew-resistant ranking within groups, without shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    floor,
    lit,
    log1p,
    pmod,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from storelens.operators.joins import salted_join
from storelens.operators.sizing import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    get_shuffle_partitions,
)

SALT_BUCKETS_PER_TASK = 32
BUCKETS_PER_LOG_UNIT = 100


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Spark also applies the limit pre-shuffle, reducing skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def mark_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    is_eligible: Column,
    is_hot: Column | None,
) -> DataFrame:
    """Set ``is_first`` on only the first eligible row of each key, keeping all rows.

    This takes one shuffle, unless ``is_hot`` from ``build_hot_key_predicate`` is given. Hot keys
    are then ranked in two stages: within salt buckets, then across each bucket's first row. Even a
    key holding a third of the table is therefore distributed across the cluster.
    """
    key_hash = xxhash64(*keys)  # sorts much faster than till ids, which share a prefix
    num_salts = lit(SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df))
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
    marked_df = df.withColumns({"_heat": salt, "is_first": is_eligible})
    is_candidate = col("is_first")
    row_number = F.row_number().over(
        Window.partitionBy("_lane", *keys, is_candidate).orderBy(*order_by)
    )
    for use_salt in (
        [~is_candidate] if is_hot is None else [~is_candidate | is_hot, ~is_candidate]
    ):
        salted_df = marked_df.withColumn(
            "_lane", when(use_salt, col("_heat")).otherwise(key_hash)
        )
        marked_df = salted_df.withColumn("is_first", is_candidate & (row_number == 1))
    return marked_df.drop("_heat", "_lane")


def rank_within(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank a numeric column within each group: descending, nulls last, with gaps after ties."""
    rank = (col("ahead") + 1).cast("int")
    return with_cumulative_weight(df, group_cols, value_col, lit(1)).select(
        *df.columns, rank.alias(output_col)
    )


def with_cumulative_weight(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: Column
) -> DataFrame:
    """Add ``ahead``, the total weight of higher-valued rows in the group, and ``group_total``.

    Weights are aggregated by value, accumulated per bucket and joined back, so neither a large
    group nor a large tie is sorted in one task. The plan is lazy and independent of data size.
    """
    # A struct join key is null-safe for the group and value. The salt splits ties, and because it
    # reads every column, both sides of the join reuse the shuffles upstream of ``df``.
    salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df))).alias("_lane")
    keyed_df = df.withColumn("_key", struct(*group_cols, value_col, salt))
    weights_df = keyed_df.groupBy("_key").agg(F.sum(weight).alias("_weight"))
    key_counts_df = keyed_df.groupBy(xxhash64("_key").alias("tag")).count()
    hot_keys_df = key_counts_df.filter(col("count") >= HOT_KEY_ROWS).orderBy(
        desc("count"), "tag"
    )
    hot_key_hashes = hot_keys_df.limit(MAX_HOT_KEYS).agg(collect_list("tag")).scalar()
    is_hot = array_contains(hot_key_hashes, xxhash64("_key"))
    join_sides = (
        side.withColumn("_hot", is_hot)
        for side in (
            keyed_df,
            _cumulative_weight_by_bucket(weights_df, group_cols, value_col),
        )
    )
    return salted_join(*join_sides, ["_key", "_hot"], col("_hot")).drop("_key", "_hot")


def with_run_id(df: DataFrame, position_col: str) -> DataFrame:
    """Add ``run``, a gaps-and-islands id for a store's rows with consecutive calendar positions."""
    row_number = F.row_number().over(
        Window.partitionBy("store_id").orderBy(position_col)
    )
    return df.withColumn("run", col(position_col) - row_number)


def _cumulative_weight_columns(
    group_cols: Sequence[str], value_col: str
) -> dict[str, Column]:
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(desc(value_col))
    ties_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    weight = F.sum("_weight")
    return {
        "ahead": weight.over(running_window) - weight.over(ties_window),
        "group_total": weight.over(group_window),
    }


def _cumulative_weight_by_bucket(
    weights_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Accumulate weights in log-scale buckets about 1% wide, at most a few thousand per group.

    Each bucket is sorted independently and offset by the weight of the group's higher buckets.
    """
    value = col(f"_key.{value_col}").cast("double")
    bucket_id = floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bucketed_df = weights_df.withColumn(
        "_band", col("_key").dropFields("_lane").withField(value_col, bucket_id)
    )
    offsets_df = (
        bucketed_df.groupBy("_band")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns(
            _cumulative_weight_columns(
                [f"_band.{key}" for key in group_cols], f"_band.{value_col}"
            )
        )
        .select("_band", col("ahead").alias("_shift"), "group_total")
    )
    preceding_weight = (
        col("_shift")
        + _cumulative_weight_columns(["_band"], f"_key.{value_col}")["ahead"]
    )
    return bucketed_df.join(offsets_df, "_band").select(
        "_key", preceding_weight.alias("ahead"), "group_total"
    )

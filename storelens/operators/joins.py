"""Joins from raw facts to lookup tables of any size, with handling for skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from storelens.operators.sizing import (
    fits_broadcast,
    build_hot_key_predicate,
    disable_broadcast,
    get_shuffle_partitions,
)

SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table with few rows per key (inner, left, left_semi or left_anti).

    The lookup table is broadcast if it is small enough. Otherwise a shuffle join is used, salting
    hot keys such as the web shop, the carrier bag or null. Aggregates already grouped by store
    do not need this and should use a plain join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    lookup = disable_broadcast(lookup)
    is_hot_key = build_hot_key_predicate(df, keys)
    if is_hot_key is None:
        return df.join(lookup, keys, how)
    return salted_join(df, lookup, keys, is_hot_key, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt value."""
    # Salt by input partition id: it spreads exact duplicates and is stable across task retries.
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(df)
    salt = when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0)))
    salted = df.withColumn("_salt", salt)
    replicated = lookup.withColumn("_salt", all_salts)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def flag_known_keys(
    df: DataFrame, dimension: DataFrame, key: str, flag: str
) -> DataFrame:
    """Flag rows whose key is in the dimension. Nulls never match; duplicates cause no fan-out."""
    known_keys = dimension.select(key).distinct().withColumn(flag, lit(True))
    return lookup_join(df, known_keys, key, "left").withColumn(
        flag, col(flag).isNotNull()
    )


def encode_labels(
    dimension: DataFrame, key: str, labels: Sequence[str], code: str
) -> DataFrame:
    """Return a dimension's key and labels, with a ``code`` unique to each label combination.

    Grouping facts by numbers is about twice as fast as by strings, so small dimensions use the
    minimum key per combination. Large dimensions use a struct of the labels to avoid the sort.
    """
    lookup = dimension.select(key, *labels)
    min_key = F.min(key).over(Window.partitionBy(*labels))
    return lookup.withColumn(
        code, min_key if fits_broadcast(lookup) else struct(*labels)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

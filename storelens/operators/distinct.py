"""Exact distinct counts using bitmaps, which shuffle one row per 64 adjacent values.

Each integer maps to a word index (its high bits) and one bit within that word. Words are
pre-aggregated with bitwise OR before the shuffle, and the count is the number of set bits. Dense
values such as dates and sequential ids shuffle far fewer rows; sparse values cost no more than a
regular distinct count. The word index is part of the shuffle key, which spreads skewed groups
across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    count,
    inline,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from storelens.functions.money import zero_if_null
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import checkpoint_rows


def bitmap_position(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a value's word and bit mask. Non-integers get their own word; null sets no bit."""
    one = lit(1).cast("long")
    if not isinstance(rows.schema[column].dataType, IntegralType):
        return F.col(column), when(F.col(column).isNotNull(), one)
    offset = F.col(column).bitwiseAND(63).cast("int")
    return shiftright(column, 6), call_function("shiftleft", one, offset)


def bitmap_cardinality(bits_col: str) -> Column:
    """Return an aggregate that counts a group's set bits. Expects one row per word in the group."""
    return zero_if_null(F.sum(bit_count(bits_col)))


def bitmap_values(word: Column, bits: Column) -> Column:
    """Decode a word's set bits into an ascending array of integers."""
    offsets = F.filter(
        sequence(lit(0), lit(63)), lambda offset: bit_get(bits, offset) == 1
    )
    return transform(offsets, lambda offset: word * 64 + offset)


def build_bitmaps(
    rows: DataFrame, keys: Sequence[str], column: str, **sums: Column
) -> DataFrame:
    """Aggregate a column into bitmaps (``word``, ``bits``) per group, along with the named sums."""
    word, bit = bitmap_position(rows, column)
    return rows.groupBy(*keys, word.alias("word")).agg(
        bit_or(bit).alias("bits"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )


def count_distinct_by(
    rows: DataFrame, keys: Sequence[str], column: str, name: str, **sums: Column
) -> DataFrame:
    """Count distinct non-null values per group as ``name``, along with the named sums."""
    return (
        build_bitmaps(rows, keys, column, **sums)
        .groupBy(*keys)
        .agg(
            bitmap_cardinality("bits").alias(name),
            *(F.sum(col).alias(col) for col in sums),
        )
    )


def aggregate_by_each_key(
    rows: DataFrame, columns: Sequence[str], **sums: Column
) -> DataFrame:
    """Group by each integer key separately in one scan, returning a row per column and value.

    Each row populates its own key column and leaves the others null. The named sums are computed
    per value of the first column only, including null, so they add up to the table totals.
    """
    key_index = F.col("place")
    return (
        rows.select("*", posexplode(array(*columns)).alias("place", "_value"))
        .groupBy(key_index, "_value")
        .agg(
            *(
                F.sum(when(key_index == 0, expr)).alias(name)
                for name, expr in sums.items()
            )
        )
        .select(
            *(
                when(key_index == i, F.col("_value")).alias(col)
                for i, col in enumerate(columns)
            ),
            *sums,
        )
    )


def find_words_with_duplicates(rows: DataFrame, column: str) -> DataFrame:
    """Return each ``word`` containing duplicates, with a mask of candidate bits as ``suspects``.

    XOR keeps the bits of values that occur an odd number of times. If counting those once and the
    rest twice matches the word's row count, only the rest are duplicates. Otherwise every set bit
    is a candidate.
    """
    word, bit = bitmap_position(rows, column)
    set_bits, row_count = bit_or(bit), count(bit)
    even_count_bits = set_bits.bitwiseXOR(bit_xor(bit))
    counts_match = row_count == bit_count(set_bits) + bit_count(even_count_bits)
    return (
        rows.groupBy(word.alias("word"))
        .agg(when(counts_match, even_count_bits).otherwise(set_bits).alias("suspects"))
        .filter("suspects <> 0")
    )


def find_duplicate_candidates(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows with a duplicate value, plus some false positives, without a full shuffle."""
    word, bit = bitmap_position(rows, column)
    words = checkpoint_rows(find_words_with_duplicates(rows, column))
    is_candidate = F.col("suspects").bitwiseAND(bit) != 0
    return (
        lookup_join(rows.withColumn("word", word), words, "word")
        .filter(is_candidate)
        .select(rows.columns)
    )


def find_consecutive_ranges(rows: DataFrame, column: str) -> DataFrame:
    """Return the ``first`` and ``last`` value of each consecutive integer range within a word."""
    bits = F.col("bits")

    def decode_excluding(mask: Column) -> Column:
        return bitmap_values(F.col("word"), bits.bitwiseAND(bitwise_not(mask)))

    starts = decode_excluding(shiftleft(bits, 1)).alias("first")
    ends = decode_excluding(shiftrightunsigned(bits, 1)).alias("last")
    return build_bitmaps(rows, [], column).select(inline(arrays_zip(starts, ends)))

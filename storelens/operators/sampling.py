"""Deterministic uniform sampling with an exact sample size.

Each row gets an exponentially distributed score, derived from its content and a seed, and the
``n`` lowest scores form the sample. No key is needed, and the result is independent of row order
and file layout. Only slightly more than ``n`` rows reach the final sort.

Exact duplicates are scored independently. They are counted first, and their scores are generated
in ascending order from spacings (Renyi, 1953), so even a huge group needs at most ``n`` scores.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from storelens.functions.money import zero_if_null
from storelens.operators.distinct import build_bitmaps, bitmap_position
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import checkpoint_rows


def sample_cap(
    df: DataFrame, n: int = 200_000, seed: int = 42, serial_id: str | None = None
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return a smaller table unchanged.

    ``serial_id`` may name a mostly sequential id column, nulls and duplicates allowed. It does not
    change the sample, but filters out nearly all rows before the shuffle that counts duplicates.
    """
    row_count = df.count()
    if row_count <= n:
        return df
    columns = df.columns
    threshold = _sampling_threshold(n, row_count)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(lit(seed), *columns, *(col(name).isNull() for name in columns))

    def exponential_spacing(copy_index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(row_hash, copy_index), 12) + 0.5) / 2**52
        return -log(uniform) / (col("_copies") - copy_index)

    first_index = lit(0).cast("long")
    is_candidate = exponential_spacing(first_index) <= threshold
    if serial_id:
        df = _with_duplicate_upper_bound(df, serial_id, row_count).filter(is_candidate)
    duplicates_window = Window.partitionBy(*columns).orderBy("_copy")
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .filter(is_candidate)
        .withColumn(
            "_copy", explode(sequence(first_index, least("_copies", lit(n)) - 1))
        )
        .withColumn(
            "_time", F.sum(exponential_spacing(col("_copy"))).over(duplicates_window)
        )
        .filter(col("_time") <= threshold)
        .orderBy("_time", *columns)
        .limit(n)
        .select(*columns)
    )


def _sampling_threshold(n: int, row_count: int) -> float:
    """Return a score cutoff keeping at least ``n`` rows (Chernoff failure probability < 1e-30)."""
    fraction = (n + 12 * math.sqrt(n) + 144) / row_count
    return math.inf if fraction >= 1 else -math.log1p(-fraction)


def _with_duplicate_upper_bound(
    df: DataFrame, serial_id: str, row_count: int
) -> DataFrame:
    """Add ``_copies``, an upper bound on the number of times each row occurs.

    Duplicates share an id, so the excess of rows over distinct ids in their bitmap word bounds
    them. Only words above a default bound are joined. The default grows with the table, which
    keeps the lookup small.
    """
    default_bound = max(1, round(math.log10(row_count)) - 3)
    word_bound = col("lines") - zero_if_null(bit_count("bits")) + 1
    bitmaps_df = build_bitmaps(df, [], serial_id, lines=lit(1)).filter(
        word_bound > default_bound
    )
    bounds_df = checkpoint_rows(
        bitmaps_df.select(col("word").alias("_word"), word_bound.alias("_copies"))
    )
    word, _ = bitmap_position(df, serial_id)
    upper_bound = when(word.isNull(), row_count).otherwise(
        coalesce("_copies", lit(default_bound))
    )
    joined_df = lookup_join(df.withColumn("_word", word), bounds_df, "_word", "left")
    return joined_df.withColumn("_copies", upper_bound)

"""Table size estimation and hot key detection, used by operators to choose a query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

BROADCAST_LIMIT_SETTING = "spark.storelens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 2**20

# A key is hot if it has at least this many rows, estimated from a sample. Only the most frequent
# keys are kept, so any key beyond the cap holds under 0.1% of the rows.
HOT_KEY_ROWS = 1000
HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 1000

_size_cache: dict[tuple[int, int, int], int] = {}


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table's in-memory size is within the broadcast limit.

    Compressed files can be hundreds of times smaller than their rows, so file sizes can only rule
    a table out. Otherwise a small job measures it, and the size is cached per plan and file set.
    Checkpoint a table that is much smaller than its source files so that it gets measured.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if limit <= 0:
        return False
    files = df._jdf.inputFiles()  # kept in the JVM, since fact tables have many files
    if not files:
        return _bytes_in_memory(df) <= limit
    if (estimated_bytes := _estimate_plan_bytes(df)) > limit:
        return False
    cache_key = (df.semanticHash(), estimated_bytes, hash(frozenset(files)))
    if cache_key not in _size_cache:
        _size_cache[cache_key] = _bytes_in_memory(df)
    return _size_cache[cache_key] <= limit


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting an oversized table whose files may look small."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df.hint("merge") if _estimate_plan_bytes(df) <= threshold else df


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching the hot keys, which may include null; None if no key is hot.

    This runs a small job on a sample of the key columns. Callers use the predicate only to decide
    which rows to distribute across more tasks, so it never affects results.
    """
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    hot_keys = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(key_hash.alias("tag"))
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
        .orderBy(desc("count"), "tag")
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([key.tag for key in hot_keys]) if hot_keys else None


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_store(rows: DataFrame) -> DataFrame:
    """Repartition by store across all shuffle partitions, for compute-heavy work on small data."""
    return rows.repartition(get_shuffle_partitions(rows), "store_id")


def _estimate_plan_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _bytes_in_memory(df: DataFrame) -> int:
    """Estimate size as 8 bytes per row and per field, plus the size of variable-length values."""
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    length_exprs = [
        f"coalesce(octet_length(CAST({name} AS string)), 0)"
        for name, dtype in renamed_df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes = " + ".join([f"{8 + 8 * len(renamed_df.columns)}L", *length_exprs])
    return renamed_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]

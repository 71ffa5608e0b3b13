"""Mix data sources to target weights with exact token budgets.

Each document gets a pseudo-random hash key. Documents are range-sorted by that key within each
source, and a distributed prefix sum gives each document's token offset. A source is repeated for as
many full epochs as fit in its budget, and the final epoch is truncated to the remaining tokens.
Only built-in Spark expressions are used, and a source of any size is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    nullif,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from storelens.llm.columns import ColumnScope, normalise_whitespace, words
from storelens.llm.groups import with_row_index
from storelens.operators.running import with_preceding_sum
from storelens.operators.sizing import build_hot_key_predicate, get_shuffle_partitions
from storelens.sources.scratch import write_scratch_table

RANGES_PER_TASK = 4


def with_sizes(
    docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", seed: int = 0
) -> DataFrame:
    """Add ``size`` (word count, 0 for null text) and ``draw`` (a deterministic sampling key).

    Duplicate rows share a sampling key, so ``lot`` records the input partition id to use as a salt.
    """
    size = F.size(words(text_col)).cast("long")
    sample_key = xxhash64(lit(seed), key_col, text_col)
    return docs.withColumns(
        {"size": size, "draw": sample_key, "lot": spark_partition_id()}
    )


def compute_source_sizes(sized_df: DataFrame, source_col: str = "source") -> DataFrame:
    """Sum document sizes per ``source`` as ``source_size``. Null counts as a separate source."""
    return sized_df.groupBy(col(source_col).alias("source")).agg(
        F.sum("size").alias("source_size")
    )


def with_round_robin_weights(
    sources_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order of name with nulls last."""
    indexed_df = with_row_index(
        sources_df.select("source", "source_size"), [asc_nulls_last("source")], "at"
    )
    weight = lit([float(w) for w in weights])[col("at") % len(weights)]
    return indexed_df.withColumn("weight", weight).drop("at")


def compute_source_targets(
    weighted_df: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget_ratio`` times the total token count to sources by weight, as ``target``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    until no target exceeds its cap. Sources with no tokens, or with a null or non-positive weight,
    get a target of 0. If every source is capped, the mix is smaller than requested. Each iteration
    collects one row to the driver.
    """
    sources_df = write_scratch_table(
        weighted_df.select("source", "source_size", "weight"), "sources"
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    budget = budget_ratio * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    tokens_per_weight = 0.0
    while True:
        is_uncapped = weight * tokens_per_weight < cap
        uncapped_weight, capped_tokens = sources_df.agg(
            F.sum(when(is_uncapped, weight)),
            F.sum(when(is_uncapped, 0.0).otherwise(cap)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_tokens) / uncapped_weight <= tokens_per_weight
        ):
            return sources_df.withColumn(
                "target", least(weight * tokens_per_weight, cap)
            )
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight


def mix_to_targets(
    sized_df: DataFrame, targets_df: DataFrame, source_col: str = "source"
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (tokens sampled per document over all epochs).

    Within a source, ``taken`` sums to the target rounded to a whole token, so at most one document
    is truncated. All input rows are returned. Empty documents and sources without a target have
    ``taken`` set to 0. Duplicate rows count as separate documents, and the result is deterministic
    regardless of partitioning. ``sized_df`` is read twice, so materialise it first.
    """
    # Wrap the join key in a struct to make it null-safe: structs with null fields compare equal.
    build_join_key = lambda col_name: struct(col(col_name).alias("source"))
    scope = ColumnScope(
        sized_df,
        pool=build_join_key(source_col),
        range=_range_bucket(sized_df),
        size=col("size"),
        draw=col("draw"),
    )
    bucketed_df = scope.rows
    budgets_df = (
        bucketed_df.select("pool", "range")
        .distinct()
        .join(
            targets_df.select(
                build_join_key("source").alias("pool"), "source_size", "target"
            ),
            "pool",
            "left",
        )
    )
    offsets_df = with_preceding_sum(
        bucketed_df, ["pool"], ["draw", "size"], col("size"), "before"
    )
    budget = F.round("target").cast("long")
    epoch_size = nullif(col("source_size"), lit(0))
    full_epochs = call_function("div", budget, epoch_size)
    partial_epoch_tokens = least(
        greatest(budget % epoch_size - col("before"), lit(0)), col("size")
    )
    sampled_tokens = coalesce(full_epochs * col("size") + partial_epoch_tokens, lit(0))
    mixed_df = offsets_df.join(budgets_df, ["pool", "range"]).withColumn(
        "taken", sampled_tokens
    )
    return scope.finish(mixed_df, "source_size", "target", "taken")


def materialise_mix(mixed_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode sampled documents into one row per zero-based ``epoch``, dropping unsampled ones.

    The document that exhausts a source's budget is truncated after its last sampled word.
    """
    scope = ColumnScope(mixed_df, size=col("size"), taken=col("taken"))
    epochs = explode(expr("sequence(0L, (taken - 1) div size)")).alias("epoch")
    exploded_df = scope.rows.filter("taken > 0").select("*", epochs)
    full_text = col(scope.aside(text_col))
    remaining = expr("taken - epoch * size")
    output_text = when(
        remaining < col("size"), _truncate_to_words(full_text, remaining)
    ).otherwise(full_text)
    return scope.finish(
        exploded_df.withColumn(scope.aside(text_col), output_text), "epoch"
    )


def _range_bucket(sized_df: DataFrame) -> Column:
    """Assign ascending range buckets from the high bits of ``draw``.

    The keys are uniform, so the boundaries need no sampling. A hot key shared by many duplicate
    rows gets dedicated buckets, one per input partition (``lot``).
    """
    bucket_bits = (RANGES_PER_TASK * get_shuffle_partitions(sized_df)).bit_length()
    bucket = shiftright("draw", 64 - bucket_bits)
    is_hot = build_hot_key_predicate(sized_df, ["draw"])
    if is_hot is None:
        return bucket
    hot_keys = lit(
        [
            row.draw
            for row in sized_df.filter(is_hot).select("draw").distinct().collect()
        ]
    )
    num_smaller_hot_keys = F.size(F.filter(hot_keys, lambda key: key < col("draw")))
    return struct(bucket, num_smaller_hot_keys, when(is_hot, col("lot")).otherwise(-1))


def _truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate text after ``max_words`` words, preserving the original whitespace."""

    def update_counts(acc: Column, token: Column) -> Column:
        num_words = acc[0] + (token != "").cast("int")
        num_chars = acc[1] + length(token) + 1
        return when(acc[0] < max_words, array(num_words, num_chars)).otherwise(acc)

    return left(
        text,
        aggregate(split(normalise_whitespace(text), " "), lit([0, -1]), update_counts)[
            1
        ],
    )

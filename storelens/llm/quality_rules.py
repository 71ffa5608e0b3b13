"""Quality rules based on text statistics and a trusted-to-raw corpus likelihood ratio.

Unigrams and bigrams are hashed into a fixed number of buckets. One pass counts the buckets over the
full corpus and over its trusted subset, which gives two multinomials (Xie et al., "Data Selection
for Language Models via Importance Resampling", 2023). A second pass scores every document by its
mean log ratio and compares that with a fixed threshold. Only bucket totals are shuffled, and all
document processing uses built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from storelens.llm.columns import (
    WHITESPACE_CONTROL_CHARS,
    ColumnScope,
    array_literal,
    empty_if_null,
    hash_ngrams,
    hash_words,
    words,
)

NUM_BUCKETS = 2**16
# Log ratios are stored as integer multiples of this unit so that per-document sums are exact.
LOG_RATIO_UNIT = 1e-4
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT_COLUMNS = (*COUNT_COLUMNS, "base_failed", "kept", "log_ratio")


@dataclass(frozen=True)
class LogRatioModel:
    """Per-bucket log(trusted probability / raw probability) in multiples of ``LOG_RATIO_UNIT``."""

    log_ratios: list[int]


def fit_log_ratio_model(
    docs: DataFrame,
    is_trusted: Column,
    text: str = "text",
    buckets: int = NUM_BUCKETS,
    smoothing: float = 12.0,
) -> LogRatioModel:
    """Fit log ratios from the n-gram counts of all documents and of those matching ``is_trusted``.

    A bucket's ratio is its trusted count divided by the count expected from its raw frequency.
    ``smoothing`` is added to both, so sparse buckets have a ratio near 1. Without trusted words all
    ratios are 1. Rows are not deduplicated. At most ``buckets`` rows are collected to the driver.
    """
    hashed = docs.select(
        is_trusted.alias("trusted"), hash_words(words(text)).alias("hashes")
    )
    bucket_counts = (
        hashed.select("trusted", explode(_ngrams()).alias("ngram"))
        .groupBy(pmod("ngram", lit(buckets)).alias("bucket"))
        .agg(F.count("*").alias("raw"), count_if("trusted").alias("trusted"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in bucket_counts) / max(
        sum(row.raw for row in bucket_counts), 1
    )
    log_ratios = [0] * buckets
    for bucket, n_raw, n_trusted in bucket_counts:
        log_ratios[bucket] = round(
            math.log((n_trusted + smoothing) / (trusted_fraction * n_raw + smoothing))
            / LOG_RATIO_UNIT
        )
    return LogRatioModel(log_ratios)


def evaluate_quality_rules(
    docs: DataFrame,
    model: LogRatioModel,
    text: str = "text",
    min_words: int = 50,
    max_repeat_pct: int = 50,
    min_log_ratio: float = -0.1,
) -> DataFrame:
    """Add text statistics, a log ratio score and pass/fail flags to each document.

    n_words, word_chars  number of words and their total length in code points
    n_symbols            number of characters in ``#*$%&|<>``
    n_dup_lines          number of non-blank lines that duplicate an earlier line
    n_repeat_words       number of words covered by a trigram that occurs more than once
    base_failed          fewer than ``min_words`` words, or over ``max_repeat_pct`` percent repeated
    log_ratio            mean natural log ratio of the document's unigrams and bigrams
    kept                 not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``

    The default threshold is negative because all documents in a clean corpus score near zero. Null
    or empty text has zero counts and score, and fails. Each row is evaluated independently and
    without truncation, in O(n log n) of its length, so duplicate rows get identical results. Empty
    input returns an empty DataFrame.
    """
    scope = ColumnScope(docs, text=empty_if_null(text))
    is_non_blank = lambda line: btrim(line, lit(f" {WHITESPACE_CONTROL_CHARS}")) != ""
    parsed = (
        scope.rows.withColumn("words", words("text"))
        .withColumn("lines", F.filter(split("text", "\n"), is_non_blank))
        .withColumn("hashes", hash_words(col("words")))
        .withColumn("windows", hash_ngrams("hashes", REPEAT_WINDOW))
        .withColumn("sorted_windows", _sort_if_has_duplicates(col("windows")))
        .withColumn("repeats", _repeated_positions(col("sorted_windows")))
    )
    rule_metrics = struct(
        size("hashes").cast("long").alias("n_words"),
        _count_covered_words(col("repeats")).cast("long").alias("n_repeat_words"),
        _mean_log_ratio(model).alias("log_ratio"),
    )
    report_metrics = {
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": length("text")
        - length(regexp_replace("text", f"{SYMBOL_PATTERN}+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    with_counts = parsed.withColumns(
        {name: count.cast("long") for name, count in report_metrics.items()}
    )
    # Filters cannot be pushed down through a generator, so the rule metrics are computed only once.
    with_metrics = with_counts.select("*", inline(array(rule_metrics)))
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_pct * n_words
    )
    flagged = with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )
    return scope.finish(flagged, *RESULT_COLUMNS)


def _ngrams() -> Column:
    return concat("hashes", hash_ngrams("hashes", 2))


def _mean_log_ratio(model: LogRatioModel) -> Column:
    log_ratios = array_literal(model.log_ratios, "array<long>")
    buckets = lit(len(model.log_ratios))
    total = aggregate(
        _ngrams(),
        lit(0).cast("long"),
        lambda acc, ngram: acc + log_ratios[pmod(ngram, buckets)],
    )
    return total * LOG_RATIO_UNIT / greatest(2 * size("hashes") - 1, lit(1))


def _sort_if_has_duplicates(ngrams: Column) -> Column:
    """Return sorted (hash, position) structs, or an empty array if there are no duplicates.

    Most texts have no duplicate n-grams and skip the sort.
    """
    indexed = transform(
        ngrams, lambda ngram, i: struct(ngram.alias("hash"), i.alias("at"))
    )
    has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
    return when(has_duplicates, sort_array(indexed)).otherwise(array())


def _repeated_positions(sorted_ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_ngram = get(sorted_ngrams, i - 1)
        next_ngram = get(sorted_ngrams, i + 1)
        return (ngram["hash"] == prev_ngram["hash"]) | (
            ngram["hash"] == next_ngram["hash"]
        )

    return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams that start at the given ascending positions."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)

"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If fingerprints are split into d + 2 blocks, any two that differ in at most d bits match on at least
two blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints are
therefore deduplicated and self-joined on each pair of blocks, and the candidates are verified by
Hamming distance. Oversized buckets are split recursively on the bits that still vary within them
before the join. No matching pair is lost, and tasks only join small buckets.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    row_number,
)
from pyspark.sql.types import LongType

from storelens.llm.columns import ColumnScope
from storelens.llm.components import find_connected_components
from storelens.llm.groups import with_group_aggregates
from storelens.llm.workers import map_texts
from storelens.operators.joins import lookup_join, union_all
from storelens.sources.scratch import checkpoint_rows, write_scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_LIMIT = 64
# Number of shingles hashed and counted per batch within a text.
SHINGLE_BATCH_SIZE = 2**14


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise strict majority of the text's XXH64 shingle hashes as a signed integer.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "big", signed=True
    )


def with_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full text. Null is treated as empty."""
    hash_fn = partial(simhash, shingle_words=shingle_words)
    fingerprint = map_texts(docs.sparkSession, hash_fn, LongType(), col(text))
    return docs.withColumn("fingerprint", fingerprint)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return all (low, high) pairs of distinct fingerprints within Hamming distance ``max_distance``.

    The result may contain duplicate pairs. ``bucket_limit`` affects performance, not which pairs
    are found.
    """
    # Above this size, a bucket has enough varying bits to assign at least one to every block.
    max_bucket_size = max(bucket_limit, 2 ** (max_distance + 1))
    n_blocks, levels = max_distance + 2, []
    masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    to_split = fingerprints.selectExpr("fingerprint", "0L AS bucket").distinct()
    to_split = to_split.withColumn(
        "blocks", lit(np.array(masks, np.uint64).view(np.int64))
    )
    while not levels or not to_split.isEmpty():
        levels.append(checkpoint_rows(_build_candidate_buckets(to_split, n_blocks)))
        to_split = levels[-1].filter(col("members") > max_bucket_size)
        to_split = to_split.withColumn("blocks", _split_mask(col("varying"), n_blocks))
    candidates = union_all(levels).filter(col("members") <= max_bucket_size)
    low, high = (
        candidates.select("bucket", col("fingerprint").alias(side))
        for side in ("low", "high")
    )
    is_near_duplicate = expr("low < high") & (
        expr("bit_count(low ^ high)") <= max_distance
    )
    return low.join(high, "bucket").filter(is_near_duplicate).select("low", "high")


def with_near_duplicate_groups(
    fingerprinted: DataFrame, key: str = "doc_id", max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Assign each row to a connected component of fingerprints within ``max_distance`` bits.

    component_id    minimum key in the group; null only if all its keys are null
    group_size      number of rows in the group
    group_root      minimum fingerprint; identifies the group even with null or duplicate keys

    All rows are returned, including duplicates. Texts with no words share one fingerprint, which
    is matched like any other. The input is materialised once, so drop unneeded columns first.
    """
    scope = ColumnScope(fingerprinted, key=col(key), fingerprint=col("fingerprint"))
    staged = write_scratch_table(scope.rows, "fingerprints")
    roots = find_connected_components(
        find_near_duplicate_pairs(staged, max_distance)
    ).toDF("fingerprint", "group_root")
    fingerprint_stats = (
        staged.groupBy("fingerprint")
        .agg(F.min("key").alias("first"), count("*").alias("copies"))
        .join(roots, "fingerprint", "left")
        .withColumn("group_root", coalesce("group_root", "fingerprint"))
    )
    aggregates = {"component_id": (F.min, "first"), "group_size": (F.sum, "copies")}
    groups = with_group_aggregates(
        fingerprint_stats, ["group_root"], "fingerprint", **aggregates
    ).drop("first", "copies")
    joined = lookup_join(
        staged, checkpoint_rows(groups.filter("group_size > 1")), "fingerprint", "left"
    )
    singleton_defaults = {
        "component_id": "key",
        "group_size": lit(1),
        "group_root": "fingerprint",
    }
    filled = joined.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )
    return scope.finish(filled, *singleton_defaults)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by key then text, nulls last.

    Retained rows are unchanged. Rows with no near duplicate skip the sort. Empty input returns an
    empty DataFrame.
    """
    scope = ColumnScope(docs)
    key, text = scope.aside(key), scope.aside(text)
    fingerprinted = with_fingerprints(scope.rows, text, shingle_words)
    grouped = with_near_duplicate_groups(fingerprinted, key, max_distance)
    tiebreak_window = Window.partitionBy("group_root").orderBy(asc_nulls_last(text))
    representatives = (
        grouped.filter(
            (col("group_size") > 1) & col(key).eqNullSafe(col("component_id"))
        )
        .withColumn("place", row_number().over(tiebreak_window))
        .filter("place = 1")
    )
    return scope.finish(union_all([grouped.filter("group_size = 1"), representatives]))


def _build_candidate_buckets(df: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per pair of blocks and drop singleton buckets."""
    masks = col("blocks")
    pair_masks = array(
        *(masks[a].bitwiseOR(masks[b]) for a, b in combinations(range(n_blocks), 2))
    )
    bucketed = df.withColumn("mask", explode(pair_masks)).selectExpr(
        "fingerprint", "xxhash64(bucket, mask, fingerprint & mask) AS bucket"
    )
    aggregates = {
        "members": (F.sum, lit(1)),
        "in_any": (bit_or, "fingerprint"),
        "in_all": (bit_and, "fingerprint"),
    }
    return (
        with_group_aggregates(bucketed, ["bucket"], "fingerprint", **aggregates)
        .filter("members > 1")
        .selectExpr("fingerprint", "bucket", "members", "in_any ^ in_all AS varying")
    )


def _split_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` masks."""
    bits = F.filter(
        expr("transform(sequence(0, 63), at -> shiftleft(1L, at))"),
        lambda bit: mask.bitwiseAND(bit) != 0,
    )
    return aggregate(
        bits,
        array_repeat(lit(0).cast("long"), n_blocks),
        lambda acc, bit: concat(
            F.slice(acc, 2, n_blocks), array(acc[0].bitwiseOR(bit))
        ),
    )

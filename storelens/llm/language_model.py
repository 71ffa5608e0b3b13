"""Language-model scoring with an unpruned trigram model in sharded Elias-Fano tries.

The model is interpolated, modified Kneser-Ney over an add-one unigram. It is sharded by the last
word of the context. A word too frequent for one shard is split across several: its trigrams are
salted by the preceding word, and its bigrams by the following word. Continuation counts, context
totals and discounts are aggregated across all shards, so scores do not depend on the shard count.
A token is looked up in its trigram's shard, falling back to its bigram's shard only if the first
has neither the trigram nor the bigram.

Trigrams are shuffled as packed messages (``parcels``), one row per source block and target shard.
For training they are pre-aggregated. The shard count grows with the corpus, so task memory stays
bounded. Shards are never broadcast or collected: each task memory-maps the files it needs from the
model folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from storelens.llm import token_blocks
from storelens.llm.ngram_trie import (
    ANY,
    COSTS_PER_DECADE,
    COUNT_STATS_FIELDS,
    CorpusStats,
    Trie,
    resolve_uri,
    quantise_probabilities,
    argsort_rows,
    find_run_starts,
    find_runs,
    compute_count_stats,
)
from storelens.llm.token_blocks import TokenFrequencies
from storelens.llm.varints import pack, unpack
from storelens.llm.workers import lengths_to_offsets
from storelens.sources.files import ScratchFolder, SharedPath
from storelens.sources.scratch import staged, write_scratch_table
from storelens.sources.tables import create_table

SHARD_TOKENS, LOT_TOKENS = 2**20, 2**17
# Frequent words are split into parts sized so that this many fill one shard.
PARTS_PER_SHARD = 8

Batches = Iterator[pa.RecordBatch]

_PACKED_COLUMNS = ("last", "earlier", "word", "tag")
_BIGRAM_COLUMNS = ("last", "word", "tag")
_SHARD_MESSAGE_SCHEMA = "shard long, sender long, size long, " + ", ".join(
    f"{name} binary" for name in _PACKED_COLUMNS
)
_BIGRAM_SCHEMA = ", ".join(f"{name} binary" for name in _BIGRAM_COLUMNS)
_COUNT_STATS_SCHEMA = "context long, " + ", ".join(
    f"{name} long" for name in COUNT_STATS_FIELDS
)
# Context key for trigram count stats. Bigram stats are keyed by their split word, or by ``ANY``.
_ALL_TRIGRAMS_CONTEXT = -1


@dataclass(frozen=True)
class ShardLayout:
    """Maps n-gram contexts to shards."""

    frequencies: TokenFrequencies
    shards: int

    def parts(self, last: np.ndarray) -> np.ndarray:
        """Return the number of shards each word is split across."""
        tokens_per_part = self.frequencies.tokens // (self.shards * PARTS_PER_SHARD) + 1
        return np.minimum(
            self.frequencies.count(last) // tokens_per_part + 1, self.shards
        )

    def shard_of(self, last: np.ndarray, neighbour: np.ndarray) -> np.ndarray:
        """Return shard IDs. ``neighbour`` precedes ``last`` in a trigram and follows it in a bigram."""
        # IDs are assigned by descending frequency, so only the first few can have multiple parts.
        hashes = _hash_ids(last)
        split_idx = np.flatnonzero(last <= self.shards * PARTS_PER_SHARD)
        hashes[split_idx] += _hash_ids(neighbour[split_idx]) % self.parts(
            last[split_idx]
        )
        return hashes % self.shards


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with a ``vocabulary`` table and a ``shards`` manifest of trie files."""

    vocabulary: DataFrame
    shards: DataFrame
    layout: ShardLayout
    totals: CorpusStats

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a trained model from ``folder``."""
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        num_shards = int(SharedPath(spark, f"{folder}/shard_count").read_text())
        layout = ShardLayout(token_blocks.collect_frequencies(vocabulary), num_shards)
        totals = _collect_corpus_stats(spark.read.parquet(f"{folder}/totals"))
        return cls(vocabulary, spark.read.parquet(f"{folder}/shards"), layout, totals)


def train(
    docs: DataFrame,
    folder: str,
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Train on the full text of every row, including duplicates, and save the model to a new folder.

    Null text is treated as empty and still contributes an end token. With no documents, every token
    has probability 1.
    """
    texts_df = docs.select(lit(0).alias("key"), col(text_col).alias("text"))
    with _shuffle_cleanup(docs.sparkSession):
        return _train(texts_df, folder, lit(True), "key", "text", shard_tokens)[0]


def score(
    docs: DataFrame,
    model: LanguageModel,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its key and the columns below, dropping all others.

    n_tokens, n_known   the token count (words plus end token), and how many were seen in training
    train_tokens        the number of tokens the model was trained on
    base_score          the log10 probability of the whole text under the add-one unigram
    score, perplexity   the log10 probability under the trigram model, and 10^(-score / n_tokens)

    Null or empty text is scored as a single end token. Keys may be null or duplicated, and
    identical texts get identical scores. Empty input gives an empty result.
    """
    tokenised_df = token_blocks.build_token_blocks(docs, key_col, text_col, lit(False))
    with _shuffle_cleanup(docs.sparkSession), staged(tokenised_df) as words_df:
        blocks = token_blocks.write_id_blocks(words_df, model.vocabulary)
    return _score(blocks, model, key_col)


def train_and_score(
    docs: DataFrame,
    folder: str,
    train_filter: Column,
    key_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and score all rows, tokenising only once."""
    with _shuffle_cleanup(docs.sparkSession):
        model, blocks = _train(
            docs, folder, train_filter, key_col, text_col, shard_tokens
        )
    return _score(blocks, model, key_col)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once its table is written, without waiting for GC."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _train(
    docs: DataFrame,
    folder: str,
    train_filter: Column,
    key_col: str,
    text_col: str,
    shard_tokens: int,
) -> tuple[LanguageModel, DataFrame]:
    spark = docs.sparkSession
    with staged(
        token_blocks.build_token_blocks(docs, key_col, text_col, train_filter)
    ) as words_df:
        vocabulary = create_table(
            token_blocks.build_vocabulary(words_df), f"{folder}/vocabulary"
        )
        blocks = token_blocks.write_id_blocks(words_df, vocabulary)
    frequencies = token_blocks.collect_frequencies(vocabulary)
    layout = ShardLayout(frequencies, frequencies.tokens // shard_tokens + 1)
    layout_bc = spark.sparkContext.broadcast(layout)
    with _ngram_counts(blocks, layout_bc, folder) as counts_df:
        by_context = counts_df.filter("context IS NOT NULL").groupBy("context")
        stats_df = by_context.agg(
            *(F.sum(name).alias(name) for name in COUNT_STATS_FIELDS)
        )
        totals = _collect_corpus_stats(create_table(stats_df, f"{folder}/totals"))
        shards_df = _write_tries(
            counts_df.filter("shard IS NOT NULL"), layout_bc, totals, folder
        )
    SharedPath(spark, f"{folder}/shard_count").write_text(str(layout.shards))
    return LanguageModel(vocabulary, shards_df, layout, totals), blocks


@contextmanager
def _ngram_counts(
    blocks: DataFrame, layout: Broadcast, folder: str
) -> Iterator[DataFrame]:
    """Yield corpus-wide n-gram counts, valid only inside the ``with`` block, as three row types.

    shard, file              the file with a shard's distinct trigrams and their counts
    shard, last, word, tag   bigrams of split words that a shard needs, with continuation counts
    context, count stats     one shard's contribution to the ``CorpusStats``
    """
    scratch_folder = ScratchFolder(blocks.sparkSession, folder, "counts")
    scratch_folder.make_folder()
    scratch_uri = scratch_folder.uri()

    def count_ngrams(
        group_key: tuple[pa.Scalar, ...], parcels: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _count_shard_ngrams(
            layout.value, group_key[0], parcels, scratch_uri
        ).to_batches()

    try:
        parcels = blocks.drop("keys").mapInArrow(
            partial(_emit_trigram_counts, layout), _SHARD_MESSAGE_SCHEMA
        )
        counts_df = parcels.groupBy("shard").applyInArrow(
            count_ngrams, f"{_SHARD_MESSAGE_SCHEMA}, file string, {_COUNT_STATS_SCHEMA}"
        )
        with staged(counts_df) as counts_df:
            bigrams_df = counts_df.filter("sender IS NOT NULL").select(
                "shard", "sender", "size", *_BIGRAM_COLUMNS
            )
            schema = f"shard long, {_BIGRAM_SCHEMA}, {_COUNT_STATS_SCHEMA}"
            with staged(
                bigrams_df.groupBy("shard").applyInArrow(_sum_bigrams, schema)
            ) as bigram_sums_df:
                local_counts_df = counts_df.filter("sender IS NULL").select(
                    "shard", "file", "context", *COUNT_STATS_FIELDS
                )
                yield local_counts_df.unionByName(
                    bigram_sums_df, allowMissingColumns=True
                )
    finally:
        scratch_folder.remove()


def _count_shard_ngrams(
    layout: ShardLayout, shard: pa.Scalar, parcels: Batches, folder: str
) -> pa.Table:
    """Save a shard's trigram counts, and emit count stats and partial bigram counts of split words."""
    last, _, words, counts = trigrams = _merge_counts(parcels)
    file_uri = f"{folder}/{shard}-{uuid4().hex}.parquet"
    _save_counts(trigrams, file_uri)
    words = words[argsort_rows(last, words)]  # ``last`` is already sorted
    starts = find_run_starts(last, words)
    bigrams = last[starts], words[starts], np.diff(starts, append=len(last))
    is_split = layout.parts(bigrams[0]) > 1
    unsplit_counts = bigrams[-1][~is_split]
    return _union_by_name(
        _pack_bigram_messages(layout, shard, *(column[is_split] for column in bigrams)),
        {"shard": [shard], "file": [file_uri]},
        _count_stats_by_context(np.full(len(counts), _ALL_TRIGRAMS_CONTEXT), counts),
        _count_stats_by_context(np.full(len(unsplit_counts), ANY), unsplit_counts),
    )


def _sum_bigrams(parcels: pa.Table) -> pa.Table:
    """Sum partial bigram counts. Emit each sender's sums, all sums for this shard, and count stats."""
    last, words, counts = (unpack(parcels[name]) for name in _BIGRAM_COLUMNS)
    order = argsort_rows(last, words)
    starts, bigram_ids = find_runs(last[order], words[order])
    sums = np.add.reduceat(counts[order], starts)
    counts[order] = sums[bigram_ids]
    tags = pack(counts, lengths_to_offsets(parcels["size"].to_numpy())[:-1])
    last = last[order[starts]]
    words = words[order[starts]]
    return _union_by_name(
        {
            "shard": parcels["sender"],
            "last": parcels["last"],
            "word": parcels["word"],
            "tag": tags,
        },
        {
            "shard": parcels["shard"][:1],
            "last": pack(last),
            "word": pack(words),
            "tag": pack(sums),
        },
        _count_stats_by_context(last, sums),
    )


def _count_stats_by_context(
    contexts: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    starts, run_ids = find_runs(contexts)
    return {
        "context": contexts[starts],
        **dict(
            zip(COUNT_STATS_FIELDS, compute_count_stats(run_ids, counts).T, strict=True)
        ),
    }


def _collect_corpus_stats(stats_df: DataFrame) -> CorpusStats:
    """Collect stats to the driver: a row per split word, one for trigrams and one for ``ANY``."""
    rows = stats_df.toArrow()
    row_idx = rows["context"].to_numpy() - _ALL_TRIGRAMS_CONTEXT
    stats = np.zeros(
        (row_idx.max(initial=ANY - _ALL_TRIGRAMS_CONTEXT) + 1, len(COUNT_STATS_FIELDS)),
        np.int64,
    )
    stats[row_idx] = np.column_stack(
        [rows[name].to_numpy() for name in COUNT_STATS_FIELDS]
    )
    return CorpusStats(stats[0], stats[1:])


def _write_tries(
    counts_df: DataFrame, layout: Broadcast, totals: CorpusStats, folder: str
) -> DataFrame:
    """Build a smoothed trie file from each shard's counts, and write a manifest of the files."""
    spark = counts_df.sparkSession
    totals_bc = spark.sparkContext.broadcast(totals)
    tries_path = SharedPath(spark, f"{folder}/tries")
    tries_path.make_folder()
    tries_uri = tries_path.uri()

    def build_trie(rows: pa.Table) -> pa.Table:
        trigrams = _load_counts(rows["file"].drop_null().to_pylist())
        bigrams = [unpack(rows[name].drop_null()) for name in _BIGRAM_COLUMNS]
        trie = Trie.estimate(
            trigrams, layout.value.frequencies.probability, totals_bc.value, bigrams
        )
        # Each task attempt writes a unique file. The manifest lists only the committed attempt's.
        file_uri = f"{tries_uri}/{rows['shard'][0]}-{uuid4().hex}.trie"
        sizes = {
            "ngrams": [len(trie.levels[-1].values) - 1],
            "bytes": [trie.save(file_uri)],
        }
        return pa.table({"shard": rows["shard"][:1], "file": [file_uri], **sizes})

    # Repartition explicitly: Spark cannot see the file sizes and would coalesce these partitions.
    num_partitions = min(
        layout.value.shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    by_shard = (
        counts_df.select("shard", "file", *_BIGRAM_COLUMNS)
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )
    manifest_schema = "shard long, file string, ngrams long, bytes long"
    return create_table(
        by_shard.applyInArrow(build_trie, manifest_schema), f"{folder}/shards"
    )


def _save_counts(trigrams: list[np.ndarray], uri: str) -> None:
    """Stage a shard's counts in Parquet until corpus stats are known, avoiding a second shuffle."""
    fs, path = resolve_uri(uri)
    encoding_options = {
        "use_dictionary": False,
        "column_encoding": "DELTA_BINARY_PACKED",
    }
    pq.write_table(
        pa.table(trigrams, names=_PACKED_COLUMNS),
        path,
        filesystem=fs,
        **encoding_options,
    )


def _load_counts(uris: list[str]) -> list[np.ndarray]:
    """Read a shard's trigram counts. A shard with only bigrams of split words has no counts file."""
    if not uris:
        return [np.empty(0, np.int64) for _ in _PACKED_COLUMNS]
    fs, path = resolve_uri(*uris)
    with pq.ParquetFile(path, filesystem=fs) as file:
        return [column.to_numpy() for column in file.read(use_threads=False).columns]


def _score(blocks: DataFrame, model: LanguageModel, key_col: str) -> DataFrame:
    spark = blocks.sparkSession
    layout_bc, totals_bc = map(
        spark.sparkContext.broadcast, (model.layout, model.totals)
    )

    def query_shards(parcels: DataFrame) -> DataFrame:
        # A sort-merge join co-locates each shard's messages and lets Spark split a skewed shard.
        joined_df = parcels.join(
            model.shards.select("shard", "file").hint("merge"), "shard", "left"
        )
        result_schema = f"owner long, documents binary, costs binary, {_BIGRAM_SCHEMA}"
        return joined_df.mapInArrow(
            partial(_look_up_costs, layout_bc, totals_bc), result_schema
        )

    def route_unresolved_bigrams(results: pa.Table) -> pa.Table:
        bigrams = (unpack(results[name]) for name in _BIGRAM_COLUMNS)
        return pa.table(
            _pack_bigram_messages(layout_bc.value, results["owner"][0], *bigrams)
        )

    schema = f"""
        block long, place long, key {blocks.schema["keys"].dataType.elementType.simpleString()},
        n_tokens long, n_known long, train_tokens long, base_score double
    """
    documents = blocks.mapInArrow(partial(_base_scores, layout_bc), schema)
    trigrams_df = blocks.drop("keys").mapInArrow(
        partial(_emit_document_trigrams, layout_bc), _SHARD_MESSAGE_SCHEMA
    )
    with _shuffle_cleanup(spark), staged(query_shards(trigrams_df)) as first_pass_df:
        unresolved_df = first_pass_df.filter(length("word") > 0).select(
            "owner", *_BIGRAM_COLUMNS
        )
        second_pass_df = query_shards(
            unresolved_df.groupBy("owner").applyInArrow(
                route_unresolved_bigrams, _SHARD_MESSAGE_SCHEMA
            )
        )
        costs_df = first_pass_df.union(second_pass_df).drop(*_BIGRAM_COLUMNS)
        by_block = documents.groupBy("block").cogroup(costs_df.groupBy("owner"))
        scores_df = by_block.applyInArrow(
            _sum_document_scores, f"{schema}, score double"
        ).drop("block", "place")
        scores_df = write_scratch_table(scores_df, "scores")
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores_df.withColumn("perplexity", perplexity).withColumnRenamed(
        "key", key_col
    )


def _emit_trigram_counts(layout: Broadcast, blocks: Batches) -> Batches:
    """Yield each block's distinct training trigrams, tagged with their counts."""
    for block in _iter_single_rows(blocks):
        train_mask = np.repeat(
            _flatten_column(block, "trains"), _flatten_column(block, "lengths")
        )
        trigrams = [
            column[train_mask] for column in _extract_trigrams(layout.value, block)
        ]
        columns = _sort_by_shard(layout.value, trigrams)
        starts = find_run_starts(*columns[1:])
        counts = np.diff(starts, append=len(columns[0]))
        yield _pack_messages(
            block["block"][0], *(column[starts] for column in columns), counts
        )


def _emit_document_trigrams(layout: Broadcast, blocks: Batches) -> Batches:
    """Yield all trigrams in each block, tagged with their document's index within the block."""
    for block in _iter_single_rows(blocks):
        tagged_trigrams = [
            *_extract_trigrams(layout.value, block),
            _run_ids_from_lengths(_flatten_column(block, "lengths")),
        ]
        yield _pack_messages(
            block["block"][0], *_sort_by_shard(layout.value, tagged_trigrams)
        )


def _extract_trigrams(layout: ShardLayout, block: pa.RecordBatch) -> list[np.ndarray]:
    """Return (last, earlier, word) per token, left-padding each document with two end tokens."""
    words = unpack(block["tokens"])
    end_id = layout.frequencies.end_id
    last = np.append(end_id, words[:-1])
    earlier = np.append(end_id, last[:-1])
    earlier[lengths_to_offsets(_flatten_column(block, "lengths"))[:-1]] = end_id
    return [last, earlier, words]


def _sort_by_shard(layout: ShardLayout, columns: list[np.ndarray]) -> list[np.ndarray]:
    shards = layout.shard_of(*columns[:2])
    order = argsort_rows(shards, *columns[:3])
    return [column[order] for column in (shards, *columns)]


def _pack_bigram_messages(
    layout: ShardLayout,
    sender: pa.Scalar,
    last: np.ndarray,
    words: np.ndarray,
    tags: np.ndarray,
) -> pa.RecordBatch:
    shards = layout.shard_of(last, words)
    order = argsort_rows(shards)
    earlier = np.full(len(shards), ANY)
    return _pack_messages(
        sender, shards[order], last[order], earlier, words[order], tags[order]
    )


def _pack_messages(
    sender: pa.Scalar, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    starts = find_run_starts(shards)
    header = {
        "shard": shards[starts],
        "sender": pa.repeat(sender, len(starts)),
        "size": np.diff(starts, append=len(shards)),
    }
    payload = {
        name: pack(column, starts)
        for name, column in zip(_PACKED_COLUMNS, columns, strict=True)
    }
    return pa.record_batch(header | payload)


def _merge_counts(parcels: Batches) -> list[np.ndarray]:
    """Aggregate a shard's counts incrementally, so memory scales with its distinct trigrams."""

    def merge_parts(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
        *trigrams, counts = map(np.concatenate, zip(*parts))
        order = argsort_rows(*trigrams)
        starts = find_run_starts(*(column[order] for column in trigrams))
        return [
            *(column[order[starts]] for column in trigrams),
            np.add.reduceat(counts[order], starts),
        ]

    parts, num_buffered = [], 0
    for batch in _batch_messages(parcels):
        parts.append([unpack(batch[name]) for name in _PACKED_COLUMNS])
        num_buffered += len(parts[-1][0])
        if num_buffered > max(2 * SHARD_TOKENS, len(parts[0][0])):
            parts, num_buffered = [merge_parts(parts)], 0
    return merge_parts(parts)


def _look_up_costs(layout: Broadcast, totals: Broadcast, parcels: Batches) -> Batches:
    """Yield each message's costs, summed by document, and the bigrams another shard must resolve."""
    open_trie = lru_cache(1)(Trie.open)
    unigram_prob = layout.value.frequencies.probability
    for batch in _batch_messages(parcels):
        last, earlier, words, documents = (
            unpack(batch[name]) for name in _PACKED_COLUMNS
        )
        costs = np.zeros(len(words), np.int64)
        found = np.zeros(len(words), bool)
        if file_uri := batch["file"][
            0
        ].as_py():  # null if the shard received no training data
            order = argsort_rows(last, earlier, words)
            trie_costs, missing = open_trie(file_uri).search(
                last[order], earlier[order], words[order]
            )
            costs[order], found[order] = trie_costs, ~missing
        missing_idx = np.flatnonzero(~found)
        is_local = (
            layout.value.shard_of(last[missing_idx], words[missing_idx])
            == batch["shard"][0].as_py()
        )
        unseen, unresolved = missing_idx[is_local], missing_idx[~is_local]
        costs[unseen] += totals.value.backoff(last[unseen]) + quantise_probabilities(
            unigram_prob(words[unseen])
        )
        starts = np.searchsorted(
            unresolved, lengths_to_offsets(batch["size"].to_numpy())[:-1]
        )
        bigrams = (
            pack(column[unresolved], starts) for column in (last, words, documents)
        )
        yield pa.record_batch(
            _pack_document_costs(batch, documents, costs)
            | dict(zip(_BIGRAM_COLUMNS, bigrams))
        )


def _pack_document_costs(
    batch: pa.RecordBatch, documents: np.ndarray, costs: np.ndarray
) -> dict:
    message_ids = _run_ids_from_lengths(batch["size"].to_numpy())
    order = argsort_rows(message_ids, documents)
    doc_starts = find_run_starts(message_ids, documents[order])
    message_starts = find_run_starts(message_ids[doc_starts])
    sums = {
        "documents": documents[order[doc_starts]],
        "costs": np.add.reduceat(costs[order], doc_starts),
    }
    packed = {name: pack(column, message_starts) for name, column in sums.items()}
    return {"owner": batch["sender"], **packed}


def _batch_messages(parcels: Batches) -> Batches:
    """Yield single-shard message batches, large enough that shared contexts are searched once."""
    for batch in parcels:
        chunk_ids = lengths_to_offsets(batch["size"].to_numpy())[:-1] // LOT_TOKENS
        starts = find_run_starts(batch["shard"].to_numpy(), chunk_ids)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def _base_scores(layout: Broadcast, blocks: Batches) -> Batches:
    """Yield a row per document with its index in the block, token counts and unigram score."""
    frequencies = layout.value.frequencies
    for block in _iter_single_rows(blocks):
        words = unpack(block["tokens"])
        lengths = _flatten_column(block, "lengths").astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        columns = {
            "block": pa.repeat(block["block"][0], len(starts)),
            "place": np.arange(len(starts)),
            "key": block["keys"].flatten(),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(np.sign(words), starts),
            "train_tokens": np.full(len(starts), frequencies.tokens),
            "base_score": np.add.reduceat(
                np.log10(frequencies.probability(words)), starts
            ),
        }
        yield pa.record_batch(columns)


def _sum_document_scores(documents: pa.Table, parts: pa.Table) -> pa.Table:
    costs = np.bincount(
        unpack(parts["documents"]), unpack(parts["costs"]), len(documents)
    )
    scores = -costs[documents["place"].to_numpy()] / COSTS_PER_DECADE
    return documents.append_column("score", pa.array(scores))


def _union_by_name(*parts: pa.RecordBatch | dict) -> pa.Table:
    """Union the inputs by column name into one table, filling missing columns with nulls."""
    return pa.concat_tables(
        map(pa.table, parts), promote_options="default"
    ).combine_chunks()


def _iter_single_rows(batches: Batches) -> Batches:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _flatten_column(block: pa.RecordBatch, name: str) -> np.ndarray:
    return block[name].flatten().to_numpy(zero_copy_only=False)


def _run_ids_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Expand consecutive run lengths into one run ID per element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Return a multiplicative hash of each ID, in the range [0, 2**31)."""
    return (
        ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    ).astype(np.int64)

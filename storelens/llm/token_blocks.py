"""Encode a corpus as blocks of token ids, with no limit on vocabulary size.

Each block is one row holding a few megabytes of whole documents. Its tokens are stored as one
packed array, so only its distinct words are joined with the vocabulary and even the most frequent
word contributes just one row per block. Ids start at 1 in descending order of frequency, and 0 is
reserved for out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    inline,
    monotonically_increasing_id,
    posexplode,
    when,
)

from storelens.llm.groups import with_row_index
from storelens.llm.varints import pack, unpack
from storelens.llm.workers import ship_library, slice_text_batches
from storelens.sources.scratch import staged, write_scratch_table

BLOCK_BYTES = 8 * 2**20
# End-of-sequence token appended to every document. Words are never empty, so it cannot collide.
EOS_TOKEN = ""
# Ids below this limit cover most tokens, so their counts use a lookup table, not a binary search.
_COMMON_WORDS = 2**17


@dataclass(frozen=True)
class TokenFrequencies:
    """Run-length encoded training counts for all token ids.

    A corpus of N tokens has at most sqrt(2 N) distinct counts, so this stays small enough to
    broadcast: under 8 million runs for 100 TB of text.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    end_id: int

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each token id."""
        counts = self._common.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _COMMON_WORDS)
        counts[rare_indices] = self._search(ids.take(rare_indices))
        return counts

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, treating all unknown words as one type."""
        return (self.count(ids) + 1) / (self.tokens + self.types + 1)

    @cached_property
    def _common(self) -> np.ndarray:
        return self._search(np.arange(_COMMON_WORDS))

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]


def build_token_blocks(
    docs: DataFrame, key_col: str, text_col: str, is_training: Column
) -> DataFrame:
    """Tokenise documents into blocks, lower-casing ASCII letters and appending ``EOS_TOKEN``.

    Materialise the result before use, as the ``block`` ids are nondeterministic. Other columns:

    keys, lengths, trains   each document's key, token count and training flag
    words, counts           the block's distinct tokens and their counts in its training documents
    tokens                  all tokens, as varint-encoded indices into ``words``
    """
    ship_library(docs.sparkSession)
    input_df = docs.select(
        col(key_col).alias("key"),
        col(text_col).alias("text"),
        is_training.eqNullSafe(True).alias("trains"),
    )
    schema = f"""
        keys array<{input_df.dtypes[0][1]}>, lengths array<int>, trains array<boolean>,
        words array<string>, counts array<long>, tokens binary
    """
    return input_df.mapInArrow(_tokenise, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return every training ``word`` with its ``count`` and ``id``."""
    word_counts = (
        blocks.select(inline(arrays_zip("words", "counts")).alias("word", "count"))
        .filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return with_row_index(word_counts, [desc("count"), "word"], "id").withColumn(
        "id", col("id") + 1
    )


def collect_frequencies(vocabulary: DataFrame) -> TokenFrequencies:
    """Collect token frequencies to the driver, using one row per distinct count."""
    runs = (
        vocabulary.groupBy("count")
        .agg(
            F.min("id").alias("first"),
            F.count("*").alias("types"),
            F.max(when(col("word") == EOS_TOKEN, col("id")).otherwise(0)).alias("end"),
        )
        .toArrow()
        .sort_by("first")
    )
    counts, first_ids, type_counts, eos_ids = (
        column.to_numpy() for column in runs.columns
    )
    corpus_stats = int(counts @ type_counts), int(type_counts.sum()), int(eos_ids.sum())
    return TokenFrequencies(
        np.append(0, first_ids), np.append(0, counts), *corpus_stats
    )


def write_id_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Write the blocks with ``tokens`` remapped to vocabulary ids, dropping their word lists.

    The id mappings are packed and staged first, so the join's shuffle files can be released
    before the tokens are shuffled.
    """
    id_mappings = (
        blocks.select(
            col("block").alias("owner"), posexplode("words").alias("at", "word")
        )
        .join(vocabulary, "word")
        .select("owner", "at", "id")
        .groupBy("owner")
        .applyInArrow(_pack_ids, "owner long, ids binary")
    )
    pruned_blocks = blocks.drop("words", "counts")
    with staged(id_mappings) as id_mappings:
        cogrouped = pruned_blocks.groupBy("block").cogroup(id_mappings.groupBy("owner"))
        return write_scratch_table(
            cogrouped.applyInArrow(_remap_token_ids, pruned_blocks.schema), "tokens"
        )


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, BLOCK_BYTES):
        texts = pc.ascii_lower(batch["text"].cast(pa.string()).fill_null(""))
        # Splitting yields an empty token (EOS) after trailing whitespace, or for an empty text.
        terminated_texts = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(texts, EOS_TOKEN, " ")
        )
        token_lists = pc.ascii_split_whitespace(terminated_texts)
        encoded = token_lists.flatten().dictionary_encode()
        tokens = encoded.indices.to_numpy()
        lengths = token_lists.value_lengths()
        training_mask = np.repeat(
            batch["trains"].to_numpy(zero_copy_only=False), lengths.to_numpy()
        )
        columns = {
            "keys": batch["key"],
            "lengths": lengths,
            "trains": batch["trains"],
            "words": encoded.dictionary,
            "counts": np.bincount(
                tokens[training_mask], minlength=len(encoded.dictionary)
            ),
        }
        row = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in columns.values()
        ]
        yield pa.record_batch([*row, pack(tokens)], names=[*columns, "tokens"])


def _pack_ids(known: pa.Table) -> pa.Table:
    positions = known["at"].to_numpy()
    ids = np.zeros(positions.max() + 1, np.int64)
    ids[positions] = known["id"].to_numpy()
    return pa.table({"owner": known["owner"][:1], "ids": pack(ids)})


def _remap_token_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    ids = np.append(
        unpack(known["ids"]), 0
    )  # Out-of-range indices clip to this unknown-word id
    tokens = ids.take(unpack(block["tokens"]), mode="clip")
    return block.set_column(
        block.schema.get_field_index("tokens"), "tokens", pack(tokens)
    )

"""SentencePiece N-best encoding and decoding.

Each text is split into words at boundaries that no piece can span. Its lattice is then a chain of
word lattices, and each distinct word in a batch is solved once. The N best paths can differ from
the best path only in the N - 1 words with the smallest gap between their top two scores, so the A*
search is restricted to those words. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    posexplode,
    reverse,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType
from sentencepiece import SentencePieceProcessor

from storelens.llm.columns import ColumnScope
from storelens.llm.lattice import Edges, Lattice
from storelens.llm.workers import (
    lengths_to_offsets,
    ship_library,
    slice_text_batches,
    to_utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SLICE_BYTES = 2**19
# Scores are stored as integer multiples of this unit so that equal-scoring paths tie exactly.
SCORE_UNIT = 1e-6
# SentencePiece scores an unknown character this far below its rarest piece.
UNKNOWN_PENALTY = 10.0
SPACE_MARK, REPLACEMENT = "▁", "�".encode()

ENCODED_SCHEMA = """
    ids array<int>, n_tokens long, score double,
    alternatives array<struct<score: double, edits: array<struct<
        start: int, stop: int, ids: array<int>>>>>,
    round_trip boolean
"""


class Vocabulary:
    """Vocabulary loaded from a SentencePiece model file, by default from ``TOKENIZER_DIR``.

    Unigram model scores are log probabilities and are used directly. A BPE model stores only its
    merge order, so its pieces are assigned Zipf probabilities by merge rank.
    """

    def __init__(self, path: str | None = None):
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self.prefix = b" " if model.normalize("a").startswith(SPACE_MARK) else b""
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        self.surfaces, normal_ids = [], []
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                self.surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[self.surfaces[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unused(piece_id)
                or model.is_unknown(piece_id)
            ):
                self.surfaces.append(REPLACEMENT if model.is_unknown(piece_id) else b"")
            else:
                self.surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                normal_ids.append(piece_id)
        self.ids = {self.surfaces[piece_id]: piece_id for piece_id in normal_ids}
        # Whether two bytes can be adjacent within a piece or a UTF-8 character.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for pair in {pair for surface in self.ids for pair in pairwise(surface)}:
            self.joins[pair] = True

        scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.scores = np.zeros(model.vocab_size(), np.int64)
        self.scores[normal_ids] = np.round(scores / SCORE_UNIT)
        self.unknown_score = round((scores.min() - UNKNOWN_PENALTY) / SCORE_UNIT)

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Transitions by (state, byte) and piece ids by state. State 0 is dead; 1 is the root."""
        prefixes = sorted(
            {surface[:end] for surface in self.ids for end in range(len(surface) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, 1)}
        transitions = np.zeros(
            (len(prefixes) + 1, 256), np.min_scalar_type(len(prefixes))
        )
        for prefix in prefixes[1:]:
            transitions[states[prefix[:-1]], prefix[-1]] = states[prefix]
        return transitions, np.array(
            [-1, *(self.ids.get(prefix, -1) for prefix in prefixes)], np.int32
        )

    def matches(self, data: np.ndarray, word_offsets: np.ndarray) -> Edges:
        """Return an edge per piece match in each word, with byte fallback for unknown characters."""
        transitions, piece_by_state = self._trie
        word_ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        char_offsets = np.flatnonzero(is_char_start)
        edges, unknown_lengths = [], np.diff(char_offsets)
        active = np.arange(len(unknown_lengths))
        ends = char_offsets[:-1]
        states = np.ones(len(unknown_lengths), np.int64)
        while len(active):
            states = transitions[states, data[ends]]
            ends = ends + 1
            length = len(edges) + 1
            hits = np.flatnonzero(piece_by_state[states] >= 0)
            pieces = piece_by_state[states[hits]]
            edges.append((ends[hits] - length, ends[hits], pieces, self.scores[pieces]))
            matched = active[hits]
            unknown_lengths[matched[unknown_lengths[matched] == length]] = 0
            remaining = np.flatnonzero((states > 0) & (ends < word_ends[ends - 1]))
            active = active[remaining]
            ends = ends[remaining]
            states = states[remaining]
        pos = _concat_ranges(
            char_offsets[:-1][unknown_lengths > 0], unknown_lengths[unknown_lengths > 0]
        )
        edges.insert(
            0,
            (
                pos,
                pos + 1,
                self.byte_ids[data[pos]],
                self.unknown_score * is_char_start[pos],
            ),
        )
        return Edges(*map(np.concatenate, zip(*edges)))

    @cached_property
    def _surface_table(self) -> pa.Array:
        return pa.array([*self.surfaces, REPLACEMENT], pa.large_binary())

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes. A null list decodes to empty bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self.surfaces)
        surfaces = self._surface_table.take(
            np.where((flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, vocab_size)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        separator = pa.scalar(b"", pa.large_binary())
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, surfaces), separator
        )
        return [text.removeprefix(self.prefix) for text in texts.to_pylist()]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_best: int = 4,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with the ``keep`` columns and its ``n_best`` segmentations.

    ids, n_tokens, score   the best segmentation, its length and its natural log probability
    alternatives           up to ``n_best - 1`` next-best segmentations in order, each a score and
                           edits that replace ``ids[start:stop]``; see ``explode_segmentations``
    round_trip             whether ``ids`` decode to the text; always true with byte fallback

    Texts are not truncated or normalised, and control strings are treated as plain text. Null or
    empty text has no ids and a score of 0. Tie-breaking depends only on the text, so duplicate
    rows get identical results. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    ship_library(spark)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    scope = ColumnScope(docs, text=col(text))
    keep_cols = [scope.aside(name) for name in keep]
    result_schema = StructType.fromDDL(ENCODED_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            results = _segment(
                to_utf8_bytes(batch["text"]), broadcast_vocab.value, n_best
            )
            columns = (
                batch.select(keep_cols).columns
                + pa.record_batch(results, arrow_schema).columns
            )
            yield pa.record_batch(columns, names=[*keep_cols, *arrow_schema.names])

    output_schema = StructType([*scope.rows.select(*keep_cols).schema, *result_schema])
    encoded = scope.rows.select(*keep_cols, "text").mapInArrow(
        encode_batches, output_schema
    )
    return scope.finish(encoded, *result_schema.names)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode`` output to one row per segmentation: 1-based ``rank``, ``score``, ``ids``."""
    scope = ColumnScope(
        encoded.drop("n_tokens", "round_trip"), best=col("ids"), top=col("score")
    )
    alternatives_col = scope.aside("alternatives")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["stop"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def build_path(score: Column, ids: Column) -> Column:
        return struct(score.alias("score"), ids.alias("ids"))

    alternative_paths = transform(
        alternatives_col,
        lambda alt: build_path(
            alt["score"], aggregate(reverse(alt["edits"]), "best", apply_edit)
        ),
    )
    paths = concat(array(build_path(col("top"), col("best"))), alternative_paths)
    ranked = scope.rows.select("*", posexplode(paths)).selectExpr(
        "*", "pos + 1 AS rank", "col.*"
    )
    return scope.finish(ranked.drop(alternatives_col), "rank", "score", "ids")


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text for each list of ids.

    Null lists and control ids decode to the empty string. Null ids, out-of-vocabulary ids and
    invalid UTF-8 sequences become U+FFFD.
    """
    ship_library(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = [
            data.decode(errors="replace")
            for data in broadcast_vocab.value.decode(id_lists)
        ]
        return pa.array(decoded, pa.string())

    return df.withColumn("decoded", arrow_udf(decode_batch, StringType())(ids))


def _segment(
    texts: list[bytes], vocabulary: Vocabulary, n_best: int
) -> dict[str, object]:
    word_ids, text_offsets, distinct_words = _words(texts, vocabulary)
    word_offsets = lengths_to_offsets(pc.binary_length(distinct_words).to_numpy())
    data = np.frombuffer(distinct_words.buffers()[2] or b"", np.uint8, word_offsets[-1])
    lattice = Lattice(vocabulary.matches(data, word_offsets), word_offsets)

    sizes = np.diff(lattice.offsets)[word_ids]
    flat_ids = lattice.pieces[_concat_ranges(lattice.offsets[word_ids], sizes)]
    id_offsets = lengths_to_offsets(sizes)
    ids = pa.ListArray.from_arrays(id_offsets[text_offsets], flat_ids)
    scores = np.diff(lengths_to_offsets(lattice.scores[word_ids])[text_offsets])

    score_gaps = lattice.regrets[word_ids]
    candidate_positions = [
        start + np.sort(np.argsort(score_gaps[start:stop], kind="stable")[: n_best - 1])
        for start, stop in pairwise(text_offsets.tolist())
    ]
    incoming = lattice.incoming(word_ids[np.concatenate(candidate_positions)])

    def iter_alternatives(
        positions: np.ndarray, score: int, offset: int
    ) -> Iterator[tuple[float, list]]:
        spans = (id_offsets[positions[:, None] + (0, 1)] - offset).tolist()
        best_ids = [
            flat_ids[offset + start : offset + stop].tolist() for start, stop in spans
        ]
        for loss, pieces in lattice.search(word_ids[positions], incoming, n_best):
            if edits := [
                (*span, new)
                for span, old, new in zip(spans, best_ids, pieces)
                if new != old
            ]:
                yield (score - loss) * SCORE_UNIT, edits

    searches = map(
        iter_alternatives,
        candidate_positions,
        scores.tolist(),
        id_offsets[text_offsets].tolist(),
    )
    return {
        "ids": ids,
        "n_tokens": np.diff(id_offsets[text_offsets]),
        "score": scores * SCORE_UNIT,
        "alternatives": [list(islice(search, n_best - 1)) for search in searches],
        "round_trip": [
            decoded == text for decoded, text in zip(vocabulary.decode(ids), texts)
        ],
    }


def _words(
    texts: list[bytes], vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return dictionary-encoded word ids, each text's offset into them, and the word dictionary."""
    prefixed = [text and vocabulary.prefix + text for text in texts]
    data = b"".join(prefixed)
    byte_offsets = lengths_to_offsets([len(text) for text in prefixed])
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins[byte_values[:-1], byte_values[1:]]
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return (
        words.indices.to_numpy(),
        np.searchsorted(boundaries, byte_offsets),
        words.dictionary,
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])

"""Test subword segmentation against exhaustive enumeration and the SentencePiece library."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from storelens.llm import pieces
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows, table

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(str(MODEL_PATH))


def collect_segmentations(texts, vocabulary, n_best):
    ranked = pieces.explode_segmentations(
        pieces.encode(make_documents(texts), vocabulary, n_best)
    )
    rows = ranked.orderBy("rank").collect()
    return [
        [row for row in rows if row.doc_id == doc_id] for doc_id in range(len(texts))
    ]


def enumerate_segmentations(data, vocabulary):
    if not data:
        yield ()
    for end in range(1, len(data) + 1):
        if data[:end] in vocabulary.ids:
            for suffix_ids in enumerate_segmentations(data[end:], vocabulary):
                yield vocabulary.ids[data[:end]], *suffix_ids


@pytest.mark.parametrize("n_best", [1, 3, 40])
def test_n_best_matches_exhaustive_enumeration(vocabulary, n_best):
    texts = ["a", "the other", "an an an an", "é  in  ", "aaaaaaaa", "to be or it is"]
    for text, actual in zip(texts, collect_segmentations(texts, vocabulary, n_best)):
        paths = enumerate_segmentations(f" {text}".encode(), vocabulary)
        scores = {
            path: vocabulary.scores[list(path)].sum() * pieces.SCORE_UNIT
            for path in paths
        }
        assert [row.score for row in actual] == sorted(scores.values(), reverse=True)[
            :n_best
        ]
        assert [scores.pop(tuple(row.ids)) for row in actual] == [
            row.score for row in actual
        ]


def test_unigram_segmentation_matches_sentencepiece(tmp_path):
    proto = sentencepiece_model_pb2.ModelProto.FromString(MODEL_PATH.read_bytes())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for i, piece in enumerate(proto.pieces):
        piece.score = -2 - (i * i * 0.618) % 9
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = ["The quick brown fox jumps over a lazy dog.", "naïve 𝔘 café\nbar"]
    actual = collect_segmentations(
        texts, pieces.Vocabulary(f"{tmp_path}/unigram.model"), 6
    )
    expected = [reference.nbest_encode_as_ids(text, 6) for text in texts]
    assert [[row.ids for row in segmentations] for segmentations in actual] == expected


def test_every_segmentation_decodes_to_original_text(vocabulary):
    texts = [prose(1), "  two  spaces ", "<s> ▁ </s>\x00\r\n𝔘", "▁"]
    ranked = pieces.explode_segmentations(
        pieces.encode(make_documents(texts), vocabulary)
    )
    rows = pieces.decode(ranked, vocabulary).collect()
    assert len(rows) == 13 and all(row.decoded == texts[row.doc_id] for row in rows)
    reference = SentencePieceProcessor(model_file=str(MODEL_PATH))
    assert all(
        reference.decode(row.ids) == row.decoded for row in rows if row.doc_id < 2
    )


def test_decoding_handles_null_special_and_invalid_ids(vocabulary):
    cases = {(): "", (1, 264, 2): "a", (0, None, -1, 10**6): "����", (3 + 0xC3,): "�"}
    df = table("ids array<int>, decoded int", "ids", zip([None, *map(list, cases)]))
    assert_rows(pieces.decode(df, vocabulary), "decoded", zip(["", *cases.values()]))


def test_encoding_handles_edge_cases_and_empty_input(vocabulary):
    passthrough_columns = ["doc_id", "text", "ids", *CONFLICTING_COLUMNS]
    rows = pieces.encode(
        make_edge_case_documents("ids").coalesce(1),
        vocabulary,
        keep=passthrough_columns,
    ).collect()
    assert [row.text for row in rows] == [text for _, text, _ in EDGE_CASE_ROWS]
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert all(
        (row.ids, row.score, row.alternatives) == ([], 0, []) for row in rows[:2]
    )
    assert rows[5] == rows[6]
    assert_conflicting_columns_preserved(rows)
    assert pieces.encode(make_documents([]), vocabulary).isEmpty()

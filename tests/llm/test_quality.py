"""Test the quality rules against a Python reference and the classifier on held-out documents."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from storelens.llm import quality_classifier as classifier
from storelens.llm.quality_rules import (
    COUNT_COLUMNS,
    fit_log_ratio_model,
    evaluate_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents,
    junk,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_rows, table


def compute_reference_counts(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        map(data.count, b"#*$%&|<>")
    )
    return len(words), n_chars, n_symbols, len(lines) - len(set(lines)), len(covered)


@pytest.fixture(scope="module")
def neutral(spark):
    return fit_log_ratio_model(make_documents([]), lit(True), buckets=16)


def test_counts_match_python_reference(neutral):
    texts = [text for _, text, _ in EDGE_CASE_ROWS]
    texts += [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\n \n \na b\na b\r\n",
        "<#> 5% *|&$",
    ]
    result = evaluate_quality_rules(make_documents(texts), neutral)
    expected = [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(result, " ".join(["doc_id", *COUNT_COLUMNS]), expected)


def test_rule_threshold_boundaries(neutral):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    result = evaluate_quality_rules(
        make_documents([make_text(49, 0), make_text(25, 25), make_text(25, 26)]),
        neutral,
    )
    expected = [(0, True, False), (1, False, True), (2, True, False)]
    assert_rows(result, "doc_id base_failed kept", expected)


def test_log_ratio_matches_smoothed_multinomials():
    texts = ["a b a b c", "a b d", "d d e"]
    ngrams = [[*text.split(), *pairwise(text.split())] for text in texts]
    raw = Counter(sum(ngrams, []))
    trusted = Counter(ngrams[0])
    share = trusted.total() / raw.total()
    ratios = {
        ngram: math.log((trusted[ngram] + 1) / (share * raw[ngram] + 1))
        for ngram in raw
    }
    model = fit_log_ratio_model(make_documents(texts), col("doc_id") == 0, smoothing=1)
    result = (
        evaluate_quality_rules(make_documents(texts), model).orderBy("doc_id").collect()
    )
    expected = [
        np.mean([ratios[ngram] for ngram in doc_ngrams]) for doc_ngrams in ngrams
    ]
    assert [row.log_ratio for row in result] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("spoilt", [0, 40])
def test_rules_keep_clean_documents_and_drop_junk(spoilt):
    docs = make_documents([*map(prose, range(160)), *map(junk, range(spoilt))])
    model = fit_log_ratio_model(docs, col("doc_id") < 50, buckets=4096)
    assert_rows(
        evaluate_quality_rules(docs, model).filter("kept"), "doc_id", zip(range(160))
    )


def test_rules_handle_edge_cases_and_empty_input(neutral):
    docs = make_edge_case_documents("KEPT")
    rows = evaluate_quality_rules(
        docs, fit_log_ratio_model(docs, col("doc_id") > 5, buckets=64)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row.kept for row in rows if row.doc_id == 6] == [True] * 2
    assert all(row.log_ratio == 0 and not row.kept for row in rows if row.n_words == 0)
    assert_conflicting_columns_preserved(rows)
    assert evaluate_quality_rules(make_documents([]), neutral).isEmpty()


def make_labels(*rows):
    return table("doc_id long, quality int", rows=rows)


@pytest.fixture(scope="module")
def mixed(spark):
    """Return documents, every third of which is junk, and labels for the first half."""
    docs = make_documents((prose if i % 3 else junk)(i, 20 + i) for i in range(120))
    return docs, make_labels(*((i, min(i % 3, 1)) for i in range(60)))


def test_classifier_predicts_held_out_labels_regardless_of_partitioning(mixed):
    docs, labels = mixed
    model = classifier.fit_quality_model(docs, labels)
    scored = classifier.score_quality(docs.filter("doc_id >= 60"), model)
    assert_rows(
        scored, "doc_id predicted", [(i, min(i % 3, 1)) for i in range(60, 120)]
    )
    noisy_labels = labels.union(labels).union(make_labels((None, 1), (61, None)))
    refit_model = classifier.fit_quality_model(
        docs.union(docs).repartition(3), noisy_labels
    )
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.bias == model.bias
    )


def test_training_sample_respects_size_limits(mixed, monkeypatch):
    monkeypatch.setattr(classifier, "fit_calibrated", lambda examples, *_: examples)
    assert len(classifier.fit_quality_model(*mixed, max_examples=7)) == 7
    assert (
        500
        < sum(map(len, classifier.fit_quality_model(*mixed, max_indicators=1000)))
        <= 1000
    )


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.random((80, 12)) < 0.4
    labels = features[:, :3].sum(axis=1) + rng.normal(0, 0.7, 80) > 1
    examples = list(map(np.flatnonzero, features))
    ratios = classifier.log_count_ratios(examples, labels)
    assert ratios[0] > 0 and ratios[12] == 0
    norms = np.sqrt(np.maximum(features.sum(axis=1, keepdims=True), 1))
    design = np.column_stack([features * ratios[:12] / norms, np.ones(80)])

    def loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - (2 * labels - 1) * (design @ weights), 0).sum()
        )

    model = classifier.fit_linear_svm(
        examples, labels, cost=1, tolerance=1e-5, max_passes=5000
    )
    optimum = np.append(model.weights[:12] / ratios[:12], model.bias)
    assert all(
        loss(optimum) < loss(optimum + step) + 1e-4
        for step in rng.normal(0, 0.02, (500, 13))
    )


def test_classifier_handles_edge_cases_single_class_and_empty_input():
    docs = make_edge_case_documents("score")
    model = classifier.fit_quality_model(
        docs, make_labels((1, 0), (2, 1), (6, 1), (6, 0), (7, 1))
    )
    rows = classifier.score_quality(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert_conflicting_columns_preserved(rows)

    assert classifier.fit_quality_model(
        docs, make_labels((6, 1))
    ).bias == pytest.approx(math.log(2))
    untrained = classifier.fit_quality_model(make_documents([]), make_labels())
    at_threshold_df = classifier.score_quality(
        make_documents(["x"]), untrained, threshold=0.5
    )
    assert_rows(at_threshold_df, "score predicted", [(0.5, 1)])
    assert classifier.score_quality(make_documents([]), model).isEmpty()

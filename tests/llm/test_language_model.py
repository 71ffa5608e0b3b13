"""Test the compressed trie against plain arrays, and its scores against a dict-based model."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col

from storelens.llm import language_model
from storelens.llm.elias_fano import EliasFano
from storelens.llm.ngram_trie import COSTS_PER_DECADE, Trie, argsort_rows
from storelens.llm.token_blocks import TokenFrequencies
from storelens.llm.varints import pack, unpack
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    make_documents,
    make_edge_case_documents,
)
from tests.support import assert_rows, collect_multiset

INTEGER_LISTS = st.lists(
    st.integers(0, 70) | st.integers(0, 2**50), min_size=1, max_size=300
)


@settings(deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_access_and_search_match_numpy(values, extra_targets):
    values, targets = np.sort(values), np.array([*values, *extra_targets])
    sequence = EliasFano(*EliasFano.of(values).arrays)
    assert np.array_equal(sequence[np.arange(len(sequence))], values)
    assert np.array_equal(
        sequence.pairs(np.arange(len(values) - 1)), [values[:-1], values[1:]]
    )
    for start, stop in [(0, len(values)), (len(values) // 3, len(values) // 2)]:
        positions, is_match = sequence.successor(targets, start, stop)
        assert np.array_equal(
            positions, start + np.searchsorted(values[start:stop], targets)
        )
        assert np.array_equal(is_match, np.isin(targets, values[start:stop]))


@settings(deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_varint_lists_round_trip_together_and_individually(first, second):
    packed = pack(np.array(first + second), np.array([0, len(first), len(first)]))
    assert unpack(packed).tolist() == first + second
    assert [unpack(packed[i : i + 1]).tolist() for i in range(3)] == [first, [], second]


def test_argsort_rows_handles_large_ids():
    columns = np.random.default_rng(0).integers(0, 4, (3, 200)) * 2**35
    assert np.array_equal(
        columns[:, argsort_rows(*columns)], columns[:, np.lexsort(columns[::-1])]
    )


def test_saved_trie_is_compact_and_probabilities_sum_to_one(tmp_path):
    samples = np.minimum(np.random.default_rng(1).zipf(1.3, (50_000, 3)), 999)
    trigrams, counts = np.unique(samples, axis=0, return_counts=True)
    uniform = lambda words: np.full(len(words), 1 / 1000)
    size = Trie.estimate([*trigrams.T, counts], uniform).save(f"file:{tmp_path}/a trie")
    trie = Trie.open(f"file:{tmp_path}/a trie")
    assert size < 5 * len(trie.levels[-1].values) and not trie.costs.words.flags.owndata
    for prev1, prev2 in [(1, 1), (2, 998), (999, 3), (5, 0), (0, 5), (2000, 2000)]:
        costs = trie.cost(
            np.full(1000, prev1), np.full(1000, prev2), np.arange(1000), uniform
        )
        assert (10.0 ** (-costs / COSTS_PER_DECADE)).sum() == pytest.approx(1, abs=0.01)


def test_hot_token_is_distributed_across_shards():
    counts = TokenFrequencies(
        np.array([0, 1, 2]), np.array([0, 10**6, 2]), 3 * 10**6, 10**6 + 1, 2
    )
    shard_of = language_model.ShardLayout(counts, 30).shard_of
    prev2 = np.arange(30_000)
    assert np.bincount(shard_of(np.full(30_000, 1), prev2)).max() < 1500
    assert len(set(shard_of(np.full(30_000, 7), prev2))) == 1


def extract_trigrams(text):
    tokens = [b"", b"", *(text or "").encode().lower().split(), b""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def smooth_kneser_ney(counts, lower_order_prob):
    """Return the probability function for one order of interpolated modified Kneser-Ney."""
    n = [
        1 + sum(count == frequency for count in counts.values())
        for frequency in range(5)
    ]
    estimate_discount = (
        lambda k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
    )
    discount = lambda count: count and min(
        max(estimate_discount(min(count, 3)), 0.5), count, 3
    )
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return lower_order_prob(ngram[1:])
        discounted_count = counts[ngram] - discount(counts[ngram])
        return (
            discounted_count
            + sum(map(discount, context_counts)) * lower_order_prob(ngram[1:])
        ) / sum(context_counts)

    return probability


def chained(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    word_index = seed
    words = []
    for _ in range(60):
        word_index = (7 * word_index + rng.randrange(3)) % len(VOCABULARY)
        words.append(VOCABULARY[word_index])
    return " ".join(words)


def test_scores_match_reference_model_after_task_retry(tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise RuntimeError("lost on purpose")

    texts = [
        *map(chained, range(39)),
        None,
        chained(50),
        "KALO new new kaka",
        " ",
        chained(1),
    ]
    trigram_counts = Counter(
        trigram for text in texts[:40] for trigram in extract_trigrams(text)
    )
    unigram_counts = Counter(trigram[2:] for trigram in trigram_counts.elements())
    unigram_prob = lambda word: (unigram_counts[word] + 1) / (
        unigram_counts.total() + len(unigram_counts) + 1
    )
    trigram_prob = smooth_kneser_ney(
        trigram_counts,
        smooth_kneser_ney(
            Counter(trigram[1:] for trigram in trigram_counts), unigram_prob
        ),
    )

    docs = make_documents(texts).mapInArrow(
        fail_on_first_attempt, make_documents([]).schema
    )
    rows = language_model.train_and_score(
        docs, str(tmp_path), col("doc_id") < 40
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        trigrams = extract_trigrams(texts[row.doc_id])
        n_known = sum(trigram[2:] in unigram_counts for trigram in trigrams)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(trigrams),
            n_known,
            unigram_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10(unigram_prob(t[2:])) for t in trigrams)
        )
        exact_score = sum(math.log10(trigram_prob(trigram)) for trigram in trigrams)
        assert row.score == pytest.approx(
            exact_score, abs=0.006 * math.sqrt(len(trigrams))
        )


def test_reloaded_sharded_model_beats_unigram_baseline_on_held_out_text(
    spark, tmp_path
):
    trained = language_model.train(
        make_documents(map(chained, range(80))), str(tmp_path), "text", 500
    )
    assert trained.shards.count() == 10
    model = language_model.LanguageModel.open(spark, str(tmp_path))
    rows = language_model.score(
        make_documents(map(chained, range(100, 120))), model
    ).collect()
    assert all(
        row.score > row.base_score / 2 and 2.5 < row.perplexity < 6 for row in rows
    )


def skewed(seed):
    """Generate text with a few very frequent words, of which "kalo" has only one successor."""
    words = [f"w{rank % 300}" for rank in np.random.default_rng(seed).zipf(1.3, 50)]
    return " ".join("kalo kaka" if word == "w2" else word for word in words)


def test_scores_are_independent_of_shard_count(spark, tmp_path):
    texts = [
        *map(skewed, range(100)),
        "kalo w1 kalo w3 kalo w4 new kalo new w1 w5",
        None,
    ]
    trigram_counts = Counter(
        trigram for text in texts[:80] for trigram in extract_trigrams(text)
    )
    unigram_counts = Counter(trigram[2:] for trigram in trigram_counts.elements())
    unigram_prob = lambda word: (unigram_counts[word] + 1) / (
        unigram_counts.total() + len(unigram_counts) + 1
    )
    continuation_counts = Counter(trigram[1:] for trigram in trigram_counts)
    bigram_prob = smooth_kneser_ney(continuation_counts, unigram_prob)
    prob_by_order = {
        1: unigram_prob,
        2: bigram_prob,
        3: smooth_kneser_ney(trigram_counts, bigram_prob),
    }
    quantised_log10 = (
        lambda prob: round(math.log10(prob) * COSTS_PER_DECADE) / COSTS_PER_DECADE
    )

    def compute_expected_score(ngram):
        prob = prob_by_order[len(ngram)](ngram)
        suffix = ngram[1:]
        if ngram in trigram_counts or ngram in continuation_counts or not suffix:
            return quantised_log10(prob)
        return quantised_log10(
            prob / prob_by_order[len(suffix)](suffix)
        ) + compute_expected_score(suffix)

    docs = make_documents(texts)
    train_filter = col("doc_id") < 80
    scores = []
    for shard_size in (10**6, 1000, 20):
        scored_df = language_model.train_and_score(
            docs, f"{tmp_path}/{shard_size}", train_filter, shard_tokens=shard_size
        )
        scores.append({row.doc_id: row.score for row in scored_df.collect()})
    reloaded = language_model.LanguageModel.open(spark, f"{tmp_path}/20")
    scores.append(
        {
            row.doc_id: row.score
            for row in language_model.score(docs, reloaded).collect()
        }
    )

    assert scores[1:] == [scores[0]] * 3
    assert scores[0] == {
        doc_id: sum(map(compute_expected_score, extract_trigrams(text)))
        for doc_id, text in enumerate(texts)
    }
    assert not list(tmp_path.glob("*/*counts*"))


def test_scoring_handles_edge_cases(tmp_path):
    docs = make_edge_case_documents("score", "trains", "block")
    scores = language_model.train_and_score(docs, str(tmp_path), col("doc_id") > 3)
    actual = collect_multiset(scores, "doc_id n_tokens score")
    assert Counter(row[:2] for row in actual.elements()) == Counter(
        (doc_id, len(extract_trigrams(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert len(actual) == len(EDGE_CASE_ROWS) - 1 and all(
        -math.inf < row[2] < 0 for row in actual
    )


def test_model_trained_on_empty_corpus_assigns_probability_one(tmp_path):
    model = language_model.train(make_documents([]), str(tmp_path))
    assert_rows(
        language_model.score(make_documents(["a b"]), model),
        "",
        [(0, 3, 0, 0, 0, 0, 1)],
    )
    assert language_model.score(make_documents([]), model).isEmpty()

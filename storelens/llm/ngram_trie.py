"""One shard of a trigram model: an Elias-Fano trie of quantised Kneser-Ney probabilities.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets",
2017. Paths are keyed by (last context word, earlier context word, next word), so all entries for a
context share one subtree. Bigrams use ``ANY`` as the middle word. Middle nodes store back-off
weights and leaves store probabilities. For a word split across shards, the bigram back-off weight
comes from ``CorpusStats`` instead, because no single trie holds all of its bigrams.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs

from storelens.llm.elias_fano import EliasFano, PackedInts
from storelens.llm.workers import lengths_to_offsets

ANY = 0
# A cost is -log10(probability) in steps of 1/256, so 12 bits reach 1e-16 with an error under 0.5%.
COST_BITS, COSTS_PER_DECADE = 12, 256
# Batch size for trigram lookups, chosen so that the working arrays fit in the CPU cache.
SEARCH_ROWS = 2**15
# N-gram count statistics: the total count, followed by the counts of counts.
COUNT_STATS_FIELDS = ("total", "ones", "twos", "threes", "fours", "more")

Unigrams = Callable[[np.ndarray], np.ndarray]

_NO_BIGRAMS = np.empty((3, 0), np.int64)


@dataclass(frozen=True)
class CorpusStats:
    """Corpus-wide count statistics that every shard needs for smoothing.

    trigrams   count statistics over all trigrams
    bigrams    count statistics per split word, indexed by id; row ``ANY`` aggregates all other words
    """

    trigrams: np.ndarray
    bigrams: np.ndarray

    @cached_property
    def bigram_discounts(self) -> np.ndarray:
        """Discounts for bigram continuation counts."""
        return _estimate_discounts(self.bigrams.sum(axis=0))

    def is_split(self, last: np.ndarray) -> np.ndarray:
        """Return a mask of the words that are split across shards and have their own statistics."""
        return (last != ANY) & (last < len(self.bigrams))

    def backoff(self, last: np.ndarray) -> np.ndarray:
        """Return the bigram-to-unigram back-off cost for each split word, and 0 for other words."""
        costs = np.zeros(len(last), np.int64)
        is_split = self.is_split(last)
        costs[is_split] = quantise_probabilities(
            _backoff_weights(self.bigrams[last[is_split]], self.bigram_discounts)
        )
        return costs


@dataclass(frozen=True)
class TrieLevel:
    """One trie level, with each parent's children stored as a contiguous run.

    A child is encoded as its word id + 1, offset by the last value of the previous run, so the
    whole level forms a single increasing sequence.
    """

    pointers: EliasFano
    values: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, words: np.ndarray) -> TrieLevel:
        """Encode sorted, distinct (parent, word) pairs. Every parent must appear at least once."""
        pointers = lengths_to_offsets(np.bincount(parents))
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(np.append(0, bases[parents] + words + 1)),
        )

    def child(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word), or -1 if missing or the parent is -1."""
        distinct, inverse = find_runs(parents, words)
        nodes = np.full(len(distinct), -1)
        valid_idx = np.flatnonzero(parents[distinct] >= 0)
        parents = parents[distinct[valid_idx]]
        words = words[distinct[valid_idx]]
        starts, run_ids = find_runs(parents)
        base_pos, last_pos = self.pointers.pairs(parents[starts])
        # Children are sorted by word id, so a word's offset within its run is at most its id.
        first_pos = base_pos[run_ids] + 1
        bounds = first_pos, np.minimum(last_pos[run_ids], first_pos + words) + 1
        positions, is_match = self.values.successor(
            self.values[base_pos][run_ids] + words + 1, *bounds
        )
        nodes[valid_idx] = positions * is_match - 1
        return nodes[inverse]


@dataclass(frozen=True)
class Trie:
    """Three-level trie storing a back-off cost per context and a cost per n-gram."""

    levels: Sequence[TrieLevel]
    backoffs: PackedInts
    costs: PackedInts

    @classmethod
    def estimate(
        cls,
        trigrams: Sequence[np.ndarray],
        unigrams: Unigrams,
        corpus_stats: CorpusStats | None = None,
        split_bigrams: Sequence[np.ndarray] = _NO_BIGRAMS,
    ) -> Trie:
        """Build a smoothed trie from sorted, distinct (last, earlier, next, count) columns.

        ``unigrams`` is the lowest-order distribution. If the trigrams cover only part of the corpus,
        also pass ``corpus_stats`` and ``split_bigrams``: the split words' (last, next, corpus-wide
        continuation count) columns, which may be unsorted and contain duplicates.
        """
        *path, backoffs, costs = _smooth_ngrams(
            *trigrams, unigrams, corpus_stats, split_bigrams
        )
        levels, nodes = [], np.zeros(len(costs), np.int64)
        for depth, words in enumerate(path):
            starts, children = find_runs(nodes, words)
            levels.append(TrieLevel.of(nodes[starts], words[starts]))
            backoffs = backoffs[starts] if depth == 1 else backoffs
            nodes = children
        return cls(
            levels, PackedInts.of(backoffs, COST_BITS), PackedInts.of(costs, COST_BITS)
        )

    def cost(
        self,
        last: np.ndarray,
        earlier: np.ndarray,
        words: np.ndarray,
        unigrams: Unigrams,
    ) -> np.ndarray:
        """Return the cost of each word given its two-word context. Fastest on sorted input."""
        costs, unseen = self.search(last, earlier, words)
        costs[unseen] += quantise_probabilities(unigrams(words[unseen]))
        return costs

    def search(
        self, last: np.ndarray, earlier: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the costs from this trie and a mask of the rows that need the unigram fallback."""
        split_points = range(SEARCH_ROWS, len(words), SEARCH_ROWS)
        batches = zip(
            *(np.split(column, split_points) for column in (last, earlier, words))
        )
        costs, unseen = zip(*(self._search(*batch) for batch in batches))
        return np.concatenate(costs), np.concatenate(unseen)

    def _search(
        self, last: np.ndarray, earlier: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        top_nodes = self.levels[0].child(np.zeros_like(last), last)
        costs = np.zeros(len(words), np.int64)
        pending = np.ones(len(words), bool)
        for has_context, middle in (
            (earlier != ANY, earlier),
            (True, np.full(len(words), ANY)),
        ):
            idx = np.flatnonzero(pending & has_context)
            contexts = self.levels[1].child(top_nodes[idx], middle[idx])
            leaves = self.levels[2].child(contexts, words[idx])
            found = leaves >= 0
            needs_backoff = (leaves < 0) & (contexts >= 0)
            costs[idx[found]] += self.costs[leaves[found]]
            costs[idx[needs_backoff]] += self.backoffs[contexts[needs_backoff]]
            pending[idx[found]] = False
        return costs, pending

    def save(self, uri: str) -> int:
        """Write the trie as length-prefixed arrays and return the file size in bytes."""
        sequences = [
            seq for level in self.levels for seq in (level.pointers, level.values)
        ]
        arrays = [array for seq in sequences for array in seq.arrays]
        filesystem, path = resolve_uri(uri)
        with filesystem.open_output_stream(path) as file:
            for array in (*arrays, self.backoffs.words, self.costs.words):
                file.write(np.uint64(len(array)).tobytes() + array.tobytes())
            return file.tell()

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Load a saved trie, memory-mapping a local file or reading a remote one into memory."""
        filesystem, path = resolve_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as file:
            remaining, arrays = np.frombuffer(file.read_buffer(), np.uint64), []
        while len(remaining):
            array, remaining = np.split(remaining[1:], [int(remaining[0])])
            arrays.append(array)
        sequences = [
            EliasFano(*arrays[i : i + 2]) for i in range(0, len(arrays) - 2, 2)
        ]
        return cls(
            list(map(TrieLevel, sequences[::2], sequences[1::2])),
            *map(PackedInts, arrays[-2:]),
        )


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to quantised negative log10 costs."""
    costs = np.rint(-np.log10(probabilities) * COSTS_PER_DECADE)
    return np.clip(costs, 0, 2**COST_BITS - 1).astype(np.int16)


def compute_count_stats(contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Aggregate positive counts into one ``COUNT_STATS_FIELDS`` row per zero-based context id."""
    sums = np.bincount(contexts, counts)
    num_fields = len(COUNT_STATS_FIELDS)
    flat_idx = contexts * num_fields + np.minimum(counts, num_fields - 1)
    stats = np.bincount(flat_idx, minlength=len(sums) * num_fields).reshape(
        -1, num_fields
    )
    stats[:, 0] = sums
    return stats


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal rows, and each row's run id."""
    starts = find_run_starts(*columns)
    run_ids = np.zeros(len(columns[0]), np.int64)
    run_ids[starts[1:]] = 1
    return starts, np.cumsum(run_ids, out=run_ids)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers in lexicographic order.

    Sorting values is several times faster than an indirect sort such as ``lexsort``, so this uses
    an LSD radix sort. Each pass packs the row index and as many key bits as fit into one integer.
    """
    order = indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    for digit in _radix_digits(columns, 63 - index_bits):
        keys = digit if order is indices else digit.take(order)
        keys <<= index_bits
        keys |= indices
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = keys if order is indices else order.take(keys)
    return order


def _radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Yield radix digits of the columns' concatenated bits, least significant first."""
    digit, filled = 0, 0
    for column in reversed(columns):
        width = int(column.max(initial=0)).bit_length()
        offset = 0
        while offset < width:
            num_bits = min(width - offset, digit_bits - filled)
            digit |= (
                column
                if num_bits == width
                else column >> offset & ((1 << num_bits) - 1)
            ) << filled
            offset = offset + num_bits
            filled = filled + num_bits
            if filled == digit_bits:
                yield digit
                digit, filled = 0, 0
    if filled:
        yield digit


def _smooth_ngrams(
    last,
    earlier,
    words,
    counts,
    unigrams: Unigrams,
    corpus_stats: CorpusStats | None,
    split_bigrams,
) -> list[np.ndarray]:
    """Return all trigrams and bigrams in trie order, with context back-off and n-gram costs."""
    bigram_last, bigram_words, bigram_counts, bigram_idx = _count_continuations(
        last, words, *split_bigrams
    )
    context_starts, context_ids = find_runs(bigram_last)
    context_words = bigram_last[context_starts]
    stats = compute_count_stats(context_ids, bigram_counts)
    if corpus_stats is None:
        corpus_stats = CorpusStats(
            compute_count_stats(np.zeros_like(counts), counts)[0],
            stats.sum(0, keepdims=True),
        )
    is_split = corpus_stats.is_split(context_words)
    discounts = corpus_stats.bigram_discounts
    stats[is_split] = corpus_stats.bigrams[context_words[is_split]]
    backoff_weights = _backoff_weights(stats, discounts)
    discounted = bigram_counts - _look_up_discounts(bigram_counts, discounts)
    bigram_probs = discounted / stats[:, 0][context_ids] + backoff_weights[
        context_ids
    ] * unigrams(bigram_words)
    bigram_backoffs = np.where(is_split, 0, quantise_probabilities(backoff_weights))[
        context_ids
    ]
    trigram_backoffs, trigram_probs = _kneser_ney(
        find_runs(last, earlier)[1],
        counts,
        _estimate_discounts(corpus_stats.trigrams),
        bigram_probs[bigram_idx],
    )

    # Within each last context word, bigrams sort before trigrams.
    bigram_pos = np.searchsorted(last, context_words)[context_ids] + np.arange(
        len(bigram_last)
    )
    trigram_pos = np.delete(np.arange(len(words) + len(bigram_last)), bigram_pos)

    def interleave(
        trigram_values: np.ndarray, bigram_values: np.ndarray | int
    ) -> np.ndarray:
        merged = np.empty(len(trigram_pos) + len(bigram_pos), trigram_values.dtype)
        merged[trigram_pos], merged[bigram_pos] = trigram_values, bigram_values
        return merged

    trigrams = (
        last,
        earlier,
        words,
        trigram_backoffs,
        quantise_probabilities(trigram_probs),
    )
    bigrams = (
        bigram_last,
        ANY,
        bigram_words,
        bigram_backoffs,
        quantise_probabilities(bigram_probs),
    )
    return list(map(interleave, trigrams, bigrams))


def _count_continuations(
    last, words, split_last, split_words, split_counts
) -> list[np.ndarray]:
    """Return sorted, distinct (last, next, continuation count) columns and each trigram's row index."""
    last = np.append(split_last, last)
    words = np.append(split_words, words)
    order = argsort_rows(last, words)
    starts, bigram_ids = find_runs(last[order], words[order])
    # A bigram's continuation count is the number of distinct words that precede it.
    first_rows = order[starts]
    counts = np.diff(starts, append=len(order))
    # The sort is stable, so a bigram's corpus-wide count row, if any, comes first in its run.
    split_idx = np.flatnonzero(first_rows < len(split_counts))
    counts[split_idx] = split_counts[first_rows[split_idx]]
    inverse = np.empty_like(order)
    inverse[order] = bigram_ids
    return [last[first_rows], words[first_rows], counts, inverse[len(split_counts) :]]


def _kneser_ney(
    contexts: np.ndarray,
    counts: np.ndarray,
    discounts: np.ndarray,
    lower_order_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's context back-off cost and interpolated Kneser-Ney probability."""
    discounts = _look_up_discounts(counts, discounts)
    totals = np.bincount(contexts, counts)
    backoff_weights = np.bincount(contexts, discounts) / totals
    probs = (counts - discounts) / totals[contexts] + backoff_weights[
        contexts
    ] * lower_order_probs
    return quantise_probabilities(backoff_weights)[contexts], probs


def _backoff_weights(count_stats: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the probability mass that discounting reserves for the lower order, per context."""
    total, ones, twos, *three_plus = count_stats.T
    return (
        ones * discounts[0] + twos * discounts[1] + sum(three_plus) * discounts[2]
    ) / total


def _look_up_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts.take(counts - 1, mode="clip")


def _estimate_discounts(count_stats: np.ndarray) -> np.ndarray:
    """Estimate Chen and Goodman's discounts for counts of 1, 2 and 3+, clipped to [0.5, count]."""
    counts = np.arange(1, 4)
    count_freqs = count_stats + 1
    scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    estimates = (
        counts - (counts + 1) * scale * count_freqs[counts + 1] / count_freqs[counts]
    )
    return np.clip(estimates, 0.5, counts)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)

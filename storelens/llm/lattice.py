"""Token lattice for a batch of words, with a forward Viterbi pass and backward A* n-best search.

The words are concatenated into one byte array. Each node is the end offset of a subword piece, and
all words share the start node ``START``. The forward pass is vectorised across words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np

from storelens.llm.workers import lengths_to_offsets

START = 0
UNREACHABLE_COST = 2**62

IncomingEdgesFn = Callable[[int], list[list[int]]]


class Edges(NamedTuple):
    """Start offset, end offset, id and integer score of each matching piece."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    scores: np.ndarray


class Lattice:
    """Viterbi segmentation of each word, with support for n-best search.

    scores    score of each word's best path
    pieces    concatenated piece ids of the best paths; word ``w`` starts at ``offsets[w]``
    regrets   score gap to each word's second-best path; ``UNREACHABLE_COST`` if there is none
    """

    def __init__(self, edges: Edges, word_offsets: np.ndarray):
        lengths = np.diff(word_offsets)
        self._edges = edges
        self._word_ends = word_offsets[1:]
        self._word_of = np.repeat(np.arange(len(lengths)), lengths)[edges.starts]
        word_starts = word_offsets[self._word_of]
        self._sources = np.where(edges.starts == word_starts, START, edges.starts)
        self._forward = self._viterbi(
            edges.ends - word_starts, nodes=word_offsets[-1] + 1
        )
        self.scores = self._forward[self._word_ends]
        self.pieces, self.offsets, self.regrets = self._best_paths()

    def _viterbi(self, depths: np.ndarray, nodes: int) -> np.ndarray:
        """Compute each node's best score from the start of its word, in order of depth."""
        forward = np.full(nodes, -UNREACHABLE_COST)
        forward[START] = 0
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        for start, end in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            edge_ids = order[start:end]
            path_scores = (
                forward[self._sources[edge_ids]] + self._edges.scores[edge_ids]
            )
            np.maximum.at(forward, self._edges.ends[edge_ids], path_scores)
        return forward

    def _best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backtrack along the best edges. The second-best path diverges at exactly one node."""
        ends, forward = self._edges.ends, self._forward
        loss = forward[ends] - forward[self._sources] - self._edges.scores
        best_edge = np.zeros(len(forward), np.int64)
        alt_loss = np.full(len(forward), UNREACHABLE_COST)
        optimal_edges = np.flatnonzero(loss == 0)
        np.maximum.at(best_edge, ends[optimal_edges], optimal_edges)
        loss[best_edge[ends[optimal_edges]]] = UNREACHABLE_COST
        np.minimum.at(alt_loss, ends, loss)

        words = np.arange(len(self._word_ends))
        nodes = self._word_ends
        regrets = np.full(len(words), UNREACHABLE_COST)
        sizes = np.zeros(len(words), np.int64)
        steps = []
        while len(words):
            regrets[words] = np.minimum(regrets[words], alt_loss[nodes])
            sizes[words] += 1
            edge_ids = best_edge[nodes]
            steps.append((words, self._edges.pieces[edge_ids]))
            nodes = self._sources[edge_ids]
            words = words[nodes != START]
            nodes = nodes[nodes != START]
        offsets = lengths_to_offsets(sizes)
        pieces = np.empty(offsets[-1], np.int32)
        for offset_from_end, (words, piece_ids) in enumerate(steps, 1):
            pieces[offsets[words + 1] - offset_from_end] = piece_ids
        return pieces, offsets, regrets

    def incoming(self, words: np.ndarray) -> IncomingEdgesFn:
        """Build a lookup from each node of the given words to its incoming edges.

        Each edge is (source node, piece id, score, forward score at the source).
        """
        is_selected = np.zeros(len(self._word_ends), bool)
        is_selected[words] = True
        idx = np.flatnonzero(is_selected[self._word_of])
        idx = idx[np.argsort(self._edges.ends[idx], kind="stable")]
        sources = self._sources[idx]
        rows = np.column_stack(
            [
                sources,
                self._edges.pieces[idx],
                self._edges.scores[idx],
                self._forward[sources],
            ]
        )
        offsets = lengths_to_offsets(
            np.bincount(self._edges.ends[idx], minlength=len(self._forward))
        )
        return lambda node: rows[offsets[node] : offsets[node + 1]].tolist()

    def search(
        self, words: Sequence[int], incoming: IncomingEdgesFn, n_best: int
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield the n-best paths through a word sequence, best first, as (loss, pieces by word).

        Paths are extended backwards from the end. The forward score is an exact A* heuristic and
        ties favour the most recently added path, so every expansion leads to the next result and
        the frontier can be pruned to the number of results still needed.
        """
        word_ends = self._word_ends[words].tolist()
        prefix_scores = [0, *accumulate(self.scores[words].tolist())]
        tiebreaker = count()
        frontier = [(prefix_scores[-1], next(tiebreaker), len(words), START, 0, None)]
        while frontier and n_best:
            _, _, word, node, path_score, path = frontier.pop()
            if node == START and word == 0:
                n_best -= 1
                yield prefix_scores[-1] - path_score, _pieces_by_word(path, len(words))
                continue
            if node == START:
                word, node = word - 1, word_ends[word - 1]
            for source, piece, score, forward_score in incoming(node):
                bound = path_score + score + forward_score + prefix_scores[word]
                new_path = (word, piece, path)
                frontier.append(
                    (
                        bound,
                        next(tiebreaker),
                        word,
                        source,
                        path_score + score,
                        new_path,
                    )
                )
            frontier = sorted(frontier)[-n_best:]


def _pieces_by_word(path: tuple | None, num_words: int) -> list[list[int]]:
    pieces = [[] for _ in range(num_words)]
    while path:
        word, piece, path = path
        pieces[word].append(piece)
    return pieces

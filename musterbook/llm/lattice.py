"""Forward-backward computation over all subword segmentations for a fixed vocabulary.

Under a unigram model, a segmentation's probability is the product of its piece probabilities. The
forward algorithm sums over all segmentations, and a backward pass gives the expected count of each
piece (Kudo, "Subword regularization", 2018). Both passes are vectorized across words.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from musterbook.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
)

# Longer words are not truncated; they are split into chunks of this size, each scored as a word.
_MAX_WORD_BYTES = 1024


class Vocabulary(NamedTuple):
    """A byte trie of pieces. ``steps[n]`` encodes the edge to node ``n + 1``: 256 * parent + byte."""

    pieces: list[bytes]
    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> "Vocabulary":
        """Build a vocabulary of ``pieces`` plus all single bytes, so any word can be segmented."""
        sorted_pieces = sorted(
            {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        )
        transitions, terminal_nodes = {}, []
        for piece in sorted_pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(sorted_pieces))
        return cls(sorted_pieces, np.fromiter(transitions, np.int64), piece_at)


class Lattice:
    """A lattice of all piece occurrences in a batch of words, each given as a span of a buffer."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        buffer: bytes,
        starts: np.ndarray,
        ends: np.ndarray,
    ):
        chunk_counts = -((starts - ends) // _MAX_WORD_BYTES)
        self._parts = lengths_to_offsets(chunk_counts)
        starts = np.repeat(starts, chunk_counts) + _MAX_WORD_BYTES * expand_ranges(
            0, chunk_counts
        )
        sizes = np.minimum(np.repeat(ends, chunk_counts) - starts, _MAX_WORD_BYTES)
        # A word of n bytes has n + 1 positions.
        self._positions = lengths_to_offsets(sizes + 1)
        self._firsts, self._lasts = self._positions[:-1], self._positions[1:] - 1
        data = np.frombuffer(buffer + b" ", np.uint8)[expand_ranges(starts, sizes + 1)]
        self._edges = self._find_edges(vocabulary, data)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each model (a column of piece weights)."""
        return np.add.reduceat(
            self._forward(log_probabilities)[self._lasts], self._parts[:-1]
        )

    def expected_uses(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighted by word frequency."""
        log_alpha = self._forward(log_probabilities)
        log_beta = np.full_like(log_alpha, -np.inf)
        log_beta[self._lasts] = (
            np.log(frequencies)[offsets_to_row_indices(self._parts)]
            - log_alpha[self._lasts]
        )
        expected_counts = np.zeros(len(log_probabilities))
        for sources, size, piece_ids in reversed(self._edges):
            suffix_scores = log_probabilities[piece_ids] + log_beta[sources + size]
            log_beta[sources] = np.logaddexp(log_beta[sources], suffix_scores)
            np.add.at(
                expected_counts, piece_ids, np.exp(log_alpha[sources] + suffix_scores)
            )
        return expected_counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.full(
            (self._positions[-1], *log_probabilities.shape[1:]), -np.inf
        )
        log_alpha[self._firsts] = 0
        for sources, size, piece_ids in self._edges:
            prefix_scores = log_alpha.take(sources, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            log_alpha[sources + size] = np.logaddexp(
                log_alpha.take(sources + size, axis=0), prefix_scores
            )
        return log_alpha

    def _find_edges(self, vocabulary: Vocabulary, data: np.ndarray) -> list[tuple]:
        """Return (positions, size, piece ids) edge groups, ordered by start offset in the word."""
        transitions = np.zeros(256 * len(vocabulary.piece_at), np.int32)
        transitions[vocabulary.steps] = np.arange(1, len(vocabulary.piece_at))
        in_word = np.ones(len(data), bool)
        in_word[self._lasts] = False
        edges, starts = [], self._firsts.astype(np.int32)
        while len(starts):
            sources = starts
            nodes = np.zeros_like(starts)
            size = 0
            while len(sources):
                nodes = transitions[256 * nodes + data[sources + size]]
                size += 1
                piece_ids = vocabulary.piece_at[nodes]
                edges.append((sources[piece_ids >= 0], size, piece_ids[piece_ids >= 0]))
                can_extend = (nodes > 0) & in_word[sources + size]
                sources = sources[can_extend]
                nodes = nodes[can_extend]
            starts = starts[in_word[starts + 1]] + 1
        return edges

"""A MinHash LSH forest (Bawa, Condie and Ganesan, "LSH forest", 2005) over a bounded batch of sets.

Each tree is a trie of MinHash signatures, stored as a sorted array. Two sets of Jaccard similarity
``s`` share a prefix of ``d`` digits in a tree with probability ``s ** d``. A search starts at the
leaves and shortens the prefix in all trees together, verifying each new candidate pair exactly,
until each set's expected number of false negatives falls below the target.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from musterbook.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    factorize_values,
    offsets_to_row_indices,
)

_SHINGLES_PER_STEP = 512
_BIT_WORDS_PER_STEP = 2**20


class VerifiedPairs(NamedTuple):
    """Pairs of batch indices with their exact Jaccard similarity."""

    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` tries of ``height`` digits for finding pairs with similarity >= ``threshold``.

    Even a pair exactly at the threshold is found with probability ``recall``.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    height: int = 10

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.miss_chance(self.threshold, 1) > 1 - self.recall
        ):
            raise ValueError(
                "this threshold and recall cannot be met with so few trees"
            )

    def miss_chance(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that a pair shares no ``depth``-digit prefix in any tree."""
        return (1 - similarity**depth) ** self.trees

    def safe_depth(self) -> int:
        """Return the maximum prefix length that meets the target recall at the threshold."""
        depths = range(1, self.height + 1)
        return max(
            d for d in depths if self.miss_chance(self.threshold, d) <= 1 - self.recall
        )

    def signatures(self, sets: Sequence[np.ndarray], depth: int) -> np.ndarray:
        """Compute the first ``depth`` 16-bit MinHash digits, indexed by set, level and tree."""
        seeds = np.arange(1, depth * self.trees + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        multipliers = mix64(seeds).astype(np.uint32) | 1
        min_hashes = np.full(
            (len(sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
                permuted = odd_hashes[start : start + _SHINGLES_PER_STEP] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return (min_hashes >> 1).astype(np.uint16).reshape(len(sets), depth, self.trees)

    def links(
        self, sets: Sequence[np.ndarray], signatures: np.ndarray, pair_mask: np.ndarray
    ) -> VerifiedPairs:
        """Find similar pairs among those selected by the upper triangular matrix ``pair_mask``."""
        pending = pair_mask.copy()
        scorer = _JaccardScorer(sets)
        matches = VerifiedPairs(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        safe_depth = self.safe_depth()
        for depth, candidate_mask in _iter_prefix_candidates(signatures):
            left, right = np.nonzero(candidate_mask & pending)
            pending[left, right] = False
            scored = VerifiedPairs(left, right, scorer(left, right))
            is_match = scored.jaccard >= self.threshold
            matches = VerifiedPairs(
                *(np.append(old, new[is_match]) for old, new in zip(matches, scored))
            )
            if depth <= safe_depth:
                is_active = (
                    self._expected_misses(matches, depth, len(sets)) > 1 - self.recall
                )
                pending &= is_active[:, None] | is_active
            if not pending.any():
                break
        return matches

    def _expected_misses(
        self, matches: VerifiedPairs, depth: int, num_sets: int
    ) -> np.ndarray:
        """Estimate false negatives per set: a match found with probability p implies (1 - p) / p misses."""
        miss_prob = self.miss_chance(matches.jaccard, depth)
        endpoints = np.concatenate([matches.left, matches.right])
        return np.bincount(endpoints, np.tile(miss_prob / (1 - miss_prob), 2), num_sets)


def _iter_prefix_candidates(signatures: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each depth, deepest first, with a mask of pairs that newly share a prefix in some tree."""
    num_sets, height, num_trees = signatures.shape
    set_idx, tree_idx = np.divmod(np.arange(num_sets * num_trees), num_trees)
    paths = np.column_stack(
        [tree_idx, signatures.transpose(0, 2, 1).reshape(-1, height)]
    )
    order = np.lexsort(paths.T[::-1])
    set_idx, paths = set_idx[order], paths[order]
    # Length of the common prefix with the previous entry; -1 at the start of a tree.
    prefix_lengths = (
        np.append(0, (paths[1:] == paths[:-1]).cumprod(axis=1).sum(axis=1)) - 1
    )

    entries = child_start = np.arange(len(set_idx))
    for depth in range(height, 0, -1):
        node_start = np.maximum.accumulate(np.where(prefix_lengths < depth, entries, 0))
        new_pair_counts = child_start - node_start
        candidate_mask = np.zeros((num_sets, num_sets), bool)
        candidate_mask[
            np.repeat(set_idx, new_pair_counts),
            set_idx[expand_ranges(node_start, new_pair_counts)],
        ] = True
        yield depth, candidate_mask | candidate_mask.T
        child_start = node_start


class _JaccardScorer:
    """Compute exact Jaccard similarities using bitsets of the elements that occur in multiple sets."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(elements) for elements in sets])
        element_ids, frequencies = factorize_values(np.concatenate(sets))
        bit_positions = np.cumsum(frequencies > 1)
        is_shared = frequencies[element_ids] > 1
        bit_idx = bit_positions[element_ids[is_shared]]
        words_per_set = bit_positions[-1] // 64 + 1
        word_idx = offsets_to_row_indices(lengths_to_offsets(self._sizes))[
            is_shared
        ] * words_per_set + (bit_idx >> 6)
        bits = np.zeros(len(sets) * words_per_set, np.int64)
        np.add.at(bits, word_idx, 1 << (bit_idx & 63))
        self._bits = bits.view(np.uint64).reshape(len(sets), words_per_set)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.zeros(len(left), np.int64)
        batch_size = _BIT_WORDS_PER_STEP // self._bits.shape[1] + 1
        for start in range(0, len(left), batch_size):
            intersection = (
                self._bits[left[start : start + batch_size]]
                & self._bits[right[start : start + batch_size]]
            )
            intersection_sizes[start : start + batch_size] = np.bitwise_count(
                intersection
            ).sum(axis=1)
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )

"""Trie-based Jaccard similarity join between two blocks of sorted sets.

The build side is indexed in a trie, where sets with a common prefix share a path. All probe-side
sets traverse the trie together. The overlap along an edge is computed once for its whole subtree,
and a probe set is pruned when the remaining elements on either side can no longer reach the
threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class Sets:
    """The sorted elements and full size of each set. Elements with no match may be omitted."""

    elements: Sequence[np.ndarray]
    sizes: np.ndarray


@dataclass
class Node:
    """A trie node. ``edge`` labels the edge from its parent; ``ends`` lists the sets ending here.

    Across all sets in this subtree, ``smallest`` is the minimum set size and ``longest_rest`` is
    the maximum remaining suffix length.
    """

    edge: np.ndarray
    ends: list[int]
    smallest: int
    longest_rest: int
    children: list["Node"] = field(default_factory=list)


def match_similar_sets(
    build_sets: Sets, probe_sets: Sets, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of (build, probe) pairs with Jaccard similarity >= ``threshold``."""
    shared_elements = np.intersect1d(
        np.concatenate(build_sets.elements), np.concatenate(probe_sets.elements)
    )
    matches = np.zeros((len(build_sets.sizes), len(probe_sets.sizes)), bool)
    if not len(shared_elements):
        return matches
    bitmaps = _Bitmaps(
        _reindex_sets(probe_sets, shared_elements).elements, len(shared_elements)
    )

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    probe_indices = np.arange(len(probe_sets.sizes))
    stack = [
        (
            build_trie(_reindex_sets(build_sets, shared_elements)),
            probe_indices,
            np.zeros_like(probe_indices),
        )
    ]
    while stack:
        node, candidates, overlap = stack.pop()
        if len(node.edge):
            overlap = overlap + bitmaps.count_among(candidates, node.edge)
            max_remaining = np.minimum(
                bitmaps.count_above(candidates, node.edge[-1]), node.longest_rest
            )
            can_match = meets_threshold(
                overlap + max_remaining, probe_sets.sizes[candidates] + node.smallest
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
        if len(candidates):
            for i in node.ends:
                matches[i, candidates] = meets_threshold(
                    overlap, probe_sets.sizes[candidates] + build_sets.sizes[i]
                )
            stack.extend((child, candidates, overlap) for child in node.children)
    return matches


def build_trie(sets: Sets) -> Node:
    """Build a compressed trie (radix tree), in which each non-branching path is a single edge."""
    paths = sets.elements
    sorted_indices = sorted(
        range(len(paths)), key=lambda index: paths[index].astype(">u4").tobytes()
    )
    roots: list[Node] = []
    stack = [(roots, sorted_indices, 0)]
    while stack:
        siblings, set_indices, start = stack.pop()
        first_path = paths[set_indices[0]]
        depth = _common_prefix_length(first_path, paths[set_indices[-1]])
        node = Node(
            edge=first_path[start:depth],
            ends=[index for index in set_indices if len(paths[index]) == depth],
            smallest=sets.sizes[set_indices].min(),
            longest_rest=max(len(paths[index]) for index in set_indices) - depth,
        )
        siblings.append(node)
        branches = groupby(
            set_indices[len(node.ends) :], key=lambda index: paths[index][depth]
        )
        stack.extend((node.children, list(branch), depth) for _, branch in branches)
    return roots[0]


class _Bitmaps:
    """Bitmaps for sets of small integers, stored as one column of 64-bit words per set."""

    def __init__(self, sets: Sequence[np.ndarray], universe_size: int) -> None:
        self.words = np.zeros((universe_size // 64 + 1, len(sets)), np.uint64)
        for column, elements in enumerate(sets):
            np.bitwise_or.at(
                self.words[:, column], elements // 64, _to_bit_masks(elements)
            )
        counts = np.bitwise_count(self.words)
        self.in_later_words = (
            np.cumsum(counts[::-1], axis=0, dtype=np.int32)[::-1] - counts
        )

    def count_among(self, columns: np.ndarray, elements: np.ndarray) -> np.ndarray:
        word_indices, starts = np.unique(elements // 64, return_index=True)
        masks = np.bitwise_or.reduceat(_to_bit_masks(elements), starts)
        intersection = self.words[np.ix_(word_indices, columns)] & masks[:, None]
        return np.bitwise_count(intersection).sum(axis=0, dtype=np.int64)

    def count_above(self, columns: np.ndarray, element: int) -> np.ndarray:
        word_index, bit_offset = divmod(int(element), 64)
        count_in_word = np.bitwise_count(
            self.words[word_index, columns] >> bit_offset >> 1
        )
        return self.in_later_words[word_index, columns] + count_in_word


def _to_bit_masks(elements: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (elements % 64).astype(np.uint64)


def _reindex_sets(sets: Sets, vocabulary: np.ndarray) -> Sets:
    """Map elements to their indices in the sorted ``vocabulary``, dropping any not found in it."""

    def lookup_indices(elements: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(vocabulary, elements)
        return indices[vocabulary.take(indices, mode="clip") == elements]

    return Sets([lookup_indices(elements) for elements in sets.elements], sets.sizes)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length

"""Signature trees for joining the shingle sets within a task by dual-tree traversal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, combinations_with_replacement, product
from typing import NamedTuple

import numpy as np

from cabstand.llm.shingles import SimilarityThreshold

LEAF_SETS = 32
FAN_OUT = 4
_WORDS_AT_ONCE = 1024


class SignatureNode(NamedTuple):
    """A node with the bitwise OR of its subtree's bitmaps and their set size range. Only leaves have ``members``."""

    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple[SignatureNode, ...] = ()
    members: np.ndarray | None = None


class Signatures:
    """One bitmap per set, with a bit for each token that appears in at least two sets, most frequent first.

    Other tokens cannot be in an intersection, so counting two bitmaps' shared bits gives the exact overlap.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        vocabulary, frequencies = np.unique(np.concatenate(sets), return_counts=True)
        num_bits = int((frequencies > 1).sum())
        token_to_bit = np.empty(len(vocabulary), np.int64)
        token_to_bit[np.argsort(-frequencies, kind="stable")] = np.arange(
            len(vocabulary)
        )
        self.bitmaps = np.zeros((len(sets), num_bits // 64 + 1), np.uint64)
        self._commonest = np.zeros(len(sets), np.int64)
        for row, token_set in enumerate(sets):
            bits = token_to_bit[np.searchsorted(vocabulary, token_set)]
            bits = bits[bits < num_bits]
            np.bitwise_or.at(
                self.bitmaps[row], bits // 64, 1 << (bits % 64).astype(np.uint64)
            )
            self._commonest[row] = bits.min(initial=num_bits)

    def tree(self, members: np.ndarray) -> SignatureNode:
        """Bulk-load a tree, clustering sets by their most frequent token and then by size."""
        members = members[np.lexsort((self.sizes[members], self._commonest[members]))]
        nodes = [
            self._leaf(members[start : start + LEAF_SETS])
            for start in range(0, len(members), LEAF_SETS)
        ]
        while len(nodes) > 1:
            nodes = [
                _build_parent_node(children) for children in batched(nodes, FAN_OUT)
            ]
        return nodes[0]

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes between two small groups of sets."""
        left_bits = self.bitmaps[left]
        right_bits = self.bitmaps[right]
        shared_words = np.flatnonzero(left_bits.any(axis=0) & right_bits.any(axis=0))
        counts = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(shared_words), _WORDS_AT_ONCE):
            chunk = shared_words[start : start + _WORDS_AT_ONCE]
            counts += np.bitwise_count(
                left_bits[:, None, chunk] & right_bits[None, :, chunk]
            ).sum(axis=2, dtype=np.int64)
        return counts

    def _leaf(self, members: np.ndarray) -> SignatureNode:
        sizes = self.sizes[members]
        return SignatureNode(
            np.bitwise_or.reduce(self.bitmaps[members]),
            int(sizes.min()),
            int(sizes.max()),
            members=members,
        )


def find_candidate_leaf_pairs(
    left: SignatureNode, right: SignatureNode, threshold: SimilarityThreshold
) -> Iterator[tuple[SignatureNode, SignatureNode]]:
    """Yield the leaf pairs that may contain matching sets. A self-join yields each pair once.

    A node pair is pruned if its smallest sets would miss the threshold even with the maximum possible overlap.
    """
    max_overlap = min(
        int(np.bitwise_count(left.bitmap & right.bitmap).sum()),
        left.largest,
        right.largest,
    )
    if not threshold.links(
        max_overlap, max(left.smallest, max_overlap) + max(right.smallest, max_overlap)
    ):
        return
    if not left.children and not right.children:
        yield left, right
        return
    if left is right:
        child_pairs = combinations_with_replacement(left.children, 2)
    else:
        child_pairs = product(left.children or (left,), right.children or (right,))
    for left_child, right_child in child_pairs:
        yield from find_candidate_leaf_pairs(left_child, right_child, threshold)


def _build_parent_node(children: tuple[SignatureNode, ...]) -> SignatureNode:
    bitmap = np.bitwise_or.reduce([child.bitmap for child in children])
    return SignatureNode(
        bitmap,
        min(child.smallest for child in children),
        max(child.largest for child in children),
        children,
    )
